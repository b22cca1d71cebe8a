"""Writing and reading Parquet tables.

Row-level results (upserts, partition replacement) are computed by operators;
this module only persists them with Spark's writers:

* ``append`` for append-only layers;
* ``overwrite`` for whole-table snapshots (data and schema replaced);
* ``replace_partitions`` for dynamic partition overwrite, where only the
  partitions present in the new rows are rewritten, plus an explicit list of
  partitions to leave empty.

Every write reports its row count through a Spark ``Observation``, computed in
the same pass as the write.  ``stage`` writes an intermediate result to a new
folder under the shared scratch root to cut its lineage (the same role as a
reliable checkpoint, in columnar form); ``drop_staged`` removes such a folder
once the job that made it no longer reads it.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
OPEN_FILES = 40  # per task; with rows of more partitions Spark sorts the rest
TASKS_A_CORE = 4
FILES_A_PARTITION = 8  # on average; with more, rows that stay are gathered when they are written again


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    When a local session names none, as in tests, a fresh folder is created and
    set as the checkpoint directory.  On a cluster that would be a folder which
    other machines can't read, so it is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tidemart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, name: str = "run") -> str:
    """A new, unique folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/tidemart/{name}-{uuid.uuid4().hex[:12]}"


def read(spark: SparkSession, path: str, schema: T.StructType | None = None, merge_schema: bool = False) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the Hadoop file system; ``None`` when it cannot be asked."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
    except Exception:
        return None


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or ``None`` when no table was written there yet."""
    if path_exists(spark, path) is False:
        return None
    try:
        df = read(spark, path, schema)
        df.schema  # resolves the relation; raises when the folder does not exist
        if schema is None and not df.columns:
            return None
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows when none was written there yet."""
    found = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def ensure(spark: SparkSession, path: str) -> str:
    """Creates the folder of a table if it is missing; with a given schema it reads as a table without rows."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def counted(df: DataFrame, name: str, values_of: str | None = None) -> tuple[DataFrame, Observation]:
    """``df`` with an observation of its row count (and of the distinct values of a
    low-cardinality column, such as a partition column), filled by the next action."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if values_of is not None:
        metrics.append(F.collect_set(F.coalesce(F.col(values_of).cast("string"), F.lit(NULL_PARTITION))).alias("values"))
    return df.observe(obs, *metrics), obs


def observed_values(obs: Observation) -> set[str]:
    """Distinct observed values as partition-directory text (NULL as the default partition name)."""
    return set(obs.get.get("values") or [])


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append rows, creating the table when absent; returns the appended row count."""
    out, obs = counted(df, "append")
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return observed_rows(obs)


def append_partition(df: DataFrame, path: str, column: str, value) -> int:
    """Append rows that all belong to one partition; returns the appended row count.

    They go straight to the partition's folder.  A write partitioned by ``column``
    would first sort every task's rows by this one value.
    """
    return append(df.drop(column), partition_dir(path, column, value))


def overwrite_as_read(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Replace the whole table with rows read from a table that is partitioned alike; returns the written row count.

    ``df`` must keep the rows where they were read, so without a shuffle.  A task then
    has the rows of a few partitions, and keeps a file open for each instead of sorting.
    The files are dealt to several tasks a core: with one or two, most cores would wait
    for the last tasks.
    """
    spark = df.sparkSession
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES,
        "spark.sql.files.minPartitionNum": TASKS_A_CORE * spark.sparkContext.defaultParallelism,
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out, obs = counted(df, "overwrite")
        out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return observed_rows(obs)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> int:
    """Replace the whole table, data and schema; returns the written row count.

    ``df`` must not read from ``path``; use ``stage`` first when it does.  A
    partitioned write is rebalanced on the partition columns, so adaptive
    execution keeps small partitions in few files and splits large ones over
    several tasks instead of funnelling a whole partition through one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    out, obs = counted(df, "overwrite")
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return observed_rows(obs)


def stage(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back, cutting its lineage to the inputs."""
    df.write.mode("errorifexists").parquet(path)
    return read(spark, path, schema or df.schema)


def drop_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage`` wrote earlier in the same run, once nothing reads it any more.

    Only call it with a path this run created through ``stage``; nothing else is
    ever removed by the library.
    """
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    except Exception:
        pass


def stage_counted(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType | None = None) -> tuple[DataFrame, int]:
    """``stage`` that also returns the number of rows written, observed during the write."""
    out, obs = counted(df, "stage")
    staged = stage(spark, out, path, schema or df.schema)
    return staged, observed_rows(obs)


def read_partitions(
    spark: SparkSession, path: str, partition_col: str, values: Iterable, schema: T.StructType
) -> DataFrame:
    """Only the listed partitions of a table, listing just their folders; absent ones are skipped."""
    paths = [partition_dir(path, partition_col, v) for v in values]
    paths = [p for p in paths if path_exists(spark, p) is not False]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(*schema.fieldNames())


def partition_dir(path: str, column: str, value) -> str:
    return f"{path.rstrip('/')}/{column}={_partition_text(value)}"


def _partition_text(value) -> str:
    if value is None:
        return NULL_PARTITION
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    cleared: Iterable = (),
    sort_by: Sequence[str] = (),
    data_schema: T.StructType | None = None,
    small: bool = False,
) -> int:
    return write_partitions(df, path, partition_col, cleared, sort_by, data_schema, small)[0]


def write_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    cleared: Iterable = (),
    sort_by: Sequence[str] = (),
    data_schema: T.StructType | None = None,
    small: bool = False,
) -> tuple[int, set[str]]:
    """Rewrite only the partitions present in ``df``; empty ``df`` changes nothing.

    Returns the rows written and the partition values written (as directory
    text).  Each value in ``cleared`` that gets no row from ``df`` is overwritten with an
    empty file, so a partition whose rows all moved away holds no rows.  The
    partitions written are observed during the write itself.

    Rows are rebalanced on the partition column (adaptive execution splits a
    large partition over several tasks and packs small ones together).  With
    ``small`` (a mart: a few rows per partition value) rows are instead
    hash-partitioned on the column over the session's cores, giving exactly one
    file per partition value, written in parallel.  Rows are sorted within
    each task for clustering.
    """
    spark = df.sparkSession
    if small:
        data = df.repartition(spark.sparkContext.defaultParallelism, partition_col)
    else:
        data = df.hint("rebalance", partition_col)
    if sort_by:
        data = data.sortWithinPartitions(*sort_by)
    out, obs = counted(data, "replace", values_of=partition_col)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    written = observed_values(obs)
    schema = data_schema or T.StructType([f for f in df.schema.fields if f.name != partition_col])
    for value in cleared:
        if _partition_text(value) not in written:
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(partition_dir(path, partition_col, value))
    return observed_rows(obs), written


REPLACEMENTS = "id string, staged string, target string, partition_col string, cleared array<string>, done boolean, kept string, replaced boolean"


def replace_recorded(
    spark: SparkSession, rows: DataFrame, scratch: str, target: str, log: str, partition_col: str | None = None,
    cleared: Iterable = (), sort_by: Sequence[str] = (), before_write: Callable[[], None] | None = None,
    kept: DataFrame | None = None, kept_as_read: bool = False,
) -> None:
    """Replaces partitions of ``target``, or all of it, so that a stop halfway loses nothing.

    Spark deletes old files before it moves the new ones in.  So the new rows are
    first written to ``scratch`` and the replacement is entered in ``log``; after a
    stop, ``finish_replacements`` does it again from there.  ``rows`` may read ``target``.

    ``kept`` are further rows of the ``cleared`` partitions, usually most of them.  They are
    written once: their files are moved into the partitions after ``rows`` replaced these.
    ``kept_as_read`` says that they lie where ``target`` holds them, so without a shuffle.
    """
    staged = stage(spark, rows, scratch)
    kept_path = None
    if kept is not None:
        kept_path = f"{scratch}-kept"
        if kept_as_read and not _scattered(kept):
            overwrite_as_read(kept, kept_path, [partition_col])
        else:
            overwrite(kept, kept_path, [partition_col])
    if before_write is not None:
        before_write()
    entry = (uuid.uuid4().hex, scratch, target, partition_col, [_partition_text(v) for v in cleared])
    _note(spark, log, (*entry, False, kept_path, False))
    _replace(staged, target, partition_col, entry[4], sort_by)
    if kept_path is not None:
        _note(spark, log, (*entry, False, kept_path, True))
        _move_files(spark, kept_path, target)
    _note(spark, log, (*entry, True, kept_path, True))
    drop_staged(spark, scratch)
    if kept_path is not None:
        drop_staged(spark, kept_path)


def _note(spark: SparkSession, log: str, entry: tuple) -> None:
    append(spark.createDataFrame([entry], REPLACEMENTS).coalesce(1), log)


def _scattered(df: DataFrame) -> bool:
    """Whether the partitions that ``df`` reads have many files each."""
    files = df.inputFiles()
    return len(files) > FILES_A_PARTITION * len({f.rpartition("/")[0] for f in files})


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Moves the files of every partition in ``source`` into the same partition of ``target``; can be repeated after a stop."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for partition in fs.listStatus(path(source)):
        if not partition.isDirectory():
            continue
        folder = path(path(target), partition.getPath().getName())
        fs.mkdirs(folder)
        for file in fs.listStatus(partition.getPath()):
            if not fs.rename(file.getPath(), path(folder, file.getPath().getName())):
                raise OSError(f"can't move {file.getPath()} to {folder}")


def _replace(staged: DataFrame, target: str, partition_col: str | None, cleared: Iterable, sort_by: Sequence[str] = ()) -> None:
    if partition_col is None:
        overwrite(staged, target)
    else:
        replace_partitions(staged, target, partition_col, cleared=cleared, sort_by=sort_by)


def finish_replacements(spark: SparkSession, log: str) -> int:
    """Does the replacements again that ``log`` holds as begun but not as done; returns their number."""
    entries = read_or_none(spark, log, T.StructType.fromDDL(REPLACEMENTS))
    if entries is None:
        return 0
    columns = ("staged", "target", "partition_col", "cleared", "kept")
    states = (F.max("done").alias("done"), F.max("replaced").alias("replaced"))
    open_ones = entries.groupBy("id").agg(*states, *(F.first(c).alias(c) for c in columns)).where("not done").collect()
    for e in open_ones:
        entry = (e.id, e.staged, e.target, e.partition_col, e.cleared)
        if not e.replaced:
            _replace(read(spark, e.staged), e.target, e.partition_col, e.cleared)
        if e.kept is not None:
            _note(spark, log, (*entry, False, e.kept, True))
            _move_files(spark, e.kept, e.target)
        _note(spark, log, (*entry, True, e.kept, True))
    return len(open_ones)


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (such as a partition column) on the driver."""
    return [r[0] for r in df.select(column).distinct().collect()]


def file_stats(spark: SparkSession, path: str, partition_col: str, schema: T.StructType | None = None) -> DataFrame:
    """Per partition: files, bytes and rows, from the scan's file metadata."""
    df = read(spark, path, schema)
    per_file = df.groupBy(partition_col, F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return per_file.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def exists(spark: SparkSession, path: str) -> bool:
    return read_or_none(spark, path) is not None


