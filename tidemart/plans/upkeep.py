"""Table upkeep jobs and their published queries: compaction, clustering, balanced writes, health."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.operators import layout, marts
from tidemart.plans import derive, jobs
from tidemart.sinks import tables

TARGET_FILE_BYTES = 128 * 1024 * 1024
LEAST_FILES = 16


def compact_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    schema: T.StructType | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite fragmented partitions into ``ceil(bytes / target)`` files; rows are unchanged.

    A partition is fragmented when it holds more files than its size needs.
    Only those partitions are read and rewritten (dynamic partition overwrite);
    the others are not touched.  Returns files and rows per partition before and
    after.
    """
    before = tables.file_stats(spark, path, partition_col, schema).collect()
    need = {r[partition_col]: max(1, math.ceil((r["bytes"] or 0) / target_bytes)) for r in before}
    fragmented = [r[partition_col] for r in before if r["files"] > need[r[partition_col]]]
    if fragmented:
        keep = [v for v in fragmented if v is not None]
        cond = F.col(partition_col).isin(keep) if keep else F.lit(False)
        if None in fragmented:
            cond = cond | F.col(partition_col).isNull()
        rows = tables.read(spark, path, schema).where(cond)
        p_type = rows.schema[partition_col].dataType
        buckets = spark.createDataFrame(
            [(v, need[v]) for v in fragmented], T.StructType([T.StructField("_p", p_type), T.StructField("_files", T.IntegerType())])
        )
        spread = layout.bucket_within(rows, buckets, partition_col)
        (
            spread.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
    after = {r[partition_col]: r for r in tables.file_stats(spark, path, partition_col, schema).collect()}
    p_type = T.StructType([f for f in (schema or tables.read(spark, path).schema).fields if f.name == partition_col])[0].dataType
    report = [
        (r[partition_col], int(r["files"]), int(r["rows"]), int(after[r[partition_col]]["files"]), int(after[r[partition_col]]["rows"]))
        for r in before
    ]
    return spark.createDataFrame(
        report,
        T.StructType([
            T.StructField(partition_col, p_type),
            T.StructField("files_before", T.LongType()),
            T.StructField("rows_before", T.LongType()),
            T.StructField("files_after", T.LongType()),
            T.StructField("rows_after", T.LongType()),
        ]),
    )


def cluster_table(spark: SparkSession, source: str, path: str, columns: list[str], schema: T.StructType, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Write the table at ``source`` to ``path``, clustered on ``columns``; returns the rows written.

    Files have about ``target_bytes``, but a small table still gets ``LEAST_FILES``, for readers to skip.
    """
    stored = tables.read(spark, source, schema)
    files = stored.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
    size = files.agg(F.sum("bytes")).first()[0] or 0
    return tables.overwrite(layout.cluster(stored, columns, max(LEAST_FILES, math.ceil(size / target_bytes))), path)


def cluster_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region mart clustered by (event_date, region); per file: rows and the range of each column."""
    wh = jobs.Warehouse(tables.workspace(spark, "cluster"))
    mart = marts.sales_by_region(marts.valid_sales(derive.silver(spark, data_dir)))
    tables.overwrite(mart, wh.region_mart)
    clustered = wh.path("clustered_region_mart")
    cluster_table(spark, wh.region_mart, clustered, ["event_date", "region"], jobs.REGION_SCHEMA)
    ranges = [f(c).alias(f"{name}_{c}") for c in ("event_date", "region") for f, name in ((F.min, "min"), (F.max, "max"))]
    stored = jobs.read_mart(spark, clustered, jobs.REGION_SCHEMA)
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *ranges, F.sum("total_transactions").alias("transactions")
    )


def balanced_write(df: DataFrame, path: str, partition_cols: list[str], max_rows_per_file: int = 1_000_000) -> int:
    """Partitioned write with rebalanced tasks and a cap on rows per file."""
    counted, obs = tables.counted(layout.balanced(df, partition_cols), "balanced")
    (
        counted.write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return tables.observed_rows(obs)


def balanced_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over all data written by event date with evenly sized files; files and rows per date."""
    wh = jobs.Warehouse(tables.workspace(spark, "balanced"))
    silver = derive.silver(spark, data_dir).select(*jobs.SILVER_SCHEMA.fieldNames())
    balanced_write(silver, wh.silver, ["event_date"])
    stats = tables.file_stats(spark, wh.silver, "event_date", jobs.SILVER_SCHEMA)
    return stats.select("event_date", "files", "rows", "bytes")


def health_of(spark: SparkSession, marts_by_name: dict) -> DataFrame:
    """Per mart: readable when the table exists and a first row can be read; overall ok or degraded."""
    results = []
    for name, (path, schema) in marts_by_name.items():
        ok = False
        try:
            df = tables.read_or_none(spark, path, schema)
            if df is not None:
                df.limit(1).collect()
                ok = True
        except Exception:
            ok = False
        results.append((name, ok))
    status = "ok" if all(ok for _, ok in results) else "degraded"
    return spark.createDataFrame([(n, ok, status) for n, ok in results], "mart string, readable boolean, status string")
