"""Clustering and balanced writes keep all rows and give the files that readers can skip."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.plans import upkeep
from tidemart.sinks import tables


def test_ranges_of_either_column_touch_few_files(spark):
    rng = random.Random(6)  # made-up rows: days and shops, some unknown
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(256)), f"S{rng.randrange(256):03}" if i % 50 else None, i) for i in range(8000)]
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("shop", T.StringType()), T.StructField("n", T.LongType())])
    source, path = tables.workspace(spark, "plain"), tables.workspace(spark, "clustered")
    spark.createDataFrame(rows, schema).write.parquet(source)
    assert upkeep.cluster_table(spark, source, path, ["day", "shop"], schema, target_bytes=2000) == len(rows)
    stored = spark.read.parquet(path)
    assert sorted(r.n for r in stored.collect()) == list(range(8000))
    ranges = stored.groupBy("_metadata.file_path").agg(*[f(c).alias(f.__name__ + c) for c in ("day", "shop") for f in (F.min, F.max)]).collect()
    assert len(ranges) > upkeep.LEAST_FILES
    month = sum(r.minday <= dt.date(2024, 3, 30) and r.maxday >= dt.date(2024, 3, 10) for r in ranges)
    shops = sum((r.minshop or "") <= "S100" and (r.maxshop or "") >= "S090" for r in ranges)
    assert max(month, shops) < len(ranges) / 2


def test_balanced_write_caps_files(spark):
    path = tables.workspace(spark, "balanced")
    df = spark.range(5000).select("id", F.when(F.col("id") % 5 > 0, "hot").otherwise("cold").alias("kind"))
    assert upkeep.balanced_write(df, path, ["kind"], max_rows_per_file=1000) == 5000
    found = {r.kind: r for r in tables.file_stats(spark, path, "kind").collect()}
    assert (found["hot"].rows, found["cold"].rows) == (4000, 1000) and found["hot"].files >= 4
    biggest = spark.read.parquet(path).groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
    assert biggest <= 1000


def test_rows_written_as_read_keep_every_core_busy(spark):
    root = tables.workspace(spark, "as_read")
    spark.range(64).selectExpr("id % 32 AS part", "id").repartition(1).write.partitionBy("part").parquet(f"{root}/from")
    limit = "spark.sql.maxConcurrentOutputFileWriters", "spark.sql.files.minPartitionNum"
    before = [spark.conf.get(name, None) for name in limit]
    rows = spark.read.parquet(f"{root}/from").withColumn("task", F.spark_partition_id())
    assert tables.overwrite_as_read(rows, f"{root}/to", ["part"]) == 64
    assert [spark.conf.get(name, None) for name in limit] == before
    written = spark.read.parquet(f"{root}/to")
    assert sorted(r.id for r in written.collect()) == list(range(64))
    assert written.select("task").distinct().count() >= 3 * spark.sparkContext.defaultParallelism
