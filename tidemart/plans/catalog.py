"""Queries over the product catalog snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import history
from tidemart.operators.changes import change_feed
from tidemart.sources import landing


def scd2_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product version with its validity interval, from the quarterly snapshots."""
    return history.product_versions(landing.product_snapshots(spark, data_dir))


def product_changes_between_snapshots(
    spark: SparkSession, data_dir: str, before=dt.date(2024, 4, 1), after=dt.date(2024, 7, 1)
) -> DataFrame:
    """Products added, dropped or changed between two snapshots."""
    rows = history.one_row_per_snapshot(landing.product_snapshots(spark, data_dir))
    b = rows.where(F.col("snapshot_date") == F.lit(before))
    a = rows.where(F.col("snapshot_date") == F.lit(after))
    feed = change_feed(b, a, ["product_id"], list(history.PRODUCT_ATTRIBUTES), null_safe=False)
    return feed.select("product_id", "change_type", *history.PRODUCT_ATTRIBUTES)


def product_key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed more than once in one snapshot, and whether the copies conflict."""
    snaps = landing.product_snapshots(spark, data_dir)
    return (
        snaps.groupBy("snapshot_date", "product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*snaps.columns)).alias("distinct_rows"),
            F.array_sort(F.collect_set("cost_price")).alias("costs"),
        )
        .where(F.col("rows") > 1)
        .select("snapshot_date", "product_id", "rows", "distinct_rows",
                (F.col("distinct_rows") > 1).alias("conflicting"), "costs")
    )
