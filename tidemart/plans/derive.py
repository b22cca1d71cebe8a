"""Derived inputs computed from the raw tables without writing anything.

These are the same steps the pipeline jobs run, composed as one lazy plan, so
read-only queries (marts, reports) do not pay for intermediate writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.time import utc_timestamp
from tidemart.operators.bronze import file_rows_to_bronze, staged_to_bronze, union_sources
from tidemart.operators.marts import enrich
from tidemart.operators.silver import latest_of_lines_and_staged, to_silver_shape
from tidemart.sources import landing
from tidemart.sources.submissions import judge_submissions, staged_rows, submitted_ids

# Clock used by read-only queries that derive silver on the fly.
DEFAULT_RUN_AT = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
LATEST_SNAPSHOT = dt.date(2024, 10, 1)


def typed_lines(spark: SparkSession, data_dir: str, keep_coupon: bool = False) -> DataFrame:
    return landing.typed_file_lines(landing.file_lines(spark, data_dir), keep_coupon=keep_coupon)


def judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge_submissions(landing.submissions(spark, data_dir))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rows(judged(spark, data_dir))


def _bronze_parts(
    spark: SparkSession, data_dir: str, run_at: dt.datetime, before: dt.datetime | None
) -> tuple[DataFrame, DataFrame]:
    run = utc_timestamp(run_at)
    lines = typed_lines(spark, data_dir, keep_coupon=True)
    stg = staged(spark, data_dir)
    if before is not None:
        lines = lines.where(F.col("landed_at") < utc_timestamp(before))
        stg = stg.where(F.col("submitted_at") < utc_timestamp(before))
    return file_rows_to_bronze(lines, run), staged_to_bronze(stg, run)


def bronze_rows(
    spark: SparkSession,
    data_dir: str,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    before: dt.datetime | None = None,
) -> DataFrame:
    """All file lines and staged records (optionally those arrived before ``before``) as bronze rows."""
    return union_sources(*_bronze_parts(spark, data_dir, run_at, before))


def silver(
    spark: SparkSession,
    data_dir: str,
    run_at: dt.datetime = DEFAULT_RUN_AT,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Silver over all data (or data arrived before ``before``), with hidden version columns."""
    shaped = (to_silver_shape(part, utc_timestamp(run_at)) for part in _bronze_parts(spark, data_dir, run_at, before))
    return latest_of_lines_and_staged(*shaped, submitted_ids(landing.submissions(spark, data_dir)))


def enriched(spark: SparkSession, data_dir: str, snapshot_date: dt.date = LATEST_SNAPSHOT) -> DataFrame:
    catalog = landing.snapshot(landing.product_snapshots(spark, data_dir), snapshot_date)
    return enrich(silver(spark, data_dir), catalog)
