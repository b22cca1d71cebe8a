"""Read-side queries over the daily marts: date ranges, exports and rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators import serving
from tidemart.plans import marts as mart_queries

# Date range used by the published range reads.
RANGE_START, RANGE_END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)


def region_mart_date_range(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, as_of=None) -> DataFrame:
    """Rows of the daily region mart between two dates, both inclusive."""
    lo, hi = serving.date_window(start, end, as_of)
    return serving.between_dates(mart_queries.daily_sales_by_region(spark, data_dir), lo, hi)


def category_mart_date_range(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, as_of=None) -> DataFrame:
    """Rows of the daily category mart between two dates, both inclusive."""
    lo, hi = serving.date_window(start, end, as_of)
    return serving.between_dates(mart_queries.daily_sales_by_category(spark, data_dir), lo, hi)


def margin_mart_date_range(spark: SparkSession, data_dir: str, start=RANGE_START, end=RANGE_END, as_of=None) -> DataFrame:
    """Rows of the daily margin mart between two dates, both inclusive."""
    lo, hi = serving.date_window(start, end, as_of)
    return serving.between_dates(mart_queries.daily_margin_by_category(spark, data_dir), lo, hi)


def export_mart_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region mart rows of a date range rendered as JSON objects, NULLs kept."""
    return serving.as_json_rows(region_mart_date_range(spark, data_dir))


def first_region_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten region mart rows by date, then region."""
    return serving.first_rows(mart_queries.daily_sales_by_region(spark, data_dir), ("event_date", "region"), 10)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per region over the daily region mart, highest first."""
    return serving.revenue_by(mart_queries.daily_sales_by_region(spark, data_dir), "region")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and mean daily price per category over the category mart, highest first."""
    return serving.revenue_and_price_by_category(mart_queries.daily_sales_by_category(spark, data_dir))


def revenue_by_region_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and active days per region for November and December 2024."""
    rows = region_mart_date_range(spark, data_dir, dt.date(2024, 11, 1), dt.date(2024, 12, 31))
    return serving.region_totals(rows)
