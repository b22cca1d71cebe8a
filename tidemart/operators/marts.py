"""Daily marts and the enrichment join.

Aggregations are plain ``groupBy().agg()``: Spark plans a partial aggregate on
the map side, so a hot date or dimension value is combined before the shuffle.
Money is summed in whole cents (``tidemart.functions.money``), so totals do not
depend on partitioning.  Units are NULL where their sum is beyond a 32-bit integer,
which no real day reaches: one absurd quantity costs its group's units, not the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.money import sum_money

REGION_MART_COLUMNS = (
    "event_date",
    "region",
    "total_revenue",
    "total_transactions",
    "total_units",
    "avg_discount_pct",
)
CATEGORY_MART_COLUMNS = (
    "event_date",
    "category",
    "total_revenue",
    "total_transactions",
    "total_units",
    "avg_unit_price",
)
MARGIN_MART_COLUMNS = (
    "event_date",
    "category",
    "total_revenue",
    "total_cost",
    "gross_margin",
    "margin_pct",
)
PRODUCT_COLUMNS = ("supplier", "cost_price", "is_active")


def valid_sales(silver: DataFrame) -> DataFrame:
    """Rows whose validity flag is true."""
    return silver.where(F.col("_is_valid"))


def valid_active_sales(enriched: DataFrame) -> DataFrame:
    """Valid rows of active catalog products; unknown products (NULL activity) drop out."""
    return enriched.where(F.col("_is_valid") & F.col("is_active"))


def _sales_totals(dimension: str, mean_of: str, mean_name: str):
    return [
        sum_money("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).cast("int").alias("total_transactions"),
        F.sum("quantity").try_cast("int").alias("total_units"),
        F.avg(mean_of).alias(mean_name),
    ]


def sales_by_region(valid: DataFrame) -> DataFrame:
    """Per (event_date, region): revenue, transactions, units and plain mean discount."""
    return valid.groupBy("event_date", "region").agg(*_sales_totals("region", "discount_pct", "avg_discount_pct"))


def sales_by_category(valid: DataFrame) -> DataFrame:
    """Per (event_date, category): revenue, transactions, units and plain mean unit price."""
    return valid.groupBy("event_date", "category").agg(*_sales_totals("category", "unit_price", "avg_unit_price"))


def sales_by_store(valid: DataFrame) -> DataFrame:
    """Per (event_date, store_id): revenue, transactions and units.

    Stores are heavily skewed; the partial aggregate combines a hot store's
    rows on the map side, so its share never reaches one task as raw rows.
    """
    return valid.groupBy("event_date", "store_id").agg(
        sum_money("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).cast("int").alias("total_transactions"),
        F.sum("quantity").try_cast("int").alias("total_units"),
    )


def payment_mix(valid: DataFrame) -> DataFrame:
    """Per (region, payment_method): transactions, revenue and the share of the region's revenue."""
    per = valid.groupBy("region", "payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.round(F.col("total_amount") * 100).try_cast("bigint")).alias("_cents"),
    )
    # one row per (region, method) after the aggregate, so the window holds a few rows per region
    joined = per.withColumn("_region_cents", F.sum("_cents").over(Window.partitionBy("region")))
    return joined.select(
        "region",
        "payment_method",
        "transactions",
        (F.col("_cents") / 100.0).alias("revenue"),
        F.try_divide(F.col("_cents").cast("double"), F.col("_region_cents").cast("double")).alias("revenue_share"),
    )


def margin_by_category(valid_active: DataFrame) -> DataFrame:
    """Per (event_date, sale category): revenue, cost, gross margin and margin percent.

    A NULL cost adds revenue but no cost; the percent is NULL when revenue is 0
    or there is no cost.
    """
    cost = F.col("cost_price") * F.col("quantity")
    agg = valid_active.groupBy("event_date", "category").agg(
        sum_money("total_amount").alias("total_revenue"),
        F.sum(cost).alias("total_cost"),
    )
    margin = F.col("total_revenue") - F.col("total_cost")
    return agg.select(
        "event_date",
        "category",
        "total_revenue",
        "total_cost",
        margin.alias("gross_margin"),
        (F.try_divide(margin, F.col("total_revenue")) * 100).alias("margin_pct"),
    )


def enrich(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of sales to one catalog snapshot on ``product_id``.

    Sales keep their own name and category and gain supplier, cost and
    activity; unmatched sales keep NULLs.  The catalog is not deduplicated, so a
    product listed twice doubles its sales.  The join strategy is left to
    adaptive execution: a small catalog is broadcast once its real size is
    known, a large one is shuffled, and a hot product is split by skew handling.
    """
    dim = catalog.select("product_id", *PRODUCT_COLUMNS)
    return silver.join(dim, "product_id", "left").select(*silver.columns, *PRODUCT_COLUMNS)
