"""Published daily marts computed over all data (read-only queries)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators import history, marts, serving
from tidemart.plans import derive
from tidemart.sinks import tables
from tidemart.sources import landing


def daily_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, transactions, units and mean discount per region over valid silver sales."""
    return marts.sales_by_region(marts.valid_sales(derive.silver(spark, data_dir)))


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, transactions, units and mean unit price per category over valid silver sales."""
    return marts.sales_by_category(marts.valid_sales(derive.silver(spark, data_dir)))


def daily_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gross margin per sale category for valid sales of active catalog products."""
    return marts.margin_by_category(marts.valid_active_sales(derive.enriched(spark, data_dir)))


def valid_active_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sales that are valid and of an active catalog product: what the margin mart sums."""
    rows = marts.valid_active_sales(derive.enriched(spark, data_dir))
    return rows.select("transaction_id", "event_date", "category", "quantity", "total_amount", "supplier", "cost_price")


def point_in_time_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily margin by category with each sale's cost and activity from the snapshot in force on its date."""
    sales = marts.valid_sales(derive.silver(spark, data_dir)).where(F.col("event_date").isNotNull())
    versions = history.product_versions(landing.product_snapshots(spark, data_dir))
    joined = history.in_force_join(sales, versions).where(F.col("is_active"))
    return marts.margin_by_category(joined)


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per day and region among valid sales (HyperLogLog++)."""
    valid = marts.valid_sales(derive.silver(spark, data_dir)).where(F.col("event_date").isNotNull())
    customer = F.trim(F.col("customer_id"))
    return valid.groupBy("event_date", "region").agg(
        F.approx_count_distinct(F.when(customer != "", customer), rsd=0.01).cast("double").alias("customers")
    )


def approx_basket_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid sale totals per category and month."""
    valid = marts.valid_sales(derive.silver(spark, data_dir)).where(F.col("event_date").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], 10000)
    agg = valid.groupBy(F.trunc("event_date", "month").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("month", "category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest valid revenue in each category."""
    return serving.top_products(marts.valid_sales(derive.silver(spark, data_dir)), 10)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, whether region and category marts agree on revenue, transactions and units."""
    valid = marts.valid_sales(derive.silver(spark, data_dir))
    return serving.reconcile(marts.sales_by_region(valid), marts.sales_by_category(valid))


def unknown_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver sales whose product is in no catalog snapshot, per product id."""
    silver = derive.silver(spark, data_dir)
    known = landing.product_snapshots(spark, data_dir).select("product_id").distinct()
    unknown = silver.join(known, "product_id", "left_anti")
    valid_cents = F.when(F.col("_is_valid"), F.round(F.col("total_amount") * 100).try_cast("bigint"))
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count(F.when(F.col("_is_valid"), 1)).alias("valid_sales"),
        (F.sum(valid_cents) / 100.0).alias("revenue"),
    )


def forecast_daily_region_revenue(spark: SparkSession, data_dir: str, horizon: int = 28) -> DataFrame:
    """Revenue per region for the 28 days after the last sale date, from a trend and weekday profile."""
    from tidemart.operators.forecast import forecast

    mart = marts.sales_by_region(marts.valid_sales(derive.silver(spark, data_dir))).where(F.col("event_date").isNotNull())
    mart = tables.stage(spark, mart, f"{tables.workspace(spark, 'forecast')}/region_mart")
    last_day = mart.agg(F.max("event_date")).collect()[0][0]
    return forecast(mart, last_day or dt.date(1970, 1, 1), horizon)  # without sales there is nothing to carry on


def daily_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, transactions and units per store over valid silver sales."""
    return marts.sales_by_store(marts.valid_sales(derive.silver(spark, data_dir)))


def payment_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue and revenue share per payment method within each region, valid sales."""
    return marts.payment_mix(marts.valid_sales(derive.silver(spark, data_dir)))
