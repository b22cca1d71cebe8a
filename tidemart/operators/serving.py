"""Reads over published marts: date ranges, JSON export, rollups and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.money import sum_money
from tidemart.operators.keys import key_condition


def date_window(
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    as_of: dt.date | None = None,
    days: int = 31,
) -> tuple[dt.date, dt.date]:
    """Both bounds inclusive; with neither given, the ``days`` days ending at ``as_of``."""
    if start is None and end is None:
        as_of = as_of or dt.date.today()
        return as_of - dt.timedelta(days=days - 1), as_of
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    if isinstance(end, str):
        end = dt.date.fromisoformat(end)
    if start is None:
        start = end - dt.timedelta(days=days - 1)
    if end is None:
        end = start + dt.timedelta(days=days - 1)
    return start, end


def between_dates(mart: DataFrame, start: dt.date, end: dt.date, column: str = "event_date") -> DataFrame:
    """Rows whose date lies in [start, end]; NULL dates never match.  Prunes date partitions."""
    c = F.col(column)
    return mart.where((c >= F.lit(start)) & (c <= F.lit(end)))


def as_json_rows(mart: DataFrame, keys: tuple[str, ...] = ("event_date", "region")) -> DataFrame:
    """Keys plus one JSON object of all columns, ISO dates and explicit NULLs."""
    payload = F.to_json(F.struct(*mart.columns), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return mart.select(*keys, payload.alias("json"))


def first_rows(mart: DataFrame, order: tuple[str, ...], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order`` ascending, NULLs last (a top-k, not a full sort)."""
    return mart.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def revenue_by(mart: DataFrame, dimension: str) -> DataFrame:
    """Exact revenue per dimension value, highest first, ties by value, NULL last."""
    return (
        mart.groupBy(dimension)
        .agg(sum_money("total_revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col(dimension).asc_nulls_last())
    )


def revenue_and_price_by_category(mart: DataFrame) -> DataFrame:
    """Revenue and mean of daily mean prices per category, highest revenue first."""
    return (
        mart.groupBy("category")
        .agg(sum_money("total_revenue").alias("revenue"), F.avg("avg_unit_price").alias("avg_price"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    )


def region_totals(mart: DataFrame) -> DataFrame:
    """Revenue, transactions and days with a row per region, highest revenue first."""
    return (
        mart.groupBy("region")
        .agg(
            sum_money("total_revenue").alias("revenue"),
            F.sum("total_transactions").cast("bigint").alias("transactions"),
            F.count(F.lit(1)).alias("days"),
        )
        .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last())
    )


def top_products(valid: DataFrame, n: int = 10) -> DataFrame:
    """Per category, the ``n`` products with the highest exact revenue (ties by product id)."""
    per_product = valid.groupBy("category", "product_id").agg(
        F.sum(F.round(F.col("total_amount") * 100).try_cast("bigint")).alias("_cents"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    w = Window.partitionBy("category").orderBy(F.col("_cents").desc(), F.col("product_id").asc_nulls_last())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int"), "product_id", (F.col("_cents") / 100.0).alias("revenue"), "units")
    )


def reconcile(region_mart: DataFrame, category_mart: DataFrame) -> DataFrame:
    """Per date, region and category totals side by side and whether they agree."""

    def per_date(mart: DataFrame, prefix: str) -> DataFrame:
        return mart.groupBy("event_date").agg(
            F.sum(F.round(F.col("total_revenue") * 100).try_cast("bigint")).alias(f"_{prefix}_cents"),
            F.sum("total_transactions").cast("bigint").alias(f"{prefix}_transactions"),
            F.coalesce(F.sum("total_units"), F.lit(0)).cast("bigint").alias(f"{prefix}_units"),
        )

    r = per_date(region_mart, "region").alias("r")
    c = per_date(category_mart, "category").alias("c")
    j = r.join(c, key_condition(r, c, ["event_date"], null_safe=True), "full_outer")
    agrees = (
        F.col("_region_cents").eqNullSafe(F.col("_category_cents"))
        & F.col("region_transactions").eqNullSafe(F.col("category_transactions"))
        & F.col("region_units").eqNullSafe(F.col("category_units"))
    )
    return j.select(
        F.coalesce(F.col("r.event_date"), F.col("c.event_date")).alias("event_date"),
        (F.col("_region_cents") / 100.0).alias("region_revenue"),
        (F.col("_category_cents") / 100.0).alias("category_revenue"),
        "region_transactions",
        "category_transactions",
        "region_units",
        "category_units",
        agrees.alias("agrees"),
    )


def stale_groups(mart: DataFrame, truth: DataFrame, keys=("event_date", "region"), rel: float = 1e-9) -> DataFrame:
    """Groups present in only one of ``mart`` and ``truth`` or whose values differ."""
    m = mart.withColumn("_in", F.lit(True)).alias("m")
    t = truth.withColumn("_in", F.lit(True)).alias("t")
    j = m.join(t, key_condition(m, t, list(keys), null_safe=True), "full_outer")
    in_m, in_t = F.col("m._in").isNotNull(), F.col("t._in").isNotNull()

    def cents(side):
        return F.round(F.col(f"{side}.total_revenue") * 100).try_cast("bigint")

    a, b = F.col("m.avg_discount_pct"), F.col("t.avg_discount_pct")
    avg_same = a.eqNullSafe(b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    same = (
        cents("m").eqNullSafe(cents("t"))
        & F.col("m.total_transactions").eqNullSafe(F.col("t.total_transactions"))
        & F.col("m.total_units").eqNullSafe(F.col("t.total_units"))
        & F.coalesce(avg_same, F.lit(False))
    )
    return j.where(~(in_m & in_t) | ~same).select(
        *[F.coalesce(F.col(f"m.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        in_m.alias("in_mart"),
        in_t.alias("in_truth"),
        F.col("m.total_revenue").alias("mart_revenue"),
        F.col("t.total_revenue").alias("true_revenue"),
    )
