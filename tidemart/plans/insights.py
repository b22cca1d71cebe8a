"""Questions about sales, customers and their history that the daily marts can't answer.

All read the latest version of every sale.  Customers are compared without the
spaces around their ids, and money is summed in whole cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.money import to_cents
from tidemart.functions.rules import VALID_REGIONS, bad_amount, blank_customer
from tidemart.functions.time import month_start, utc_date, utc_timestamp
from tidemart.operators.dedup import latest_per_key
from tidemart.operators.marts import valid_sales
from tidemart.operators.silver import to_silver_shape, version_order
from tidemart.plans import derive
from tidemart.sources import landing

PAYMENT_METHODS = ("Credit Card", "Debit Card", "Cash", "Online Transfer")
FIRST_KNOWN, LAST_KNOWN = dt.date(2024, 2, 1), dt.date(2025, 4, 1)
PUBLISHED = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
#: Products of a basket that one task pairs with the others.
BASKET_SHARE = 500


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_sales(derive.silver(spark, data_dir)).withColumns(
        {"customer": F.btrim("customer_id"), "cents": to_cents("total_amount"), "month": month_start("event_date")}
    )


def _money(cents: Column) -> Column:
    return cents / F.lit(100.0)


CUBE = ("month", "region", "category")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Totals of every combination of month, region and category, and of every subtotal over them.

    Each customer is reduced to one row per combination, and these rows are brought together
    by customer.  So the task that holds a customer knows every level it belongs to, and
    only the totals of the levels are shuffled, not eight rows per customer.
    """
    per_customer = sales.groupBy(*CUBE, "customer").agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity")
    ).repartition("customer")
    every = [[c for i, c in enumerate(CUBE) if not level >> i & 1] for level in range(2 ** len(CUBE))]
    levels = F.array(*[
        F.struct(*[F.lit(c not in kept).alias(f"all_{c}") for c in CUBE], *[(F.col(c) if c in kept else F.lit(None)).alias(c) for c in CUBE])
        for kept in every
    ])
    parts = [*[f"all_{c}" for c in CUBE], *CUBE]
    sums = [F.sum(c).alias(c) for c in ("cents", "n", "quantity")]
    once = per_customer.select("customer", "cents", "n", "quantity", F.inline(levels)).groupBy("customer", *parts).agg(*sums)
    return once.groupBy(*parts).agg(*sums, F.count("customer").alias("customers")).select(
        *CUBE,
        F.col("all_month").alias("all_months"), F.col("all_region").alias("all_regions"), F.col("all_category").alias("all_categories"),
        _money(F.col("cents")).alias("revenue"), F.col("n").alias("transactions"), F.col("quantity").alias("units"), "customers",
    )


def monthly_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by region and category with every subtotal and distinct customers per level."""
    return sales_cube(_valid(spark, data_dir))


def restatements(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Revenue of each sales month as it was known on the first of each month from ``first`` to ``last``.

    Each version of a sale adds its amount from the day it is known and takes that of
    the version before away, so one pass and a running sum give all states.
    """
    known = F.greatest(F.add_months(F.trunc(utc_date("_arrived_at"), "month"), 1), F.lit(first))
    dated = versions.withColumn("known_on", known).where(F.col("known_on") <= F.lit(last))
    latest = latest_per_key(dated, ["transaction_id", "known_on"], version_order())
    state = F.when(F.col("_is_valid"), F.struct(month_start("event_date").alias("sale_month"), to_cents("total_amount").alias("cents")))
    order = Window.partitionBy("transaction_id").orderBy("known_on")
    # A version that arrives later is newer, so the last one known is the one that counts.
    steps = latest.select("known_on", state.alias("new"), F.lag(state).over(order).alias("old"))
    moves = F.array(F.struct(F.col("new").alias("s"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("s"), F.lit(-1).alias("sign")))
    signed = steps.select("known_on", F.explode(moves).alias("move")).where("move.s is not null").select("known_on", "move.s.*", "move.sign")
    changes = signed.groupBy("known_on", "sale_month").agg(F.sum(F.col("cents") * F.col("sign")).alias("cents"), F.sum("sign").alias("n"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("known_on")
    every = changes.select("sale_month").distinct().select("sale_month", days)
    same = every["sale_month"].eqNullSafe(changes["sale_month"]) & (every["known_on"] == changes["known_on"])
    filled = every.join(changes, same, "left").select(every["known_on"], every["sale_month"], "cents", "n")
    so_far = Window.partitionBy("sale_month").orderBy("known_on")
    summed = filled.select("known_on", "sale_month", F.coalesce(F.sum("cents").over(so_far), F.lit(0)).alias("cents"), F.sum("n").over(so_far).alias("transactions"))
    before = F.lag("cents", 1, 0).over(so_far)
    return summed.withColumn("change", _money(F.col("cents") - before)).where("transactions > 0").select(
        "known_on", "sale_month", _money(F.col("cents")).alias("revenue"), "transactions", "change"
    )


def revenue_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sales month's revenue was restated as late sales, corrections and voids arrived."""
    versions = to_silver_shape(derive.bronze_rows(spark, data_dir), utc_timestamp(derive.DEFAULT_RUN_AT))
    return restatements(versions, FIRST_KNOWN, LAST_KNOWN)


def product_pairs(items: DataFrame, share: int = BASKET_SHARE) -> DataFrame:
    """Pairs of products in the same basket (basket, product): baskets with both and with each, and lift.

    A large basket is dealt over several tasks: each pairs a share of its products
    with all of them.
    """
    items = items.distinct()
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / share).cast("int").alias("shares"))
    dealt = items.join(sizes.where("shares > 1"), "basket", "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    one = dealt.select("basket", F.col("product").alias("product_a"), F.pmod(F.xxhash64("product"), "shares").cast("int").alias("part"))
    all_of_it = dealt.select("basket", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("part"))
    together = one.join(all_of_it, ["basket", "part"]).where("product_a < product_b")
    both = together.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_both"))
    each = items.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    baskets = items.select("basket").distinct().agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("a", "b"):
        both = both.join(each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    lift = F.col("baskets_both") * baskets.scalar() / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return both.select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same customer buys on the same day, and how much more often than chance."""
    sales = _valid(spark, data_dir).where("event_date is not null and product_id is not null")
    return product_pairs(sales.select(F.struct("customer", "event_date").alias("basket"), F.col("product_id").alias("product")))


def _one_of(column: str, names: tuple[str, ...]) -> Column:
    spelled = F.create_map(*[F.lit(x) for name in names for x in (name.lower(), name)])
    return F.try_element_at(spelled, F.lower(F.btrim(column)))


def standardized(sales: DataFrame) -> DataFrame:
    """Region, category and payment method of each sale in one spelling, and which of them are unknown.

    Values match without the spaces around them and in lower case.  Regions and
    payment methods follow fixed lists; categories take their most frequent spelling,
    ties the first by code points.
    """
    spelling, match = F.btrim("category"), F.lower(F.btrim("category"))
    counts = sales.where(spelling != "").groupBy(match.alias("_match"), spelling.alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("_match").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("_usual"))
    found = sales.join(usual, match == F.col("_match"), "left").select(
        "transaction_id", _one_of("region", VALID_REGIONS).alias("region"), F.col("_usual").alias("category"),
        _one_of("payment_method", PAYMENT_METHODS).alias("payment_method"),
    )
    unknown = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("region", "category", "payment_method")]
    return found.withColumn("unknown", F.array_compact(F.array(*unknown)))


def standardize_sales_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard spelling of region, category and payment method for every silver sale."""
    return standardized(derive.silver(spark, data_dir))


def silver_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival, the share of silver sales that fail each validity rule."""

    def share(rule: Column, name: str) -> Column:
        return F.avg(rule.cast("int")).alias(name)

    return derive.silver(spark, data_dir).groupBy(utc_date("_arrived_at").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        share(blank_customer(), "blank_customer_share"),
        share(bad_amount(), "bad_amount_share"),
        share(~F.col("_is_valid"), "invalid_share"),
    )


def customer_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the customers with more than one purchase and their share of revenue."""
    per_customer = _valid(spark, data_dir).where("month is not null").groupBy("month", "customer").agg(
        F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("n")
    )
    repeat = F.col("n") > 1
    found = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(repeat).alias("repeat_customers"),
        _money(F.sum("cents")).alias("revenue"), _money(F.sum(F.when(repeat, F.col("cents")).otherwise(0))).alias("repeat_revenue"),
    )
    return found.withColumn("repeat_share", F.col("repeat_revenue") / F.col("revenue"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase: how many buy in later months, and for how much."""
    months = _valid(spark, data_dir).where("month is not null").groupBy("customer", "month").agg(F.sum("cents").alias("cents"))
    first = F.min("month").over(Window.partitionBy("customer"))
    since = F.months_between("month", "cohort_month").cast("int")
    found = months.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), _money(F.sum("cents")).alias("revenue")
    )
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))  # all buy in month 0
    return found.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def freshness(versions: DataFrame, catalog: DataFrame, published: dt.datetime, now: dt.datetime) -> DataFrame:
    """Per daily mart and date: the latest arrival behind the rows published then, and since when they are out of date.

    A sale that arrived since makes the date stale that it counts towards now, and
    the date that the version before it counted towards when the marts were published.
    """
    active = catalog.groupBy("product_id").agg(F.max("is_active").alias("_active"))
    parted = versions.withColumn("_late", F.col("_arrived_at") >= utc_timestamp(published))
    latest = latest_per_key(parted, ["transaction_id", "_late"], version_order()).join(active, "product_id", "left")
    sums = [F.when(F.col("_is_valid"), F.lit(f"daily_sales_by_{x}")) for x in ("region", "category")]
    sums.append(F.when(F.col("_is_valid") & F.col("_active"), F.lit("daily_margin_by_category")))
    state = F.struct("event_date", F.array_compact(F.array(*sums)).alias("marts"))
    before = F.lag(state).over(Window.partitionBy("transaction_id").orderBy("_late"))
    both = latest.select("_late", "_arrived_at", state.alias("state"), before.alias("before"))
    traced = both.select("_late", "_arrived_at", F.explode(F.array_compact(F.array("state", "before"))).alias("state"))
    counted = traced.select("_late", "_arrived_at", "state.event_date", F.explode("state.marts").alias("mart"))
    found = counted.groupBy("mart", "event_date").agg(
        F.max(F.when(~F.col("_late"), F.col("_arrived_at"))).alias("latest_arrival"),
        F.min(F.when(F.col("_late"), F.col("_arrived_at"))).alias("stale_since"),
    )
    seconds = F.unix_seconds(utc_timestamp(now)) - F.unix_micros("stale_since") / 1_000_000
    return found.withColumn("stale_days", F.greatest(F.lit(0), F.coalesce(F.floor(seconds / 86400), F.lit(0))).cast("int"))


def mart_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the marts published from the data before October 2024 have been out of date, per date."""
    versions = to_silver_shape(derive.bronze_rows(spark, data_dir), utc_timestamp(derive.DEFAULT_RUN_AT))
    catalog = landing.snapshot(landing.product_snapshots(spark, data_dir), derive.LATEST_SNAPSHOT)
    return freshness(versions, catalog, PUBLISHED, derive.DEFAULT_RUN_AT)
