"""Data quality operators: validity flags, parse failures, quarantine and per-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.money import to_cents
from tidemart.functions.parsing import (
    INT_FIELDS,
    NUMERIC_FIELDS,
    SOURCE_FIELDS,
    text_to_date,
    typed_source_columns,
    unparsable,
)
from tidemart.functions.rules import bad_amount, blank_customer, is_valid
from tidemart.functions.time import utc_date


def flag_validity(typed: DataFrame) -> DataFrame:
    """Add ``bad_customer``, ``bad_amount`` and ``_is_valid``; every row is kept."""
    return typed.select(
        "*",
        blank_customer().alias("bad_customer"),
        bad_amount().alias("bad_amount"),
        is_valid().alias("_is_valid"),
    )


def parse_dates(raw: DataFrame) -> DataFrame:
    """Raw date text beside the strict ISO date it names (NULL when it names none)."""
    return raw.select(
        "transaction_id",
        F.col("event_date").alias("event_text"),
        text_to_date(F.col("event_date")).alias("event_date"),
    )


def _kind(field: str) -> str:
    return "int" if field in INT_FIELDS else "double"


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Raw lines with the list of reasons they fail; lines without a reason drop out.

    Reasons follow source field order: numeric fields that do not parse, a date
    that does not parse, a blank customer, a bad amount (listed once).
    """
    typed = raw.select("*", *[c.alias(f"_t_{f}") for f, c in zip(SOURCE_FIELDS, typed_source_columns())])
    checks = []
    for f in SOURCE_FIELDS:
        if f == "event_date":
            checks.append(F.when(unparsable(F.col(f), "date"), F.lit(f)))
        elif f == "customer_id":
            checks.append(F.when(blank_customer(f"_t_{f}"), F.lit(f)))
        elif f == "total_amount":
            checks.append(F.when(unparsable(F.col(f), "double") | bad_amount(f"_t_{f}"), F.lit(f)))
        elif f in NUMERIC_FIELDS:
            checks.append(F.when(unparsable(F.col(f), _kind(f)), F.lit(f)))
    reasons = F.array_compact(F.array(*checks))
    return (
        typed.select(
            "transaction_id",
            "file_name",
            "landed_at",
            "event_date",
            "customer_id",
            "quantity",
            "total_amount",
            reasons.alias("reasons"),
        ).where(F.size("reasons") > 0)
    )


def amount_mismatches(typed: DataFrame) -> DataFrame:
    """Lines whose |total| differs from price x quantity - discount by more than a cent (exact cents)."""
    inputs = ("quantity", "unit_price", "discount_amount", "total_amount")
    ok = F.lit(True)
    for c in inputs:
        ok = ok & F.col(c).isNotNull()
        if c != "quantity":
            ok = ok & ~F.isnan(c)
    # a price times a quantity can be beyond 64 bits
    cents = {c: to_cents(c).cast("decimal(19,0)") for c in inputs[1:]}
    expected = cents["unit_price"] * F.col("quantity") - cents["discount_amount"]
    diff = F.abs(cents["total_amount"]) - expected
    rows = typed.where(ok).select(
        "transaction_id",
        "file_name",
        "quantity",
        "unit_price",
        "discount_amount",
        "total_amount",
        (expected.cast("double") / 100).alias("expected"),
        (diff.cast("double") / 100).alias("difference"),
        diff.alias("_diff"),
    )
    return rows.where(F.col("_diff").isNotNull() & (F.abs("_diff") > 1)).drop("_diff")


def load_quality(raw: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Per delivered file: lines, repeats, parse failures, rule failures and unknown products.

    Identical lines are first counted together, so the per-file step sees one
    row per distinct line; the product check is a left join to the distinct
    catalog ids.
    """
    known = product_ids.select(F.col("product_id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    typed = grouped.select(
        "*", *[c.alias(f"_t_{f}") for f, c in zip(SOURCE_FIELDS, typed_source_columns())]
    )
    typed = typed.join(known, typed["product_id"] == known["_pid"], "left")
    bad_number = F.lit(False)
    for f in NUMERIC_FIELDS:
        bad_number = bad_number | unparsable(F.col(f), _kind(f))
    n = F.col("_n")

    def count_if(c):
        return F.sum(F.when(c, n).otherwise(0)).cast("bigint")

    return typed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum(n).cast("bigint").alias("lines"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        count_if(unparsable(F.col("event_date"), "date")).alias("bad_date"),
        count_if(bad_number).alias("bad_number"),
        count_if(blank_customer("_t_customer_id")).alias("blank_customer"),
        count_if(bad_amount("_t_total_amount")).alias("bad_amount"),
        count_if(F.col("product_id").isNull() | F.col("_known").isNull()).alias("unknown_product"),
    )


LAG_BUCKETS = (
    (0, "same_day"),
    (1, "1_day"),
    (3, "2_3_days"),
    (7, "4_7_days"),
    (30, "8_30_days"),
)


def late_arrivals(typed: DataFrame) -> DataFrame:
    """Lines by sale month and arrival-lag bucket, with the largest lag."""
    day = text_to_date(F.col("event_date"))
    lag = F.datediff(utc_date("landed_at"), day)
    bucket = F.lit("over_30_days")
    for upper, name in reversed(LAG_BUCKETS):
        bucket = F.when(F.col("lag_days") <= upper, F.lit(name)).otherwise(bucket)
    rows = typed.select(day.alias("_d"), lag.alias("lag_days")).where(F.col("_d").isNotNull())
    return (
        rows.select(F.trunc("_d", "month").alias("event_month"), bucket.alias("bucket"), "lag_days")
        .groupBy("event_month", "bucket")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("lag_days").cast("int").alias("max_lag_days"))
    )
