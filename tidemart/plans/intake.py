"""Queries over raw intake: typing, validation, deduplication and per-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.parsing import SOURCE_FIELDS, text_to_date, typed_source_columns
from tidemart.operators import quality
from tidemart.operators.dedup import latest_per_key, latest_with_ties
from tidemart.operators.keys import all_equal
from tidemart.plans import derive
from tidemart.sources import landing
from tidemart.sources.submissions import parse_payloads

TYPED_LINE_COLUMNS = (*SOURCE_FIELDS, "file_name", "landed_at")


def parse_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file line typed by the fixed 14-field source schema."""
    return derive.typed_lines(spark, data_dir)


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sale-date text of every line beside the strict ISO date it names."""
    return quality.parse_dates(landing.file_lines(spark, data_dir))


def flag_sales_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed line with its customer and amount rule flags and ``_is_valid``."""
    flagged = quality.flag_validity(derive.typed_lines(spark, data_dir))
    return flagged.select(
        "transaction_id", "file_name", "landed_at", "customer_id", "total_amount",
        "bad_customer", "bad_amount", "_is_valid",
    )


def parse_submitted_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake submission parsed into the 14 typed sale fields."""
    return parse_payloads(landing.submissions(spark, data_dir))


def validate_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submission judged by the record contract, with the failed field names."""
    return derive.judged(spark, data_dir).select("record_id", "transaction_id", "accepted", "reasons")


def union_csv_and_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed file lines and staged submissions as one source set, matched by column name."""
    return source_set(spark, data_dir)


def source_set(spark: SparkSession, data_dir: str) -> DataFrame:
    files = derive.typed_lines(spark, data_dir).select(
        *SOURCE_FIELDS,
        F.lit("file").alias("source"),
        F.col("file_name").alias("source_file"),
        F.col("landed_at").alias("arrival"),
    )
    staged = derive.staged(spark, data_dir).select(
        *SOURCE_FIELDS,
        F.lit("staged").alias("source"),
        F.lit(None).cast("string").alias("source_file"),
        F.col("submitted_at").alias("arrival"),
    )
    return files.unionByName(staged)


def typed_with_raw(raw: DataFrame) -> DataFrame:
    """Typed lines that also carry the raw text of the 14 fields (as ``_raw_<field>``)."""
    return raw.select(
        *typed_source_columns(), "file_name", "landed_at",
        *[F.col(f).alias(f"_raw_{f}") for f in SOURCE_FIELDS],
    )


def raw_line_order() -> list:
    """Latest arrival first, then the greatest raw text in source column order (NULL lowest)."""
    return [F.col("landed_at"), *[F.col(f"_raw_{f}") for f in SOURCE_FIELDS]]


def latest_file_lines(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed line per typed transaction id: latest arrival, then greatest raw text."""
    best = latest_per_key(typed_with_raw(raw), ["transaction_id"], raw_line_order())
    return best if keep_raw else best.select(*TYPED_LINE_COLUMNS)


def dedup_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One file line per transaction id: the latest, with a fixed tie rule."""
    return latest_file_lines(landing.file_lines(spark, data_dir))


def dedup_latest_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file line sharing its transaction id's latest arrival time."""
    return latest_with_ties(derive.typed_lines(spark, data_dir), ["transaction_id"], "landed_at")


def amount_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines whose total disagrees with price x quantity - discount by more than a cent."""
    return quality.amount_mismatches(derive.typed_lines(spark, data_dir))


def duplicate_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction id on several lines: lines, versions, files, arrival span, ties, moved dates."""
    raw = landing.file_lines(spark, data_dir).where(F.col("transaction_id").isNotNull())
    same_id = Window.partitionBy("transaction_id")
    # most ids are delivered once; their lines leave before versions are compared
    repeated = raw.withColumn("_lines", F.count(F.lit(1)).over(same_id)).withColumn("_last", F.max("landed_at").over(same_id)).where("_lines > 1")
    version = F.struct(*SOURCE_FIELDS)
    per_id = repeated.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(version).alias("versions"),
        F.count_distinct("file_name").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct(F.when(F.col("landed_at") == F.col("_last"), version)).alias("_latest_versions"),
        F.count_distinct(text_to_date(F.col("event_date"))).alias("_dates"),
    )
    return per_id.select(
        "transaction_id", "lines", "versions", "files", "first_landed", "last_landed",
        (F.col("_latest_versions") > 1).alias("tied_latest"),
        (F.col("_dates") > 1).alias("date_moved"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines by sale month and by how many days after the sale they arrived."""
    return quality.late_arrivals(landing.file_lines(spark, data_dir))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, repeats, unparsable fields, rule failures and unknown products."""
    return quality.load_quality(
        landing.file_lines(spark, data_dir),
        landing.product_snapshots(spark, data_dir).select("product_id"),
    )


def staged_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids both submitted and delivered in files, and which version silver keeps."""
    staged = derive.staged(spark, data_dir).where(F.col("transaction_id").isNotNull())
    subs = staged.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.max("submitted_at").alias("last_submitted"),
        F.max(F.struct("submitted_at", "record_id", F.struct(*SOURCE_FIELDS).alias("_f"))).alias("_s"),
    )
    raw = landing.file_lines(spark, data_dir)
    lines = derive.typed_lines(spark, data_dir).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("file_lines"), F.max("landed_at").alias("last_landed")
    )
    best = latest_file_lines(raw).select(
        F.col("transaction_id").alias("_id"), F.struct(*SOURCE_FIELDS).alias("_l")
    )
    j = subs.join(lines, "transaction_id").join(best, F.col("transaction_id") == F.col("_id"))
    differ = ~all_equal(
        [F.col(f"_s._f.{f}") for f in SOURCE_FIELDS], [F.col(f"_l.{f}") for f in SOURCE_FIELDS]
    )
    return j.select(
        "transaction_id", "submissions", "file_lines", "last_submitted", "last_landed",
        F.when(F.col("last_submitted") >= F.col("last_landed"), "staged").otherwise("file").alias("winner"),
        differ.alias("values_differ"),
    )
