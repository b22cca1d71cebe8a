"""Landed sales file lines and catalog snapshots.

A landed file line keeps every field as raw text.  ``typed_file_lines`` applies
the fixed 14-field source schema: unparsable numbers become NULL, empty text
becomes NULL and the sale date stays text, as a schema-driven CSV read would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.parsing import SOURCE_FIELDS, typed_source_columns

# Raw layout of a sales file: every field as text.  ``coupon_code`` joined the
# layout in July 2024.
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in SOURCE_FIELDS]
    + [T.StructField("coupon_code", T.StringType())]
)

# Product catalog as exported each quarter.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("cost_price", T.DoubleType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)
SNAPSHOT_SCHEMA = T.StructType([*PRODUCT_SCHEMA.fields, T.StructField("snapshot_date", T.DateType())])
PRODUCT_FIELDS = tuple(f.name for f in PRODUCT_SCHEMA.fields)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One input table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_file_rows")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_submissions")


def product_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog exports, read with their fixed schema; a file with another type fails."""
    return read_table(spark, data_dir, "product_snapshots", SNAPSHOT_SCHEMA)


def typed_file_lines(raw: DataFrame, keep_coupon: bool = False) -> DataFrame:
    """Apply the fixed source schema to raw file lines, one output row per input row."""
    cols = typed_source_columns()
    if keep_coupon:
        cols.append(F.when(F.col("coupon_code") != "", F.col("coupon_code")).alias("coupon_code"))
    return raw.select(*cols, "file_name", "landed_at")


# CSV dialect of the sales files: every field quoted, quotes doubled, NULL written as \N,
# surrounding spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headered sales CSV files of a folder as raw file lines.

    Every field is read as text so that the same strict typing applies to CSV
    folders and to landed line tables.  Only ``*.csv`` files are read (nested
    folders included); a file's name and modification time stand for
    ``file_name`` and ``landed_at``.
    """
    raw = (
        spark.read.schema(RAW_LINE_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    return raw.select(
        *RAW_LINE_SCHEMA.fieldNames(),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def write_sales_csv(lines: DataFrame, path: str) -> None:
    """Write raw file lines as headered CSV files in the sales dialect (readable by ``read_sales_csv``)."""
    (
        lines.select(*RAW_LINE_SCHEMA.fieldNames())
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "true")
        .csv(path)
    )


def snapshot(snapshots: DataFrame, snapshot_date=None) -> DataFrame:
    """The catalog rows of one snapshot date (default: the latest), repeats kept."""
    if snapshot_date is None:
        latest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
        return snapshots.join(latest, "snapshot_date", "left_semi")
    return snapshots.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
