"""Bronze rows: typed file lines and staged records with lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.parsing import SOURCE_FIELDS
from tidemart.functions.time import utc_date

LINEAGE_COLUMNS = ("_ingested_at", "_source_file", "ingestion_date")
# Bronze keeps when each version arrived and where from, so silver can order versions.
VERSION_COLUMNS = ("_arrived_at", "_origin")
BRONZE_COLUMNS = (*SOURCE_FIELDS, "coupon_code", *LINEAGE_COLUMNS, *VERSION_COLUMNS)


def file_rows_to_bronze(typed_lines: DataFrame, run_at: Column) -> DataFrame:
    """Typed file lines (with ``coupon_code``) stamped with lineage: ``_source_file`` is the file name."""
    coupon = F.col("coupon_code") if "coupon_code" in typed_lines.columns else F.lit(None).cast("string")
    return typed_lines.select(
        *SOURCE_FIELDS,
        coupon.alias("coupon_code"),
        run_at.alias("_ingested_at"),
        F.col("file_name").alias("_source_file"),
        utc_date(run_at).alias("ingestion_date"),
        F.col("landed_at").alias("_arrived_at"),
        F.lit("file").alias("_origin"),
    )


def staged_to_bronze(staged: DataFrame, run_at: Column) -> DataFrame:
    """Staged records stamped with lineage; they have no source file."""
    return staged.select(
        *SOURCE_FIELDS,
        F.lit(None).cast("string").alias("coupon_code"),
        run_at.alias("_ingested_at"),
        F.lit(None).cast("string").alias("_source_file"),
        utc_date(run_at).alias("ingestion_date"),
        F.col("submitted_at").alias("_arrived_at"),
        F.lit("staged").alias("_origin"),
    )


def union_sources(file_part: DataFrame, staged_part: DataFrame | None) -> DataFrame:
    """UNION ALL by column name; the staged part is optional."""
    if staged_part is None:
        return file_part
    return file_part.unionByName(staged_part, allowMissingColumns=True)
