"""Silver rows: typed, flagged and reduced to the latest version per transaction id.

Version order: the latest arrival wins; at equal arrival a staged record beats
a file line; then the greater 14 source fields as text in source column order,
NULL lowest.  Invalid versions are kept, so a newer invalid version replaces a
valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.parsing import SOURCE_FIELDS, text_to_date
from tidemart.functions.rules import is_valid
from tidemart.operators.dedup import latest_of_few_repeats, latest_per_key

SILVER_COLUMNS = (
    *SOURCE_FIELDS,
    "_is_valid",
    "_source_file",
    "_ingested_at",
    "ingestion_date",
    "_updated_at",
)
# Kept in the stored table so later loads can be ordered against stored versions.
SILVER_HIDDEN = ("_arrived_at", "_origin", "_event_text")
SILVER_STORED = (*SILVER_COLUMNS, *SILVER_HIDDEN)
BUSINESS_COLUMNS = (*SOURCE_FIELDS, "_is_valid")


def to_silver_shape(bronze: DataFrame, updated_at: Column) -> DataFrame:
    """Parse the date, flag validity and stamp ``_updated_at``; one row per bronze row."""
    cols = []
    for f in SOURCE_FIELDS:
        cols.append(text_to_date(F.col("event_date")).alias(f) if f == "event_date" else F.col(f))
    return bronze.select(
        *cols,
        is_valid().alias("_is_valid"),
        "_source_file",
        "_ingested_at",
        "ingestion_date",
        updated_at.alias("_updated_at"),
        "_arrived_at",
        "_origin",
        F.col("event_date").alias("_event_text"),
    )


def version_order() -> list[Column]:
    """Ordering of silver-shaped versions, oldest first."""
    text = [
        F.col("_event_text") if f == "event_date" else F.col(f).cast("string")
        for f in SOURCE_FIELDS
    ]
    return [F.col("_arrived_at"), (F.col("_origin") == "staged").cast("int"), *text]


def latest_versions(silver_shaped: DataFrame) -> DataFrame:
    """One row per transaction id (NULL ids form one row)."""
    return latest_per_key(silver_shaped, ["transaction_id"], version_order())


def latest_of_lines_and_staged(lines: DataFrame, staged: DataFrame, staged_ids: DataFrame) -> DataFrame:
    """``latest_versions`` of silver-shaped file lines, few of which are repeated, and staged records.

    ``staged_ids`` holds at least the ids of ``staged``.
    """
    return latest_of_few_repeats(lines, ["transaction_id"], version_order(), staged, staged_ids)
