"""Strict text-to-type conversions used for file lines and staged records.

All conversions are JVM-side column expressions, so they stay inside
whole-stage code generation.  A value that does not parse becomes NULL; no
conversion ever raises, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 14 fields of a sale, in source column order.
SOURCE_FIELDS = (
    "transaction_id",
    "event_date",
    "store_id",
    "region",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "total_amount",
    "payment_method",
)
INT_FIELDS = ("quantity", "discount_pct")
MONEY_FIELDS = ("unit_price", "discount_amount", "total_amount")
NUMERIC_FIELDS = tuple(f for f in SOURCE_FIELDS if f in INT_FIELDS + MONEY_FIELDS)
TEXT_FIELDS = tuple(f for f in SOURCE_FIELDS if f not in NUMERIC_FIELDS)

# Whole-text patterns: an integer, a plain decimal number, an ISO date.
INT_TEXT = r"-?[0-9]+"
DECIMAL_TEXT = r"-?[0-9]+(?:\.[0-9]+)?"
ISO_DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (no trailing newline slack)."""
    return _col(c).rlike(rf"^(?:{pattern})\z")


def empty_to_null(c: Column | str) -> Column:
    """Text as given, except that empty text becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def text_to_int(c: Column | str) -> Column:
    """An optional minus sign and digits within int range, else NULL."""
    c = _col(c)
    return F.when(full_match(c, INT_TEXT), c.try_cast("int"))


def text_to_double(c: Column | str) -> Column:
    """A plain decimal number, NaN for the text ``NaN``, else NULL."""
    c = _col(c)
    return (
        F.when(c == "NaN", F.lit(float("nan")))
        .when(full_match(c, DECIMAL_TEXT), c.try_cast("double"))
    )


def text_to_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text naming a real calendar date, else NULL."""
    c = _col(c)
    return F.when(full_match(c, ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def typed_source_columns(prefix: str = "") -> list[Column]:
    """The 14 source fields typed from raw text; ``event_date`` stays text."""
    out = []
    for f in SOURCE_FIELDS:
        src = F.col(prefix + f)
        if f in INT_FIELDS:
            out.append(text_to_int(src).alias(f))
        elif f in MONEY_FIELDS:
            out.append(text_to_double(src).alias(f))
        else:
            out.append(empty_to_null(src).alias(f))
    return out


def unparsable(c: Column | str, kind: str) -> Column:
    """True when the text is non-empty but does not convert as ``kind``."""
    c = _col(c)
    conv = {"int": text_to_int, "double": text_to_double, "date": text_to_date}[kind]
    return F.coalesce((c != "") & conv(c).isNull(), F.lit(False))
