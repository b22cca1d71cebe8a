"""Exact money arithmetic.

Amounts arrive as doubles with two decimals.  Summing doubles depends on the
order of the rows, and so on partitioning; summing whole cents as 64-bit
integers does not, and stays a fast fixed-width aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(c: Column | str) -> Column:
    """Whole cents of an amount; NULL for NULL, NaN or out-of-range values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * 100).try_cast("bigint")


def sum_money(c: Column | str) -> Column:
    """Exact sum of amounts, returned as a double; NULL when there is no amount."""
    return F.sum(to_cents(c)) / F.lit(100.0)
