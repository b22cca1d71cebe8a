"""Business rules as named boolean columns.

The sale validity rule flags rows instead of dropping them.  Each rule is a
column so callers can report it, combine it or filter on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regions accepted by the intake record contract, exactly as written.
VALID_REGIONS = ("North", "South", "East", "West", "Central")


def blank_customer(customer_id: str = "customer_id") -> Column:
    """NULL or empty after trimming spaces (only the space character is trimmed)."""
    c = F.col(customer_id)
    return c.isNull() | (F.trim(c) == "")


def bad_amount(total_amount: str = "total_amount") -> Column:
    """NULL, NaN, infinite, zero or negative."""
    c = F.col(total_amount)
    return (
        c.isNull()
        | F.isnan(c)
        | (F.abs(c) == F.lit(float("inf")))
        | (c <= 0)
    )


def is_valid(customer_id: str = "customer_id", total_amount: str = "total_amount") -> Column:
    """A sale is valid when neither the customer nor the amount rule fails; never NULL."""
    return ~(blank_customer(customer_id) | bad_amount(total_amount))
