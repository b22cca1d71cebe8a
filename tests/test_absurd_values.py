"""One absurd value costs its own row or group at most.  All rows are made up for the tests."""

import datetime as dt

import pytest

from tidemart.operators import marts, quality
from tidemart.sources import landing

DAY = dt.date(2024, 1, 9)


def test_units_beyond_an_int(spark):
    rows = [(DAY, "North", "Home", 2147483647, 5.0, 0, 5.0), (DAY, "North", "Home", 1, 5.0, 10, 5.0), (DAY, "South", "Toys", 3, 2.0, 0, 6.0)]
    valid = spark.createDataFrame(rows, "event_date date, region string, category string, quantity int, unit_price double, discount_pct int, total_amount double")
    assert {tuple(r)[1:] for r in marts.sales_by_region(valid).collect()} == {("North", 10.0, 2, None, 5.0), ("South", 6.0, 1, 3, 0.0)}
    assert {tuple(r)[1:] for r in marts.sales_by_category(valid).collect()} == {("Home", 10.0, 2, None, 5.0), ("Toys", 6.0, 1, 3, 2.0)}


def test_price_times_quantity_beyond_64_bits(spark):
    rows = [("A", "f", 1000, 9e16, 0.0, 10.0), ("B", "f", 2, 5.0, 1.0, 9.0), ("C", "f", 2, 5.0, 1.0, -9.5)]
    typed = spark.createDataFrame(rows, "transaction_id string, file_name string, quantity int, unit_price double, discount_amount double, total_amount double")
    got = {r.transaction_id: (r.expected, r.difference) for r in quality.amount_mismatches(typed).collect()}
    assert got == {"A": (9e19, 10 - 9e19), "C": (9.0, 0.5)}


def test_catalog_file_with_another_type_fails(spark, tmp_path):
    spark.createDataFrame([("P1", "many")], "product_id string, cost_price string").write.parquet(f"{tmp_path}/product_snapshots.parquet")
    with pytest.raises(Exception, match="cost_price"):
        landing.product_snapshots(spark, str(tmp_path)).collect()
