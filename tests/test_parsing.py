import math

from pyspark.sql import functions as F

from tidemart.functions import parsing, rules
from tidemart.functions.money import sum_money


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_text(spark):
    got = _one(spark, parsing.text_to_int, ["2", "-1", "0", "2.0", "two", "", None, " 3", "+4", "99999999999", "5\n"])
    assert got == [2, -1, 0, None, None, None, None, None, None, None, None]


def test_decimal_text(spark):
    got = _one(spark, parsing.text_to_double, ["12.50", "-3", "NaN", "$12.50", "N/A", "", None, "1e3", ".5"])
    assert got[:2] == [12.5, -3.0]
    assert math.isnan(got[2])
    assert got[3:] == [None] * 6


def test_iso_date_text(spark):
    got = _one(spark, parsing.text_to_date, ["2024-03-05", "2024-3-5", "2024-02-30", "05/03/2024", "2024-03-05T10:00:00", "", None])
    assert str(got[0]) == "2024-03-05"
    assert got[1:] == [None] * 6


def test_validity_examples(spark):
    # customers 'C001', '', NULL with a good amount; amounts 100, -50, 0 with a good customer
    # made-up customers and amounts
    rows = [("C001", 100.0), ("", 100.0), (None, 100.0), ("C001", -50.0), ("C001", 0.0),
            ("\t", 10.0), ("   ", 10.0), ("C002", float("nan")), ("C003", None), ("C004", float("inf"))]
    df = spark.createDataFrame(rows, "customer_id string, total_amount double")
    got = [r[0] for r in df.select(rules.is_valid()).collect()]
    assert got == [True, False, False, False, False, True, False, False, False, False]


def test_money_sums_exact_cents(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)] * 1000, "x double")
    assert df.select(sum_money("x")).collect()[0][0] == 600.0
