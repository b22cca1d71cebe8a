"""Hand-worked answers on small made-up sales."""

from pyspark.sql import functions as F

from tidemart.plans import insights


def test_pairs_of_a_dealt_basket_equal_those_of_a_whole_one(spark):
    rows = [(1, "x"), (1, "y"), (1, "x"), (2, "x"), (2, "y"), (3, "x"), (4, "z")] + [(5, f"p{i:02}") for i in range(40)]
    items = spark.createDataFrame(rows, "basket int, product string")
    found = {tuple(r) for r in insights.product_pairs(items, share=7).collect()}
    assert found == {tuple(r) for r in insights.product_pairs(items).collect()} and len(found) == 1 + 40 * 39 // 2
    assert ("x", "y", 2, 3, 2, 2 * 5 / 6) in found


def test_standard_spelling_is_stable(spark):
    rows = [("1", " East", "toys", "CASH"), ("2", "EAST", "Toys ", "card"), ("3", None, "Toys", None), ("4", "Atlantis", "  ", "debit card"), ("5", "west", "Pets", "Cash"), ("6", "west", "pets", "Cash")]
    sales = spark.createDataFrame(rows, "transaction_id string, region string, category string, payment_method string")
    once = insights.standardized(sales)
    found = {r.transaction_id: tuple(r)[1:] for r in once.collect()}
    assert found["1"] == ("East", "Toys", "Cash", []) and found["5"][1] == found["6"][1] == "Pets"
    assert found["3"] == (None, "Toys", None, ["region", "payment_method"]) and found["4"] == (None, None, "Debit Card", ["region", "category"])
    assert {r.transaction_id: tuple(r)[1:] for r in insights.standardized(once).collect()} == found


def test_subtotals_stay_apart_from_null_values(spark):
    rows = [("2024-01-01", None, "Home", "C1", 100, 1), ("2024-01-01", "East", "Home", "C1", 50, None), ("2024-01-01", "East", "Toys", "C2", 25, 2)]
    sales = spark.createDataFrame(rows, "month string, region string, category string, customer string, cents long, quantity int")
    cube = insights.sales_cube(sales.withColumn("month", F.to_date("month")))
    found = {(r.region, r.category, r.all_regions, r.all_categories): (r.revenue, r.transactions, r.units, r.customers) for r in cube.where("not all_months").collect()}
    assert found[None, "Home", False, False] == (1.0, 1, 1, 1) and found[None, "Home", True, False] == (1.5, 2, 1, 1)
    assert found[None, None, True, True] == (1.75, 3, 3, 2) and found[None, None, False, True] == (1.0, 1, 1, 1)


def test_cube_shuffles_totals_instead_of_a_row_per_customer_and_level(spark):
    """Spark's own cube sends each customer to every level."""
    sales = spark.createDataFrame([("East", "Home", "C1", 100, 1)], "region string, category string, customer string, cents long, quantity int")
    plan = insights.sales_cube(sales.withColumn("month", F.lit("2024-01-01").cast("date")))._jdf.queryExecution().executedPlan().toString()
    last, by_customer = plan.split("Exchange hashpartitioning")[:2]
    assert "Expand" not in plan and "customer" not in by_customer.split("), ENSURE_REQUIREMENTS")[0]
