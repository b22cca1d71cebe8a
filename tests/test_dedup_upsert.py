import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemart.operators import dedup
from tidemart.operators.dedup import latest_of_few_repeats, latest_per_key, latest_with_ties
from tidemart.operators.upsert import upsert, upsert_columns

T8, T12 = dt.datetime(2024, 1, 15, 8), dt.datetime(2024, 1, 15, 12)


def test_latest_version_example(spark):
    df = spark.createDataFrame([("TXN1", 100.0, T8), ("TXN1", 200.0, T12)], "id string, amount double, ts timestamp")
    got = latest_per_key(df, ["id"], [F.col("ts")]).collect()
    assert [(r.id, r.amount) for r in got] == [("TXN1", 200.0)]


def test_ties_nulls_and_null_keys(spark):
    rows = [("A", "x", T8), ("A", None, T8), ("A", "y", T8), (None, "p", T8), (None, "q", T12)]
    df = spark.createDataFrame(rows, "id string, v string, ts timestamp")
    got = {r.id: r.v for r in latest_per_key(df, ["id"], [F.col("ts"), F.col("v")]).collect()}
    assert got == {"A": "y", None: "q"}
    ties = latest_with_ties(df.union(df.limit(0)), ["id"], "ts").collect()
    assert sorted((r.id or "", r.v or "") for r in ties) == [("", "q"), ("A", ""), ("A", "x"), ("A", "y")]


def test_rows_with_a_key_are_not_sorted_before_their_shuffle(spark):
    sales = spark.range(100).select((F.col("id") % 7).alias("sale"), "id")
    plan = latest_per_key(sales, ["sale"], [F.col("id")])._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Range")[0].split("Exchange hashpartitioning")  # the first of two branches
    assert "Sort" in above and "Sort" not in below


def test_only_repeated_keys_are_shuffled_whole(spark, monkeypatch):
    rows = spark.range(3000).select(F.when(F.col("id") % 50 > 0, F.col("id") % 2900).alias("sale"), "id", F.lit("x").alias("note"))
    others = spark.createDataFrame([(7, 9000, "late"), (5000, 1, "new"), (None, 9001, None)], "sale long, id long, note string")
    want = sorted(map(str, latest_per_key(rows.unionByName(others), ["sale"], [F.col("id")]).collect()))
    compared = []

    def latest(df, keys, order):
        compared.append(df.count())
        return latest_per_key(df, keys, order)

    monkeypatch.setattr(dedup, "latest_per_key", latest)
    assert sorted(map(str, latest_of_few_repeats(rows, ["sale"], [F.col("id")], others).collect())) == want
    assert compared[0] < 300
    monkeypatch.setattr(dedup, "KEY_MARKS", 64)  # nearly all keys share a mark with a repeated one
    assert sorted(map(str, latest_of_few_repeats(rows, ["sale"], [F.col("id")], others, others.select("sale")).collect())) == want


def test_latest_matches_brute_force(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/txn_file_rows.parquet")
    got = latest_per_key(raw, ["transaction_id"], [F.col("landed_at"), F.col("total_amount")])
    pdf = raw.toPandas()
    pdf["key"] = pdf["transaction_id"].fillna("\0null")
    best = {}
    for r in pdf.itertuples():
        key = (r.landed_at, r.total_amount is not None, r.total_amount or "")
        if r.key not in best or key > best[r.key][0]:
            best[r.key] = (key, r)
    assert got.count() == len(best)
    rows = {(r.transaction_id if r.transaction_id is not None else "\0null"): r for r in got.collect()}
    for k, (_, r) in best.items():
        assert rows[k].total_amount == r.total_amount


def test_upsert_examples(spark):
    schema = "id string, amount double"
    t = spark.createDataFrame([("T1", 100.0)], schema)
    assert upsert(t, spark.createDataFrame([("T2", 5.0)], schema), ["id"]).count() == 2
    out = upsert(t, spark.createDataFrame([("T1", 999.0)], schema), ["id"]).collect()
    assert [(r.id, r.amount) for r in out] == [("T1", 999.0)]
    assert upsert(None, t, ["id"]).count() == 1


def test_upsert_null_keys_and_idempotence(spark):
    schema = "id string, amount double"
    t = spark.createDataFrame([(None, 1.0), ("A", 2.0)], schema)
    s = spark.createDataFrame([(None, 3.0)], schema)
    assert upsert(t, s, ["id"]).count() == 3
    once = upsert(t, s, ["id"], null_safe=True)
    twice = upsert(once, s, ["id"], null_safe=True)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    with pytest.raises(ValueError):
        upsert(t, s.union(s), ["id"])


def test_upsert_listed_columns(spark):
    t = spark.createDataFrame([("A", 1, 10.0, "x"), ("B", 2, 20.0, "y")], "id string, q int, amt double, note string")
    s = spark.createDataFrame([("A", 5, None, "z"), ("C", 7, 70.0, "w")], "id string, q int, amt double, note string")
    got = {r.id: tuple(r) for r in upsert_columns(t, s, ["id"], ["q", "amt"]).collect()}
    assert got == {"A": ("A", 5, None, "x"), "B": ("B", 2, 20.0, "y"), "C": ("C", 7, 70.0, "w")}


def test_composite_key_mart_upsert_twice(spark):
    schema = "event_date date, region string, total double"
    d = dt.date(2024, 1, 15)
    mart = spark.createDataFrame([(d, "North", 1.0), (d, "South", 2.0)], schema)
    once = upsert(mart, mart, ["event_date", "region"], null_safe=True)
    assert upsert(once, mart, ["event_date", "region"], null_safe=True).count() == 2
