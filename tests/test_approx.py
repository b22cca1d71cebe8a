"""Approximate aggregates against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from tidemart.operators import marts
from tidemart.plans import derive
from tidemart.plans import marts as mart_queries


def test_distinct_customers_within_bound(spark, odd_dir):
    got = {(r.event_date, r.region): r.customers for r in mart_queries.approx_distinct_customers_daily(spark, odd_dir).collect()}
    valid = marts.valid_sales(derive.silver(spark, odd_dir)).where(F.col("event_date").isNotNull())
    exact = {}
    for r in valid.select("event_date", "region", "customer_id").collect():
        c = r.customer_id.strip(" ")
        if c:
            exact.setdefault((r.event_date, r.region), set()).add(c)
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= max(0.05 * len(ids), 2)


def test_basket_quantiles_within_rank_bound(spark, odd_dir):
    got = mart_queries.approx_basket_quantiles_by_category(spark, odd_dir).collect()
    valid = marts.valid_sales(derive.silver(spark, odd_dir)).where(F.col("event_date").isNotNull())
    groups = {}
    for r in valid.select(F.trunc("event_date", "month").alias("m"), "category", "total_amount").collect():
        groups.setdefault((r.m, r.category), []).append(r.total_amount)
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.month, row.category)])
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1) + 1
            assert not math.isnan(v)
