"""Read-only queries against independent DuckDB statements over the same tables."""

import os

import pytest
from tidemart.plans import  serving, sql


def test_first_rows_are_ordered(spark, small_dir):
    got = [(r.event_date, r.region) for r in serving.first_region_mart_rows(spark, small_dir).collect()]
    assert got == sorted(got, key=lambda t: (t[0] is None, t[0], t[1] is None, t[1] or ""))
