"""Physical plan properties: pruning, pushdown, partial aggregation and no Python in the hot path."""

import datetime as dt

from tidemart.operators import serving
from tidemart.plans import intake, jobs, marts
from tidemart.sinks import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_stays_in_the_jvm(spark, small_dir):
    plan = _plan(marts.daily_sales_by_region(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # deduplication limits each key's rows, and the mart aggregates, before the shuffle
    assert plan.count("Exchange") >= 2
    assert plan.count("WindowGroupLimit") >= 2 and "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(intake.parse_event_dates(spark, small_dir))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "event_date" in read_schema and "product_name" not in read_schema


def test_duplicate_report_compares_only_repeated_lines(spark, small_dir):
    plan = _plan(intake.duplicate_version_report(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.index("Expand") < plan.index("Window ")  # the tree is printed from its last step to the scan


def test_stored_mart_range_read_prunes_partitions(spark, small_dir):
    wh = jobs.Warehouse(tables.workspace(spark, "plan"))
    mart = marts.daily_sales_by_region(spark, small_dir)
    tables.replace_partitions(mart, wh.region_mart, "event_date", small=True)
    stored = jobs.read_mart(spark, wh.region_mart, jobs.REGION_SCHEMA)
    rows = serving.between_dates(stored, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    plan = _plan(rows)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert rows.count() == mart.where("event_date BETWEEN DATE'2024-03-01' AND DATE'2024-03-31'").count()
