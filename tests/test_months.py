"""Monthly load windows don't depend on the session's time zone."""

import datetime as dt

import pytest

from tidemart.plans.runs import load_months


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_months_start_in_utc(spark, tmp_path, zone):
    lines = "select timestamp'2024-03-01 00:30:00 UTC' landed_at union all select timestamp'2024-02-29 23:30:00 UTC'"
    spark.sql(lines).write.parquet(f"{tmp_path}/txn_file_rows.parquet")
    spark.sql("select timestamp'2024-05-31 22:00:00 UTC' submitted_at").write.parquet(f"{tmp_path}/txn_submissions.parquet")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = load_months(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3, 5)]
