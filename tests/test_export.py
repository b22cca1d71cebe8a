import json
import math

from tidemart.operators.serving import as_json_rows
from tidemart.plans import serving


def test_json_round_trip(spark, odd_dir):
    rows = serving.region_mart_date_range(spark, odd_dir).collect()
    exported = {(r.event_date, r.region): r.json for r in serving.export_mart_json(spark, odd_dir).collect()}
    assert len(exported) == len(rows) > 0
    for r in rows:
        obj = json.loads(exported[(r.event_date, r.region)])
        assert set(obj) == set(r.asDict())
        assert obj["event_date"] == r.event_date.isoformat()
        for k, v in r.asDict().items():
            if k == "event_date":
                continue
            if isinstance(v, float):
                assert math.isclose(obj[k], v, rel_tol=1e-9)
            else:
                assert obj[k] == v


def test_nulls_are_written(spark):
    df = spark.createDataFrame([("2024-03-01", None, None)], "event_date string, region string, total_units int")
    df = df.selectExpr("CAST(event_date AS DATE) AS event_date", "region", "total_units")
    got = as_json_rows(df).collect()[0].json
    assert json.loads(got) == {"event_date": "2024-03-01", "region": None, "total_units": None}
