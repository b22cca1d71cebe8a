import datetime as dt
import os

from pyspark.sql import functions as F

from tidemart.operators import forecast, marts
from tidemart.plans import derive


def test_recovers_trend_and_weekday_profile(spark):
    start = dt.date(2024, 1, 1)
    profile = {1: 5.0, 2: -1.0, 3: 0.0, 4: 1.0, 5: -2.0, 6: -3.0, 7: 0.0}
    rows = []
    for region, base in (("North", 100.0), ("South", 50.0)):
        for i in range(84):
            day = start + dt.timedelta(days=i)
            dow = (day.isoweekday() % 7) + 1  # Spark's dayofweek: Sunday = 1
            rows.append((day, region, base + 2.0 * i + profile[dow]))
    mart = spark.createDataFrame(rows, "event_date date, region string, total_revenue double")
    last = start + dt.timedelta(days=83)
    got = {(r.region, r.horizon_day): r.revenue_forecast for r in forecast.forecast(mart, last, 7).collect()}
    mean_profile = sum(profile.values()) / 7
    for region, base in (("North", 100.0), ("South", 50.0)):
        for step in range(1, 8):
            day = last + dt.timedelta(days=step)
            dow = (day.isoweekday() % 7) + 1
            expected = base + 2.0 * (83 + step) + profile[dow]
            assert abs(got[(region, step)] - expected) < 1.0 + abs(mean_profile)


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    mart = marts.sales_by_region(marts.valid_sales(derive.silver(spark, data_dir))).where(F.col("event_date").isNotNull())
    last = mart.agg(F.max("event_date")).collect()[0][0]
    cut = last - dt.timedelta(days=28)
    pred = forecast.forecast(mart.where(F.col("event_date") <= F.lit(cut)), cut, 28)
    p = {r.region: r.s for r in pred.groupBy("region").agg(F.sum("revenue_forecast").alias("s")).collect()}
    a = {r.region: r.s for r in mart.where(F.col("event_date") > F.lit(cut)).groupBy("region").agg(F.sum("total_revenue").alias("s")).collect()}
    for region in ("North", "South", "East", "West", "Central"):
        assert abs(p[region] - a[region]) / a[region] < 0.35
