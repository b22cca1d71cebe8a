"""Revenue forecasting per region: a linear trend plus a day-of-week profile.

The model is fitted with grouped sums (closed-form least squares per region),
so it is a handful of aggregations over the daily mart, whatever its size; no
series is collected to the driver or into one task.  All days count, recent ones
more: a day's weight halves with every ``HALF_LIFE_DAYS`` before the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 28


def fit_trend_and_week(history: DataFrame, last_day: dt.date, group: str = "region") -> tuple[DataFrame, DataFrame]:
    """Per group: intercept and slope of revenue over days since ``last_day``, and the mean residual per weekday.

    ``history`` has ``event_date``, ``group`` and ``y`` (one row per day with
    sales, and one with zero revenue for every day without).
    """
    t = F.datediff(F.col("event_date"), F.lit(last_day)).cast("double")
    weight = F.pow(F.lit(2.0), t / HALF_LIFE_DAYS)
    pts = history.select(group, "event_date", t.alias("t"), F.col("y").cast("double").alias("y"), weight.alias("w"))
    sums = pts.groupBy(group).agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("w") * F.col("t") * F.col("y")).alias("sty"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    coef = sums.select(group, slope.alias("slope"), "n", "st", "sy")
    coef = coef.select(group, "slope", ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept"))
    fitted = coef.withColumnRenamed(group, "_group")  # a null group has a week profile too
    resid = pts.join(fitted, F.col(group).eqNullSafe(F.col("_group"))).select(
        group,
        F.dayofweek("event_date").alias("dow"),
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"),
        "w",
    )
    week = resid.groupBy(group, "dow").agg((F.sum(F.col("w") * F.col("r")) / F.sum("w")).alias("season"))
    return coef, week


def daily_series(mart: DataFrame, start: dt.date, end: dt.date, group: str = "region") -> DataFrame:
    """Revenue per group and day in [start, end], days without sales filled with zero."""
    groups = mart.where(F.col("event_date").between(F.lit(start), F.lit(end))).select(group).distinct()
    grid = groups.select(group, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("event_date"))
    sales = (mart.where(F.col("event_date").between(F.lit(start), F.lit(end)))
             .groupBy(group, "event_date").agg(F.sum("total_revenue").alias("y")))
    g, s = grid.alias("g"), sales.alias("s")
    cond = F.col(f"g.{group}").eqNullSafe(F.col(f"s.{group}")) & (F.col("g.event_date") == F.col("s.event_date"))
    return g.join(s, cond, "left").select(
        F.col(f"g.{group}").alias(group), F.col("g.event_date").alias("event_date"),
        F.coalesce(F.col("s.y"), F.lit(0.0)).alias("y"),
    )


def forecast(mart: DataFrame, last_day: dt.date, horizon: int = 28, group: str = "region") -> DataFrame:
    """Revenue per group for the ``horizon`` days after ``last_day``, fitted on all days up to it."""
    start = mart.where(F.col("event_date") <= F.lit(last_day)).agg(F.min("event_date")).first()[0]
    history = daily_series(mart, start, last_day, group)
    coef, week = fit_trend_and_week(history, last_day, group)
    future = coef.select(
        group, "slope", "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("forecast_date", F.date_add(F.lit(last_day), F.col("step")))
    c, w = future.alias("c"), week.alias("w")
    cond = F.col(f"c.{group}").eqNullSafe(F.col(f"w.{group}")) & (F.dayofweek(F.col("c.forecast_date")) == F.col("w.dow"))
    value = F.col("c.intercept") + F.col("c.slope") * F.col("c.step") + F.coalesce(F.col("w.season"), F.lit(0.0))
    return future.alias("c").join(w, cond, "left").select(
        F.col(f"c.{group}").alias(group),
        F.col("c.forecast_date").alias("forecast_date"),
        F.col("c.step").alias("horizon_day"),
        F.greatest(value, F.lit(0.0)).alias("revenue_forecast"),
    )
