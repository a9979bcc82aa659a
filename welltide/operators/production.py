"""Measured production: checked readings, daily volumes, trends, forecasts and their accuracy.

A trend is the least-squares straight line through a well's daily volumes. It is kept as sums that
add up, so the line that was known before any month follows from running totals over months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = dt.date(2000, 1, 1)  # day numbers count from here, which keeps their squares small
SUMS = ["n", "x", "y", "xx", "xy"]


def classify_readings(readings: DataFrame) -> DataFrame:
    """``readings`` (``id_well``, ``date``, ``volume``) with a ``reason``, which is NULL for valid ones."""
    volume = F.col("volume")
    reason = (F.when(F.col("id_well").isNull(), "id_well is missing").when(F.col("date").isNull(), "date is missing")
              .when(volume.isNull(), "volume is missing").when(F.isnan(volume) | (F.abs(volume) == float("inf")), "volume is not a number")
              .when(volume < 0, "volume is negative"))
    return readings.withColumn("reason", reason)


def daily_volumes(valid: DataFrame) -> DataFrame:
    """``id_well``, ``date`` and the sum of the day's readings. Days without readings have no row."""
    return valid.groupBy("id_well", "date").agg(F.sum("volume").alias("volume"))


def _day(date: Column) -> Column:
    return F.datediff(date, F.lit(EPOCH)).cast("double")


def _sums(daily: DataFrame, *by: str) -> DataFrame:
    """Sums over day numbers ``x`` and volumes ``y`` from which a straight line follows."""
    x, y = _day(F.col("date")), F.col("volume")
    return daily.groupBy(*by).agg(F.count("*").alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"),
                                  F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.max_by("volume", "date").alias("last_volume"))


def _slope() -> Column:
    """Slope of the line through the summed days; a single day gives a constant."""
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    return F.when(spread > 0, (F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / spread).otherwise(0.0)


def _on_line(date: Column) -> Column:
    """Value of a trend on a day, or 0 if it is negative."""
    return F.greatest(F.col("mean") + F.col("slope") * (_day(date) - F.col("mean_day")), F.lit(0.0))


def _lines(sums: DataFrame) -> DataFrame:
    return sums.select("*", _slope().alias("slope"), (F.col("y") / F.col("n")).alias("mean"), (F.col("x") / F.col("n")).alias("mean_day"))


def trends(daily: DataFrame) -> DataFrame:
    """Each well's trend: ``slope`` per day, ``mean`` volume on ``mean_day``, and what it rests on:
    ``first_day``, ``last_day`` and number of ``days``."""
    return _lines(_sums(daily, "id_well")).select("id_well", "slope", "mean", "mean_day", "first_day", "last_day", F.col("n").alias("days"))


def trend_forecast(found: DataFrame, after: dt.date, days: int = 90) -> DataFrame:
    """``prod`` of every well on each of the ``days`` after a date."""
    dates = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead")
    ahead = found.select("*", dates).withColumn("date", F.date_add(F.lit(after), F.col("_ahead")))
    return ahead.select("id_well", "date", _on_line(F.col("date")).alias("prod"))


def monthly_accuracy(daily: DataFrame) -> DataFrame:
    """Mean absolute percentage error, by month, of the trend known before it and of its last volume.

    One row per well and month, and one for all wells with a NULL ``id_well``: ``days`` with a volume
    above 0, ``mape`` and ``baseline_mape``, plain means over those days. A well's first month has no
    earlier volumes and no row.
    """
    daily = daily.withColumn("month", F.trunc("date", "month"))
    earlier = Window.partitionBy("id_well").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = _sums(daily, "id_well", "month")
    known = months.select("id_well", "month", *[F.sum(c).over(earlier).alias(c) for c in SUMS], F.last("last_volume").over(earlier).alias("baseline"))
    compared = daily.where("volume > 0").join(_lines(known.where("n is not null")), ["id_well", "month"])
    error = lambda guess: F.sum(F.abs(F.col("volume") - guess) / F.col("volume") * 100)
    wells = compared.groupBy("id_well", "month").agg(
        F.count("*").alias("days"), error(_on_line(F.col("date"))).alias("errors"), error(F.col("baseline")).alias("baseline_errors"))
    everyone = wells.groupBy("month").agg(*[F.sum(c).alias(c) for c in ("days", "errors", "baseline_errors")])
    both = wells.unionByName(everyone.withColumn("id_well", F.lit(None).cast(wells.schema["id_well"].dataType)))
    return both.select("id_well", "month", "days", (F.col("errors") / F.col("days")).alias("mape"), (F.col("baseline_errors") / F.col("days")).alias("baseline_mape"))
