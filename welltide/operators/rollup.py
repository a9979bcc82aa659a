"""Condensed samples: hourly values per series that outlive the samples, and the labels in use.

An hour keeps its first and last value and its growth in between, so hours can be added up later,
also across gaps and after the samples are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.timegrid import US, floor_div, micros
from welltide.operators.series import SERIES_LABELS, full_match

VALUES = ["n", "min", "max", "total", "first", "last", "grown"]
# Metrics that only grow until their process restarts.
COUNTERS = ".*_(total|bucket|sum|count)"
HOUR_US = 3600 * US


def _growth(before: Column, value: Column) -> Column:
    """Growth of a counter since the value before; after a restart it starts from zero."""
    return F.when(before.isNull(), 0.0).when(value < before, value).otherwise(value - before)


def hourly_values(samples: DataFrame) -> DataFrame:
    """``VALUES`` of every series and UTC ``hour`` with samples. NaN values and copies don't count.

    The window covers one series and hour, so it holds as many samples as are scraped in an hour.
    """
    keys = [*SERIES_LABELS, "hour"]
    one = samples.where(~F.isnan("value")).withColumn("le", F.col("le").cast("string")).dropDuplicates([*SERIES_LABELS, "ts"])
    hour = F.timestamp_micros(floor_div(micros("ts"), HOUR_US) * HOUR_US)
    grown = _growth(F.lag("value").over(Window.partitionBy(*keys).orderBy("ts")), F.col("value"))
    return (one.withColumn("hour", hour).withColumn("_grown", grown).groupBy(*keys)
            .agg(F.count("*").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("total"),
                 F.min_by("value", "ts").alias("first"), F.max_by("value", "ts").alias("last"), F.sum("_grown").alias("grown"))
            .withColumn("le", F.col("le").cast("double")))


def fuller_hours(hours: DataFrame) -> DataFrame:
    """One row per series and hour, that with the most samples: an hour of which part of the samples
    has been deleted doesn't replace its earlier values."""
    keys = [c for c in hours.columns if c not in VALUES]
    best = hours.groupBy(*keys).agg(F.max_by(F.struct(*VALUES), "n").alias("_best"))
    return best.select(*keys, "_best.*").select(*hours.columns)


def with_increase(hours: DataFrame) -> DataFrame:
    """Hours as a report: ``mean``, and for counters the ``increase`` since the last sample before the
    hour, however long ago. A series' increases add up to its growth over the whole span."""
    before = F.lag("last").over(Window.partitionBy(*SERIES_LABELS).orderBy("hour"))
    increase = F.when(full_match("metric", COUNTERS), F.col("grown") + _growth(before, F.col("first")))
    return hours.select(*SERIES_LABELS, "hour", "n", "min", "max", (F.col("total") / F.col("n")).alias("mean"), "last", increase.alias("increase"))


def label_values(samples: DataFrame, limit: int) -> DataFrame:
    """Per metric and label: ``label_values``, its number of different values, ``series``, the series
    that have it, and ``within_limit``, whether the values are fewer than ``limit``.

    Series are made distinct first, and values are counted by two plain aggregates.
    """
    labels = [c for c in SERIES_LABELS if c != "metric"]
    series = samples.select(*SERIES_LABELS).distinct()
    pairs = F.array(*[F.struct(F.lit(c).alias("label"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("text")) for c in labels])
    values = (series.select("metric", F.explode(pairs).alias("_l")).select("metric", "_l.*").where("text != ''")
              .groupBy("metric", "label", "text").agg(F.count("*").alias("n")))
    return (values.groupBy("metric", "label").agg(F.count("*").alias("label_values"), F.sum("n").alias("series"))
            .withColumn("within_limit", F.col("label_values") < limit))
