"""Service objectives per day and instance: shares of good observations, and exact quantiles.

Every measure is reported for four kinds of groups: an instance on a day, all instances on a day, an
instance over the whole span, and everything. Observations are first counted per day and instance;
only those counts are repeated for the wider groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["day", "instance"]
# Value ranges per factor of e. Ranges bound how many values one group settles at the end.
RANGES = 32


def in_groups(counts: DataFrame) -> DataFrame:
    """Each row once for every group it belongs to; a NULL ``day`` or ``instance`` stands for all."""
    kinds = [F.struct(day.alias("day"), instance.alias("instance"))
             for day in (F.col("day"), F.lit(None).cast("date")) for instance in (F.col("instance"), F.lit(None).cast("string"))]
    others = [c for c in counts.columns if c not in GROUP]
    return counts.select(F.explode(F.array(*kinds)).alias("_group"), *others).select("_group.*", *others)


def good_share(rows: DataFrame, good: Column) -> DataFrame:
    """``observations`` and the share ``value`` of them that are ``good``, per group."""
    daily = rows.groupBy(*GROUP).agg(F.count("*").alias("n"), F.count_if(good).alias("good"))
    return in_groups(daily).groupBy(*GROUP).agg(F.sum("n").alias("observations"), (F.sum("good") / F.sum("n")).alias("value"))


def _with_rank(counts: DataFrame, by: str) -> DataFrame:
    """``counts`` with ``upto``, the running total of ``n`` within the group by ascending ``by``."""
    ordered = Window.partitionBy(*GROUP).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("upto", F.sum("n").over(ordered))


def exact_quantile(rows: DataFrame, column: str, percent: int) -> DataFrame:
    """``observations`` and the smallest ``value`` of ``column`` that at least ``percent`` % of a group's
    rows don't exceed.

    Nothing is sorted as a whole: counts by value range tell in which range the answer lies and at
    which place there; then only the values within that range are counted. Values must not be
    negative.
    """
    value = F.col(column)
    ranged = rows.select(*GROUP, value.alias("_value"), F.floor(F.log1p(value * 1e6) * RANGES).alias("_range"))
    counts = in_groups(ranged.groupBy(*GROUP, "_range").agg(F.count("*").alias("n"))).groupBy(*GROUP, "_range").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*GROUP))
    place = F.ceil(F.col("observations") * percent / 100)
    found = (_with_rank(counts, "_range").withColumn("observations", total)
             .where((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place))
             .select(*GROUP, "_range", "observations", (place - F.col("upto") + F.col("n")).alias("place")))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"f.{c}")) for c in [*GROUP, "_range"]]
    near = ranged.join(found.select("_range").distinct(), "_range", "left_semi").groupBy(*GROUP, "_range", "_value").agg(F.count("*").alias("n"))
    near = in_groups(near).alias("v").join(found.alias("f"), same)
    settled = near.select("f.day", "f.instance", "f.observations", "f.place", "v._value", "v.n")
    settled = settled.groupBy(*GROUP, "observations", "place", "_value").agg(F.sum("n").alias("n"))
    return (_with_rank(settled, "_value").where(F.col("upto") >= F.col("place"))
            .groupBy(*GROUP, "observations").agg(F.min("_value").alias("value")))


def objective(measured: DataFrame, name: str, target: float, at_least: bool) -> DataFrame:
    """Rows of the report for one objective: met if the value is at least the target, or below it."""
    met = F.col("value") >= target if at_least else F.col("value") < target
    return measured.select(F.lit(name).alias("objective"), *GROUP, "observations", "value", F.lit(target).alias("target"), met.alias("met"))
