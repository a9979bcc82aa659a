"""What-if changes to the current production forecast, compared by asset and month.

A scenario is a list of steps, each of which changes forecasts of the wells it applies to. Steps see
``asset``, ``field`` and ``status`` of the wells, ``date`` and ``prod``, so forecasts are summed by
those columns before any scenario is worked out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame]
KNOWN = ["asset", "field", "status"]


def later_start(days: int, wells: Column) -> Step:
    """The chosen wells start later, so each day's production moves on by that many days."""
    return lambda df: df.withColumn("date", F.when(wells, F.date_add("date", days)).otherwise(F.col("date")))


def downtime(first: dt.date, last: dt.date, wells: Column) -> Step:
    """The chosen wells produce nothing from the first to the last day."""
    closed = wells & F.col("date").between(F.lit(first), F.lit(last))
    return lambda df: df.withColumn("prod", F.when(closed, 0.0).otherwise(F.col("prod")))


def has_status(status: str) -> Column:
    return F.lower(F.trim("status")) == status


def compare_scenarios(current: DataFrame, wells: DataFrame, scenarios: Mapping[str, Sequence[Step]]) -> DataFrame:
    """``base_prod``, ``scenario_prod`` and ``change`` per scenario, asset and month in which either has
    forecast days. Wells outside the catalogue have no asset and meet no condition."""
    daily = (current.join(wells.select("id_well", *KNOWN), "id_well", "left")
             .groupBy(*KNOWN, "date").agg(F.sum("prod").alias("prod")))
    total = lambda df, name, base: df.groupBy("asset", F.trunc("date", "month").alias("month")).agg(F.sum("prod").alias("prod")).select(
        F.lit(name).alias("scenario"), "asset", "month", *[F.when(F.lit(side == base), F.col("prod")).otherwise(0.0).alias(c)
                                                           for c, side in (("base_prod", True), ("scenario_prod", False))])
    parts = None
    for name, steps in scenarios.items():
        changed = daily
        for step in steps:
            changed = step(changed)
        both = total(daily, name, True).unionByName(total(changed, name, False))
        parts = both if parts is None else parts.unionByName(both)
    sums = parts.groupBy("scenario", "asset", "month").agg(F.sum("base_prod").alias("base_prod"), F.sum("scenario_prod").alias("scenario_prod"))
    return sums.withColumn("change", F.col("scenario_prod") - F.col("base_prod"))
