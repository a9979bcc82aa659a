"""Scrape targets: static target labels and target health from a probe's scrape attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.functions.timegrid import Grid, floor_div, micros

TARGET_LABELS = ("service", "env", "component")


def attach_target_labels(samples: DataFrame, targets: DataFrame,
                         labels: tuple[str, ...] = TARGET_LABELS) -> DataFrame:
    """Adds the static labels of the target whose instance equals the sample's, NULL without one.

    Targets repeated by instance are copies and count once, so rows are never multiplied. The
    target list grows with the number of monitored endpoints; AQE broadcasts it when its measured
    size allows and shuffles otherwise.
    """
    static = targets.dropDuplicates(["instance"]).select("instance", *labels)
    return samples.join(static, "instance", "left").select(*samples.columns, *labels)


def scrape_health(scrapes: DataFrame, targets: DataFrame, slots: Grid) -> DataFrame:
    """``up`` for every target and slot ``[s, s + step)``: 1 with a successful attempt in it.

    Targets are expanded over the slot range (no join), the successful attempts are reduced to
    one row per instance and slot, and one aggregate over their union combines both, so attempts
    of instances that are not targets drop out without a join. Returns ``job``, ``instance``,
    ``slot_start``, ``up``.
    """
    every = (targets.dropDuplicates(["instance"])
             .select("job", "instance",
                     F.explode(slots.ks()).alias("k"),
                     F.lit(True).alias("_target"), F.lit(0).alias("_ok")))
    oks = (scrapes.where(F.col("ok"))
           .select(F.lit(None).cast("string").alias("job"), "instance",
                   floor_div(micros("ts") - slots.origin_us, slots.step_us).alias("k"),
                   F.lit(False).alias("_target"), F.lit(1).alias("_ok"))
           .where((F.col("k") >= 0) & (F.col("k") <= slots.last_k)))
    both = every.unionByName(oks).groupBy("instance", "k").agg(
        F.max("job").alias("job"), F.max("_target").alias("_target"), F.max("_ok").alias("up"))
    return both.where(F.col("_target")).select("job", "instance",
                                               slots.time(F.col("k")).alias("slot_start"), "up")
