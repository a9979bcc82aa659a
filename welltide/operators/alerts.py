"""Alert states: pending, firing and resolved rows from the times a rule's condition holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.timegrid import US, Grid, micros


def alert_states(active: DataFrame, labels: Sequence[str], grid: Grid, hold_s: float,
                 open_runs: DataFrame | None = None) -> DataFrame:
    """Turn active evaluations into alert states, per label set.

    ``active`` holds one row per label set and grid time at which the condition holds, with
    ``eval_ts`` and ``value``. A run of consecutive active grid times is ``pending`` from its first
    time (``active_at``) and ``firing`` once ``eval_ts - active_at >= hold``; one inactive or
    missing evaluation ends it. A run that fired gets one ``resolved`` row one step after its last
    active time, if that time is on the grid, with a NULL value.

    ``open_runs`` continues an earlier evaluation: the label sets that were active one step before the
    grid, with their ``active_at``. They keep it while active, or resolve at the first grid time.

    Gaps and islands on one window per label set: a label set holds at most one row per grid time.
    Returns ``labels``, ``eval_ts``, ``value``, ``active_at``, ``state``.
    """
    labels = list(labels)
    step = grid.step_us
    w = Window.partitionBy(*labels).orderBy("_us")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    us = F.col("_us")
    since = F.lit(None).cast("long").alias("_since")
    active = active.select(*labels, "eval_ts", "value", micros("eval_ts").alias("_us"), since)
    if open_runs is not None:
        before = grid.origin_us - step
        active = active.unionByName(open_runs.select(
            *labels, F.timestamp_micros(before).alias("eval_ts"), F.lit(None).cast("double").alias("value"),
            before.alias("_us"), micros("active_at").alias("_since")))
    marked = (active
              .withColumn("_prev", F.lag("_us").over(w))
              .withColumn("_next", F.lead("_us").over(w)))
    starts = marked.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (us - F.col("_prev") != step),
                         F.coalesce("_since", "_us")))
    runs = starts.withColumn("_at", F.max("_start").over(upto))
    held = (us - F.col("_at")) >= F.lit(int(hold_s * US))
    last_fired = ((F.col("_next").isNull() | (F.col("_next") - us != step)) & held
                  & (us + F.lit(step) <= grid.end_us))
    at = F.timestamp_micros(F.col("_at"))
    current = F.struct(F.col("eval_ts").alias("eval_ts"), F.col("value").alias("value"),
                       F.when(held, F.lit("firing")).otherwise(F.lit("pending")).alias("state"))
    resolved = F.struct(F.timestamp_micros(us + F.lit(step)).alias("eval_ts"),
                        F.lit(None).cast("double").alias("value"), F.lit("resolved").alias("state"))
    rows = F.concat(F.when(F.col("_since").isNull(), F.array(current)).otherwise(F.array()),
                    F.when(last_fired, F.array(resolved)).otherwise(F.array()))
    return (runs.select(*labels, at.alias("active_at"), F.explode(rows).alias("_r"))
            .select(*labels, F.col("_r.eval_ts").alias("eval_ts"), F.col("_r.value").alias("value"),
                    "active_at", F.col("_r.state").alias("state")))


def no_data(vector: DataFrame, grid_times: DataFrame) -> DataFrame:
    """Grid times at which ``vector`` has no row at all. Returns ``eval_ts``."""
    return grid_times.join(vector.select("eval_ts").distinct(), "eval_ts", "left_anti")
