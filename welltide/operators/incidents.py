"""Alert incidents, and the requests served and failed while they lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.timegrid import Grid, grid_times, micros

INCIDENT = ["rule", "alertname", "job", "instance", "severity", "component", "active_at"]


def incidents(alerts: DataFrame) -> DataFrame:
    """One row per run of alert states that fired: ``INCIDENT``, ``fired_at``, ``resolved_at`` and
    ``duration_s``; the last two are NULL while it is open."""
    when = lambda state: F.min(F.when(F.col("state") == state, F.col("eval_ts")))
    runs = alerts.groupBy(*INCIDENT).agg(when("firing").alias("fired_at"), when("resolved").alias("resolved_at"))
    lasted = ((micros("resolved_at") - micros("active_at")) / 1_000_000).cast("bigint")
    return runs.where("fired_at is not null").withColumn("duration_s", lasted)


def requests_before(requests: DataFrame, grid: Grid) -> DataFrame:
    """Running totals at each evaluation time ``eval_ts``: ``served`` and ``failed`` requests before it.

    Requests are counted by grid step first, so the running total covers one row per evaluation
    time, however many requests there are.
    """
    step = F.greatest(grid.k_at_or_before(micros("ts")) + 1, F.lit(0))  # the first time after the request
    counts = requests.groupBy(grid.time(step).alias("eval_ts")).agg(
        F.count("*").alias("served"), F.count_if(F.col("status_code").startswith("5")).alias("failed"))
    upto = Window.orderBy("eval_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(upto).alias(c)
    return grid_times(requests, grid).join(counts, "eval_ts", "left").select("eval_ts", total("served"), total("failed"))


def impact(found: DataFrame, requests: DataFrame, grid: Grid) -> DataFrame:
    """``found`` incidents with the number of ``requests`` from ``active_at`` until before
    ``resolved_at``, or up to the last one while open, and how many of them ``failed``.

    Both ends are evaluation times, so the number is the difference of two running totals: no
    request is compared with an interval, and incidents may overlap.
    """
    before = requests_before(requests, grid)
    end = requests.agg(F.count("*").alias("all_served"), F.count_if(F.col("status_code").startswith("5")).alias("all_failed"))
    at = lambda time, name: before.select(F.col("eval_ts").alias(time), F.col("served").alias(f"{name}_served"), F.col("failed").alias(f"{name}_failed"))
    last = end.first()
    until = lambda c: F.when(F.col("resolved_at").isNull(), F.lit(last[f"all_{c}"])).otherwise(F.col(f"until_{c}"))
    return (found.join(at("active_at", "from"), "active_at").join(at("resolved_at", "until"), "resolved_at", "left")
            .select(*found.columns, (until("served") - F.col("from_served")).alias("requests"), (until("failed") - F.col("from_failed")).alias("failed")))
