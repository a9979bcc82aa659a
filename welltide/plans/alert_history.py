"""The stored history of alert states, continued from where it ends.

The table ``alerts`` in a folder is partitioned by rule and UTC day; ``evaluated`` beside it holds the
last evaluation time of every rule. An evaluation replaces the rows of the times it covers and keeps
all others, and alerts that were active just before go on as they were. Evaluating day by day
therefore ends in the same table as one run over all days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions.timegrid import grid_over, literal_micros, utc_literal
from welltide.plans import rules
from welltide.plans.monitoring_jobs import EVAL_STEP_S, GRID_ORIGIN, LOOKBACK
from welltide.sources.store import path_exists, replace_rows, utc_day, write_table

STEP = dt.timedelta(seconds=EVAL_STEP_S)
ALERT_SCHEMA = ("alertname string, job string, instance string, severity string, component string, "
                "eval_ts timestamp, value double, active_at timestamp, state string, rule string, dt date")
COLUMNS = ["rule", *rules.ALERT_COLUMNS]


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").select(*COLUMNS)


def next_times(spark: SparkSession, out: str, names: Sequence[str]) -> dict[str, dt.datetime]:
    """The first time (UTC) at which each rule is still to be evaluated."""
    done = {}
    if path_exists(spark, f"{out}/evaluated"):
        rows = spark.read.schema("until_us long, rule string").parquet(f"{out}/evaluated").collect()
        done = {r.rule: dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r.until_us) + STEP for r in rows}
    return {name: done.get(name, GRID_ORIGIN) for name in names}


def evaluate_into(samples: DataFrame, out: str, names: Sequence[str], start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> None:
    """Evaluate the rules ``names`` over ``samples`` into the history in ``out``.

    Times run from ``start``, or from where each rule was evaluated last, to the latest sample not after
    ``end`` (both UTC). Only samples of that range and of the longest window before it are read.
    """
    starts = next_times(samples.sparkSession, out, names)
    if start is not None:
        starts = dict.fromkeys(names, start)
    for first in sorted(set(starts.values())):
        _evaluate_range(samples, out, [n for n in names if starts[n] == first], first, end)


def _evaluate_range(samples: DataFrame, out: str, names: list[str], first: dt.datetime, end: dt.datetime | None) -> None:
    spark = samples.sparkSession
    samples = samples.where(F.col("ts") >= utc_literal(first - LOOKBACK))
    if end is not None:
        samples = samples.where(F.col("ts") <= utc_literal(end))
    grid = grid_over(samples, "ts", EVAL_STEP_S, first)
    last_us = spark.range(1).select(grid.end_us).first()[0]
    if last_us < literal_micros(first):
        if not path_exists(spark, f"{out}/alerts"):
            write_table(spark.createDataFrame([], ALERT_SCHEMA), f"{out}/alerts", ["rule", "dt"])
        return
    open_runs = None
    if path_exists(spark, f"{out}/alerts"):
        active = (F.col("eval_ts") == utc_literal(first - STEP)) & F.col("state").isin("pending", "firing")
        open_runs = read_alerts(spark, out).where(active).select("rule", *rules.LABELS, "active_at")
    found = rules.evaluate_rules(samples, grid, tuple(rules.RULES_BY_NAME[n] for n in names), open_runs)
    covered = F.col("rule").isin(names) & F.col("eval_ts").between(utc_literal(first), F.timestamp_micros(F.lit(last_us)))
    replace_rows(found.select(*COLUMNS, utc_day(F.col("eval_ts")).alias("dt")), f"{out}/alerts", covered, ["rule", "dt"])
    done = spark.createDataFrame([(last_us, n) for n in names], "until_us long, rule string")
    write_table(done, f"{out}/evaluated", ["rule"])
