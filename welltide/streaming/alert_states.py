"""Streaming alert states for an ``up == 0`` rule, with state kept across restarts.

Per label set the state holds the samples still needed for a 5-minute lookback, the next grid
time to evaluate and the current run (``active_at``, last active time, whether it fired). Grid
times are evaluated only once the watermark has passed them, so rows arriving out of order
within the watermark delay give the same result as in order. An event-time timeout at the next
grid time lets a series that went silent be evaluated, and its run resolved, without new rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

US = 1_000_000
OUTPUT_SCHEMA = ("alertname string, job string, instance string, eval_ts timestamp, "
                 "value double, active_at timestamp, state string")
STATE_SCHEMA = ("evaluated long, run_at long, run_last long, buf_us array<long>, "
                "buf_v array<double>")


class UpZeroRule:
    """Evaluates ``latest up == 0`` every ``step_s`` with a hold time, one label set at a time."""

    def __init__(self, alertname: str, hold_s: float, step_s: int = 30, lookback_s: int = 300):
        self.alertname = alertname
        self.hold = int(hold_s * US)
        self.step = int(step_s * US)
        self.lookback = int(lookback_s * US)

    def __call__(self, key: tuple, batches: Iterator[pd.DataFrame],
                 state: GroupState) -> Iterator[pd.DataFrame]:
        job, instance = key
        if state.exists:
            evaluated, run_at, run_last, buf_us, buf_v = state.get
            buf_us, buf_v = list(buf_us), list(buf_v)
        else:
            evaluated, run_at, run_last, buf_us, buf_v = None, None, None, [], []
        for pdf in batches:
            buf_us.extend(int(x) for x in pdf["us"])
            buf_v.extend(float(x) for x in pdf["value"])
        order = np.argsort(np.asarray(buf_us, dtype=np.int64), kind="stable")
        us = np.asarray(buf_us, dtype=np.int64)[order]
        vs = np.asarray(buf_v, dtype=np.float64)[order]
        # Until the first evaluation, start at the earliest sample seen so far; afterwards new
        # rows lie beyond the watermark, past every evaluated time.
        next_k = evaluated + 1 if evaluated is not None else (
            -(-int(us[0]) // self.step) if len(us) else None)
        watermark = state.getCurrentWatermarkMs() * 1000
        last_k = watermark // self.step if watermark > 0 else None
        rows = []
        if next_k is not None and last_k is not None:
            for k in range(next_k, last_k + 1):
                t = k * self.step
                hi = np.searchsorted(us, t, side="right")
                value = None
                if hi > 0 and us[hi - 1] >= t - self.lookback:
                    value = float(vs[hi - 1])
                if value is not None and value == 0.0:
                    if run_at is None:
                        run_at = t
                    run_last = t
                    state_name = "firing" if t - run_at >= self.hold else "pending"
                    rows.append((t, value, run_at, state_name))
                elif run_at is not None:
                    if run_last - run_at >= self.hold:
                        rows.append((t, None, run_at, "resolved"))
                    run_at, run_last = None, None
            if last_k >= next_k:
                evaluated = last_k
                next_k = last_k + 1
        if next_k is not None:
            keep = us >= next_k * self.step - self.lookback
            us, vs = us[keep], vs[keep]
        if next_k is not None and not len(us) and run_at is None:
            state.remove()
        else:
            state.update((evaluated, run_at, run_last, [int(x) for x in us],
                          [float(x) for x in vs]))
            if next_k is not None:
                state.setTimeoutTimestamp(max(next_k * self.step // 1000,
                                              state.getCurrentWatermarkMs() + 1))
        if rows:
            yield pd.DataFrame({
                "alertname": self.alertname, "job": job, "instance": instance,
                "eval_ts": pd.to_datetime([r[0] for r in rows], unit="us", utc=True),
                "value": [r[1] for r in rows],
                "active_at": pd.to_datetime([r[2] for r in rows], unit="us", utc=True),
                "state": [r[3] for r in rows]})


def up_zero_alert_states(samples: DataFrame, rule: UpZeroRule, delay: str = "1 minute",
                         metric: str = "up") -> DataFrame:
    """Alert-state rows of ``rule`` over a stream of samples (job, instance, ts, value).

    The metric filter runs before the watermark, so only samples of ``metric`` move it on.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    up = (samples.withWatermark("ts", delay).where(F.col("metric") == metric)
          .select("job", "instance", "ts", F.unix_micros("ts").alias("us"), "value"))
    return up.groupBy("job", "instance").applyInPandasWithState(
        rule, OUTPUT_SCHEMA, STATE_SCHEMA, "append", "EventTimeTimeout")


def stream_alert_states(samples: DataFrame, out: str, checkpoint: str,
                        rule: UpZeroRule | None = None, delay: str = "1 minute",
                        available_now: bool = True):
    """Scrape-failure alert states appended to a parquet table."""
    rule = rule or UpZeroRule("PrometheusScrapeFallo", hold_s=120)
    states = up_zero_alert_states(samples, rule, delay)
    writer = (states.writeStream.format("parquet").outputMode("append").option("path", out)
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
