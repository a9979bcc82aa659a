"""Evaluation grids: regularly spaced evaluation times, kept as integers inside plans.

Times are handled as microseconds since the epoch (``unix_micros``), so no expression depends on
the session time zone. A grid is ``origin + k * step`` for ``k = 0 .. last_k``. Operators never join
samples to the grid: each sample is fanned out to the few grid indexes ``k`` it affects with
``explode(sequence(k_lo, k_hi))`` and the work is then finished by an aggregate or a window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US = 1_000_000
DAY_US = 86_400 * US


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def to_timestamp_us(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_div(x: Column, n: int) -> Column:
    return F.floor(x / F.lit(n)).cast("long")


def ceil_div(x: Column, n: int) -> Column:
    return F.ceil(x / F.lit(n)).cast("long")


def literal_micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * US + delta.microseconds


def utc_literal(value: dt.datetime) -> Column:
    """A time given in UTC (or with its zone) as a timestamp column."""
    return F.timestamp_micros(F.lit(literal_micros(value)))


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``origin_us + k * step_us`` for ``0 <= k <= last_k``.

    ``origin_us`` and ``last_k`` are columns: literals, or scalar subqueries over the data that
    Spark evaluates once per query. ``rows`` is the number of rows that the grid was laid over; it
    tells operators over how many tasks to spread them.
    """

    origin_us: Column
    step_us: int
    last_k: Column
    rows: int = 0

    @property
    def step_s(self) -> float:
        return self.step_us / US

    @property
    def end_us(self) -> Column:
        """Microseconds of the last grid time."""
        return self.origin_us + self.last_k * F.lit(self.step_us)

    def time_us(self, k: Column) -> Column:
        return self.origin_us + k * F.lit(self.step_us)

    def time(self, k: Column) -> Column:
        return to_timestamp_us(self.time_us(k))

    def ks(self) -> Column:
        """Array of all grid indexes, NULL for an empty grid."""
        return F.when(self.last_k >= 0, F.sequence(F.lit(0).cast("long"), self.last_k))

    def k_at_or_after(self, us: Column) -> Column:
        return ceil_div(us - self.origin_us, self.step_us)

    def k_at_or_before(self, us: Column) -> Column:
        return floor_div(us - self.origin_us, self.step_us)

    def ks_between(self, lo_us: Column, hi_us: Column) -> Column:
        """Array of grid indexes whose time lies in ``[lo_us, hi_us]``, or NULL when none.

        NULL explodes to no rows, so empty or reversed ranges never reach ``sequence``.
        """
        k_lo = F.greatest(self.k_at_or_after(lo_us), F.lit(0).cast("long"))
        k_hi = F.least(self.k_at_or_before(hi_us), self.last_k)
        return F.when(k_lo <= k_hi, F.sequence(k_lo, k_hi))


def grid_over(times: DataFrame, ts_col: str = "ts", step_s: int = 30,
              origin: dt.datetime | None = None) -> Grid:
    """Grid of ``step_s`` seconds from ``origin`` up to the latest ``ts_col`` of ``times``.

    Without an explicit origin, the grid starts at the UTC midnight of the earliest time. The
    two bounds are found by one aggregate over the time column and become literals, so every
    plan built on the grid folds them as constants.
    """
    step_us = int(step_s * US)
    row = times.select(F.min(micros(ts_col)).alias("lo"), F.max(micros(ts_col)).alias("hi"),
                       F.count(F.lit(1)).alias("rows")).first()
    lo, hi = row["lo"], row["hi"]
    if origin is None:
        origin_us = 0 if lo is None else (lo // DAY_US) * DAY_US
    else:
        origin_us = literal_micros(origin)
    last_k = -1 if hi is None else (hi - origin_us) // step_us
    return Grid(origin_us=F.lit(origin_us).cast("long"), step_us=step_us,
                last_k=F.lit(last_k).cast("long"), rows=row["rows"])


def grid_times(times: DataFrame, grid: Grid) -> DataFrame:
    """One row per grid time, ``eval_ts``; none if the grid is empty."""
    one = times.sparkSession.range(1)
    return (one.select(F.explode(grid.ks()).alias("k"))
            .select(grid.time(F.col("k")).alias("eval_ts")))
