"""Operators over instant vectors: rows of labels, ``eval_ts`` and ``value``.

Every aggregate groups by ``eval_ts`` plus labels, so it runs as a partial (map-side) and a final
hash aggregate; a group holds at most one row per series at one time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.functions.quantile import bucket_quantile, sorted_buckets

COMPARATORS = {
    "==": lambda v, k: v == k,
    "!=": lambda v, k: v != k,
    "<": lambda v, k: v < k,
    "<=": lambda v, k: v <= k,
    ">": lambda v, k: v > k,
    ">=": lambda v, k: v >= k,
}


def sum_by(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum over series per ``eval_ts`` and ``by``; empty input gives no row."""
    return vector.groupBy("eval_ts", *by).agg(F.sum("value").alias("value"))


def avg_by(vector: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean over series per ``eval_ts`` and ``by``."""
    return vector.groupBy("eval_ts", *by).agg(F.avg("value").alias("value"))


def histogram_quantile(buckets: DataFrame, qs: Sequence[float], by: Sequence[str] = (),
                       le: str = "le") -> DataFrame:
    """Quantiles ``qs`` of cumulative buckets grouped by ``eval_ts`` and ``by``.

    ``buckets`` has ``by``, ``eval_ts``, ``le`` and ``value``; each group holds one entry per
    bucket bound, so the collected array is bounded by the number of bounds.
    Returns ``eval_ts``, ``by``, ``q``, ``value``.
    """
    grouped = buckets.groupBy("eval_ts", *by).agg(sorted_buckets(le, "value").alias("_b"))
    return (grouped
            .select("eval_ts", *by, "_b",
                    F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
            .select("eval_ts", *by, "q", bucket_quantile(F.col("q"), F.col("_b")).alias("value")))


def vector_op(left: DataFrame, right: DataFrame, op: str, on: Sequence[str]) -> DataFrame:
    """One-to-one ``left op right`` between rows with equal ``on`` labels and ``eval_ts``.

    Unmatched rows drop out. Division by zero gives NULL.
    """
    keys = list(on) + ["eval_ts"]
    lv, rv = F.col("_l.value"), F.col("_r.value")
    value = {"-": lv - rv, "+": lv + rv, "*": lv * rv, "/": F.try_divide(lv, rv)}[op]
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = F.lit(True)
    for key in keys:
        cond = cond & F.col(f"_l.{key}").eqNullSafe(F.col(f"_r.{key}"))
    return lft.join(rgt, cond, "inner").select(*[F.col(f"_l.{k}").alias(k) for k in keys],
                                               value.alias("value"))


def or_default(vector: DataFrame, grid_times: DataFrame, default: float = 0.0) -> DataFrame:
    """``x or vector(default)`` for a label-less vector: the default where ``x`` has no row.

    Returns ``eval_ts``, ``value``, ``defaulted``. The grid is small (span / step rows).
    """
    return (grid_times.join(vector.select("eval_ts", F.col("value").alias("_x")), "eval_ts", "left")
            .select("eval_ts",
                    F.when(F.col("_x").isNull(), F.lit(float(default)))
                    .otherwise(F.col("_x")).alias("value"),
                    F.col("_x").isNull().alias("defaulted")))


def compare(vector: DataFrame, op: str, threshold: float) -> DataFrame:
    """Rows whose value passes ``value op threshold``. NaN and NULL never pass."""
    v = F.col("value")
    return vector.where(~F.isnan(v) & v.isNotNull() & COMPARATORS[op](v, F.lit(threshold)))


def scalar_op(value: Column, op: str, k: float, reverse: bool = False) -> Column:
    """``value op k`` (or ``k op value`` when ``reverse``)."""
    a, b = (F.lit(k), value) if reverse else (value, F.lit(k))
    return {"+": a + b, "-": a - b, "*": a * b, "/": F.try_divide(a, b)}[op]


def clamp_min(value: Column, floor: float) -> Column:
    """Raise values below ``floor`` to it; NULL stays NULL (unlike ``greatest``)."""
    return F.when(value < F.lit(floor), F.lit(floor)).otherwise(value)


REDUCERS = ("lastNotNull", "last", "mean", "max", "sum")


def reduce_series(vector: DataFrame, labels: Sequence[str],
                  end_ts: Column | None = None) -> DataFrame:
    """Each series of ``vector`` reduced over its whole range, one aggregate per series.

    ``lastNotNull`` is the value at the latest time whose value is neither NULL nor NaN; ``last``
    the value at the latest time with a row, or, given ``end_ts``, the value at ``end_ts`` (NULL
    when the series has none there); ``mean``, ``max`` and ``sum`` run over the values.
    """
    v = F.col("value")
    good = v.isNotNull() & ~F.isnan(v)
    last = (F.max_by(v, F.col("eval_ts")) if end_ts is None
            else F.max(F.when(F.col("eval_ts") == end_ts, v)))
    return vector.groupBy(*labels).agg(
        F.max_by(v, F.when(good, F.col("eval_ts"))).alias("lastNotNull"), last.alias("last"),
        F.avg(v).alias("mean"), F.max(v).alias("max"), F.sum(v).alias("sum"))
