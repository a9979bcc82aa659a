"""Operators over labelled metric samples: selection, as-of lookups, range windows and rates.

A series is one combination of ``SERIES_LABELS``; ``le`` may be NULL and NULLs group together.
Rows equal in the series labels and ``ts`` are copies and count once. Every operator partitions
by series, so a window holds at most one series' samples, which is bounded by its time span
divided by the scrape interval, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.timegrid import US, Grid, micros

SERIES_LABELS = ["metric", "job", "instance", "method", "endpoint", "status_code", "cpu", "mode",
                 "le"]
SAMPLE_COLUMNS = SERIES_LABELS + ["ts", "value"]
BIG_US = 2 ** 62
ROWS_PER_TASK = 500_000


def full_match(column: str, pattern: str) -> Column:
    """Regular expression that must match the whole value, as label matchers do."""
    return F.col(column).rlike(f"\\A(?:{pattern})\\z")


def select_series(samples: DataFrame, metric: str | None = None,
                  eq: dict[str, str] | None = None,
                  regex: dict[str, str] | None = None) -> DataFrame:
    """Samples of ``metric`` whose labels pass every ``=`` and ``=~`` matcher (ANDed)."""
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == metric)
    for name, value in (eq or {}).items():
        cond = cond & (F.col(name) == value)
    for name, pattern in (regex or {}).items():
        cond = cond & full_match(name, pattern)
    return samples.where(cond)


def _by_series(labels: Sequence[str]) -> Window:
    return Window.partitionBy(*labels).orderBy("ts")


def _text_keys(samples: DataFrame, labels: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Floating-point labels (``le``) as their exact text, while they serve as keys.

    Spark normalizes floating-point keys (NaN, -0.0) differently in windows and aggregates, which
    hides that a window's partitioning already groups an aggregate's keys and costs a second
    shuffle. Text keys keep one shuffle per operator; ``_restore`` casts them back.
    """
    floats = [f.name for f in samples.schema.fields
              if f.name in labels and f.dataType.typeName() in ("double", "float")]
    for name in floats:
        samples = samples.withColumn(name, F.col(name).cast("string"))
    return samples, floats


def _collapse_copies(samples: DataFrame, labels: Sequence[str], grid: Grid) -> DataFrame:
    """One row per series and ``ts``, with whole series in tasks of about ``ROWS_PER_TASK`` samples.

    Samples are small on disk and large in memory, so neither the size of their files nor that of
    their shuffle says how many fit into a task; their number does. The windows and aggregates after
    this step keep its partitions. Copies meet in a hash aggregate, where they take the room of one
    sample, before any window.
    """
    tasks = max(samples.sparkSession.sparkContext.defaultParallelism, -(-grid.rows // ROWS_PER_TASK))
    return samples.repartition(tasks, *labels).dropDuplicates([*labels, "ts"])


def _restore(df: DataFrame, floats: list[str]) -> DataFrame:
    for name in floats:
        df = df.withColumn(name, F.col(name).cast("double"))
    return df


def instant(samples: DataFrame, grid: Grid, lookback_s: float = 300,
            labels: Sequence[str] = SERIES_LABELS) -> DataFrame:
    """As-of join of each series to the grid: the latest sample in ``[t - lookback, t]``.

    A sample is the latest one for the grid times from its own ``ts`` up to just before the next
    sample, and at most ``lookback`` after it. Each sample is expanded to exactly those grid times,
    so no join is needed. Copies of a sample end up covering an empty range except one.

    Returns ``labels``, ``eval_ts``, ``sample_ts``, ``value``.
    """
    labels = list(labels)
    samples, floats = _text_keys(samples, labels)
    samples = _collapse_copies(samples, labels, grid)
    w = _by_series(labels)
    us = micros("ts")
    next_us = F.lead(us).over(w)
    hi = F.least(us + F.lit(int(lookback_s * US)), F.coalesce(next_us - 1, F.lit(BIG_US)))
    return _restore(samples
                    .select(*labels, "ts", "value", grid.ks_between(us, hi).alias("ks"))
                    .select(*labels, F.explode("ks").alias("k"), F.col("ts").alias("sample_ts"),
                            "value")
                    .select(*labels, grid.time(F.col("k")).alias("eval_ts"), "sample_ts",
                            "value"), floats)


def _without_copies(samples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Drops copies with a window on the series order, keeping the series partitioning."""
    w = _by_series(labels)
    us = micros("ts")
    return (samples.withColumn("_prev_us", F.lag(us).over(w))
            .where(F.col("_prev_us").isNull() | (F.col("_prev_us") != us))
            .drop("_prev_us"))


def range_window(samples: DataFrame, grid: Grid, width_s: float,
                 labels: Sequence[str] = SERIES_LABELS) -> DataFrame:
    """Samples of each series in each trailing window ``[t - width, t]``, both ends included.

    Each sample is fanned out to the ``width / step`` grid times whose window holds it.
    Returns ``labels``, ``eval_ts``, ``ts``, ``value``.
    """
    labels = list(labels)
    samples, floats = _text_keys(samples, labels)
    samples = _collapse_copies(samples, labels, grid)
    us = micros("ts")
    return _restore(_without_copies(samples, labels)
                    .select(*labels, "ts", "value",
                            grid.ks_between(us, us + F.lit(int(width_s * US))).alias("ks"))
                    .select(*labels, F.explode("ks").alias("k"), "ts", "value")
                    .select(*labels, grid.time(F.col("k")).alias("eval_ts"), "ts", "value"),
                    floats)


def counter_resets(samples: DataFrame, labels: Sequence[str] = SERIES_LABELS) -> DataFrame:
    """Samples without copies, with ``resets``: the running sum of the values before each decrease.

    The increase of a counter between two samples of a window is then
    ``(v_last - v_first) + (resets_last - resets_first)``: a reset before the window appears in
    both running sums and cancels out.
    """
    labels = list(labels)
    w = _by_series(labels)
    us = micros("ts")
    prev_v = F.lag("value").over(w)
    marked = (samples.select(*labels, "ts", "value")
              .withColumn("_prev_us", F.lag(us).over(w))
              .withColumn("_drop", F.when((F.col("value") < prev_v) & ~F.isnan(prev_v), prev_v).otherwise(F.lit(0.0))))
    running = F.sum("_drop").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.withColumn("resets", running)
            .where(F.col("_prev_us").isNull() | (F.col("_prev_us") != us))
            .drop("_prev_us", "_drop"))


def rate(samples: DataFrame, grid: Grid, width_s: float,
         labels: Sequence[str] = SERIES_LABELS) -> DataFrame:
    """Per-second increase of each counter series over ``[t - width, t]``.

    Counter resets are corrected and the increase is extrapolated towards the window edges:
    ``delta = last - first`` plus the value before every decrease; an edge gap of at least
    1.1 average sample intervals becomes half an interval; the start is not extrapolated below
    zero; ``rate = delta * (span + head + tail) / span / width``. Fewer than two samples give no
    row. Each sample joins the ``width / step`` windows that hold it and one partial aggregate
    per (series, window) finishes the job.

    Returns ``labels``, ``eval_ts``, ``value``.
    """
    labels = list(labels)
    samples, floats = _text_keys(samples, labels)
    samples = _collapse_copies(samples, labels, grid)
    width_us = int(width_s * US)
    us = micros("ts")
    fanned = (counter_resets(samples, labels)
              .select(*labels, us.alias("us"), "value", "resets",
                      F.explode(grid.ks_between(us, us + F.lit(width_us))).alias("k")))
    agg = (fanned.groupBy(*labels, "k")
           .agg(F.count(F.lit(1)).alias("n"),
                F.min("us").alias("t_first"), F.max("us").alias("t_last"),
                F.min_by("value", "us").alias("v_first"), F.max_by("value", "us").alias("v_last"),
                F.min_by("resets", "us").alias("r_first"), F.max_by("resets", "us").alias("r_last"))
           .where(F.col("n") >= 2))
    t_us = grid.time_us(F.col("k"))
    delta = (F.col("v_last") - F.col("v_first")) + (F.col("r_last") - F.col("r_first"))
    span = (F.col("t_last") - F.col("t_first")) / F.lit(US)
    avg_gap = span / (F.col("n") - 1)
    threshold = avg_gap * 1.1
    head = (F.col("t_first") - (t_us - F.lit(width_us))) / F.lit(US)
    tail = (t_us - F.col("t_last")) / F.lit(US)
    head = F.when(head >= threshold, avg_gap / 2).otherwise(head)
    to_zero = span * (F.col("v_first") / F.col("delta"))
    head = F.when((F.col("delta") > 0) & (F.col("v_first") >= 0) & (to_zero < head),
                  to_zero).otherwise(head)
    tail = F.when(tail >= threshold, avg_gap / 2).otherwise(tail)
    factor = ((span + head) + tail) / span / F.lit(float(width_s))
    return _restore(agg.withColumn("delta", delta)
                    .select(*labels, grid.time(F.col("k")).alias("eval_ts"),
                            (F.col("delta") * factor).alias("value")), floats)


def avg_over_time(samples: DataFrame, grid: Grid, width_s: float,
                  labels: Sequence[str] = SERIES_LABELS) -> DataFrame:
    """Plain mean of each series' samples in ``[t - width, t]``; no sample, no row.

    Wide windows would fan each sample out to ``width / step`` grid times, so the mean is taken
    as a difference of running counts and sums instead: the running totals through the latest
    sample at or before ``t``, minus those through the latest sample before ``t - width``. Each
    sample is expanded only to the grid times for which it is one of those two edges. NaN and
    infinite values are counted beside the sum of the others, so they leave the mean again when
    they leave the window.

    Returns ``labels``, ``eval_ts``, ``value``.
    """
    labels = list(labels)
    samples, floats = _text_keys(samples, labels)
    samples = _collapse_copies(samples, labels, grid)
    width_us = int(width_s * US)
    w = Window.partitionBy(*labels).orderBy("us")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copy = F.coalesce(F.lag("us").over(w) == F.col("us"), F.lit(False))
    prefixed = (samples.select(*labels, micros("ts").alias("us"), "value")
                .withColumn("_copy", copy)
                .withColumn("_next", F.lead("us").over(w)))
    value, inf = F.col("value"), float("inf")
    odd = F.isnan(value) | (F.abs(value) == inf)
    totals = {"cnt": F.lit(1), "sm": F.when(odd, 0.0).otherwise(value),
              "nans": F.isnan(value).cast("int"), "highs": (value == inf).cast("int"),
              "lows": (value == -inf).cast("int")}
    prefixed = prefixed.select("*", *[F.sum(F.when(~F.col("_copy"), x).otherwise(0)).over(upto).alias(c)
                                      for c, x in totals.items()])
    upper_ks = grid.ks_between(
        F.col("us"), F.least(F.coalesce(F.col("_next") - 1, F.lit(BIG_US)),
                             F.col("us") + F.lit(width_us)))
    lower_ks = F.when(F.col("_next").isNotNull(), grid.ks_between(
        F.col("us") + F.lit(width_us + 1), F.col("_next") + F.lit(width_us)))
    tagged = F.concat(
        F.transform(F.coalesce(upper_ks, F.array().cast("array<long>")),
                    lambda k: F.struct(k.alias("k"), F.lit(0).alias("side"))),
        F.transform(F.coalesce(lower_ks, F.array().cast("array<long>")),
                    lambda k: F.struct(k.alias("k"), F.lit(1).alias("side"))))
    fanned = prefixed.select(*labels, *totals, F.explode(tagged).alias("_e")).select(
        *labels, *totals, F.col("_e.k").alias("k"), F.col("_e.side").alias("side"))
    upper_side = F.col("side") == 0
    edges = (fanned.groupBy(*labels, "k")
             .agg(*[F.max(F.when(upper_side, F.col(c))).alias(f"{c}_up") for c in totals],
                  *[F.max(F.when(~upper_side, F.col(c))).alias(f"{c}_lo") for c in totals]))
    within = {c: F.col(f"{c}_up") - F.coalesce(F.col(f"{c}_lo"), F.lit(0)) for c in totals}
    mean = (F.when((within["nans"] > 0) | ((within["highs"] > 0) & (within["lows"] > 0)), float("nan"))
            .when(within["highs"] > 0, inf).when(within["lows"] > 0, -inf)
            .otherwise(within["sm"] / within["cnt"]))
    return _restore(edges.where(F.col("cnt_up").isNotNull() & (within["cnt"] > 0))
                    .select(*labels, grid.time(F.col("k")).alias("eval_ts"), mean.alias("value")),
                    floats)


def counter_total(samples: DataFrame, metric: str, endpoints: Sequence[str]) -> DataFrame:
    """Total of counter ``metric`` per endpoint in each snapshot (distinct ``instance, ts``),
    0 where the snapshot has none, and the change since the instance's previous snapshot.

    Rows of other series only tell that there was a snapshot, so they are blanked and collapse before
    the shuffle, together with copies. The change is a lag over each instance's snapshots. Returns
    ``instance``, ``ts``, ``endpoint``, ``total``, ``change``.
    """
    counted = (F.col("metric") == metric) & F.col("endpoint").isin(*endpoints)
    others = [c for c in SERIES_LABELS + ["value"] if c != "instance"]
    kept = (samples.select("instance", "ts", *[F.when(counted, F.col(c)).alias(c) for c in others])
            .dropDuplicates(SERIES_LABELS + ["ts"]))
    totals = kept.groupBy("instance", "ts").agg(*[
        F.coalesce(F.sum(F.when(F.col("endpoint") == e, F.col("value"))), F.lit(0.0)).alias(f"_e{i}")
        for i, e in enumerate(endpoints)])
    long = totals.select("instance", "ts", F.explode(F.array(*[
        F.struct(F.lit(e).alias("endpoint"), F.col(f"_e{i}").alias("total"))
        for i, e in enumerate(endpoints)])).alias("_t")).select(
        "instance", "ts", F.col("_t.endpoint").alias("endpoint"), F.col("_t.total").alias("total"))
    w = Window.partitionBy("instance", "endpoint").orderBy("ts")
    return long.withColumn("change", F.col("total") - F.lag("total").over(w))
