"""Request-log operators: countable requests, counters, latency histograms, cumulative samples.

The service records each finished HTTP request under its route template (so label cardinality
stays bounded), skips its own metrics endpoint, and counts a request that sent no status as 500.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.functions.timegrid import US, ceil_div, floor_div, micros
from welltide.sources.tables import broadcast_if_small

# Upper bounds of the service's latency histogram buckets, in seconds; +Inf closes it.
LATENCY_BOUNDS = (0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
INF = float("inf")
UNMATCHED = "<unmatched>"
METRICS_PATH = "/metrics"
REQUESTS_TOTAL = "api_requests_total"
ERRORS_TOTAL = "api_request_errors_total"
LATENCY = "api_request_latency_seconds"
# Route tables are configuration: they are broadcast when they stay under this many rows.
MAX_BROADCAST_ROUTES = 100_000

LOG_KEYS = ["instance", "method", "endpoint", "status_code"]


def path_of(path: Column) -> Column:
    """The part of a logged path before its first ``?``."""
    return F.substring_index(path, "?", 1)


def _shape(segments: Column) -> Column:
    """``0`` for every fixed segment of a template, ``1`` for a name in braces."""
    return F.array_join(F.transform(segments, lambda s: s.rlike(r"^\{[^{}]+\}$").cast("int").cast("string")), "")


def _open_segments(segments: Column, shape: str) -> Column:
    """The segments as one text with those left out that ``shape`` leaves open; NULL if their number
    differs or an open one is empty."""
    parts = [F.lit("{}") if kind == "1" else F.get(segments, F.lit(i)) for i, kind in enumerate(shape)]
    filled = [F.get(segments, F.lit(i)) != "" for i, kind in enumerate(shape) if kind == "1"]
    return F.when(reduce(Column.__and__, filled, F.size(segments) == len(shape)), F.concat_ws("/", *parts))


def resolve_endpoint(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds ``endpoint``: the route template that matches the path before its first ``?``.

    Fixed segments must be equal (case, trailing slash and encoding all matter), and a name in
    braces such as ``{id}`` matches any text but the empty one. Of several templates, the one wins
    that has fixed text where they first differ, then the smaller one. A missing path or no match
    gives ``<unmatched>``.

    Templates with parameters at the same places have one shape. A path is looked up by a broadcast
    left join against the (configuration-sized) route table: once as a whole, and once for each
    shape with parameters.
    """
    segments = F.split("template", "/")
    templates = routes.select("template", _shape(segments).alias("shape")).distinct()
    shapes = sorted(r.shape for r in templates.where(F.col("shape").contains("1")).select("shape").distinct().collect())
    known = broadcast_if_small(templates.where(~F.col("shape").contains("1")).select(F.col("template").alias("_key0"), F.col("template").alias("_route0")),
                               MAX_BROADCAST_ROUTES)
    found = log.withColumn("_key0", path_of(F.col("path"))).join(known, "_key0", "left")
    for n, shape in enumerate(shapes, 1):
        one = templates.where(F.col("shape") == shape).groupBy(_open_segments(segments, shape).alias(f"_key{n}")).agg(F.min("template").alias(f"_route{n}"))
        found = (found.withColumn(f"_key{n}", _open_segments(F.split("_key0", "/"), shape))
                 .join(broadcast_if_small(one, MAX_BROADCAST_ROUTES), f"_key{n}", "left"))
    names = range(len(shapes) + 1)
    return found.select(*log.columns, F.coalesce(*[F.col(f"_route{n}") for n in names], F.lit(UNMATCHED)).alias("endpoint"))


def countable_requests(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct log rows of scope HTTP with their ``endpoint`` and ``status_code``, without scrapes of
    the metrics page. A missing status counts as 500."""
    http = log.where(F.col("scope_type") == "http").dropDuplicates()
    return (resolve_endpoint(http, routes).where(F.col("endpoint") != METRICS_PATH)
            .withColumn("status_code", F.coalesce(F.col("status"), F.lit(500)).cast("string")))


def normalize_requests(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Countable requests: HTTP scope only, endpoint resolved, metrics scrapes dropped.

    A missing status counts as 500 and becomes the text label ``status_code``. Repeated log rows
    (equal in every column) count once. Returns ``ts``, ``instance``, ``method``, ``endpoint``,
    ``status_code``, ``latency_s``.
    """
    return countable_requests(log, routes).select("ts", "instance", "method", "endpoint", "status_code", "latency_s")


def minute_of(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_micros(floor_div(micros(ts), 60 * US) * F.lit(60 * US))


def is_error(status_code: Column) -> Column:
    return status_code.cast("int") >= 400


def count_requests(requests: DataFrame, by: Sequence[str] = LOG_KEYS) -> DataFrame:
    """Requests per ``by`` and UTC minute. Returns ``by``, ``minute``, ``requests``."""
    return (requests.withColumn("minute", minute_of(F.col("ts")))
            .groupBy(*by, "minute").agg(F.count(F.lit(1)).alias("requests")))


def count_errors(requests: DataFrame, by: Sequence[str] = LOG_KEYS) -> DataFrame:
    """Error responses (status 400 and above) per ``by`` and minute; groups without errors have
    no row. Returns ``by``, ``minute``, ``errors``."""
    return (requests.where(is_error(F.col("status_code")))
            .withColumn("minute", minute_of(F.col("ts")))
            .groupBy(*by, "minute").agg(F.count(F.lit(1)).alias("errors")))


def bucket_counts(latency: Column, bounds: Sequence[float] = LATENCY_BOUNDS) -> list[Column]:
    """Aggregates: requests with ``latency <= le`` for each bound and ``+Inf``."""
    return [F.count_if(latency <= F.lit(le)).alias(f"_b{i}") for i, le in enumerate(bounds)] + [
        F.count(F.lit(1)).alias(f"_b{len(bounds)}")]


def _bucket_rows(bounds: Sequence[float]) -> Column:
    les = list(bounds) + [INF]
    return F.explode(F.array(*[
        F.struct(F.lit(float(le)).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
        for i, le in enumerate(les)]))


def latency_histogram(requests: DataFrame, by: Sequence[str] = ("instance", "method", "endpoint"),
                      bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Per ``by`` and minute, one row per bucket bound with the cumulative count, plus the group's
    latency sum and request count. Aggregates first, then emits the bound rows per group.
    Returns ``by``, ``minute``, ``le``, ``bucket_count``, ``latency_sum``, ``request_count``.
    """
    by = list(by)
    agg = (requests.withColumn("minute", minute_of(F.col("ts")))
           .groupBy(*by, "minute")
           .agg(*bucket_counts(F.col("latency_s"), bounds),
                F.sum("latency_s").alias("latency_sum"),
                F.count(F.lit(1)).alias("request_count")))
    return agg.select(*by, "minute", _bucket_rows(bounds).alias("_r"), "latency_sum",
                      "request_count").select(
        *by, "minute", F.col("_r.le").alias("le"), F.col("_r.bucket_count").alias("bucket_count"),
        "latency_sum", "request_count")


def _slot_of(ts: Column, step_us: int) -> Column:
    """Index of the first slot time (multiple of ``step``) at or after ``ts``."""
    return ceil_div(micros(ts), step_us)


def slot_counts(requests: DataFrame, step_s: int = 15, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Requests, bucket counts and latency sum per ``LOG_KEYS`` and slot."""
    return (requests.withColumn("slot", _slot_of(F.col("ts"), int(step_s * US)))
            .groupBy(*LOG_KEYS, "slot")
            .agg(F.count(F.lit(1)).alias("n"), *bucket_counts(F.col("latency_s"), bounds),
                 F.sum("latency_s").alias("lat_sum")))


def slot_increments(by_status: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Per-slot increments of every request series, in long form, from ``slot_counts``.

    Returns ``metric``, ``instance``, ``method``, ``endpoint``, ``status_code``, ``le``, ``slot``,
    ``inc``: requests and errors by status, and buckets, sum and count by endpoint. All histogram
    series of an endpoint get a row in every slot that has a request, so they start together.
    """
    les = list(bounds) + [INF]
    counters = by_status.select(
        "instance", "method", "endpoint", "status_code", "slot",
        F.explode(F.array(
            F.struct(F.lit(REQUESTS_TOTAL).alias("metric"), F.col("n").cast("double").alias("inc")),
            F.when(is_error(F.col("status_code")),
                   F.struct(F.lit(ERRORS_TOTAL).alias("metric"),
                            F.col("n").cast("double").alias("inc"))))).alias("_s")
    ).where(F.col("_s").isNotNull()).select(
        F.col("_s.metric").alias("metric"), "instance", "method", "endpoint", "status_code",
        F.lit(None).cast("double").alias("le"), "slot", F.col("_s.inc").alias("inc"))
    by_endpoint = (by_status.groupBy("instance", "method", "endpoint", "slot")
                   .agg(*[F.sum(f"_b{i}").alias(f"_b{i}") for i in range(len(les))],
                        F.sum("lat_sum").alias("lat_sum"), F.sum("n").alias("n")))
    hist = [F.struct(F.lit(f"{LATENCY}_bucket").alias("metric"), F.lit(float(le)).alias("le"),
                     F.col(f"_b{i}").cast("double").alias("inc")) for i, le in enumerate(les)]
    hist += [F.struct(F.lit(f"{LATENCY}_sum").alias("metric"), F.lit(None).cast("double")
                      .alias("le"), F.col("lat_sum").alias("inc")),
             F.struct(F.lit(f"{LATENCY}_count").alias("metric"), F.lit(None).cast("double")
                      .alias("le"), F.col("n").cast("double").alias("inc"))]
    histogram = by_endpoint.select("instance", "method", "endpoint", "slot",
                                   F.explode(F.array(*hist)).alias("_s")).select(
        F.col("_s.metric").alias("metric"), "instance", "method", "endpoint",
        F.lit("").alias("status_code"), F.col("_s.le").alias("le"), "slot",
        F.col("_s.inc").alias("inc"))
    return counters.unionByName(histogram)


def cumulative_samples(increments: DataFrame, last_slot: Column, step_s: int = 15) -> DataFrame:
    """Running totals a scrape at every slot time would see, from each series' first increment
    to ``last_slot``; idle slots repeat the last total and no zero precedes the first increment.

    A window per series (bounded by the number of slots) gives the running total at slots with
    increments; each of those rows is then expanded over the idle slots up to the next one.
    Returns ``metric``, ``instance``, ``method``, ``endpoint``, ``status_code``, ``le``, ``ts``,
    ``value``.
    """
    series = ["metric", "instance", "method", "endpoint", "status_code", "le"]
    w = Window.partitionBy(*series).orderBy("slot")
    running = (increments
               .withColumn("value", F.sum("inc").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_next", F.lead("slot").over(w)))
    until = F.coalesce(F.col("_next") - 1, last_slot)
    step_us = int(step_s * US)
    return (running.select(*series, "value", F.explode(F.sequence(F.col("slot"), until))
                           .alias("_slot"))
            .select(*series, F.timestamp_micros(F.col("_slot") * F.lit(step_us)).alias("ts"),
                    "value"))

