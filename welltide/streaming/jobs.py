"""Streaming jobs. Each ``run_*`` function runs its query to the end of the available input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions.quantile import bucket_quantile
from welltide.operators import forecast as fc
from welltide.operators import request_metrics as rm

WATERMARK_DELAY = "1 minute"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Table ``name`` in ``folder`` read as a stream. ``name.parquet`` and ``name-*.parquet`` may each
    be a file or a folder of files; files added later are picked up by later micro-batches."""
    path = f"{folder.rstrip('/')}/{{{name},{name}-*}}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def folder_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every parquet file below ``path`` read as a stream with ``schema``."""
    return spark.readStream.schema(schema).parquet(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def forecast_stream(requests: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True):
    """Validate and expand forecast requests as they arrive.

    A request id is kept once across all batches (deduplication state lives in the checkpoint).
    Each micro-batch writes its rejects and its forecast rows into partitions named by batch id,
    overwriting only those partitions, so a batch replayed after a failure rewrites its own
    output instead of adding to it.
    """
    validated = fc.classify_forecast_requests(requests.dropDuplicates(["request_id"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged = lambda df: df.withColumn("batch_id", F.lit(batch_id))
        (tagged(batch.where(F.col("status") != fc.OK)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{out}/rejects"))
        (tagged(fc.linear_forecast(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{out}/forecast"))
        batch.unpersist()

    writer = (validated.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def _http_requests(log: DataFrame, routes: DataFrame, delay: str) -> DataFrame:
    """Watermarked, deduplicated, normalized requests of a log stream.

    Spark evaluates filters that do not involve the event time before the watermark, so only
    HTTP rows move it on; metrics scrapes do, as they are dropped only after route resolution.
    """
    marked = log.withWatermark("ts", delay)
    http = marked.where(F.col("scope_type") == "http").dropDuplicates(
        ["ts", "instance", "scope_type", "method", "path", "status", "latency_s"])
    resolved = rm.resolve_endpoint(http, routes).where(F.col("endpoint") != rm.METRICS_PATH)
    return resolved.select(
        "ts", "instance", "method", "endpoint",
        F.coalesce(F.col("status"), F.lit(500)).cast("string").alias("status_code"), "latency_s")


def request_metric_windows(log: DataFrame, routes: DataFrame, slot: str = "15 seconds",
                           delay: str = WATERMARK_DELAY,
                           bounds: Sequence[float] = rm.LATENCY_BOUNDS) -> DataFrame:
    """Requests, latency sum and cumulative bucket counts per tumbling slot and series."""
    requests = _http_requests(log, routes, delay)
    agg = (requests.groupBy(F.window("ts", slot).alias("w"), *rm.LOG_KEYS)
           .agg(F.count(F.lit(1)).alias("requests"), F.sum("latency_s").alias("latency_sum"),
                *rm.bucket_counts(F.col("latency_s"), bounds)))
    return agg.select(F.col("w.start").alias("window_start"), *rm.LOG_KEYS, "requests",
                      "latency_sum",
                      F.array(*[F.col(f"_b{i}") for i in range(len(bounds) + 1)]).alias("buckets"))


def stream_request_metrics(log: DataFrame, routes: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True, **options):
    """Tumbling-slot request metrics appended to a parquet table once each slot closes."""
    windows = request_metric_windows(log, routes, **options)
    writer = (windows.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def kpi_windows(log: DataFrame, routes: DataFrame, width: str = "5 minutes",
                slide: str = "30 seconds", width_s: float = 300.0, floor: float = 1.0,
                delay: str = WATERMARK_DELAY,
                bounds: Sequence[float] = rm.LATENCY_BOUNDS) -> DataFrame:
    """Throughput, error ratio and latency quantiles per sliding window, overall (endpoint '')
    and per endpoint.

    Requests are counted in slots as wide as a slide first. Only those counts are repeated, for the
    windows that hold them and for the overall key.
    """
    requests = _http_requests(log, routes, delay)
    five = F.col("status_code").startswith("5")
    slots = (requests.groupBy(F.window("ts", slide).alias("slot"), "endpoint")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(five).alias("n5"),
                  *rm.bucket_counts(F.col("latency_s"), bounds)))
    counts = ["n", "n5", *[f"_b{i}" for i in range(len(bounds) + 1)]]
    keyed = slots.select("slot", *counts, F.explode(F.array(F.lit(""), F.col("endpoint"))).alias("key"))
    agg = (keyed.groupBy(F.window(F.window_time("slot"), width, slide).alias("w"), "key")
           .agg(*[F.sum(c).alias(c) for c in counts]))
    les = list(bounds) + [rm.INF]
    buckets = F.array(*[F.struct(F.lit(float(le)).alias("le"),
                                 F.col(f"_b{i}").cast("double").alias("value"))
                        for i, le in enumerate(les)])
    rps = F.col("n") / F.lit(width_s)
    ratio = F.when(F.col("key") == "", (F.col("n5") / F.lit(width_s))
                   / F.when(rps < floor, F.lit(floor)).otherwise(rps))
    return agg.select(F.col("w.end").alias("window_end"), F.col("key").alias("endpoint"),
                      rps.alias("requests_per_s"), ratio.alias("error_ratio"),
                      *[bucket_quantile(q, buckets).alias(n)
                        for q, n in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99"))])


def stream_kpis(log: DataFrame, routes: DataFrame, out: str, checkpoint: str,
                available_now: bool = True, **options):
    """Sliding-window KPIs appended to a parquet table once each window closes."""
    writer = (kpi_windows(log, routes, **options).writeStream.format("parquet")
              .outputMode("append").option("path", out).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
