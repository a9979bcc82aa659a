"""Request-log jobs over a table folder: countable requests, counters and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions.urls import query_parameter
from welltide.operators import request_metrics as rm
from welltide.session import new_run_dir
from welltide.sources.store import materialize, utc_day, write_table
from welltide.sources.tables import read_table

SCRAPE_INTERVAL_S = 15
FORECAST_ENDPOINT = "/api/v1/forecast"


def normalized_log(spark: SparkSession, base: str) -> DataFrame:
    return rm.normalize_requests(read_table(spark, base, "request_log"),
                                 read_table(spark, base, "routes"))


def normalize_request_log(spark: SparkSession, base: str) -> DataFrame:
    return normalized_log(spark, base)


def count_requests(spark: SparkSession, base: str) -> DataFrame:
    return rm.count_requests(normalized_log(spark, base))


def count_errors(spark: SparkSession, base: str) -> DataFrame:
    return rm.count_errors(normalized_log(spark, base))


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    return rm.latency_histogram(normalized_log(spark, base))


def request_metric_samples(requests: DataFrame, step_s: int = SCRAPE_INTERVAL_S) -> DataFrame:
    """Cumulative counter and histogram samples at every scrape slot, per instance. The log is read
    once, into a table of counts per slot, which gives the last slot and both kinds of series."""
    counts = materialize(rm.slot_counts(requests, step_s), "request-slots")
    last_slot = F.lit(counts.agg(F.max("slot")).first()[0]).cast("long")
    samples = rm.cumulative_samples(rm.slot_increments(counts), last_slot, step_s)
    return samples.select("metric", "instance",
                          F.coalesce(F.col("method"), F.lit("")).alias("method"),
                          "endpoint", "status_code", "le", "ts", "value")


def request_metrics_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the samples a scrape every 15 s would have seen; returns the written table."""
    out = out or new_run_dir(spark, "request_metrics_batch")
    write_table(request_metric_samples(normalized_log(spark, base)), f"{out}/samples")
    return spark.read.parquet(f"{out}/samples")


def endpoint_requests(spark: SparkSession, base: str, routes: DataFrame | None = None) -> DataFrame:
    """Every logged path with its route template and number of requests. ``routes`` replaces the route
    table. Paths are counted first, so each is resolved once."""
    log = read_table(spark, base, "request_log").where(F.col("scope_type") == "http").dropDuplicates()
    paths = log.groupBy(rm.path_of(F.col("path")).alias("path")).agg(F.count("*").alias("requests"))
    routes = read_table(spark, base, "routes") if routes is None else routes
    return rm.resolve_endpoint(paths, routes).select("path", "endpoint", "requests")


def well_usage(spark: SparkSession, base: str) -> DataFrame:
    """Forecast calls per UTC day and requested well, and how many were answered with status 200. Wells
    that aren't in the catalogue, an empty id and a missing one have rows of their own."""
    log = read_table(spark, base, "request_log").where(rm.path_of(F.col("path")) == FORECAST_ENDPOINT)
    calls = rm.countable_requests(log, read_table(spark, base, "routes")).where(F.col("endpoint") == FORECAST_ENDPOINT)
    counted = (calls.select(utc_day(F.col("ts")).alias("day"), query_parameter(F.col("path"), "id_well").alias("id_well"), "status_code")
               .groupBy("day", "id_well").agg(F.count("*").alias("calls"), F.count_if(F.col("status_code") == "200").alias("answered")))
    wells = read_table(spark, base, "wells").select("id_well", "field", "asset", F.lit(True).alias("known"))
    return counted.join(wells, "id_well", "left").select(
        "day", "id_well", F.coalesce("known", F.lit(False)).alias("in_catalogue"), "field", "asset", "calls", "answered")
