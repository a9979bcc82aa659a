"""Time-series jobs over the samples of a table folder, on the 30-second evaluation grid.

The grid runs from the UTC midnight of the first sample, every 30 s, up to the latest sample.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions.bands import MEMORY_STEPS, SERVICE_STATUS_STEPS, threshold_band
from welltide.functions.timegrid import US, Grid, floor_div, grid_over, grid_times, micros, utc_literal
from welltide.operators import rollup
from welltide.operators import series as ts_ops
from welltide.operators import targets as targets_op
from welltide.operators import vectors as vec
from welltide.operators.alerts import alert_states as alert_states_op
from welltide.operators.alerts import no_data as no_data_op
from welltide.plans import kpis
from welltide.session import new_run_dir
from welltide.sources import exposition as expo
from welltide.sources.store import (DAY_COLUMN, apply_retention, merge_into_store, path_exists, read_store,
                                    replace_rows, utc_day, write_table)
from welltide.sources.tables import read_table

EVAL_STEP_S = 30
LOW_MEMORY_BYTES = 157_286_400
DEBUG_ENDPOINT = "/api/v1/_debug/error"
COUNTED_ENDPOINTS = ("/api/v1/forecast", "/api/v1/wells")
SAMPLE_COLUMNS = ts_ops.SAMPLE_COLUMNS


# Evaluation times count from here unless a job is given its own start.
GRID_ORIGIN = dt.datetime(2026, 3, 2)
LOOKBACK = dt.timedelta(days=1, minutes=10)


def samples_and_grid(spark: SparkSession, base: str, start: dt.datetime | None = None,
                     end: dt.datetime | None = None) -> tuple[DataFrame, Grid]:
    """The samples and their evaluation grid, from ``start`` (UTC) to the latest sample.

    With ``start`` or ``end`` only that range is evaluated, and only its samples and those of the
    longest window before it are read.
    """
    samples = read_table(spark, base, "samples")
    if start is not None:
        samples = samples.where(F.col("ts") >= utc_literal(start - LOOKBACK))
    if end is not None:
        samples = samples.where(F.col("ts") <= utc_literal(end))
    return samples, grid_over(samples, "ts", EVAL_STEP_S, start or GRID_ORIGIN)


def eval_grid(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return grid_times(samples, grid)


def select_series(spark: SparkSession, base: str) -> DataFrame:
    """Distinct 5xx request-counter samples."""
    samples = read_table(spark, base, "samples")
    sel = ts_ops.select_series(samples, "api_requests_total", regex={"status_code": "5.."})
    return sel.dropDuplicates()


def instant(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return kpis.up_instant(samples, grid, job=None).select("job", "instance", "eval_ts",
                                                            "sample_ts", "value")


def range_window(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return ts_ops.range_window(ts_ops.select_series(samples, "up"), grid, 60).select(
        "job", "instance", "eval_ts", "ts", "value")


def rate(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return kpis.request_rates(samples, grid).select("job", "instance", "method", "endpoint",
                                                    "status_code", "eval_ts", "value")


def avg_over_time(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return ts_ops.avg_over_time(ts_ops.select_series(samples, "up"), grid, 86_400).select(
        "job", "instance", "eval_ts", "value")


def sum_by(spark: SparkSession, base: str) -> DataFrame:
    """Number of targets up per job."""
    samples, grid = samples_and_grid(spark, base)
    return vec.sum_by(kpis.up_instant(samples, grid, job=None), ("job",)).select(
        "eval_ts", "job", "value")


def avg_by(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return kpis.cpu_mode_rates(samples, grid, job=None).select("eval_ts", "instance", "mode",
                                                               "value")


def histogram_quantile(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime latency quantiles per instance and endpoint from instant bucket values."""
    samples, grid = samples_and_grid(spark, base)
    buckets = ts_ops.instant(ts_ops.select_series(samples, "api_request_latency_seconds_bucket"),
                             grid, kpis.LOOKBACK_S)
    summed = vec.sum_by(buckets, ("instance", "endpoint", "le"))
    return vec.histogram_quantile(summed, (0.5, 0.95, 0.99), ("instance", "endpoint")).select(
        "eval_ts", "instance", "endpoint", "q", "value")


def vector_op(spark: SparkSession, base: str) -> DataFrame:
    """Used host memory in bytes: instant total minus instant available, series by series."""
    samples, grid = samples_and_grid(spark, base)
    inst = lambda m: ts_ops.instant(ts_ops.select_series(samples, m), grid, kpis.LOOKBACK_S)
    on = [c for c in ts_ops.SERIES_LABELS if c != "metric"]
    return vec.vector_op(inst(kpis.MEM_TOTAL), inst(kpis.MEM_AVAILABLE), "-", on).select(
        "eval_ts", "job", "instance", "value")


def or_default(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    errors = ts_ops.instant(ts_ops.select_series(samples, "api_request_errors_total",
                                                 eq={"endpoint": DEBUG_ENDPOINT}),
                            grid, kpis.LOOKBACK_S)
    return vec.or_default(vec.sum_by(errors), grid_times(samples, grid), 0.0)


def low_memory(samples: DataFrame, grid: Grid) -> DataFrame:
    available = ts_ops.instant(ts_ops.select_series(samples, kpis.MEM_AVAILABLE), grid,
                               kpis.LOOKBACK_S)
    return vec.compare(available, "<", float(LOW_MEMORY_BYTES)).select(
        "eval_ts", "job", "instance", "value")


def compare(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return low_memory(samples, grid)


def alert_states(spark: SparkSession, base: str) -> DataFrame:
    """Low-memory hosts held one minute."""
    samples, grid = samples_and_grid(spark, base)
    return alert_states_op(low_memory(samples, grid), ["job", "instance"], grid, 60).select(
        "job", "instance", "eval_ts", "value", "active_at", "state")


def no_data(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    return no_data_op(kpis.up_instant(samples, grid), grid_times(samples, grid))


def scalar_op(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    up = kpis.up_instant(samples, grid, job=None)
    v = F.col("value")
    return up.select("eval_ts", "job", "instance", vec.scalar_op(v, "*", 100).alias("times_100"),
                     vec.scalar_op(v, "-", 100, reverse=True).alias("hundred_minus"))


def clamp_min(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    total = vec.sum_by(kpis.request_rates(samples, grid))
    return total.select("eval_ts", vec.clamp_min(F.col("value"), 1.0).alias("value"))


def reduce_series(spark: SparkSession, base: str) -> DataFrame:
    """Reducers of instant ``up`` per target over the whole grid."""
    samples, grid = samples_and_grid(spark, base)
    up = kpis.up_instant(samples, grid, job=None)
    reduced = vec.reduce_series(up, ("job", "instance"), end_ts=grid.time(grid.last_k))
    return reduced.select("job", "instance", F.col("lastNotNull").alias("last_not_null"),
                          "last", "mean", "max", "sum")


def threshold_band_query(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    mem = kpis.kpi_memory_percent(samples, grid)
    return mem.select("eval_ts", "instance", "value",
                      threshold_band(F.col("value"), MEMORY_STEPS).alias("band"))


def map_values_query(spark: SparkSession, base: str) -> DataFrame:
    samples, grid = samples_and_grid(spark, base)
    status = kpis.kpi_service_status(samples, grid)
    return status.select("eval_ts", "instance", "value", "text",
                         threshold_band(F.col("value"), SERVICE_STATUS_STEPS).alias("color"))


def scrape_health(spark: SparkSession, base: str) -> DataFrame:
    """``up`` per target and 15-second slot from the probe's attempts."""
    scrapes = read_table(spark, base, "scrapes")
    return targets_op.scrape_health(scrapes, read_table(spark, base, "targets"),
                                    grid_over(scrapes, "ts", 15, GRID_ORIGIN))


def probe_uptime(spark: SparkSession, base: str, window_s: float = 86_400) -> DataFrame:
    """Percentage of 15-second slots in the trailing window in which the probe reached each
    target, at every 30-second grid time of the scrape log.

    The probe's record is independent of the stored ``up`` samples, so this uptime can be set
    beside the KPI computed from the samples. Each slot's health is a sample at the slot's end, when it is known;
    the mean over ``[t - window, t]`` uses the same prefix-sum plan as the 24-hour KPI.
    """
    scrapes = read_table(spark, base, "scrapes")
    health = targets_op.scrape_health(scrapes, read_table(spark, base, "targets"),
                                      grid_over(scrapes, "ts", 15, GRID_ORIGIN))
    as_samples = health.select("job", "instance", (F.col("slot_start") + F.expr("INTERVAL 15 SECONDS")).alias("ts"),
                               F.col("up").cast("double").alias("value"))
    mean = ts_ops.avg_over_time(as_samples, grid_over(scrapes, "ts", EVAL_STEP_S, GRID_ORIGIN), window_s,
                                ["job", "instance"])
    return mean.select("eval_ts", "job", "instance", (F.lit(100.0) * F.col("value")).alias("value"))


def attach_target_labels(spark: SparkSession, base: str) -> DataFrame:
    """Distinct samples with the static labels of their target."""
    samples = read_table(spark, base, "samples").dropDuplicates()
    return targets_op.attach_target_labels(samples, read_table(spark, base, "targets"))


def counter_total(spark: SparkSession, base: str,
                  endpoints: tuple[str, ...] = COUNTED_ENDPOINTS) -> DataFrame:
    """Request counter total per endpoint in each API snapshot, and its change."""
    samples = read_table(spark, base, "samples").where(F.col("job") == kpis.API_JOB)
    return ts_ops.counter_total(samples, "api_requests_total", endpoints)


def samples_merge(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Upsert the samples into a store partitioned by UTC day; returns the store's rows."""
    store = store or f"{new_run_dir(spark, 'samples_merge')}/store"
    samples = read_table(spark, base, "samples")
    merge_into_store(spark, samples, store, ts_ops.SERIES_LABELS + ["ts"])
    return read_store(spark, store).select(*SAMPLE_COLUMNS)


def samples_retention(spark: SparkSession, base: str, store: str | None = None,
                      keep_days: int = 15, as_of: dt.datetime | None = None) -> DataFrame:
    """Keep the last ``keep_days`` days of the store, up to ``as_of`` (UTC) or its latest sample."""
    store = store or f"{new_run_dir(spark, 'samples_retention')}/store"
    merge_into_store(spark, read_table(spark, base, "samples"), store,
                     ts_ops.SERIES_LABELS + ["ts"])
    apply_retention(spark, store, None if as_of is None else utc_literal(as_of), keep_days)
    return read_store(spark, store).select(*SAMPLE_COLUMNS)


def update_rollup(samples: DataFrame, store: str) -> None:
    """Take ``samples`` into the table of hourly values at ``store``. Hours without samples stay as they
    are, and so does an hour that was stored with more samples than are left."""
    spark = samples.sparkSession
    hours = rollup.hourly_values(samples).withColumn(DAY_COLUMN, utc_day(F.col("hour")))
    days = [r[0] for r in samples.select(utc_day(F.col("ts"))).distinct().collect()]
    touched = F.col(DAY_COLUMN).isin(days)
    if path_exists(spark, store):
        hours = rollup.fuller_hours(hours.unionByName(spark.read.schema(hours.schema).parquet(store).where(touched)))
    replace_rows(hours, store, touched, [DAY_COLUMN])


def samples_rollup(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Hourly values of every series, kept at ``store`` for longer than the samples."""
    store = store or f"{new_run_dir(spark, 'samples_rollup')}/hours"
    update_rollup(read_table(spark, base, "samples"), store)
    return rollup.with_increase(read_store(spark, store))


def label_cardinality(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """How many values each metric label takes, and whether it stays under the limit."""
    return rollup.label_values(read_table(spark, base, "samples"), limit)


def exposition_render(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Metric text of every snapshot, written as text with one file per target and UTC hour.

    The lines are computed once into a parquet table; the text files and the result are read
    from it.
    """
    out = out or new_run_dir(spark, "exposition_render")
    lines = expo.render_exposition(read_table(spark, base, "samples"))
    hour = F.date_format(F.timestamp_micros(floor_div(micros("ts"), 3600 * US) * (3600 * US)),
                         "yyyy-MM-dd'T'HH")
    write_table(lines.withColumn("hour", hour), f"{out}/lines")
    staged = spark.read.parquet(f"{out}/lines")
    (staged.repartition("instance", "hour")
     .sortWithinPartitions("instance", "ts", "family", "order", "line")
     .select("instance", "hour", "line")
     .write.mode("overwrite").partitionBy("instance", "hour").text(f"{out}/text"))
    return staged.select("instance", "ts", "line")


def exposition_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parse archived metric text, attach target labels, quarantine malformed lines and upsert
    the samples into a store keyed by ``instance, ts, metric, labels``.

    Repeated lines of a snapshot count once; when two lines of a snapshot give the same series,
    the longer line wins (a line cut off mid-value is a prefix of its complete copy).
    """
    out = out or new_run_dir(spark, "exposition_ingest")
    lines = read_table(spark, base, "exposition_lines").dropDuplicates(["instance", "ts", "line"])
    parsed, malformed = expo.parse_exposition(lines)
    write_table(malformed.select("instance", "ts", "line"), f"{out}/quarantine")
    key = ["instance", "ts", "metric", "labels"]
    best = (parsed.groupBy(*key)
            .agg(F.max_by("value", F.struct(F.length("line"), F.col("line"))).alias("value")))
    rows = targets_op.attach_target_labels(
        best, read_table(spark, base, "targets"), ("job", "service", "env", "component")).select(
        *key, "value", "job", "service", "env", "component")
    merge_into_store(spark, rows, f"{out}/store", key)
    return read_store(spark, f"{out}/store").select(*key, "value", "job", "service", "env",
                                                    "component")
