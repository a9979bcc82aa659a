"""Service KPIs over labelled metric samples, one vector per dashboard expression.

Each function takes the samples and an evaluation grid and returns one row per grid time (and
series) at which the expression has a value. Metric selections are plain filters on the scan, so
they are pushed into parquet; the rate of each selected counter is computed once per series
before any sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.functions.bands import ERROR_RATIO_STEPS, STATUS_TEXT, map_values, threshold_band
from welltide.functions.timegrid import Grid
from welltide.operators.request_metrics import LATENCY, REQUESTS_TOTAL
from welltide.operators.series import avg_over_time, full_match, instant, rate, select_series
from welltide.operators.vectors import avg_by, clamp_min, histogram_quantile, sum_by

API_JOB = "forecast-api"
NODE_JOB = "node"
CPU_METRIC = "node_cpu_seconds_total"
MEM_TOTAL = "node_memory_MemTotal_bytes"
MEM_AVAILABLE = "node_memory_MemAvailable_bytes"
SERVER_ERROR = "5.."
LOOKBACK_S = 300
RATE_WINDOW_S = 300
THROUGHPUT_WINDOW_S = 60
UPTIME_WINDOW_S = 86_400
DENOMINATOR_FLOOR = 1.0


def up_instant(samples: DataFrame, grid: Grid, job: str | None = API_JOB) -> DataFrame:
    """Latest ``up`` of each target (of ``job``, or all) at each grid time."""
    eq = {"job": job} if job else None
    return instant(select_series(samples, "up", eq=eq), grid, LOOKBACK_S)


def kpi_service_status(samples: DataFrame, grid: Grid) -> DataFrame:
    """Latest ``up`` of each API instance with its status text."""
    return up_instant(samples, grid).select(
        "eval_ts", "instance", "value", map_values(F.col("value"), STATUS_TEXT).alias("text"))


def kpi_uptime(samples: DataFrame, grid: Grid, window_s: float = UPTIME_WINDOW_S) -> DataFrame:
    """Percentage of successful scrapes of each API instance over the trailing window."""
    up = select_series(samples, "up", eq={"job": API_JOB})
    return avg_over_time(up, grid, window_s).select(
        "eval_ts", "instance", (F.lit(100.0) * F.col("value")).alias("value"))


def request_rates(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S) -> DataFrame:
    """Per-series rate of the request counter."""
    return rate(select_series(samples, REQUESTS_TOTAL), grid, window_s)


def bucket_rates(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S,
                 endpoint: str | None = None) -> DataFrame:
    """Per-series rate of the latency histogram buckets."""
    eq = {"endpoint": endpoint} if endpoint is not None else None
    return rate(select_series(samples, f"{LATENCY}_bucket", eq=eq), grid, window_s)


def error_ratio(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S,
                floor: float = DENOMINATOR_FLOOR) -> DataFrame:
    """``(5xx rate or 0) / clamp_min(total rate, floor)``: both sums in one aggregate."""
    rates = request_rates(samples, grid, window_s)
    five = full_match("status_code", SERVER_ERROR)
    sums = rates.groupBy("eval_ts").agg(
        F.coalesce(F.sum(F.when(five, F.col("value"))), F.lit(0.0)).alias("num"),
        F.sum("value").alias("den"))
    return sums.select("eval_ts", (F.col("num") / clamp_min(F.col("den"), floor)).alias("value"))


def kpi_error_percent(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S,
                      floor: float = DENOMINATOR_FLOOR) -> DataFrame:
    return error_ratio(samples, grid, window_s, floor).select(
        "eval_ts", (F.col("value") * 100).alias("value"))


def kpi_error_ratio(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S,
                    floor: float = DENOMINATOR_FLOOR) -> DataFrame:
    return error_ratio(samples, grid, window_s, floor).select(
        "eval_ts", "value", threshold_band(F.col("value"), ERROR_RATIO_STEPS).alias("band"))


def latency_quantiles(samples: DataFrame, grid: Grid, qs: tuple[float, ...],
                      window_s: float = RATE_WINDOW_S, by: tuple[str, ...] = (),
                      endpoint: str | None = None) -> DataFrame:
    """Quantiles of the bucket rates summed by ``le`` (and ``by``)."""
    summed = sum_by(bucket_rates(samples, grid, window_s, endpoint), ("le", *by))
    return histogram_quantile(summed, qs, by)


def kpi_latency_p99(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S) -> DataFrame:
    return latency_quantiles(samples, grid, (0.99,), window_s).select("eval_ts", "value")


def kpi_latency_quantiles(samples: DataFrame, grid: Grid,
                          window_s: float = RATE_WINDOW_S) -> DataFrame:
    return latency_quantiles(samples, grid, (0.5, 0.95, 0.99), window_s).select(
        "eval_ts", "q", "value")


def kpi_endpoint_latency(samples: DataFrame, grid: Grid,
                         window_s: float = RATE_WINDOW_S) -> DataFrame:
    out = latency_quantiles(samples, grid, (0.5, 0.95), window_s, by=("endpoint",))
    name = F.concat(F.lit("p"), F.round(F.col("q") * 100).cast("int").cast("string"), F.lit(" "),
                    F.col("endpoint"))
    return out.select("eval_ts", "endpoint", "q", "value", name.alias("name"))


def kpi_throughput(samples: DataFrame, grid: Grid,
                   window_s: float = THROUGHPUT_WINDOW_S) -> DataFrame:
    return sum_by(request_rates(samples, grid, window_s)).select("eval_ts", "value")


def kpi_endpoint_throughput(samples: DataFrame, grid: Grid,
                            window_s: float = RATE_WINDOW_S) -> DataFrame:
    return sum_by(request_rates(samples, grid, window_s), ("endpoint",)).select(
        "eval_ts", "endpoint", "value")


def cpu_mode_rates(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S,
                   mode: str | None = None, job: str | None = NODE_JOB) -> DataFrame:
    """Mean over each host's cores of the per-core CPU-seconds rate, per mode."""
    eq = {}
    if job:
        eq["job"] = job
    if mode:
        eq["mode"] = mode
    rates = rate(select_series(samples, CPU_METRIC, eq=eq), grid, window_s)
    return avg_by(rates, ("instance", "mode"))


def kpi_cpu_percent(samples: DataFrame, grid: Grid, window_s: float = RATE_WINDOW_S) -> DataFrame:
    """``100 - 100 * mean idle rate`` per host."""
    idle = cpu_mode_rates(samples, grid, window_s, mode="idle")
    return idle.select("eval_ts", "instance",
                       (F.lit(100.0) - F.col("value") * 100).alias("value"))


def memory_instants(samples: DataFrame, grid: Grid) -> DataFrame:
    """Instant total and available memory per host: ``eval_ts``, ``job``, ``instance``, ``total``,
    ``available``. Both come from one as-of pass and meet in one aggregate, not a join."""
    mem = samples.where((F.col("job") == NODE_JOB) & F.col("metric").isin(MEM_TOTAL, MEM_AVAILABLE))
    inst = instant(mem, grid, LOOKBACK_S)
    return (inst.groupBy("eval_ts", "job", "instance", "method", "endpoint", "status_code", "cpu",
                         "mode", "le")
            .agg(F.max(F.when(F.col("metric") == MEM_TOTAL, F.col("value"))).alias("total"),
                 F.max(F.when(F.col("metric") == MEM_AVAILABLE, F.col("value"))).alias("available"),
                 F.count(F.when(F.col("metric") == MEM_TOTAL, 1)).alias("_nt"),
                 F.count(F.when(F.col("metric") == MEM_AVAILABLE, 1)).alias("_na"))
            .where((F.col("_nt") > 0) & (F.col("_na") > 0)))


def kpi_memory_percent(samples: DataFrame, grid: Grid) -> DataFrame:
    """``(total - available) / total * 100`` per host; NaN memory gives NULL."""
    m = memory_instants(samples, grid)
    t, a = F.col("total"), F.col("available")
    value = F.when(F.isnan(t) | F.isnan(a), F.lit(None).cast("double")).otherwise(
        F.try_divide(t - a, t) * 100)
    return m.select("eval_ts", "instance", value.alias("value"))
