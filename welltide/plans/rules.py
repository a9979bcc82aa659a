"""The service's alert rules, evaluated over the samples on a 30-second grid.

A rule is a condition vector (label set, evaluation time, value, where the condition holds), a
hold time and static labels. Evaluating it yields alert-state rows; see ``alert_states``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.functions.timegrid import Grid, grid_times
from welltide.operators.alerts import alert_states, no_data
from welltide.operators.series import avg_over_time, full_match, select_series
from welltide.operators.vectors import compare, histogram_quantile, sum_by
from welltide.plans import kpis

LABELS = ["job", "instance"]
ALERT_COLUMNS = ["alertname", "job", "instance", "severity", "component", "eval_ts", "value",
                 "active_at", "state"]


@dataclass(frozen=True)
class AlertRule:
    """An alert rule: ``condition(samples, grid)`` returns ``job``, ``instance``, ``eval_ts``,
    ``value`` rows where it holds."""

    name: str
    alertname: str
    severity: str
    component: str
    hold_s: float
    condition: Callable[[DataFrame, Grid], DataFrame]
    summary: str | None = None
    description: str | None = None


def _labelled(vector: DataFrame, job: str = "", instance: str = "") -> DataFrame:
    return vector.select(F.lit(job).alias("job"), F.lit(instance).alias("instance"), "eval_ts",
                         "value")


def service_down(samples: DataFrame, grid: Grid) -> DataFrame:
    return compare(kpis.up_instant(samples, grid), "==", 0.0).select(*LABELS, "eval_ts", "value")


def low_uptime(samples: DataFrame, grid: Grid, threshold: float = 0.995) -> DataFrame:
    up = select_series(samples, "up", eq={"job": kpis.API_JOB})
    mean = avg_over_time(up, grid, kpis.UPTIME_WINDOW_S)
    return compare(mean, "<", threshold).select(*LABELS, "eval_ts", "value")


def high_latency(samples: DataFrame, grid: Grid, threshold: float = 5.0,
                 endpoint: str = "/api/v1/forecast") -> DataFrame:
    summed = sum_by(kpis.bucket_rates(samples, grid, kpis.RATE_WINDOW_S, endpoint), ("le",))
    p99 = histogram_quantile(summed, (0.99,))
    return _labelled(compare(p99, ">", threshold))


def high_error_rate(samples: DataFrame, grid: Grid, threshold: float = 0.01) -> DataFrame:
    """5xx rate / total rate, with no default for a missing numerator and no floor."""
    rates = kpis.request_rates(samples, grid, kpis.RATE_WINDOW_S)
    five = full_match("status_code", kpis.SERVER_ERROR)
    sums = rates.groupBy("eval_ts").agg(F.sum(F.when(five, F.col("value"))).alias("num"),
                                        F.sum("value").alias("den"))
    ratio = sums.select("eval_ts", F.try_divide(F.col("num"), F.col("den")).alias("value"))
    return _labelled(compare(ratio.where(F.col("value").isNotNull()), ">", threshold))


def high_cpu(samples: DataFrame, grid: Grid, threshold: float = 80.0) -> DataFrame:
    cpu = kpis.kpi_cpu_percent(samples, grid)
    return compare(cpu, ">", threshold).select(F.lit(kpis.NODE_JOB).alias("job"), "instance",
                                               "eval_ts", "value")


def high_memory(samples: DataFrame, grid: Grid, threshold: float = 85.0) -> DataFrame:
    mem = kpis.kpi_memory_percent(samples, grid)
    return compare(mem, ">", threshold).select(F.lit(kpis.NODE_JOB).alias("job"), "instance",
                                               "eval_ts", "value")


def scrape_failed(samples: DataFrame, grid: Grid) -> DataFrame:
    return compare(kpis.up_instant(samples, grid, job=None), "==", 0.0).select(
        *LABELS, "eval_ts", "value")


def service_down_or_silent(samples: DataFrame, grid: Grid, threshold: float = 0.5) -> DataFrame:
    """``up < threshold`` per API instance, plus one row when no API instance has a value."""
    up = kpis.up_instant(samples, grid)
    low = compare(up, "<", threshold).select(*LABELS, "eval_ts", "value")
    silent = no_data(up, grid_times(samples, grid)).select(
        F.lit(kpis.API_JOB).alias("job"), F.lit("").alias("instance"), "eval_ts",
        F.lit(None).cast("double").alias("value"))
    return low.unionByName(silent)


# Alert annotations in Spanish; {instance}, {job} and {value} are filled in.
RULES = (
    AlertRule("alert_service_down", "ServicioCaido", "critical", "api", 60, service_down,
              None, "El servicio en {instance} no responde."),
    AlertRule("alert_low_uptime", "UptimeBajo", "warning", "api", 300, low_uptime,
              None,
              "Solo {value_percent} de disponibilidad en un día; se espera 99.5% o más."),
    AlertRule("alert_high_latency", "LatenciaForecastAlta", "warning", "api", 120, high_latency,
              None,
              "Una de cada cien previsiones tarda {value_human} s o más."),
    AlertRule("alert_high_error_rate", "TasaErrorAlta", "critical", "api", 120, high_error_rate,
              None, "Fallan {value_percent} de las peticiones."),
    AlertRule("alert_high_cpu", "CPUHostAlta", "warning", "host", 300, high_cpu,
              None, "Procesador ocupado al {value_human} por ciento."),
    AlertRule("alert_high_memory", "MemoriaHostAlta", "warning", "host", 300, high_memory,
              None, "Queda poca memoria libre: {value_human} por ciento en uso."),
    AlertRule("alert_scrape_failed", "PrometheusScrapeFallo", "warning", "prometheus", 120,
              scrape_failed, "Prometheus no puede scrapear {instance}", "Job {job} no responde."),
    AlertRule("alert_service_down_or_silent", "ServicioCaido", "critical", "api", 60,
              service_down_or_silent, None,
              "Sin respuesta de {instance} o sin datos suyos."),
)
RULES_BY_NAME = {r.name: r for r in RULES}


def evaluate_rule(rule: AlertRule, samples: DataFrame, grid: Grid, open_runs: DataFrame | None = None) -> DataFrame:
    """Alert-state rows of one rule: ``ALERT_COLUMNS``. ``open_runs`` holds the ``rule``, labels and
    ``active_at`` of alerts that were active just before the grid."""
    if open_runs is not None:
        open_runs = open_runs.where(F.col("rule") == rule.name)
    states = alert_states(rule.condition(samples, grid), LABELS, grid, rule.hold_s, open_runs)
    return states.select(F.lit(rule.alertname).alias("alertname"), "job", "instance",
                         F.lit(rule.severity).alias("severity"),
                         F.lit(rule.component).alias("component"),
                         "eval_ts", "value", "active_at", "state")


def evaluate_rules(samples: DataFrame, grid: Grid, rules: tuple[AlertRule, ...] = RULES,
                   open_runs: DataFrame | None = None) -> DataFrame:
    """The union of all rules' alert states, tagged with the rule name in ``rule``."""
    out = None
    for rule in rules:
        part = evaluate_rule(rule, samples, grid, open_runs).select(F.lit(rule.name).alias("rule"), "*")
        out = part if out is None else out.unionByName(part)
    return out
