"""Reports on the service: objectives met per day, and incidents with their effect on requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.operators import incidents as inc
from welltide.operators import objectives as ob
from welltide.plans import kpis
from welltide.plans.alert_jobs import checkpointed_alerts
from welltide.plans.request_jobs import FORECAST_ENDPOINT, normalized_log
from welltide.sources.store import materialize, utc_day
from welltide.sources.tables import read_table

AVAILABILITY_TARGET, LATENCY_TARGET_S, ERROR_TARGET = 0.995, 5.0, 0.01


def slo_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether the API met its targets for availability, forecast latency (99 % of requests) and
    errors: per day and instance, for all instances together, and over the whole span.

    The request log is cleaned once into a narrow table, which the two request objectives read.
    """
    day = utc_day(F.col("ts")).alias("day")
    up = (read_table(spark, base, "samples").where((F.col("metric") == "up") & (F.col("job") == kpis.API_JOB))
          .dropDuplicates().select(day, "instance", "value"))
    requests = materialize(normalized_log(spark, base).select(
        day, "instance", F.col("status_code").startswith("5").alias("failed"),
        F.when(F.col("endpoint") == FORECAST_ENDPOINT, F.col("latency_s")).alias("forecast_s")), "report-requests")
    forecasts = requests.where("forecast_s is not null")
    return (ob.objective(ob.good_share(up, F.col("value") == 1), "availability", AVAILABILITY_TARGET, at_least=True)
            .unionByName(ob.objective(ob.exact_quantile(forecasts, "forecast_s", 99), "latency", LATENCY_TARGET_S, at_least=False))
            .unionByName(ob.objective(ob.good_share(requests, F.col("failed")), "errors", ERROR_TARGET, at_least=False)))


def incident_report(spark: SparkSession, base: str) -> DataFrame:
    """Every alert that fired, with its course and the requests served and failed meanwhile."""
    alerts, grid = checkpointed_alerts(spark, base)
    requests = materialize(normalized_log(spark, base).select("ts", "status_code"), "report-requests")
    return inc.impact(inc.incidents(alerts), requests, grid).select(
        "rule", "alertname", "job", "instance", "severity", "component", "active_at", "fired_at", "resolved_at",
        "duration_s", "requests", "failed")
