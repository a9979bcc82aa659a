"""KPI, dashboard, alert and notification jobs over the samples of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.functions import bands
from welltide.functions.format import humanize as humanize_value
from welltide.functions.format import humanize_percentage
from welltide.operators.annotations import render_annotations as render_annotations_op
from welltide.operators import notifications as nt
from welltide.operators.vectors import reduce_series
from welltide.plans import kpis, rules
from welltide.plans.alert_history import evaluate_into, read_alerts
from welltide.plans.monitoring_jobs import samples_and_grid
from welltide.session import new_run_dir
from welltide.sources.store import materialize, write_table
from welltide.sources.tables import read_table

ALERT_TABLE_COLUMNS = ["rule"] + rules.ALERT_COLUMNS


def _kpi(name):
    def job(spark: SparkSession, base: str, start: dt.datetime | None = None,
            end: dt.datetime | None = None) -> DataFrame:
        samples, grid = samples_and_grid(spark, base, start, end)
        return getattr(kpis, name)(samples, grid)
    job.__name__ = name
    job.__doc__ = getattr(kpis, name).__doc__
    return job


kpi_service_status = _kpi("kpi_service_status")
kpi_uptime = _kpi("kpi_uptime")
kpi_error_percent = _kpi("kpi_error_percent")
kpi_latency_p99 = _kpi("kpi_latency_p99")
kpi_throughput = _kpi("kpi_throughput")
kpi_latency_quantiles = _kpi("kpi_latency_quantiles")
kpi_endpoint_latency = _kpi("kpi_endpoint_latency")
kpi_error_ratio = _kpi("kpi_error_ratio")
kpi_endpoint_throughput = _kpi("kpi_endpoint_throughput")
kpi_cpu_percent = _kpi("kpi_cpu_percent")
kpi_memory_percent = _kpi("kpi_memory_percent")


def _rule(name):
    def job(spark: SparkSession, base: str, out: str | None = None,
            start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        out = out or new_run_dir(spark, name)
        evaluate_into(read_table(spark, base, "samples"), out, [name], start, end)
        return read_alerts(spark, out).where(F.col("rule") == name).drop("rule")
    job.__name__ = name
    job.__doc__ = (f"Alert states of rule {name}, added to the table ``alerts`` in ``out``. The next run "
                   "goes on where this one ended; with ``start`` the times from there on are replaced.")
    return job


alert_service_down = _rule("alert_service_down")
alert_low_uptime = _rule("alert_low_uptime")
alert_high_latency = _rule("alert_high_latency")
alert_high_error_rate = _rule("alert_high_error_rate")
alert_high_cpu = _rule("alert_high_cpu")
alert_high_memory = _rule("alert_high_memory")
alert_scrape_failed = _rule("alert_scrape_failed")
alert_service_down_or_silent = _rule("alert_service_down_or_silent")


# Dashboard stat panels: (KPI, label columns, reducers, colour steps or None).
PANELS = (
    ("kpi_service_status", ("instance",), ("lastNotNull",), bands.SERVICE_STATUS_STEPS),
    ("kpi_uptime", ("instance",), ("lastNotNull",), bands.UPTIME_STEPS),
    ("kpi_error_percent", (), ("lastNotNull",), bands.ERROR_PERCENT_STEPS),
    ("kpi_latency_p99", (), ("lastNotNull",), bands.LATENCY_P99_STEPS),
    ("kpi_throughput", (), ("mean", "last"), None),
    ("kpi_latency_quantiles", ("q",), ("last", "max"), None),
    ("kpi_endpoint_throughput", ("endpoint",), ("sum", "mean", "last"), None),
    ("kpi_cpu_percent", ("instance",), ("mean", "max"), bands.CPU_STEPS),
    ("kpi_memory_percent", ("instance",), ("mean", "max"), bands.MEMORY_STEPS),
)


def dashboard(samples: DataFrame, grid) -> DataFrame:
    """Each panel's series reduced over the whole grid, with the panel's colour band.

    The panels' vectors are unioned and reduced in one aggregate per (panel, series).
    """
    parts = None
    for panel, labels, _, _ in PANELS:
        vector = getattr(kpis, panel)(samples, grid)
        series = F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string"))
                                    for c in sorted(labels)]) if labels else F.lit("")
        part = vector.select(F.lit(panel).alias("panel"), series.alias("series"), "eval_ts",
                             "value")
        parts = part if parts is None else parts.unionByName(part)
    v = F.col("value")
    cleaned = parts.withColumn("value", F.when(v.isNotNull() & ~F.isnan(v), v))
    reduced = reduce_series(cleaned, ("panel", "series"))
    rows = None
    for panel, _, reducers, steps in PANELS:
        picked = reduced.where(F.col("panel") == panel).select(
            "panel", "series", F.explode(F.array(*[
                F.struct(F.lit(r).alias("reducer"), F.col(r).alias("value")) for r in reducers]))
            .alias("_r")).select("panel", "series", F.col("_r.reducer").alias("reducer"),
                                 F.col("_r.value").alias("value"))
        band = (bands.threshold_band(F.col("value"), steps) if steps
                else F.lit(None).cast("string"))
        picked = picked.withColumn("band", band)
        rows = picked if rows is None else rows.unionByName(picked)
    return rows


def kpi_dashboard(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the dashboard's panel table; returns it."""
    out = out or new_run_dir(spark, "kpi_dashboard")
    samples, grid = samples_and_grid(spark, base)
    write_table(dashboard(samples, grid), f"{out}/panels")
    return spark.read.parquet(f"{out}/panels")


def evaluated_alerts(spark: SparkSession, base: str, names: tuple[str, ...] | None = None
                     ) -> DataFrame:
    """Alert rows of all rules, or of the rules ``names``."""
    samples, grid = samples_and_grid(spark, base)
    chosen = rules.RULES if names is None else tuple(rules.RULES_BY_NAME[n] for n in names)
    return rules.evaluate_rules(samples, grid, chosen).select(*ALERT_TABLE_COLUMNS)


def alert_evaluation(spark: SparkSession, base: str, out: str | None = None,
                     start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Evaluate all rules into the alert-state history in ``out``, from where it ends; returns it."""
    out = out or new_run_dir(spark, "alert_evaluation")
    evaluate_into(read_table(spark, base, "samples"), out, list(rules.RULES_BY_NAME), start, end)
    return read_alerts(spark, out)


def stream_rule_states(spark: SparkSession, base: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Evaluate all rules over the samples as they arrive, until all files of ``base`` are processed
    (going on from ``out``'s checkpoint if it exists); returns the alert-state history."""
    from welltide.streaming.jobs import table_stream
    from welltide.streaming.rule_states import stream_rule_states as run
    out = out or new_run_dir(spark, "stream_rule_states")
    run(table_stream(spark, base, "samples", max_files_per_trigger), out, f"{out}/checkpoint")
    return read_alerts(spark, out)


def route_alerts(spark: SparkSession, base: str) -> DataFrame:
    return nt.route_alerts(evaluated_alerts(spark, base))


def checkpointed_alerts(spark: SparkSession, base: str):
    """All rules' alert rows, written once to the checkpoint folder: later steps read them more
    than once, and a lost executor recomputes from those files, not from the samples."""
    samples, grid = samples_and_grid(spark, base)
    return materialize(rules.evaluate_rules(samples, grid), "alerts"), grid


def notification_timeline(spark: SparkSession, base: str) -> DataFrame:
    alerts, grid = checkpointed_alerts(spark, base)
    routed = nt.route_alerts(alerts)
    return nt.notification_timeline(routed, grid.end_us).select(
        "receiver", "alertname", "component", "route", "notify_ts", "kind")


def notifications(alerts: DataFrame, horizon_us) -> DataFrame:
    """Outbox rows for an alert history: routed, grouped, scheduled and rendered."""
    routed = nt.route_alerts(alerts)
    timeline = nt.notification_timeline(routed, horizon_us)
    runs = render_annotations_op(nt.alert_runs(routed), rules.RULES)
    return nt.notification_digest(timeline, runs)


def notification_digest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Messages for the alert history, written to the table ``outbox`` in ``out``."""
    out = out or new_run_dir(spark, "notification_digest")
    alerts, grid = checkpointed_alerts(spark, base)
    write_table(notifications(alerts, grid.end_us), f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox")


def alert_notifications(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Evaluate the rules, write the alert history, then route it and write the outbox."""
    out = out or new_run_dir(spark, "alert_notifications")
    samples, grid = samples_and_grid(spark, base)
    write_table(rules.evaluate_rules(samples, grid).select(*ALERT_TABLE_COLUMNS), f"{out}/alerts")
    alerts = spark.read.parquet(f"{out}/alerts")
    write_table(notifications(alerts, grid.end_us), f"{out}/outbox")
    return spark.read.parquet(f"{out}/outbox")


def render_annotations(spark: SparkSession, base: str) -> DataFrame:
    names = ("alert_scrape_failed", "alert_service_down")
    alerts = evaluated_alerts(spark, base, names)
    chosen = [rules.RULES_BY_NAME[n] for n in names]
    return render_annotations_op(alerts, chosen).select(
        "rule", "job", "instance", "eval_ts", "summary", "description")


def humanize(spark: SparkSession, base: str) -> DataFrame:
    alerts = evaluated_alerts(spark, base, ("alert_high_cpu", "alert_high_error_rate")).where(
        F.col("value").isNotNull())
    text = (F.when(F.col("rule") == "alert_high_error_rate", humanize_percentage(F.col("value")))
            .otherwise(humanize_value(F.col("value"))))
    return alerts.select("rule", "instance", "eval_ts", "value", text.alias("value_text"))
