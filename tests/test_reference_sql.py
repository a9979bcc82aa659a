"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from tests.conftest import data_dir
from welltide.plans import alert_jobs as aj
from welltide.plans import alert_sql as asql
from welltide.plans import forecast_jobs as fj
from welltide.plans import forecast_sql as fsql
from welltide.plans import monitoring_jobs as mj
from welltide.plans import monitoring_sql as msql
from welltide.plans import report_jobs as pj
from welltide.plans import report_sql as psql
from welltide.plans import request_jobs as rj
from welltide.plans import request_sql as rsql
from welltide.testing import mismatch

CASES = [
    (fj.validate_forecast_requests, fsql.FORECAST_REQUEST_STATUS_SQL),
    (fj.forecast_batch, fsql.FORECAST_POINTS_SQL),
    (fj.forecast_stream, fsql.FORECAST_POINTS_SQL),
    (fj.forecast_rollup, fsql.FORECAST_TOTALS_SQL),
    (fj.forecast_history, fsql.FORECAST_VERSIONS_SQL),
    (fj.forecast_scenarios, fsql.FORECAST_SCENARIOS_SQL),
    (fj.validate_well_requests, fsql.WELL_REQUEST_STATUS_SQL),
    (fj.well_list_batch, fsql.WELL_LIST_SQL),
    (rj.normalize_request_log, rsql.NORMALIZED_REQUESTS_SQL),
    (rj.count_requests, rsql.REQUESTS_PER_MINUTE_SQL),
    (rj.count_errors, rsql.ERRORS_PER_MINUTE_SQL),
    (rj.latency_histogram, rsql.LATENCY_HISTOGRAM_SQL),
    (rj.request_metrics_batch, rsql.CUMULATIVE_REQUEST_SAMPLES_SQL),
    (rj.well_usage, psql.WELL_CALLS_SQL),
    (pj.slo_report, psql.OBJECTIVES_SQL),
    (pj.incident_report, psql.INCIDENTS_SQL),
    (mj.samples_rollup, msql.HOURLY_VALUES_SQL),
    (mj.label_cardinality, msql.LABEL_VALUES_SQL),
    (mj.eval_grid, msql.EVAL_GRID_SQL),
    (mj.select_series, msql.SERVER_ERROR_COUNTERS_SQL),
    (mj.instant, msql.UP_INSTANT_SQL),
    (mj.range_window, msql.UP_RANGE_WINDOW_SQL),
    (mj.rate, msql.REQUEST_RATE_SQL),
    (mj.avg_over_time, msql.UP_AVG_OVER_DAY_SQL),
    (mj.sum_by, msql.TARGETS_UP_PER_JOB_SQL),
    (mj.avg_by, msql.CPU_MODE_RATE_MEAN_SQL),
    (mj.histogram_quantile, msql.LIFETIME_LATENCY_QUANTILES_SQL),
    (mj.vector_op, msql.USED_MEMORY_BYTES_SQL),
    (mj.or_default, msql.DEBUG_ERRORS_OR_ZERO_SQL),
    (mj.compare, msql.LOW_MEMORY_HOSTS_SQL),
    (mj.alert_states, msql.LOW_MEMORY_STATES_SQL),
    (mj.no_data, msql.API_NO_DATA_SQL),
    (mj.scalar_op, msql.UP_SCALED_SQL),
    (mj.clamp_min, msql.REQUEST_RATE_FLOORED_SQL),
    (mj.reduce_series, msql.UP_REDUCERS_SQL),
    (mj.threshold_band_query, asql.MEMORY_BAND_SQL),
    (mj.map_values_query, asql.SERVICE_STATUS_COLOR_SQL),
    (mj.scrape_health, msql.SCRAPE_UP_SQL),
    (mj.probe_uptime, msql.PROBE_UPTIME_SQL),
    (mj.attach_target_labels, msql.SAMPLES_WITH_TARGET_LABELS_SQL),
    (mj.counter_total, msql.API_SNAPSHOT_TOTALS_SQL),
    (mj.exposition_render, msql.METRIC_TEXT_SQL),
    (mj.samples_merge, msql.DISTINCT_SAMPLES_SQL),
    (mj.samples_retention, msql.DISTINCT_SAMPLES_SQL),
    (aj.kpi_service_status, asql.SERVICE_STATUS_SQL),
    (aj.kpi_uptime, asql.UPTIME_PERCENT_SQL),
    (aj.kpi_error_percent, asql.ERROR_PERCENT_SQL),
    (aj.kpi_latency_p99, asql.LATENCY_P99_SQL),
    (aj.kpi_throughput, asql.THROUGHPUT_SQL),
    (aj.kpi_latency_quantiles, asql.LATENCY_QUANTILES_SQL),
    (aj.kpi_endpoint_latency, asql.ENDPOINT_LATENCY_SQL),
    (aj.kpi_error_ratio, asql.ERROR_RATIO_SQL),
    (aj.kpi_endpoint_throughput, asql.ENDPOINT_THROUGHPUT_SQL),
    (aj.kpi_cpu_percent, asql.CPU_PERCENT_SQL),
    (aj.kpi_memory_percent, asql.MEMORY_PERCENT_SQL),
    (aj.alert_service_down, asql.SERVICE_DOWN_SQL),
    (aj.alert_low_uptime, asql.LOW_UPTIME_SQL),
    (aj.alert_high_latency, asql.HIGH_LATENCY_SQL),
    (aj.alert_high_error_rate, asql.HIGH_ERROR_RATE_SQL),
    (aj.alert_high_cpu, asql.HIGH_CPU_SQL),
    (aj.alert_high_memory, asql.HIGH_MEMORY_SQL),
    (aj.alert_scrape_failed, asql.SCRAPE_FAILED_SQL),
    (aj.alert_service_down_or_silent, asql.SERVICE_DOWN_OR_SILENT_SQL),
    (aj.kpi_dashboard, asql.DASHBOARD_PANELS_SQL),
    (aj.alert_evaluation, asql.ALERT_HISTORY_SQL),
    (aj.stream_rule_states, asql.ALERT_HISTORY_SQL),
    (aj.route_alerts, asql.ROUTED_ALERTS_SQL),
    (aj.render_annotations, asql.ANNOTATED_ALERTS_SQL),
    (aj.humanize, asql.HUMANIZED_VALUES_SQL),
    (aj.notification_timeline, asql.NOTIFICATION_TIMELINE_SQL),
    (aj.notification_digest, asql.NOTIFICATION_OUTBOX_SQL),
    (aj.alert_notifications, asql.NOTIFICATION_OUTBOX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, job, sql, scale):
    base = data_dir(scale)
    assert mismatch(job(spark, base), base, sql) is None
