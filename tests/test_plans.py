"""Plan shapes: pushed-down scans, no Python outside the two grouped pandas steps, no cartesian
products."""

import pytest

from tests.conftest import data_dir
from welltide.plans import alert_jobs as aj
from welltide.plans import forecast_jobs as fj
from welltide.plans import monitoring_jobs as mj
from welltide.plans import request_jobs as rj


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [fj.validate_forecast_requests, fj.forecast_documents,
                                 rj.count_requests, rj.latency_histogram, mj.rate,
                                 mj.avg_over_time, mj.histogram_quantile, mj.counter_total,
                                 mj.scrape_health, aj.kpi_error_ratio, aj.kpi_latency_p99,
                                 aj.alert_high_latency, aj.alert_service_down_or_silent,
                                 aj.route_alerts, fj.well_list],
                         ids=lambda j: j.__name__)
def test_jvm_only_and_no_cartesian(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_metric_filter_reaches_the_scan(spark):
    samples, grid = mj.samples_and_grid(spark, data_dir("sf0.001"))
    from welltide.plans import kpis
    text = plan(kpis.kpi_cpu_percent(samples, grid))
    for pushed in ("EqualTo(metric,node_cpu_seconds_total)", "EqualTo(job,node)",
                   "EqualTo(mode,idle)"):
        assert pushed in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(rj.count_errors(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ts:timestamp,instance:string,scope_type:string,method:string," \
           "path:string,status:int,latency_s:double>" in text
    text = plan(mj.scrape_health(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<instance:string,ts:timestamp,ok:boolean>" in text


def test_timeline_is_the_only_pandas_step(spark):
    text = plan(aj.notification_timeline(spark, data_dir("sf0.001")))
    tree = text.split("\n\n")[0]
    assert tree.count("FlatMapGroupsInPandas") == 1
    assert "ArrowEvalPython" not in tree and "BatchEvalPython" not in tree
