import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, at, sample
from tests.test_series import grid_for
from welltide.functions.format import humanize, humanize_percentage
from welltide.functions.timegrid import literal_micros
from welltide.operators import notifications as nt
from welltide.operators.alerts import alert_states
from welltide.plans import rules


def states(spark, times, until, hold=60):
    rows = [sample("x", t, 1.0) for t in range(0, until + 1, 30)]
    g = grid_for(spark.createDataFrame(rows, SAMPLE_SCHEMA))
    active = spark.createDataFrame([("j", "i", at(t), 1.0) for t in times],
                                   "job string, instance string, eval_ts timestamp, value double")
    out = alert_states(active, ["job", "instance"], g, hold).orderBy("eval_ts").collect()
    return [(r.eval_ts, r.state, r.active_at) for r in out]


def test_hold_then_resolve(spark):
    got = states(spark, [0, 30, 60, 90], until=300)
    assert [s for _, s, _ in got] == ["pending", "pending", "firing", "firing", "resolved"]
    assert got[-1][0] == at(120) and {a for _, _, a in got} == {at(0)}


def test_gap_resets_the_run(spark):
    got = states(spark, [0, 30, 90], until=300)
    assert [s for _, s, _ in got] == ["pending", "pending", "pending"]
    assert got[-1][2] == at(90)


def test_no_resolved_row_past_the_grid(spark):
    got = states(spark, [0, 30, 60, 90], until=90)
    assert [s for _, s, _ in got] == ["pending", "pending", "firing", "firing"]


def test_service_down_or_silent_fires_without_data(spark):
    rows = [sample("node_memory_MemTotal_bytes", t, 1.0, job="node") for t in (0, 120)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    g = grid_for(df)
    assert rules.evaluate_rule(rules.RULES_BY_NAME["alert_service_down"], df, g).count() == 0
    out = rules.evaluate_rule(rules.RULES_BY_NAME["alert_service_down_or_silent"], df, g)
    got = [(r.eval_ts, r.state, r.instance, r.value) for r in out.orderBy("eval_ts").collect()]
    assert [s for _, s, _, _ in got] == ["pending", "pending", "firing", "firing", "firing"]
    assert got[2][0] == at(60) and {(i, v) for _, _, i, v in got} == {("", None)}


def test_one_missing_instance_is_not_no_data(spark):
    rows = [sample("up", t, 1.0, instance="a") for t in range(0, 601, 15)]
    rows += [sample("up", t, 1.0, instance="b") for t in range(0, 100, 15)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    out = rules.evaluate_rule(rules.RULES_BY_NAME["alert_service_down_or_silent"], df,
                              grid_for(df))
    assert out.count() == 0


ALERT_SCHEMA = ("rule string, alertname string, job string, instance string, severity string, "
                "component string, eval_ts timestamp, value double, active_at timestamp, "
                "state string")


def test_routes(spark):
    rows = [("r", "A", "j", "i", "critical", "host", at(0), 1.0, at(0), "firing"),
            ("r", "B", "j", "i", "info", "api", at(0), 1.0, at(0), "firing"),
            ("r", "C", "j", "i", "warning", "host", at(0), 1.0, at(0), "firing"),
            ("r", "D", "j", "i", "warning", "prometheus", at(0), 1.0, at(0), "firing"),
            ("r", "E", "j", "i", "Critical", "api", at(0), 1.0, at(0), "firing")]
    got = {r.alertname: (r.route, r.receiver, r.group_wait_s, r.repeat_interval_s,
                         r.group_interval_s)
           for r in nt.route_alerts(spark.createDataFrame(rows, ALERT_SCHEMA)).collect()}
    assert got == {"A": (1, "email-ops", 0, 3600, 300), "B": (0, "webhook-demo", 10, 14400, 300),
                   "C": (2, "webhook-demo", 30, 7200, 300),
                   "D": (3, "webhook-demo", 60, 7200, 300),
                   "E": (0, "webhook-demo", 10, 14400, 300)}


def history(spark, runs):
    """Alert rows of runs given as (instance, fired_at_s, resolved_at_s or None, last_s)."""
    rows = []
    for inst, fired, resolved, last in runs:
        for t in range(fired, last + 1, 30):
            rows.append(("alert_service_down", "ServicioCaido", "forecast-api", inst, "critical",
                         "api", at(t), 0.0, at(fired), "firing"))
        if resolved is not None:
            rows.append(("alert_service_down", "ServicioCaido", "forecast-api", inst, "critical",
                         "api", at(resolved), None, at(fired), "resolved"))
    return nt.route_alerts(spark.createDataFrame(rows, ALERT_SCHEMA))


def timeline(spark, runs, horizon_s):
    routed = history(spark, runs)
    out = nt.notification_timeline(routed, F.lit(literal_micros(at(horizon_s))))
    return [(r.notify_ts, r.kind) for r in out.orderBy("notify_ts").collect()]


def test_timeline_firing_repeat_resolved(spark):
    got = timeline(spark, [("a", 0, 4000, 3970)], horizon_s=5000)
    assert got == [(at(0), "firing"), (at(3600), "repeat"), (at(4200), "resolved")]


def test_timeline_groups_alerts_and_ends(spark):
    got = timeline(spark, [("a", 0, 630, 600), ("b", 100, 400, 370), ("c", 2000, None, 2500)],
                   horizon_s=2500)
    assert got == [(at(0), "firing"), (at(300), "firing"), (at(600), "resolved"),
                   (at(900), "resolved"), (at(2000), "firing")]


def test_digest_lists_descriptions(spark):
    routed = history(spark, [("b", 0, 400, 370), ("a", 0, None, 600)])
    tl = nt.notification_timeline(routed, F.lit(literal_micros(at(600))))
    runs = nt.alert_runs(routed).withColumn("description", F.concat(F.lit("down "), "instance"))
    got = {r.notify_ts: (r.kind, r.title, r.text) for r in
           nt.notification_digest(tl, runs).collect()}
    assert got[at(0)] == ("firing", "ServicioCaido", "down a\ndown b\n")
    assert got[at(600)] == ("resolved", "ServicioCaido", "down a\ndown b\n")


@pytest.mark.parametrize("value, plain, percent", [
    (1234.5678, "1.235k", "1.235e+05%"), (0.25, "250m", "25%"), (0.0123, "12.3m", "1.23%"),
    (0.0, "0", "0%"), (85.0, "85", "8500%"), (1.5e-7, "150n", "1.5e-05%")])
def test_humanize(spark, value, plain, percent):
    row = spark.createDataFrame([(value,)], "v double").select(
        humanize(F.col("v")).alias("h"), humanize_percentage(F.col("v")).alias("p")).first()
    assert (row.h, row.p) == (plain, percent)


def test_annotations_fill_labels_unchanged(spark):
    # Made-up labels for the test, with a quote and padding spaces.
    from welltide.operators.annotations import render_annotations
    rows = [("alert_scrape_failed", "PrometheusScrapeFallo", 'n"ode', " x:1 ", "warning",
             "prometheus", at(0), 0.0, at(0), "pending")]
    out = render_annotations(spark.createDataFrame(rows, ALERT_SCHEMA), rules.RULES).first()
    assert out.summary == "Prometheus no puede scrapear  x:1 "
    assert out.description == 'Job n"ode no responde.'
