"""Jobs without reference SQL, checked against plain-Python versions over real tables."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from welltide.operators import forecast as fc
from welltide.operators import notifications as nt
from welltide.plans import alert_jobs as aj
from welltide.plans import kpis, rules
from welltide.plans.monitoring_jobs import samples_and_grid
from welltide.sources import exposition as expo
from welltide.sources.tables import read_table

STEP = dt.timedelta(seconds=300)


def simulate(runs, wait, repeat, horizon):
    """Flush clock of one group, alert by alert: (fired, resolved or None) per alert."""
    out, pending = [], sorted(runs)
    done_until = None
    while True:
        starts = [f for f, _ in pending if done_until is None or f > done_until]
        if not starts:
            return out
        start = min(starts)
        flush, prev, last, notified = start + wait, None, None, set()
        while True:
            members = [(f, r) for f, r in pending if f >= start and f <= flush]
            fired_since = [a for a in members if a[0] > (prev if prev else start - STEP)
                           and a[0] <= flush]
            resolved_since = [a for a in members if a in notified and a[1] is not None
                              and prev is not None and prev < a[1] <= flush]
            if fired_since or last is None:
                kind = "firing"
            elif resolved_since:
                kind = "resolved"
            elif flush - last >= repeat:
                kind = "repeat"
            else:
                kind = None
            if kind:
                out.append((flush, kind))
                last = flush
                notified |= set(members)
            unresolved = [a for a in members if a[1] is None or a[1] > flush]
            if not unresolved:
                done_until = flush
                break
            prev, flush = flush, flush + STEP
            later = [f for f, r in pending if f > prev] + [r for f, r in pending
                                                           if r is not None and r > prev]
            if flush > horizon and not later:
                return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeline_matches_a_step_by_step_clock(spark, scale):
    alerts, grid = aj.checkpointed_alerts(spark, data_dir(scale))
    routed = nt.route_alerts(alerts)
    got = nt.notification_timeline(routed, grid.end_us).collect()
    horizon = alerts.agg(F.max("eval_ts")).first()[0]
    runs = nt.alert_runs(routed).collect()
    groups = {}
    for r in runs:
        groups.setdefault((r.route, r.alertname, r.component), (r, []))[1].append(
            (r.fired_at, r.resolved_at))
    want = set()
    for key, (first, members) in groups.items():
        for t, kind in simulate(members, dt.timedelta(seconds=first.group_wait_s),
                                dt.timedelta(seconds=first.repeat_interval_s), horizon):
            want.add((*key, t, kind))
    assert {(r.route, r.alertname, r.component, r.notify_ts, r.kind) for r in got} == want
    assert len(want) > 5


def test_digest_lists_the_alerts_of_each_notification(spark):
    alerts, grid = aj.checkpointed_alerts(spark, data_dir("sf0.01"))
    digest = aj.notifications(alerts, grid.end_us).collect()
    from welltide.operators.annotations import render_annotations
    routed = nt.route_alerts(alerts)
    runs = render_annotations(nt.alert_runs(routed), rules.RULES).collect()
    times = {}
    for d in digest:
        times.setdefault((d.alertname, d.component, d.receiver), []).append(d.notify_ts)
    for d in digest:
        ts = sorted(times[(d.alertname, d.component, d.receiver)])
        prev = max([t for t in ts if t < d.notify_ts], default=None)
        members = [r for r in runs if r.alertname == d.alertname and r.component == d.component
                   and r.receiver == d.receiver and r.fired_at <= d.notify_ts
                   and (r.resolved_at is None or prev is None or r.resolved_at > prev)]
        assert d.title == d.alertname
        ordered = sorted(members, key=lambda r: (r.instance, r.rule, r.job, r.description))
        assert d.text == "".join(r.description + "\n" for r in ordered), d


def test_dashboard_reducers(spark):
    samples, grid = samples_and_grid(spark, data_dir("sf0.01"))
    got = {(r.panel, r.series, r.reducer): (r.value, r.band)
           for r in aj.dashboard(samples, grid).collect()}
    rows = kpis.kpi_endpoint_throughput(samples, grid).where(
        F.col("endpoint") == "/api/v1/forecast").orderBy("eval_ts").collect()
    values = [r.value for r in rows]
    key = ("kpi_endpoint_throughput", "endpoint=/api/v1/forecast")
    assert got[(*key, "sum")][0] == pytest.approx(sum(values))
    assert got[(*key, "mean")][0] == pytest.approx(sum(values) / len(values))
    assert got[(*key, "last")][0] == pytest.approx(values[-1])
    uptime = kpis.kpi_uptime(samples, grid).orderBy("eval_ts").collect()
    for inst in {r.instance for r in uptime}:
        last = [r.value for r in uptime if r.instance == inst and r.value is not None][-1]
        value, band = got[("kpi_uptime", f"instance={inst}", "lastNotNull")]
        assert value == pytest.approx(last)
        assert band == ("green" if last >= 99.95 else "yellow" if last >= 99.5 else "red")


def test_documents_round_trip_to_forecast_rows(spark):
    v = fc.validate_forecast_requests(read_table(spark, data_dir("odd"), "forecast_requests"))
    rows = {}
    for r in fc.linear_forecast(v).collect():
        rows.setdefault(r.request_id, []).append((r.date.isoformat(), r.prod))
    docs = fc.forecast_documents(v).collect()
    assert len(docs) == len(rows)
    for d in docs:
        parsed = json.loads(d.json)
        assert list(parsed) == ["id_well", "data"] and parsed["id_well"] == d.id_well
        assert [(p["date"], p["prod"]) for p in parsed["data"]] == sorted(rows[d.request_id])


LABEL = r'([A-Za-z_][A-Za-z0-9_]*)="((?:[^"\\]|\\[\\"n])*)"'


def parse_line(line):
    """A hand-written reading of one metric line, for comparison."""
    m = re.fullmatch(r"([A-Za-z_:][A-Za-z0-9_:]*)(\{(.*)\})? (\S+)( -?\d+)?", line)
    if not m:
        return None
    body = m.group(3) or ""
    pairs, pos = [], 0
    while pos < len(body):
        lm = re.compile(LABEL).match(body, pos)
        if not lm:
            return None
        value = re.sub(r"\\(.)", lambda e: {"n": "\n"}.get(e.group(1), e.group(1)), lm.group(2))
        pairs.append((lm.group(1), value))
        pos = lm.end()
        if pos < len(body):
            if body[pos] != ",":
                return None
            pos += 1
    text = m.group(4)
    try:
        value = float(text) if text not in ("+Inf", "-Inf", "NaN") else float(text.lower())
    except ValueError:
        return None
    if not re.fullmatch(r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Inf)|NaN", text):
        return None
    return m.group(1), tuple(sorted(pairs)), value


def test_parse_matches_a_hand_written_reader(spark):
    lines = read_table(spark, data_dir("odd"), "exposition_lines").select("line").distinct()
    classified = expo.classify_lines(lines)
    parsed = {r.line: (r.metric, tuple((p.name, p.value) for p in r.labels), r.value)
              for r in expo.parse_samples(classified).collect()}
    kinds = {r.line: r.kind for r in classified.collect()}
    checked = 0
    for line, kind in kinds.items():
        if kind == "skip":
            assert line.strip() == "" or line.startswith("#")
            continue
        want = parse_line(line)
        if kind == "malformed":
            assert want is None, line
        else:
            got = parsed[line]
            assert want is not None and want[:2] == got[:2], line
            assert (want[2] == got[2]) or (want[2] != want[2] and got[2] != got[2])
            checked += 1
    assert checked > 100
