"""Objectives and incidents against small cases worked out by hand or by sorting."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, at, data_dir, sample
from tests.test_series import grid_for
from welltide.operators import incidents as inc
from welltide.operators.objectives import exact_quantile, good_share
from welltide.plans import request_jobs as rj
from welltide.plans.request_jobs import FORECAST_ENDPOINT
from welltide.sources.store import utc_day


def by_hand(rows, percent):
    groups = {}
    for day, instance, value in rows:
        for key in ((day, instance), (day, None), (None, instance), (None, None)):
            groups.setdefault(key, []).append(value)
    return {k: (len(v), sorted(v)[math.ceil(len(v) * percent / 100) - 1]) for k, v in groups.items()}


@pytest.mark.parametrize("percent", [50, 99, 100])
def test_quantiles_equal_a_sorted_list(spark, percent):
    rng = random.Random(1)
    rows = [(at(86_400 * (i % 3)).date(), f"api-{i % 2}", rng.choice([0.0, 0.05, 5.0, rng.expovariate(1), rng.uniform(1, 1.01)])) for i in range(900)]
    rows += [(at(86_400 * 5).date(), "api-9", 3.0)]
    found = exact_quantile(spark.createDataFrame(rows, "day date, instance string, s double"), "s", percent)
    assert {(r.day, r.instance): (r.observations, r.value) for r in found.collect()} == by_hand(rows, percent)


def test_latency_of_the_request_log_equals_a_sorted_list(spark):
    log = rj.normalized_log(spark, data_dir("sf0.01")).where(F.col("endpoint") == FORECAST_ENDPOINT)
    rows = log.select(utc_day(F.col("ts")).alias("day"), "instance", "latency_s")
    found = {(r.day, r.instance): (r.observations, r.value) for r in exact_quantile(rows, "latency_s", 99).collect()}
    assert found == by_hand([tuple(r) for r in rows.collect()], 99)


def test_shares_cover_days_instances_and_everything(spark):
    rows = spark.createDataFrame([(at(0).date(), "a", 1), (at(0).date(), "b", 0), (at(86_400).date(), "a", 1)], "day date, instance string, v int")
    found = {(r.day, r.instance): (r.observations, r.value) for r in good_share(rows, F.col("v") == 1).collect()}
    assert len(found) == 8 and found[at(0).date(), None] == (2, 0.5) and found[None, "a"] == (2, 1.0) and found[None, None] == (3, 2 / 3)


def test_requests_count_in_every_incident_that_covers_them(spark):
    grid = grid_for(spark.createDataFrame([sample("up", t, 1.0) for t in (0, 600)], SAMPLE_SCHEMA))
    alerts = [("r", "A", "j", i, "critical", "api", at(t), at(start), state) for i, start, states in (
        ("first", 60, ((60, "pending"), (120, "firing"), (150, "firing"), (180, "resolved"))),
        ("overlapping", 90, ((90, "pending"), (150, "firing"), (300, "resolved"))),
        ("open", 120, ((120, "firing"), (600, "firing"))),
        ("never fired", 60, ((60, "pending"),))) for t, state in states]
    schema = "rule string, alertname string, job string, instance string, severity string, component string, eval_ts timestamp, active_at timestamp, state string"
    log = [(at(t), code) for t, code in ((59.9, "500"), (60, "200"), (100, "503"), (179.9, "200"), (180, "500"), (299, "404"), (300, "500"), (700, "500"))]
    found = inc.impact(inc.incidents(spark.createDataFrame(alerts, schema)), spark.createDataFrame(log, "ts timestamp, status_code string"), grid)
    got = {r.instance: (r.fired_at, r.resolved_at, r.duration_s, r.requests, r.failed) for r in found.collect()}
    assert got == {"first": (at(120), at(180), 120, 3, 1), "overlapping": (at(150), at(300), 210, 4, 2), "open": (at(120), None, None, 5, 3)}
