"""Hourly values of made-up series, and what stays of them when samples are deleted."""

from tests.conftest import SAMPLE_SCHEMA, sample
from welltide.operators.rollup import with_increase
from welltide.plans.monitoring_jobs import update_rollup
from welltide.sources.store import read_store

# Growth of 3, a restart, 2 and 2 in the first hour; a gap of a day; a restart at the end.
VALUES = [(0, 5), (15, 8), (30, 2), (45, 4), (86_400, 9), (86_415, 10), (90_000, 1)]


def frame(spark, values, metric="api_requests_total"):
    return spark.createDataFrame([sample(metric, t, v) for t, v in values], SAMPLE_SCHEMA)


def report(spark, store):
    return [(r.n, r.min, r.max, r.mean, r.last, r.increase) for r in with_increase(read_store(spark, store)).orderBy("hour").collect()]


WANT = [(4, 2.0, 8.0, 4.75, 4.0, 7.0), (2, 9.0, 10.0, 9.5, 10.0, 6.0), (1, 1.0, 1.0, 1.0, 1.0, 1.0)]


def test_increases_add_up_across_gaps_and_restarts(spark, tmp_path):
    store = str(tmp_path / "hours")
    update_rollup(frame(spark, VALUES + [(0, 5), (20, float("nan"))]), store)
    assert report(spark, store) == WANT
    update_rollup(frame(spark, VALUES), store)
    assert report(spark, store) == WANT


def test_hours_outlive_their_samples(spark, tmp_path):
    store = str(tmp_path / "hours")
    update_rollup(frame(spark, VALUES[:5]), store)
    update_rollup(frame(spark, VALUES[3:]), store)  # most of the first hour is gone, the second is complete now
    assert report(spark, store) == WANT


def test_only_counters_have_an_increase(spark, tmp_path):
    update_rollup(frame(spark, VALUES, "node_memory_MemTotal_bytes"), str(tmp_path / "hours"))
    assert {r[-1] for r in report(spark, str(tmp_path / "hours"))} == {None}
