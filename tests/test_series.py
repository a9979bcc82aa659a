import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, at, sample
from welltide.functions.timegrid import Grid, grid_over
from welltide.operators import series as ts_ops

RATE_CASES = {
    "steady": ([(0, 0), (15, 15), (30, 30), (45, 45), (60, 60)], 1.0),
    "reset": ([(0, 10), (15, 20), (30, 5), (45, 15), (60, 25)], 35 / 60),
    "both_edges": ([(5, 100), (20, 115), (35, 130), (50, 145)], 1.0),
    "late_start": ([(45, 100), (60, 115)], 0.375),
    "stops_at_zero": ([(45, 1), (60, 16)], 16 / 60),
    "closed_window": ([(0, 10), (60, 70)], 1.0),
    "one_sample": ([(60, 5)], None),
}


def grid_for(df, step_s=30) -> Grid:
    return grid_over(df, "ts", step_s, origin=dt.datetime(2026, 3, 2))


def test_rate_cases(spark):
    rows = [sample("c_total", t, v, instance=name) for name, (pts, _) in RATE_CASES.items()
            for t, v in pts]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = {r.instance: r.value for r in ts_ops.rate(df, grid_for(df), 60).collect()
           if r.eval_ts == at(60)}
    for name, (_, want) in RATE_CASES.items():
        if want is None:
            assert name not in got
        else:
            assert got[name] == pytest.approx(want, rel=1e-12), name


def test_rate_ignores_copies_and_resets_before_the_window(spark):
    pts = [(0, 50), (30, 5), (60, 10), (75, 20), (90, 30)]
    rows = [sample("c_total", t, v) for t, v in pts] + [sample("c_total", 75, 20)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = {r.eval_ts: r.value for r in ts_ops.rate(df, grid_for(df), 30).collect()}
    # At 90 the window [60, 90] holds 10, 20, 30: no reset inside it.
    assert got[at(90)] == pytest.approx(20 / 30)


def test_instant_lookback_is_closed(spark):
    df = spark.createDataFrame([sample("up", 0, 1.0), sample("up", 301, 0.0, instance="other")],
                               SAMPLE_SCHEMA)
    got = {(r.instance, r.eval_ts): r.value for r in
           ts_ops.instant(df, grid_for(df, 1), 300).collect()}
    assert got[("api-0:8000", at(300))] == 1.0
    assert ("api-0:8000", at(301)) not in got
    assert got[("other", at(301))] == 0.0


def test_instant_takes_the_latest_sample(spark):
    df = spark.createDataFrame([sample("up", 0, 1.0), sample("up", 20, 0.0), sample("up", 20, 0.0),
                                sample("up", 40, 1.0)], SAMPLE_SCHEMA)
    got = {r.eval_ts: (r.value, r.sample_ts) for r in ts_ops.instant(df, grid_for(df)).collect()}
    assert got == {at(0): (1.0, at(0)), at(30): (0.0, at(20))}


def test_avg_over_time_plain_mean(spark):
    rows = [sample("up", t, v) for t, v in [(0, 1.0), (30, 1.0), (60, 0.0), (90, 1.0)]]
    rows.append(sample("up", 60, 0.0))  # a copy counts once
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = {r.eval_ts: r.value for r in ts_ops.avg_over_time(df, grid_for(df), 90).collect()}
    assert got[at(90)] == pytest.approx(0.75)
    got60 = {r.eval_ts: r.value for r in ts_ops.avg_over_time(df, grid_for(df), 60).collect()}
    assert got60[at(90)] == pytest.approx(2 / 3)
    assert got60[at(0)] == 1.0


def test_avg_over_time_no_sample_no_row(spark):
    rows = [sample("up", 0, 1.0), sample("up", 300, 0.0)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = {r.eval_ts: r.value for r in ts_ops.avg_over_time(df, grid_for(df), 60).collect()}
    assert at(90) not in got and got[at(60)] == 1.0 and got[at(300)] == 0.0


def test_range_window_both_ends(spark):
    df = spark.createDataFrame([sample("up", 0, 1.0), sample("up", 60, 0.0)], SAMPLE_SCHEMA)
    got = sorted((r.eval_ts, r.ts) for r in ts_ops.range_window(df, grid_for(df), 60).collect())
    assert got == [(at(0), at(0)), (at(30), at(0)), (at(60), at(0)), (at(60), at(60))]


def test_select_series_full_match(spark):
    df = spark.createDataFrame([sample("c", 0, 1.0, status_code=s) for s in
                                ("500", "503", "5000", "404", "x500")], SAMPLE_SCHEMA)
    got = {r.status_code for r in ts_ops.select_series(df, "c", regex={"status_code": "5.."})
           .collect()}
    assert got == {"500", "503"}


def test_tasks_follow_the_number_of_samples(spark, monkeypatch):
    monkeypatch.setattr(ts_ops, "ROWS_PER_TASK", 10)
    df = spark.createDataFrame([sample("c_total", 15 * i, float(i), instance=f"host-{n}")
                                for n in range(60) for i in range(10)], SAMPLE_SCHEMA)
    rates = ts_ops.rate(df, grid_for(df), 60)
    assert rates.select(F.spark_partition_id()).distinct().count() > 20
