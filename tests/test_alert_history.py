"""The stored alert history, evaluated in parts, against one run over everything."""

import datetime as dt
import shutil

import pytest

from tests.conftest import SAMPLE_SCHEMA, at, data_dir, sample
from welltide.plans import alert_jobs as aj
from welltide.plans.alert_history import evaluate_into, read_alerts
from welltide.streaming.jobs import table_stream
from welltide.streaming.rule_states import stream_rule_states


def rows(df, digits=9):
    return sorted((tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


# Made-up outage from the first day into the second, with one that began before and a silent host.
def outage(spark):
    down = {"a": range(86_000, 86_900), "b": range(86_340, 86_430), "c": range(100, 400)}
    values = [sample("up", t, t not in down[i], instance=i) for i in "abc" for t in range(0, 88_000, 20)]
    return spark.createDataFrame(values, SAMPLE_SCHEMA)


def test_parts_end_in_the_same_history_as_one_run(spark, tmp_path):
    samples, names = outage(spark), ["alert_service_down", "alert_scrape_failed"]
    evaluate_into(samples, str(tmp_path / "once"), names)
    want = rows(read_alerts(spark, str(tmp_path / "once")))
    assert {r[-1] for r in want} == {"pending", "firing", "resolved"}
    for end in (300, 86_390, 86_395, 86_399, 86_700, None):
        evaluate_into(samples, str(tmp_path / "parts"), names, end=None if end is None else at(end))
    assert rows(read_alerts(spark, str(tmp_path / "parts"))) == want


def test_a_range_run_keeps_earlier_and_later_rows(spark, tmp_path):
    out, samples = str(tmp_path), outage(spark)
    evaluate_into(samples, out, ["alert_service_down"])
    want = rows(read_alerts(spark, out))
    evaluate_into(samples, out, ["alert_service_down"], start=at(86_400), end=at(86_640))
    assert rows(read_alerts(spark, out)) == want


def test_all_rules_day_by_day(spark, tmp_path):
    base = data_dir("odd")
    want = rows(aj.alert_evaluation(spark, base, str(tmp_path / "once")))
    last = max(r[6] for r in want)
    for end in (last - dt.timedelta(minutes=20), last - dt.timedelta(minutes=5), None):
        found = aj.alert_evaluation(spark, base, str(tmp_path / "parts"), end=end)
    assert rows(found) == want


def test_a_stream_that_restarts_after_every_file(spark, tmp_path):
    base, folder = data_dir("odd"), tmp_path / "in"
    samples = spark.read.parquet(f"{base}/samples.parquet")
    want = rows(aj.alert_evaluation(spark, base, str(tmp_path / "once")))
    times = samples.selectExpr("min(ts) a", "max(ts) b").first()
    middle = times.a + (times.b - times.a) / 2
    folder.mkdir()
    for n, part in enumerate((samples.where(samples.ts <= middle), samples.where(samples.ts > middle))):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{n}"))
        shutil.copy(next((tmp_path / f"part{n}").glob("*.parquet")), folder / f"samples-{n}.parquet")
        stream_rule_states(table_stream(spark, str(folder), "samples"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert rows(read_alerts(spark, str(tmp_path / "out"))) == want


@pytest.mark.parametrize("name", ["alert_scrape_failed"])
def test_rules_share_one_table(spark, tmp_path, name):
    base, out = data_dir("odd"), str(tmp_path)
    everything = rows(aj.alert_evaluation(spark, base, out))
    getattr(aj, name)(spark, base, out, start=at(0))
    assert rows(read_alerts(spark, out)) == everything
