"""Streams over files added in steps, stopped and restarted, against the batch result."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, data_dir, sample
from tests.test_series import grid_for
from welltide.operators import forecast as fc
from welltide.plans import forecast_jobs as fj
from welltide.plans import rules
from welltide.streaming import alert_states as sa
from welltide.streaming import jobs as sj


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def write_part(table, folder, name):
    pq.write_table(table, f"{folder}/{name}")


def test_forecast_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src = pq.read_table(f"{data_dir('sf0.001')}/forecast_requests.parquet").sort_by("received_at")
    n = src.num_rows
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()
    write_part(src.slice(0, n // 3), folder, "forecast_requests-0.parquet")
    write_part(src.slice(n // 3, n // 3), folder, "forecast_requests-1.parquet")
    stream = sj.table_stream(spark, str(folder), "forecast_requests", max_files_per_trigger=1)
    sj.forecast_stream(stream, out, f"{out}/checkpoint")
    first = spark.read.parquet(f"{out}/forecast").count()
    # Later arrivals: the rest, and a file that repeats requests already processed.
    write_part(src.slice(2 * (n // 3)), folder, "forecast_requests-2.parquet")
    write_part(src.slice(0, 40), folder, "forecast_requests-3.parquet")
    stream = sj.table_stream(spark, str(folder), "forecast_requests", max_files_per_trigger=1)
    sj.forecast_stream(stream, out, f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/forecast").drop("batch_id")
    whole = spark.read.parquet(f"{data_dir('sf0.001')}/forecast_requests.parquet")
    want = fc.linear_forecast(fc.validate_forecast_requests(whole))
    assert 0 < first < got.count()
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == rejects.select("request_id").distinct().count()


def test_forecast_stream_reads_a_table_kept_as_a_folder_of_files(spark, tmp_path):
    base = data_dir("sf0.001")
    requests = spark.read.parquet(f"{base}/forecast_requests.parquet")
    requests.repartition(3).write.parquet(f"{tmp_path}/in/forecast_requests.parquet")
    got = fj.forecast_stream(spark, f"{tmp_path}/in", str(tmp_path / "out"))
    want = fc.linear_forecast(fc.validate_forecast_requests(requests))
    assert rows_of(got.select(*want.columns)) == rows_of(want)


@pytest.mark.parametrize("run, windows, after_s", [
    (sj.stream_request_metrics, sj.request_metric_windows, 75), (sj.stream_kpis, sj.kpi_windows, 390)])
def test_request_streams_resume_where_they_stopped(spark, tmp_path, run, windows, after_s):
    base = data_dir("sf0.001")
    log, routes = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("request_log", "routes"))
    first, last = log.agg(F.min("ts"), F.max("ts")).first()
    middle = F.lit(first + (last - first) / 2)
    # A made-up scrape of the metrics endpoint closes the last windows and is not counted itself.
    beat = log.limit(1).select(*[F.lit(v).cast(log.schema[c].dataType).alias(c) for c, v in {
        **dict.fromkeys(log.columns), "ts": last + dt.timedelta(seconds=after_s), "scope_type": "http",
        "method": "GET", "path": "/metrics", "status": 200}.items()])
    out = str(tmp_path / "out")
    counts = []
    for name, part in (("a", log.where(F.col("ts") < middle)), ("b", log.where(F.col("ts") >= middle)), ("c", beat)):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in")
        run(stream, routes, out, f"{tmp_path}/checkpoint")
        counts.append(spark.read.parquet(out).count())
    want = windows(log, routes)
    assert 0 < counts[0] < counts[1] < counts[2] == want.count()
    text = lambda df: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
    assert text(spark.read.parquet(out).select(*want.columns)) == text(want)


def test_alert_stream_resumes_and_matches_batch_rule_with_out_of_order_rows(spark, tmp_path):
    # Made-up scrape results: two targets, each down for a while, one of them goes silent.
    rows = []
    for t in range(0, 1200, 15):
        rows.append(sample("up", t + 0.2, 0.0 if 300 <= t < 600 else 1.0, instance="a"))
        if t < 900:
            rows.append(sample("up", t + 0.4, 0.0 if t >= 700 else 1.0, instance="b"))
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    want = rules.evaluate_rule(rules.RULES_BY_NAME["alert_scrape_failed"], df, grid_for(df))
    folder = tmp_path / "samples"
    folder.mkdir()
    pdf = df.toPandas()
    late = pdf[(pdf.ts >= pdf.ts.min() + __import__("pandas").Timedelta(seconds=580))]
    early = pdf.drop(late.index)
    out = str(tmp_path / "out")
    beat = spark.createDataFrame([sample("up", 1185.2 + 60, 1.0, job="heartbeat",
                                         instance="heartbeat")], SAMPLE_SCHEMA)
    # Rows of one file arrive in reverse order, and a copy of some rows comes again later. The
    # stream stops after every file and resumes from its checkpoint.
    parts = [spark.createDataFrame(p, SAMPLE_SCHEMA) for p in (early.iloc[::-1], late.iloc[::-1], early.iloc[-10:])]
    for i, part in enumerate([*parts, beat]):
        part.coalesce(1).write.parquet(str(folder / f"part{i}"))
        stream = (spark.readStream.schema(df.schema).option("recursiveFileLookup", "true")
                  .parquet(str(folder)))
        sa.stream_alert_states(stream, out, f"{out}/checkpoint")
    got = spark.read.parquet(out)
    cols = ["alertname", "job", "instance", "eval_ts", "value", "active_at", "state"]
    want = want.select(*cols)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, got.select(*cols).collect()), key=key) == sorted(
        map(tuple, want.collect()), key=key)
    # "a" recovers and resolves; "b" stays visible as down through the lookback to the end.
    assert want.where(F.col("state") == "resolved").count() == 1
