import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, data_dir, sample
from welltide.operators.series import SERIES_LABELS
from welltide.plans import monitoring_jobs as mj
from welltide.sources import store as store_module
from welltide.sources.store import apply_retention, merge_into_store, read_store

KEY = SERIES_LABELS + ["ts"]


def rows(df):
    return sorted(tuple((x is None, str(x)) for x in r) for r in df.collect())


@pytest.fixture
def write_settings(spark, monkeypatch):
    """How much tasks may read and exchange, for every table written into or beside a store."""
    seen, write = [], store_module.write_table

    def recorded(*args, **kwargs):
        seen.append({key: spark.conf.get(key) for key in store_module.SMALL_TASKS})
        write(*args, **kwargs)

    monkeypatch.setattr(store_module, "write_table", recorded)
    return seen


def test_merge_is_idempotent_and_update_wins(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([sample("up", 0, 1.0), sample("up", 15, 1.0),
                                   sample("up", 86_400, float("nan"))], SAMPLE_SCHEMA)
    merge_into_store(spark, first, store, KEY)
    before = rows(read_store(spark, store))
    merge_into_store(spark, first, store, KEY)
    merge_into_store(spark, first.limit(1), store, KEY)
    assert rows(read_store(spark, store)) == before
    merge_into_store(spark, spark.createDataFrame([sample("up", 15, 0.0)], SAMPLE_SCHEMA),
                     store, KEY)
    got = {r.ts: r.value for r in read_store(spark, store).collect()}
    assert got[dt.datetime(2026, 3, 2, 0, 0, 15)] == 0.0 and len(got) == 3
    days = {r.dt for r in spark.read.parquet(store).select("dt").distinct().collect()}
    assert days == {dt.date(2026, 3, 2), dt.date(2026, 3, 3)}


def test_retention_removes_older_days(spark, tmp_path):
    store = str(tmp_path / "store")
    df = spark.createDataFrame([sample("up", -20 * 86_400, 1.0), sample("up", -15 * 86_400, 1.0),
                                sample("up", 0, 1.0)], SAMPLE_SCHEMA)
    merge_into_store(spark, df, store, KEY)
    apply_retention(spark, store)
    kept = sorted(r.ts for r in read_store(spark, store).collect())
    assert kept == [dt.datetime(2026, 2, 15), dt.datetime(2026, 3, 2)]
    assert spark.read.parquet(store).select("dt").distinct().count() == 2


def test_ingest_rerun_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "ingest")
    base = data_dir("sf0.001")
    first = rows(mj.exposition_ingest(spark, base, out))
    again = rows(mj.exposition_ingest(spark, base, out))
    assert first == again
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where(F.col("line").startswith("#")).count() == 0
    lines = spark.read.parquet(f"{base}/exposition_lines.parquet")
    samples = lines.where(~F.col("line").startswith("#") & (F.trim("line") != "")) \
        .select("instance", "ts", "line").distinct().count()
    assert len(first) + quarantine.count() <= samples


def test_retention_leaves_the_files_of_kept_days(spark, tmp_path):
    store, days = tmp_path / "store", [0, 1, 2, 3]
    df = spark.createDataFrame([sample("up", d * 86_400 + t, 1.0) for d in days for t in (0, 50_000)], SAMPLE_SCHEMA)
    merge_into_store(spark, df, str(store), KEY)
    files = lambda: {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in store.glob("dt=*")}
    before = files()
    apply_retention(spark, str(store), keep_days=2)
    after = files()
    changed = {d for d in before if before[d] != after[d]}
    assert changed == {"dt=2026-03-02", "dt=2026-03-03"}
    assert sorted(r.ts.day for r in read_store(spark, str(store)).collect()) == [3, 4, 4, 5, 5]
    apply_retention(spark, str(store), keep_days=2)
    assert files() == after


def test_merge_keeps_tasks_small(spark, tmp_path, write_settings):
    before = {key: spark.conf.get(key) for key in store_module.SMALL_TASKS}
    df = spark.createDataFrame([sample("up", 0, 1.0)], SAMPLE_SCHEMA)
    for _ in range(2):
        merge_into_store(spark, df, str(tmp_path / "store"), KEY)
    assert write_settings == [store_module.SMALL_TASKS] * 3
    assert {key: spark.conf.get(key) for key in before} == before


def test_retention_keeps_tasks_small(spark, tmp_path, write_settings):
    df = spark.createDataFrame([sample("up", -20 * 86_400, 1.0), sample("up", 0, 1.0)], SAMPLE_SCHEMA)
    merge_into_store(spark, df, str(tmp_path / "store"), KEY)
    write_settings.clear()
    apply_retention(spark, str(tmp_path / "store"))
    assert write_settings and all(s == store_module.SMALL_TASKS for s in write_settings)
