import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import at, data_dir
from welltide.operators import forecast as fc
from welltide.plans import forecast_jobs as fj

SCHEMA = ("request_id long, received_at timestamp, id_well string, date_start string, "
          "date_end string, key_ok boolean")


def requests(spark, rows):
    return spark.createDataFrame([(i, at(i), *r) for i, r in enumerate(rows)], SCHEMA)


def statuses(spark, rows):
    v = fc.validate_forecast_requests(requests(spark, rows))
    return {r.request_id: r.status for r in v.collect()}


def test_forecast_of_four_days(spark):
    v = fc.validate_forecast_requests(requests(spark, [("WELL-001", "2026-03-30", "2026-04-02",
                                                        True)]))
    rows = fc.linear_forecast(v).orderBy("date").collect()
    assert [r.prod for r in rows] == [100.0, 102.5, 105.0, 107.5]
    assert [r.date for r in rows][0] == dt.date(2026, 3, 30)
    assert {r.id_well for r in rows} == {"WELL-001"}


def test_status_checks_in_order(spark):
    # Made-up requests for the test, most with deliberately malformed dates.
    got = statuses(spark, [
        ("WELL-001", "2026-04-02", "2026-03-30", True),   # reversed dates
        ("WELL-001", "2026/03/30", "2026-04-02", True),   # slashes
        ("WELL-001", "2026/03/30", "2026-04-02", False),  # bad key wins over a bad date
        ("WELL-001", "2026-02-30", "2026-03-02", True),   # impossible day
        ("WELL-001", "2026-3-1", "2026-03-02", True),     # no zero padding
        (None, "2026-03-01", "2026-03-02", True),         # missing well id
        ("", "2026-03-01", "2026-03-02", True),           # empty id is accepted
        ("WELL-001", " 2026-03-01", "2026-03-02", True),  # padding space
        ("WELL-001", "2026-03-01T00:00:00", "2026-03-02", True),
        ("WELL-001", "2026‑03‑01", "2026-03-02", True),  # non-ASCII hyphens
        ("WELL-001", "", "2026-03-02", True),
        ("WELL-001", None, "2026-03-02", True),
        ("WELL-001", "20260301", "2026-03-02", True),
    ])
    assert got == {0: 400, 1: 422, 2: 403, 3: 422, 4: 422, 5: 422, 6: 200, 7: 422, 8: 422,
                   9: 422, 10: 422, 11: 422, 12: 422}


def test_dates_kept_only_for_ok_and_bad_range(spark):
    v = fc.validate_forecast_requests(requests(spark, [
        ("W", "2026-03-02", "2026-03-01", True), ("W", "2026/03/02", "2026-03-01", True)]))
    rows = {r.request_id: r for r in v.collect()}
    assert rows[0].date_start_d == dt.date(2026, 3, 2) and rows[0].reason
    assert rows[1].date_start_d is None and rows[1].status == 422


def test_single_day_and_leap_year(spark):
    v = fc.validate_forecast_requests(requests(spark, [
        ("W", "2026-03-02", "2026-03-02", True), ("W", "2024-02-28", "2024-03-01", True)]))
    rows = fc.linear_forecast(v).orderBy("request_id", "date").collect()
    assert [(r.request_id, r.prod) for r in rows] == [(0, 100.0), (1, 100.0), (1, 102.5),
                                                      (1, 105.0)]
    assert rows[-1].date == dt.date(2024, 3, 1)


def test_overlapping_requests_restart_and_repeats_count_once(spark):
    rows = [("WELL-7", "2026-03-01", "2026-03-03", True), ("WELL-7", "2026-03-02", "2026-03-04",
                                                            True)]
    df = requests(spark, rows)
    df = df.unionByName(df.where(F.col("request_id") == 0))  # an exact repeat of request 0
    v = fc.validate_forecast_requests(df)
    out = fc.linear_forecast(v).collect()
    assert len(out) == 6
    firsts = {r.request_id: r.prod for r in out if r.prod == 100.0}
    assert firsts == {0: 100.0, 1: 100.0}
    docs = {r.request_id: r for r in fc.forecast_documents(v).collect()}
    assert [p.prod for p in docs[1].data] == [100.0, 102.5, 105.0]
    assert docs[0].json.startswith('{"id_well":"WELL-7","data":[{"date":"2026-03-01","prod":100.0}')


def test_decades_long_horizon_is_expanded_in_full(spark):
    v = fc.validate_forecast_requests(requests(spark, [("W", "2000-01-01", "2029-12-31", True)]))
    days = (dt.date(2029, 12, 31) - dt.date(2000, 1, 1)).days + 1
    out = fc.linear_forecast(v)
    stats = out.agg(F.count("*").alias("n"), F.max("prod").alias("top"),
                    F.countDistinct("date").alias("d")).first()
    assert stats.n == days == stats.d
    assert stats.top == round(100 + 2.5 * (days - 1), 2)
    doc = fc.forecast_documents(v).first()
    assert len(doc.data) == days


def test_well_list_for_accepted_calls(spark):
    calls = spark.createDataFrame([(1, at(0), "2026-03-30", True), (2, at(1), "2026-03-30", False),
                                   (3, at(2), "2026/03/30", True)],
                                  "request_id long, received_at timestamp, date_query string, "
                                  "key_ok boolean")
    wells = spark.createDataFrame([("WELL-001",), ("WELL-002",), ("WELL-003",)], "id_well string")
    v = fc.validate_well_requests(calls)
    assert {r.request_id: r.status for r in v.collect()} == {1: 200, 2: 403, 3: 422}
    for buckets in (1, 3):
        got = sorted(tuple(r) for r in fc.list_wells(v, wells, buckets).collect())
        assert got == [(1, "WELL-001"), (1, "WELL-002"), (1, "WELL-003")]


def test_forecast_batch_writes_every_output(spark, tmp_path):
    out = str(tmp_path / "batch")
    base = data_dir("sf0.001")
    result = fj.forecast_batch(spark, base, out)
    validated = spark.read.parquet(f"{out}/validated")
    rejects = spark.read.parquet(f"{out}/rejects")
    docs = spark.read.text(f"{out}/documents")
    accepted = validated.where("status = 200").count()
    assert docs.count() == accepted
    assert rejects.count() == validated.where("status <> 200").count()
    per_request = result.groupBy("request_id").agg(F.count("*").alias("n"), F.min("prod")
                                                   .alias("first"))
    joined = per_request.join(validated, "request_id")
    bad = joined.where((F.col("n") != F.datediff("date_end_d", "date_start_d") + 1)
                       | (F.col("first") != 100.0))
    assert bad.count() == 0
    assert per_request.count() == accepted
