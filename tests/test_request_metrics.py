import pytest
from pyspark.sql import functions as F

from tests.conftest import at
from welltide.operators import request_metrics as rm
from welltide.plans.request_jobs import request_metric_samples

LOG_SCHEMA = ("ts timestamp, instance string, scope_type string, method string, path string, "
              "status int, latency_s double")
ROUTES = ["/api/v1/forecast", "/api/v1/wells", "/api/v1/_debug/error", "/metrics"]


def routes(spark):
    return spark.createDataFrame([(r,) for r in ROUTES], "template string")


def log(spark, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_normalize(spark):
    # Made-up log rows for the test, with unknown, scraped and case-variant paths.
    rows = [(at(0), "i", "http", "GET", "/api/v1/forecast?id_well=X", 200, 0.1),
            (at(1), "i", "http", "GET", "/nope", 404, 0.1),
            (at(2), "i", "http", "GET", "/metrics", 200, 0.1),
            (at(3), "i", "websocket", None, "/ws", None, 0.1),
            (at(4), "i", "http", "GET", "/api/v1/forecast", None, 0.1),
            (at(5), "i", "http", "GET", "/API/v1/forecast", 200, 0.1),
            (at(6), "i", "http", "GET", "/api/v1/forecast/", 200, 0.1),
            (at(6), "i", "http", "GET", "/api/v1/forecast/", 200, 0.1)]
    got = sorted((r.ts, r.endpoint, r.status_code) for r in
                 rm.normalize_requests(log(spark, rows), routes(spark)).collect())
    assert got == [(at(0), "/api/v1/forecast", "200"), (at(1), "<unmatched>", "404"),
                   (at(4), "/api/v1/forecast", "500"), (at(5), "<unmatched>", "200"),
                   (at(6), "<unmatched>", "200")]


def requests(spark, statuses_latencies):
    rows = [(at(i), "i", "http", "GET", "/api/v1/forecast", s, lat)
            for i, (s, lat) in enumerate(statuses_latencies)]
    return rm.normalize_requests(log(spark, rows), routes(spark))


def test_errors_count_from_400(spark):
    reqs = requests(spark, [(200, 0.1), (399, 0.1), (400, 0.1), (500, 0.1)])
    assert rm.count_errors(reqs).agg(F.sum("errors")).first()[0] == 2
    assert rm.count_requests(reqs).agg(F.sum("requests")).first()[0] == 4


def test_histogram_buckets(spark):
    reqs = requests(spark, [(200, x) for x in (0.05, 0.06, 1.0, 10.0, 12.0)])
    rows = rm.latency_histogram(reqs).orderBy("le").collect()
    assert [r.bucket_count for r in rows] == [1, 2, 2, 2, 3, 3, 3, 4, 5]
    assert {r.request_count for r in rows} == {5}
    assert rows[0].latency_sum == pytest.approx(23.11)


def test_cumulative_samples_start_at_first_request(spark):
    rows = [(at(1), "i", "http", "GET", "/api/v1/wells", 200, 0.2),
            (at(44), "i", "http", "GET", "/api/v1/forecast", 500, 0.3),
            (at(50), "i", "http", "GET", "/api/v1/wells", 200, 0.2)]
    reqs = rm.normalize_requests(log(spark, rows), routes(spark))
    out = request_metric_samples(reqs)
    total = {(r.endpoint, r.ts): r.value for r in
             out.where(F.col("metric") == "api_requests_total").collect()}
    assert total == {("/api/v1/wells", at(15)): 1.0, ("/api/v1/wells", at(30)): 1.0,
                     ("/api/v1/wells", at(45)): 1.0, ("/api/v1/wells", at(60)): 2.0,
                     ("/api/v1/forecast", at(45)): 1.0, ("/api/v1/forecast", at(60)): 1.0}
    errors = out.where(F.col("metric") == "api_request_errors_total").collect()
    assert {(r.endpoint, r.status_code, r.ts) for r in errors} == {
        ("/api/v1/forecast", "500", at(45)), ("/api/v1/forecast", "500", at(60))}
    buckets = out.where((F.col("metric") == "api_request_latency_seconds_bucket")
                        & (F.col("endpoint") == "/api/v1/forecast") & (F.col("ts") == at(45)))
    assert sorted((r.le, r.value) for r in buckets.collect())[:4] == [
        (0.05, 0.0), (0.1, 0.0), (0.25, 0.0), (0.5, 1.0)]
