import pytest

from tests.conftest import SAMPLE_SCHEMA, at, sample
from tests.test_series import grid_for
from welltide.operators import vectors as vec
from welltide.plans import kpis, rules

INF = float("inf")
LES = [0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, INF]


def quantiles(spark, counts, qs=(0.5, 0.95, 0.99), les=LES):
    rows = [(at(0), "g", le, float(c)) for le, c in zip(les, counts)]
    df = spark.createDataFrame(rows, "eval_ts timestamp, grp string, le double, value double")
    return {r.q: r.value for r in vec.histogram_quantile(df, qs, ("grp",)).collect()}


def test_quantile_interpolation(spark):
    got = quantiles(spark, [10, 30, 60, 80, 90, 94, 98, 100, 100])
    assert got[0.5] == pytest.approx(0.2) and got[0.95] == pytest.approx(3.125)
    assert got[0.99] == pytest.approx(7.5)


def test_quantile_first_bucket_and_edges(spark):
    got = quantiles(spark, [100] * 9)
    assert got[0.5] == pytest.approx(0.025) and got[0.95] == pytest.approx(0.0475)
    assert got[0.99] == pytest.approx(0.0495)
    assert quantiles(spark, [0] * 8 + [7]) == {0.5: 10.0, 0.95: 10.0, 0.99: 10.0}
    assert quantiles(spark, [0] * 9) == {0.5: None, 0.95: None, 0.99: None}
    assert quantiles(spark, [1, 2, 3], les=[0.1, 0.2, 0.3]) == {0.5: None, 0.95: None, 0.99: None}


def test_quantile_forces_monotonic_counts(spark):
    got = quantiles(spark, [10, 8, 10, 10, 10, 10, 10, 10, 10], qs=(0.5,))
    assert got[0.5] == pytest.approx(0.025)


def test_cpu_percent_two_cores(spark):
    rows = []
    for cpu, idle in (("0", 0.1), ("1", 0.2)):
        rows += [sample("node_cpu_seconds_total", t, idle * t, job="node", instance="n:9100",
                        cpu=cpu, mode="idle") for t in range(0, 301, 15)]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    got = {r.eval_ts: r.value for r in kpis.kpi_cpu_percent(df, grid_for(df)).collect()}
    assert got[at(300)] == pytest.approx(85.0)


def memory_samples(spark, total, available):
    rows = [sample(kpis.MEM_TOTAL, 0, total, job="node", instance="n:9100"),
            sample(kpis.MEM_AVAILABLE, 0, available, job="node", instance="n:9100")]
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_memory_percent_and_strict_alert(spark):
    df = memory_samples(spark, 1000.0, 150.0)
    got = kpis.kpi_memory_percent(df, grid_for(df)).collect()
    assert got[0].value == pytest.approx(85.0)
    assert rules.high_memory(df, grid_for(df)).count() == 0
    nan = memory_samples(spark, 1000.0, float("nan"))
    assert kpis.kpi_memory_percent(nan, grid_for(nan)).first().value is None


def error_samples(spark, total_rate, error_rate):
    rows = []
    for t in range(0, 301, 15):
        rows.append(sample("api_requests_total", t, total_rate * t + 1, status_code="200"))
        if error_rate is not None:
            rows.append(sample("api_requests_total", t, error_rate * t + 1, status_code="500"))
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_error_ratio_floor_and_alert(spark):
    df = error_samples(spark, 0.19, 0.01)
    g = grid_for(df)
    ratio = {r.eval_ts: r for r in kpis.kpi_error_ratio(df, g).collect()}[at(300)]
    assert ratio.value == pytest.approx(0.01) and ratio.band == "orange"
    alert = {r.eval_ts: r.value for r in rules.high_error_rate(df, g).collect()}
    assert alert[at(300)] == pytest.approx(0.05)


def test_error_ratio_without_server_errors(spark):
    df = error_samples(spark, 0.2, None)
    g = grid_for(df)
    assert {r.eval_ts: r.value for r in kpis.kpi_error_ratio(df, g).collect()}[at(300)] == 0.0
    assert rules.high_error_rate(df, g).count() == 0


def test_or_default_and_clamp(spark):
    from pyspark.sql import functions as F
    from welltide.functions.timegrid import grid_times
    df = spark.createDataFrame([sample("x", 0, 3.0), sample("x", 90, 0.2)], SAMPLE_SCHEMA)
    g = grid_for(df)
    vector = df.select(F.col("ts").alias("eval_ts"), "value")
    got = {r.eval_ts: (r.value, r.defaulted) for r in
           vec.or_default(vector, grid_times(df, g)).collect()}
    assert got == {at(0): (3.0, False), at(30): (0.0, True), at(60): (0.0, True),
                   at(90): (0.2, False)}
    clamped = vector.select(vec.clamp_min(F.col("value"), 1.0).alias("v")).collect()
    assert sorted(r.v for r in clamped) == [1.0, 3.0]
