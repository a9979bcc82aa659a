"""Laws the jobs promise, checked over real tables."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from welltide.operators import series as ts_ops
from welltide.plans import alert_jobs as aj
from welltide.plans import kpis
from welltide.plans import request_jobs as rj
from welltide.plans.monitoring_jobs import samples_and_grid
from welltide.sources import exposition as expo
from welltide.sources.tables import read_table


def test_quantiles_do_not_fall_with_q(spark):
    q = aj.kpi_latency_quantiles(spark, data_dir("sf0.01"))
    w = q.groupBy("eval_ts").agg(F.sort_array(F.collect_list(F.struct("q", "value"))).alias("v"))
    assert w.where(F.size("v") != 3).count() == 0
    bad = w.where(F.exists(F.sequence(F.lit(2), F.lit(3)),
                           lambda i: F.element_at("v", i).getField("value")
                           < F.element_at("v", i - 1).getField("value")))
    assert q.count() > 0 and bad.count() == 0


def test_inf_bucket_counts_every_request(spark):
    h = rj.latency_histogram(spark, data_dir("odd"))
    assert h.where((F.col("le") == float("inf")) & (F.col("bucket_count") != F.col("request_count"))
                   ).count() == 0
    total = h.where(F.col("le") == float("inf")).agg(F.sum("bucket_count")).first()[0]
    assert total == rj.normalize_request_log(spark, data_dir("odd")).count()
    assert rj.count_requests(spark, data_dir("odd")).agg(F.sum("requests")).first()[0] == total


def test_render_then_ingest_returns_the_stored_values(spark):
    samples = read_table(spark, data_dir("sf0.001"), "samples")
    text = expo.render_exposition(samples).select("instance", "ts", "line")
    parsed, malformed = expo.parse_exposition(text)
    assert malformed.count() == 0
    got = parsed.select("instance", "ts", "metric", "labels", "value")
    label = lambda c: F.when(F.col(c) != "", F.struct(F.lit(c).alias("name"),
                                                       F.col(c).alias("value")))
    le_text = F.when(F.col("le") == float("inf"), F.lit("+Inf")).otherwise(
        F.col("le").cast("string"))
    want = samples.dropDuplicates().select(
        "instance", "ts", "metric",
        F.array_sort(F.filter(F.array(*[label(c) for c in expo.RENDER_LABELS], F.when(
            F.col("le").isNotNull(), F.struct(F.lit("le").alias("name"), le_text.alias("value")))),
            lambda x: x.isNotNull())).alias("labels"), "value")
    pairs = got.alias("g").join(
        want.alias("w"), ["instance", "ts", "metric"], "inner").where(
        F.transform(F.col("g.labels"), lambda p: p.getField("name")) ==
        F.transform(F.col("w.labels"), lambda p: p.getField("name")))
    same = pairs.where(F.col("g.value").eqNullSafe(F.col("w.value")) | (
        F.isnan("g.value") & F.isnan("w.value")))
    assert got.count() == want.count()
    assert same.select("instance", "ts", "metric", "w.labels").distinct().count() >= want.count()


def test_repartitioning_changes_nothing(spark):
    samples, grid = samples_and_grid(spark, data_dir("sf0.01"))
    first = kpis.kpi_error_ratio(samples, grid)
    shuffled = samples.repartition(13, "ts").sortWithinPartitions(F.rand(7))
    second = kpis.kpi_error_ratio(shuffled, grid)
    a = sorted((r.eval_ts, round(r.value, 12), r.band) for r in first.collect())
    b = sorted((r.eval_ts, round(r.value, 12), r.band) for r in second.collect())
    assert a == b and len(a) > 0
    rates = ts_ops.rate(ts_ops.select_series(shuffled.coalesce(3), "api_requests_total"), grid,
                        300)
    assert rates.count() == kpis.request_rates(samples, grid).count()
