"""Tables and files that the jobs write beside the rows they return."""

import json

from tests.conftest import data_dir
from welltide.plans import alert_jobs, forecast_jobs


def test_rule_rows_are_in_the_alerts_table_once(spark, tmp_path):
    out, base = str(tmp_path), data_dir("sf0.001")
    for _ in range(2):
        found = alert_jobs.alert_scrape_failed(spark, base, out=out).count()
    other = alert_jobs.alert_service_down(spark, base, out=out).count()
    by_rule = {r.rule: r["count"] for r in spark.read.parquet(f"{out}/alerts").groupBy("rule").count().collect()}
    assert by_rule == {k: n for k, n in (("alert_scrape_failed", found), ("alert_service_down", other)) if n}


def test_rejected_requests_are_written(spark, tmp_path):
    found = forecast_jobs.validate_forecast_requests(spark, data_dir("sf0.001"), out=str(tmp_path))
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert rejects.count() == found.where("status != 200").count() > 0


def test_forecast_documents_are_json_lines(spark, tmp_path):
    found = forecast_jobs.forecast_documents(spark, data_dir("sf0.001"), out=str(tmp_path))
    lines = [r.value for r in spark.read.text(f"{tmp_path}/documents").collect()]
    assert len(lines) == found.count() and all(json.loads(x) for x in lines)


def test_json_lines_are_compressed(spark, tmp_path):
    found = forecast_jobs.forecast_documents(spark, data_dir("sf0.001"), out=str(tmp_path))
    size = sum(p.stat().st_size for p in (tmp_path / "documents").glob("part-*"))
    assert 0 < size < sum(len(r.json) for r in found.collect()) / 3


def test_outbox_is_written(spark, tmp_path):
    found = alert_jobs.notification_digest(spark, data_dir("sf0.001"), out=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/outbox").count() == found.count()
