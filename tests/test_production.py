"""Trends, their accuracy and scenarios over made-up production."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from welltide.operators.production import daily_volumes, monthly_accuracy
from welltide.operators.scenarios import compare_scenarios, downtime, later_start
from welltide.plans.production_jobs import production_forecast

SCHEMA = "id_well long, date date, volume double"


def day(month, n):
    return dt.date(2026, month, n)


def test_forecast_continues_the_line_and_rejects_bad_readings(spark, tmp_path):
    rows = [(1, day(1, 1), 4.0), (1, day(1, 1), 6.0), (1, day(1, 2), 12.0), (1, day(1, 3), 14.0), (2, day(1, 1), 7.0),
            (3, day(1, 1), 5.0), (3, day(1, 3), 1.0), (None, day(1, 1), 1.0), (4, None, 1.0), (4, day(1, 9), None), (4, day(1, 9), -1.0),
            (4, day(1, 9), float("nan")), (4, day(1, 9), float("inf"))]
    found = {(r.id_well, r.date): r.prod for r in production_forecast(spark.createDataFrame(rows, SCHEMA), str(tmp_path), days=2).collect()}
    assert found == pytest.approx({(1, day(1, 4)): 16.0, (1, day(1, 5)): 18.0, (2, day(1, 4)): 7.0, (2, day(1, 5)): 7.0,
                                   (3, day(1, 4)): 0.0, (3, day(1, 5)): 0.0})
    assert spark.read.parquet(f"{tmp_path}/rejects").where("reason is not null").count() == 6
    trend = spark.read.parquet(f"{tmp_path}/trends").where("id_well = 1").first()
    assert (trend.first_day, trend.last_day, trend.days) == (day(1, 1), day(1, 3), 3)


def test_accuracy_uses_only_earlier_months(spark):
    rows = [(1, day(1, 30), 10.0), (1, day(1, 31), 12.0), (1, day(2, 1), 14.0), (1, day(2, 2), 20.0), (1, day(3, 1), 0.0), (2, day(2, 1), 5.0)]
    daily = daily_volumes(spark.createDataFrame(rows, SCHEMA))
    found = {(r.id_well, r.month): (r.days, r.mape, r.baseline_mape) for r in monthly_accuracy(daily).collect()}
    assert found == {k: pytest.approx((2, (0 + 20) / 2, (200 / 14 + 40) / 2)) for k in ((1, day(2, 1)), (None, day(2, 1)))}


def test_scenarios_move_and_stop_production(spark):
    wells = spark.createDataFrame([("a", "A", "f", " Shut-in"), ("b", "B", None, "producing")], "id_well string, asset string, field string, status string")
    current = spark.createDataFrame([("a", day(1, 31), 5.0), ("a", day(2, 1), 7.0), ("b", day(1, 1), 3.0), ("z", day(1, 1), 1.0)], "id_well string, date date, prod double")
    late, closed = later_start(1, F.col("asset") == "A"), downtime(day(2, 1), day(2, 1), F.col("asset") == "A")
    rows = compare_scenarios(current, wells, {"late": [late], "both": [late, closed]}).collect()
    found = {(r.scenario, r.asset, r.month.month): (r.base_prod, r.scenario_prod, r.change) for r in rows}
    assert found == {("late", "A", 1): (5, 0, -5), ("late", "A", 2): (7, 12, 5), ("late", "B", 1): (3, 3, 0), ("late", None, 1): (1, 1, 0),
                     ("both", "A", 1): (5, 0, -5), ("both", "A", 2): (7, 7, 0), ("both", "B", 1): (3, 3, 0), ("both", None, 1): (1, 1, 0)}
