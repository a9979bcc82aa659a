"""Jobs over measured production: a table of readings with ``id_well``, ``date`` and ``volume``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.operators import production as pr
from welltide.session import new_run_dir
from welltide.sources.store import materialize, write_table


def production_forecast(readings: DataFrame, out: str | None = None, days: int = 90) -> DataFrame:
    """Take in production readings and forecast every well for the ``days`` after the latest one.

    Writes to ``out``: ``rejects`` with their reason, the daily ``history``, each well's ``trends`` with
    the period and number of days they rest on, and the ``forecast``, which is returned.
    """
    spark = readings.sparkSession
    out = out or new_run_dir(spark, "production_forecast")
    checked = materialize(pr.classify_readings(readings), "checked-readings")
    write_table(checked.where("reason is not null"), f"{out}/rejects")
    write_table(pr.daily_volumes(checked.where("reason is null")), f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    write_table(pr.trends(history), f"{out}/trends")
    last = history.agg(F.max("date")).first()[0]
    write_table(pr.trend_forecast(spark.read.parquet(f"{out}/trends"), last, days), f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def forecast_accuracy(readings: DataFrame) -> DataFrame:
    """How far trend forecasts were off in each month, against keeping the last known volume."""
    valid = pr.classify_readings(readings).where("reason is null")
    return pr.monthly_accuracy(materialize(pr.daily_volumes(valid), "daily-volumes"))
