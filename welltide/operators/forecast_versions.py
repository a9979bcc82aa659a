"""Forecasts that replace each other: the current one of every day, its totals, and its history.

A well is asked for again and again, over overlapping date ranges. For a day, the request received
last counts. Accepted requests are first cut into calendar months, so that a well with very many
requests is spread over its months, and totals or stored history are kept up month by month.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.operators.forecast import BASE_PROD, OK, SLOPE_PROD, daily_prod

LEVELS = ("total", "asset", "field", "well")


def month_pieces(validated: DataFrame) -> DataFrame:
    """The part of each accepted request that lies in each calendar month: ``id_well``, ``month`` (its
    first day), ``first`` and ``last`` day, ``date_start``, ``request_id``, ``received_at``."""
    start, end = F.col("date_start_d"), F.col("date_end_d")
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    return (validated.where(F.col("status") == OK)
            .select("id_well", "request_id", "received_at", start.alias("date_start"), end.alias("_end"), F.explode(months).alias("month"))
            .select("id_well", "month", F.greatest("date_start", "month").alias("first"), F.least("_end", F.last_day("month")).alias("last"),
                    "date_start", "request_id", "received_at"))


def _arrival() -> Column:
    """Order of requests as one number: time received, then ``request_id``. Unlike a struct, Spark can
    aggregate it in a hash table."""
    return (F.unix_micros("received_at").cast("decimal(17,0)") * F.lit(Decimal(10 ** 20)) + F.col("request_id")).cast("decimal(38,0)")


def current_forecasts(validated: DataFrame, base: float = BASE_PROD, slope: float = SLOPE_PROD) -> DataFrame:
    """``id_well``, ``month``, ``date`` and ``prod`` of the request that was received last for each day.

    Pieces with equal ends compete before they are expanded into days. A month has fewer than 500
    different pieces, so no well and month expands into more, however often it was asked for.
    """
    latest = lambda value: F.max_by(value, "arrival").alias(value)
    pieces = (month_pieces(validated).select("id_well", "month", "first", "last", "date_start", _arrival().alias("arrival"))
              .groupBy("id_well", "month", "first", "last").agg(latest("date_start"), F.max("arrival").alias("arrival")))
    days = (pieces.repartition("id_well", "month")  # serves this aggregate and monthly ones after it
            .select("id_well", "month", "date_start", "arrival", F.explode(F.sequence("first", "last")).alias("date"))
            .groupBy("id_well", "month", "date").agg(latest("date_start")))
    return days.select("id_well", "month", "date", daily_prod(F.datediff("date", "date_start"), base, slope).alias("prod"))


def rollup(current: DataFrame, wells: DataFrame) -> DataFrame:
    """Monthly totals of the current forecasts for everything, each asset, field and well.

    Each well and month becomes one row first, so wells are counted without a distinct count.
    Returns ``level``, ``month``, ``asset``, ``field``, ``id_well``, ``wells``, ``well_days``, ``prod``;
    columns that a level doesn't group by are NULL. Wells outside the catalogue have neither asset
    nor field.
    """
    monthly = current.groupBy("id_well", "month").agg(F.count("*").alias("well_days"), F.sum("prod").alias("prod"))
    placed = monthly.join(wells.select("id_well", "asset", "field"), "id_well", "left")
    keys = [F.col(c) for c in ("month", "asset", "field", "id_well")]
    groups = placed.groupingSets([keys[:n] for n in range(1, 5)], *keys).agg(
        F.grouping_id().alias("_left_out"), F.count("*").alias("wells"), F.sum("well_days").alias("well_days"), F.sum("prod").alias("prod"))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (4 - F.bit_count("_left_out")).cast("int"))
    return groups.select(level.alias("level"), "month", "asset", "field", "id_well", "wells", "well_days", "prod")


def deal_by_month(pieces: DataFrame, days_per_task: int = 1_000_000) -> DataFrame:
    """``month_pieces`` dealt to tasks by ``month`` and ``part``, a share of the wells, so that a task
    expands into about ``days_per_task`` days and a month has few tasks.

    Pieces are exchanged here, before they become days, which take far more room.
    """
    days = F.sum(F.datediff("last", "first") + 1)
    months, most = pieces.groupBy("month").agg(days.alias("days")).agg(F.count("*"), F.max("days")).first()
    parts = max(1, -(-(most or 0) // days_per_task))
    return (pieces.withColumn("part", F.pmod(F.xxhash64("id_well"), F.lit(parts)))
            .repartition(max(1, months * parts), "month", "part"))


def forecast_versions(pieces: DataFrame, base: float = BASE_PROD, slope: float = SLOPE_PROD) -> DataFrame:
    """Every forecast a day has had, from the ``month_pieces`` of requests, with the time it was current.

    Of requests received at the same time the greatest id counts, and one that repeats the value
    before it changes nothing. Returns ``month``, ``id_well``, ``date``, ``prod``, ``request_id``,
    ``valid_from`` and ``valid_to``, which is NULL for the current version. All steps use one
    window per well and day, in the tasks that ``deal_by_month`` has chosen.
    """
    day = Window.partitionBy("month", "part", "id_well", "date").orderBy("received_at", "request_id")
    days = (deal_by_month(pieces).withColumn("date", F.explode(F.sequence("first", "last")))
            .select("month", "part", "id_well", "date", "received_at", "request_id",
                    daily_prod(F.datediff("date", "date_start"), base, slope).alias("prod")))
    counted = days.withColumn("_next", F.lead("received_at").over(day)).where("_next is null or _next != received_at")
    changed = counted.withColumn("_before", F.lag("prod").over(day)).where("_before is null or _before != prod")
    return changed.select("month", "id_well", "date", "prod", "request_id", F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(day).alias("valid_to"))
