"""Forecast requests: validation, daily straight-line forecasts, documents and the well list.

A forecast request names a well and a date range. Accepted requests get one point per calendar
day, both ends included, with ``prod = round(base + slope * i, 2)`` where ``i`` counts days since
the start, so every request restarts at ``base``. The well id is echoed as sent and is not checked
against the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.functions.dates import strict_date

BASE_PROD = 100.0
SLOPE_PROD = 2.5
# Long horizons are expanded in chunks of this many days, so no generated array grows with it.
CHUNK_DAYS = 366

OK, BAD_RANGE, BAD_KEY, INVALID = 200, 400, 403, 422


def validate_forecast_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request with its HTTP outcome, first failed check wins.

    403 when the key check failed; 422 when ``id_well`` is NULL or a date is missing or not a
    strict ``YYYY-MM-DD`` day; 400 when ``date_end < date_start``; else 200. ``reason`` names the
    failed check. The parsed dates are kept for 200 and 400. Repeated request rows are copies, so
    one row per ``request_id`` is kept (a shuffle on the uniformly spread request id).
    """
    return classify_forecast_requests(requests.dropDuplicates(["request_id"]))


def classify_forecast_requests(requests: DataFrame) -> DataFrame:
    """Status, reason and parsed dates of each request row (no deduplication)."""
    start, end = strict_date(F.col("date_start")), strict_date(F.col("date_end"))
    checked = requests.select("*", start.alias("date_start_d"), end.alias("date_end_d"))
    s, e = F.col("date_start_d"), F.col("date_end_d")
    status = (F.when(~F.col("key_ok"), F.lit(BAD_KEY))
              .when(F.col("id_well").isNull() | s.isNull() | e.isNull(), F.lit(INVALID))
              .when(e < s, F.lit(BAD_RANGE))
              .otherwise(F.lit(OK)))
    reason = (F.when(~F.col("key_ok"), F.lit("invalid api key"))
              .when(F.col("id_well").isNull(), F.lit("id_well is missing"))
              .when(s.isNull(), F.lit("date_start is missing or not YYYY-MM-DD"))
              .when(e.isNull(), F.lit("date_end is missing or not YYYY-MM-DD"))
              .when(e < s, F.lit("date_end is before date_start")))
    keep_dates = status.isin(OK, BAD_RANGE)
    return checked.select(
        "*", status.alias("status"), reason.alias("reason")).select(
        *[c for c in requests.columns],
        "status", "reason",
        F.when(keep_dates, s).alias("date_start_d"),
        F.when(keep_dates, e).alias("date_end_d"))


def validate_well_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct well-list request: 403 on a failed key check, 422 without a strict
    ``date_query``, else 200; ``date_query_d`` is the parsed date for 200."""
    d = strict_date(F.col("date_query"))
    status = (F.when(~F.col("key_ok"), F.lit(BAD_KEY))
              .when(d.isNull(), F.lit(INVALID))
              .otherwise(F.lit(OK)))
    reason = (F.when(~F.col("key_ok"), F.lit("invalid api key"))
              .when(d.isNull(), F.lit("date_query is missing or not YYYY-MM-DD")))
    return (requests.dropDuplicates(["request_id"])
            .select(*requests.columns, status.alias("status"), reason.alias("reason"),
                    F.when(status == OK, d).alias("date_query_d")))


def daily_prod(i: Column, base: float = BASE_PROD, slope: float = SLOPE_PROD) -> Column:
    """Forecast of the day ``i`` days after a request's start."""
    return F.bround(F.lit(base) + F.lit(slope) * i, 2)


def date_spine(validated: DataFrame) -> DataFrame:
    """One row per accepted request and calendar day: adds ``i`` (days since start) and ``date``.

    The range is first split into chunks of ``CHUNK_DAYS`` and each chunk expanded, so decades-long
    horizons never build one huge array. Only status-200 rows are expanded.
    """
    days = F.datediff(F.col("date_end_d"), F.col("date_start_d")) + 1
    accepted = validated.where(F.col("status") == OK).withColumn("_days", days)
    chunked = accepted.withColumn(
        "_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_days") - 1) / CHUNK_DAYS).cast("int"))))
    lo = F.col("_c") * CHUNK_DAYS
    hi = F.least(lo + CHUNK_DAYS, F.col("_days")) - 1
    return (chunked.withColumn("i", F.explode(F.sequence(lo, hi)))
            .withColumn("date", F.date_add(F.col("date_start_d"), F.col("i")))
            .drop("_c", "_days"))


def linear_forecast(validated: DataFrame, base: float = BASE_PROD,
                    slope: float = SLOPE_PROD) -> DataFrame:
    """Daily straight-line forecast rows: ``request_id``, ``id_well``, ``date``, ``prod``."""
    return date_spine(validated).select("request_id", "id_well", "date",
                                        daily_prod(F.col("i"), base, slope).alias("prod"))


def forecast_documents(validated: DataFrame, base: float = BASE_PROD,
                       slope: float = SLOPE_PROD) -> DataFrame:
    """One document per accepted request: ``id_well`` and its points in date order, plus JSON.

    The points are generated in order straight into the array, so no shuffle or sort is needed.
    Returns ``request_id``, ``id_well``, ``data``, ``json``.
    """
    accepted = validated.where(F.col("status") == OK)
    days = F.datediff(F.col("date_end_d"), F.col("date_start_d"))
    points = F.transform(
        F.sequence(F.lit(0), days),
        lambda i: F.struct(F.date_add(F.col("date_start_d"), i).alias("date"),
                           daily_prod(i, base, slope).alias("prod")))
    docs = accepted.select("request_id", "id_well", points.alias("data"))
    return docs.withColumn("json", F.to_json(F.struct("id_well", "data")))


def list_wells(validated: DataFrame, wells: DataFrame, buckets: int = 1) -> DataFrame:
    """Every well of the catalogue for each accepted well-list request.

    The result is inherently requests x catalogue. It is produced by an equi-join on a bucket
    number: each request is repeated once per bucket and each well falls in one bucket, so the
    pairs are spread over ``buckets`` join keys instead of one. AQE broadcasts the catalogue
    when its measured size allows. Returns ``request_id``, ``id_well``.
    """
    accepted = (validated.where(F.col("status") == OK)
                .select("request_id", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
                        .alias("_bucket")))
    catalogue = wells.select("id_well", F.pmod(F.xxhash64("id_well"), F.lit(buckets))
                             .cast("int").alias("_bucket"))
    return accepted.join(catalogue, "_bucket").select("request_id", "id_well")
