"""Forecast and well-list jobs over a table folder.

Each job reads its tables from ``base`` and returns a DataFrame; the batch jobs also write their
tables below a fresh folder under the session's checkpoint folder (or ``out``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.operators import forecast as fc
from welltide.operators import forecast_versions as fv
from welltide.operators.scenarios import Step, compare_scenarios, downtime, has_status, later_start
from welltide.session import new_run_dir
from welltide.sources.store import materialize, path_exists, write_table
from welltide.sources.tables import read_table

# The catalogue side of the well list is split into join buckets of about this many wells.
WELLS_PER_BUCKET = 4096


def spread(requests: DataFrame) -> DataFrame:
    """Requests hash-spread over at least the cluster's default parallelism.

    Expansion multiplies each request into one row per day, so a validated table read back as
    a few large partitions would expand in a few tasks; the shuffle moves one row per request.
    """
    cores = requests.sparkSession.sparkContext.defaultParallelism
    if requests.rdd.getNumPartitions() < cores:
        return requests.repartition(cores, "request_id")
    return requests


def validate_forecast_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every distinct forecast request with its status, reason and parsed dates. Requests that are
    not accepted are also written to the table ``rejects`` in ``out``."""
    out = out or new_run_dir(spark, "validate_forecast_requests")
    write_table(fc.validate_forecast_requests(read_table(spark, base, "forecast_requests")), f"{out}/validated")
    v = spark.read.parquet(f"{out}/validated")
    write_table(v.where(F.col("status") != fc.OK), f"{out}/rejects")
    return v.select("request_id", "status", "reason", "date_start_d", "date_end_d")


def validate_well_requests(spark: SparkSession, base: str) -> DataFrame:
    v = fc.validate_well_requests(read_table(spark, base, "well_requests"))
    return v.select("request_id", "status", "date_query_d")


def write_lines(documents: DataFrame, path: str) -> None:
    """Documents as JSON lines, compressed, since their points repeat the same few words."""
    documents.select("json").write.mode("overwrite").option("compression", "gzip").text(path)


def forecast_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One forecast document per accepted request, with its JSON text, which is also written as
    compressed JSON lines to ``documents`` in ``out``."""
    out = out or new_run_dir(spark, "forecast_documents")
    v = fc.validate_forecast_requests(read_table(spark, base, "forecast_requests"))
    write_table(fc.forecast_documents(v), f"{out}/table")
    documents = spark.read.parquet(f"{out}/table")
    write_lines(documents, f"{out}/documents")
    return documents


def forecast_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate all forecast requests, then write the validation table, the rejects (status and
    reason), the daily forecasts and one JSON document per accepted request (JSON lines).

    The validation table is written first and the three outputs read it back, so the request
    dedup runs once and later stages restart from files rather than from lineage.
    Returns the forecast table.
    """
    out = out or new_run_dir(spark, "forecast_batch")
    validated = fc.validate_forecast_requests(read_table(spark, base, "forecast_requests"))
    write_table(validated, f"{out}/validated")
    validated = spread(spark.read.parquet(f"{out}/validated"))
    write_table(validated.where(F.col("status") != fc.OK), f"{out}/rejects")
    write_table(fc.linear_forecast(validated), f"{out}/forecast")
    write_lines(fc.forecast_documents(validated), f"{out}/documents")
    return spark.read.parquet(f"{out}/forecast")


def well_list(spark: SparkSession, base: str) -> DataFrame:
    validated = fc.validate_well_requests(read_table(spark, base, "well_requests"))
    wells = read_table(spark, base, "wells").select("id_well")
    n_wells = wells.count()
    buckets = max(1, -(-n_wells // WELLS_PER_BUCKET))
    return fc.list_wells(validated, wells, buckets)


def well_list_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate well-list calls, write the rejects with their status, and answer each accepted
    call with the whole catalogue. Returns ``request_id``, ``id_well``."""
    out = out or new_run_dir(spark, "well_list_batch")
    validated = fc.validate_well_requests(read_table(spark, base, "well_requests"))
    write_table(validated.where(F.col("status") != fc.OK), f"{out}/rejects")
    write_table(well_list(spark, base), f"{out}/wells")
    return spark.read.parquet(f"{out}/wells")


def forecast_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Monthly totals of the current production forecast: the whole portfolio, assets, fields, wells."""
    validated = fc.validate_forecast_requests(read_table(spark, base, "forecast_requests"))
    return fv.rollup(fv.current_forecasts(validated), read_table(spark, base, "wells"))


def planning_scenarios() -> dict[str, list[Step]]:
    """Wells that are shut in start a month later; an asset is closed for maintenance; both."""
    late = later_start(30, has_status("shut-in"))
    closed = downtime(dt.date(2026, 6, 1), dt.date(2026, 6, 14), F.col("asset") == "ASSET-05")
    return {"late_start": [late], "downtime": [closed], "both": [late, closed]}


def forecast_scenarios(spark: SparkSession, base: str, scenarios: Mapping[str, Sequence[Step]] | None = None) -> DataFrame:
    """How each scenario would change the current forecast, by asset and month."""
    validated = fc.validate_forecast_requests(read_table(spark, base, "forecast_requests"))
    return compare_scenarios(fv.current_forecasts(validated), read_table(spark, base, "wells"), scenarios or planning_scenarios())


def update_forecast_history(spark: SparkSession, requests: DataFrame, store: str) -> None:
    """Take forecast requests into the history at ``store``.

    The store holds the accepted requests and the table ``history`` by calendar month. Months that a
    new request touches are worked out again from all their requests, so one that arrives late, even
    with an earlier time, ends up where it belongs; other months stay as they are. Requests count as
    taken in only when the history is written, so an update that failed can simply run again.
    """
    accepted = fc.validate_forecast_requests(requests).where(F.col("status") == fc.OK).select(
        "request_id", "id_well", "received_at", "status", "date_start_d", "date_end_d")
    known = spark.read.parquet(f"{store}/requests") if path_exists(spark, f"{store}/requests") else None
    if known is not None:
        accepted = accepted.join(known, "request_id", "left_anti")
    new = materialize(accepted, "new-forecast-requests")
    months = [r.month for r in fv.month_pieces(new).select("month").distinct().collect()]
    if months:
        both = new if known is None else known.unionByName(new)
        pieces = fv.month_pieces(spread(both)).where(F.col("month").isin(months))
        write_table(fv.forecast_versions(pieces), f"{store}/history", ["month"])
    new.write.mode("append").parquet(f"{store}/requests")


def forecast_history(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Every version of each well's forecast for a day, with the period in which it was current, kept
    up to date at ``store``."""
    store = store or new_run_dir(spark, "forecast_history")
    update_forecast_history(spark, read_table(spark, base, "forecast_requests"), store)
    columns = "id_well string, date date, prod double, request_id bigint, valid_from timestamp, valid_to timestamp"
    return spark.read.schema(f"{columns}, month date").parquet(f"{store}/history").drop("month")


def forecast_stream(spark: SparkSession, base: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming forecast job over the request files of ``base`` until they are all
    processed (resuming from ``out``'s checkpoint if it exists); returns the forecast rows."""
    from welltide.streaming.jobs import forecast_stream as run, table_stream
    out = out or new_run_dir(spark, "forecast_stream")
    run(table_stream(spark, base, "forecast_requests", max_files_per_trigger), out,
        f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/forecast").drop("batch_id")
