"""Current forecasts, their totals and their history, over made-up requests."""

import datetime as dt
import itertools

import pytest

from tests.conftest import at, data_dir
from welltide.operators import forecast as fc
from welltide.operators import forecast_versions as fv
from welltide.plans import forecast_jobs as fj

SCHEMA = "request_id long, received_at timestamp, id_well string, date_start string, date_end string, key_ok boolean"


def requests(spark, rows):
    """Rows are (request_id, seconds of arrival, well, first day, last day)."""
    return spark.createDataFrame([(i, at(t), well, a, b, True) for i, t, well, a, b in rows], SCHEMA)


def stored(spark, store):
    rows = spark.read.parquet(f"{store}/history").select("id_well", "date", "prod", "request_id", "valid_from", "valid_to").collect()
    return sorted(map(tuple, rows))


# The same value twice, another one, and the first value again: three versions of 4 March.
SAME_DAY = [(1, 1, "W", "2026-03-04", "2026-03-04"), (2, 2, "W", "2026-03-04", "2026-03-05"),
            (3, 3, "W", "2026-03-02", "2026-03-04"), (4, 4, "W", "2026-03-04", "2026-03-04")]


def test_a_returning_value_is_a_new_version(spark, tmp_path):
    fj.update_forecast_history(spark, requests(spark, SAME_DAY), str(tmp_path))
    day = [r[2:] for r in stored(spark, tmp_path) if r[1] == dt.date(2026, 3, 4)]
    assert sorted(day, key=lambda r: r[1]) == [(100.0, 1, at(1), at(3)), (105.0, 3, at(3), at(4)), (100.0, 4, at(4), None)]


@pytest.mark.parametrize("order", [(3, 2, 1, 0), (1, 3, 0, 2)])
def test_requests_taken_in_late_end_in_the_same_history(spark, tmp_path, order):
    rows = SAME_DAY + [(5, 4, "W", "2026-03-01", "2026-03-04")]  # as late as the fourth, with a greater id
    fj.update_forecast_history(spark, requests(spark, rows), str(tmp_path / "once"))
    for k in order:
        part = requests(spark, rows[k:k + 1] + (rows[4:] if k == 0 else []))
        fj.update_forecast_history(spark, part, str(tmp_path / "parts"))
    want = stored(spark, tmp_path / "once")
    assert stored(spark, tmp_path / "parts") == want
    fj.update_forecast_history(spark, requests(spark, rows), str(tmp_path / "parts"))
    assert stored(spark, tmp_path / "parts") == want


def test_months_without_new_requests_keep_their_files(spark, tmp_path):
    fj.update_forecast_history(spark, requests(spark, [(1, 1, "W", "2026-03-30", "2026-04-02")]), str(tmp_path))
    files = lambda month: sorted(p.name for p in (tmp_path / "history" / f"month={month}").glob("*.parquet"))
    march, april = files("2026-03-01"), files("2026-04-01")
    fj.update_forecast_history(spark, requests(spark, [(2, 2, "V", "2026-04-01", "2026-04-01")]), str(tmp_path))
    assert files("2026-03-01") == march and files("2026-04-01") != april


def test_current_forecast_is_the_last_received(spark):
    rows = [(n, n % 7, "W", f"2026-0{3 + n % 2}-{1 + n * 5 % 28:02}", f"2026-05-{1 + n * 3 % 28:02}") for n in range(40)]
    want = {}
    for i, t, _, a, b in sorted(rows, key=lambda r: (r[1], r[0])):
        first, last = dt.date.fromisoformat(a), dt.date.fromisoformat(b)
        want |= {first + dt.timedelta(n): 100 + 2.5 * n for n in range((last - first).days + 1)}
    found = fv.current_forecasts(fc.validate_forecast_requests(requests(spark, rows)))
    assert {r.date: r.prod for r in found.collect()} == want


def test_levels_add_up_to_the_total_of_each_month(spark):
    rows = fj.forecast_rollup(spark, data_dir("odd")).collect()
    key = lambda r: (r.month, r.level)
    sums = {k: [sum(x) for x in zip(*((r.well_days, r.prod) for r in g))] for k, g in itertools.groupby(sorted(rows, key=key), key)}
    assert len(sums) % 4 == 0 and all(sums[month, level] == sums[month, "total"] for month, level in sums)


def test_history_ends_with_the_current_forecast(spark):
    validated = fc.validate_forecast_requests(spark.read.parquet(f"{data_dir('sf0.001')}/forecast_requests.parquet"))
    last = fv.forecast_versions(fv.month_pieces(validated)).where("valid_to is null").select("id_well", "date", "prod")
    current = fv.current_forecasts(validated).select("id_well", "date", "prod")
    assert last.count() == current.count() == last.join(current, ["id_well", "date", "prod"]).count()


def test_requests_are_exchanged_before_they_become_days(spark):
    validated = fc.validate_forecast_requests(requests(spark, SAME_DAY))
    plan = fv.forecast_versions(fv.month_pieces(validated))._jdf.queryExecution().executedPlan().toString()
    after_days = plan[:plan.index("Generate explode(sequence(first")]
    assert "Window" in after_days and "Exchange" not in after_days
