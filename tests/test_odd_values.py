"""Long lines, values that are not numbers, and empty input."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, at, sample
from welltide.functions.timegrid import grid_over, grid_times
from welltide.operators import series
from welltide.sources.exposition import classify_lines, parse_exposition

ORIGIN = dt.datetime(2026, 3, 2)


def test_lines_with_a_very_long_label_or_very_many_labels(spark):
    many = ",".join(f'l{i}="{i}"' for i in range(5_000))
    lines = ['up{path="' + "x" * 1_000_000 + '"} 1', "up{" + many + "} 1"]
    good, bad = parse_exposition(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert bad.count() == 0
    assert sorted(r[0] for r in good.select(F.size("labels")).collect()) == [1, 5_000]


@pytest.mark.parametrize("line,kind", [("up 1\r", "malformed"), ("up 1\n", "malformed"), ("up Inf", "malformed"),
                                       ("   ", "malformed"), ("", "skip"), ("# x", "skip"), ("up +Inf", "sample"),
                                       ("up -Inf", "sample"), ("up NaN", "sample"), ("up -1.5e3", "sample")])
def test_kind_of_line(spark, line, kind):
    assert classify_lines(spark.createDataFrame([(line,)], "line string")).first().kind == kind


def values(frame):
    return {round((r.eval_ts - ORIGIN).total_seconds()): r.value for r in frame.collect()}


def test_mean_and_rate_recover_once_an_odd_value_has_left_the_window(spark):
    rows = [sample("up", 0, 1), sample("up", 30, math.nan), sample("up", 60, 3), sample("up", 90, 5),
            sample("up", 120, math.inf), sample("up", 150, 7), sample("up", 180, 9), sample("up", 210, 11)]
    table = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    grid = grid_over(table, "ts", 30, origin=ORIGIN)
    mean = values(series.avg_over_time(table, grid, 30))
    assert math.isnan(mean[30]) and math.isnan(mean[60])
    assert (mean[0], mean[90], mean[120], mean[150], mean[180], mean[210]) == (1, 4, math.inf, math.inf, 8, 10)
    counter = spark.createDataFrame([sample("c", 0, 1), sample("c", 30, math.nan), sample("c", 60, 3), sample("c", 90, 6)], SAMPLE_SCHEMA)
    assert values(series.rate(counter, grid, 30))[90] == pytest.approx(0.1)


def test_empty_input_has_no_grid_times(spark):
    table = spark.createDataFrame([], "ts timestamp")
    assert grid_times(table, grid_over(table, "ts", 30)).count() == 0


def test_label_patterns_match_the_whole_value(spark):
    table = spark.createDataFrame([("500",), ("500\n",), ("1500",)], "status_code string")
    assert [r[0] for r in table.where(series.full_match("status_code", "5..")).collect()] == ["500"]
    assert at(0) == ORIGIN
