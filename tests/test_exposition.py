from pyspark.sql import functions as F

from tests.conftest import SAMPLE_SCHEMA, sample
from welltide.functions.format import exposition_number
from welltide.sources import exposition as expo


def test_parse_lines(spark):
    # Made-up metric lines for the test; the last three are deliberately broken.
    lines = ["# HELP x_total something", "", "x_total 3.0",
             'api_requests_total{endpoint="/a",method="GET",status_code="500"} 2.0',
             'b_bucket{le="+Inf",note="quote \\" slash \\\\ nl \\n, end",} 8.3e+07 1700000000',
             'g{a="1"} NaN', 'g{a="1"} -Inf', "cut_total{endpo", 'bad{a="x"} 12abc', "x y z"]
    df = spark.createDataFrame([("i", l) for l in lines], "instance string, line string")
    classified = expo.classify_lines(df)
    kinds = [r.kind for r in classified.collect()]
    assert kinds == ["skip", "skip", "sample", "sample", "sample", "sample", "sample",
                     "malformed", "malformed", "malformed"]
    parsed = {r.line: r for r in expo.parse_samples(classified).collect()}
    row = parsed[lines[4]]
    assert row.metric == "b_bucket" and row.value == 8.3e7
    assert [(p.name, p.value) for p in row.labels] == [("le", "+Inf"),
                                                       ("note", 'quote " slash \\ nl \n, end')]
    assert parsed[lines[2]].labels == [] and parsed[lines[6]].value == float("-inf")


def test_render_then_parse_round_trip(spark):
    rows = [sample("api_requests_total", 0, 83000000.0, method="GET", endpoint='/a"b\\c\nd',
                   status_code="200"),
            sample("api_request_latency_seconds_bucket", 0, 5.0, method="GET", endpoint="/a",
                   le=float("inf")),
            sample("api_request_latency_seconds_bucket", 0, 4.0, method="GET", endpoint="/a",
                   le=0.25),
            sample("up", 0, 1.0), sample("node_memory_MemAvailable_bytes", 0, 1.5e-7),
            sample("api_request_latency_seconds_sum", 0, 0.30000000000000004, method="GET",
                   endpoint="/a")]
    df = spark.createDataFrame(rows, SAMPLE_SCHEMA)
    text = expo.render_exposition(df)
    lines = {r.line for r in text.collect()}
    assert "# TYPE api_request_latency_seconds histogram" in lines
    assert "# TYPE api_requests_total counter" in lines and "# TYPE up gauge" in lines
    assert 'api_request_latency_seconds_bucket{method="GET",endpoint="/a",le="+Inf"} 5.0' in lines
    assert 'api_requests_total{method="GET",endpoint="/a\\"b\\\\c\\nd",status_code="200"} 83000000.0' in lines
    parsed = expo.parse_samples(expo.classify_lines(text.select("instance", "line")))
    back = {(r.metric, tuple((p.name, p.value) for p in r.labels)): r.value
            for r in parsed.collect()}
    assert back[("api_requests_total", (("endpoint", '/a"b\\c\nd'), ("method", "GET"),
                                        ("status_code", "200")))] == 83000000.0
    assert back[("node_memory_MemAvailable_bytes", ())] == 1.5e-7
    assert back[("api_request_latency_seconds_sum", (("endpoint", "/a"), ("method", "GET")))] == (
        0.30000000000000004)
    assert len(back) == len(rows)
    assert parsed.where(F.col("value").isNull()).count() == 0


def test_numbers_print_in_their_shortest_exact_form(spark):
    cases = {2e23: "2e+23", -0.0: "-0.0", 0.1: "0.1", 1e16: "1e+16", 0.30000000000000004: "0.30000000000000004", -2.5e-7: "-2.5e-07",
             5e-324: "5e-324", 1.7976931348623157e308: "1.7976931348623157e+308", 123456789012345.6: "123456789012345.6", 2.0e-3: "0.002",
             9007199254740993.0: "9007199254740992.0", float("-inf"): "-Inf"}
    df = spark.createDataFrame([(v, t) for v, t in cases.items()] + [(None, None), (float("nan"), "NaN")], "v double, t string")
    found = df.select("t", exposition_number(F.col("v")).alias("got")).collect()
    assert [r.got for r in found] == [r.t for r in found]
