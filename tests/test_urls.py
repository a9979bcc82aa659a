"""Query parameters and route templates of logged paths."""

from pyspark.sql import functions as F

from welltide.functions.urls import query_parameter
from welltide.operators.request_metrics import resolve_endpoint


def test_last_parameter_of_a_name_counts(spark):
    cases = {"/f?id_well=A": "A", "/f?id_well=A&id_well=B": "B", "/f?x=1&id_well=": "", "/f?id_well": "", "/f?ID_WELL=A": None, "/f": None,
             "/f?": None, None: None, "/f?id_well=a%20b+c": "a b c", "/f?id%5Fwell=%C3%B1": "ñ", "/f?id_well=a=b?c": "a=b?c",
             "/f?id_well=%zz": "%zz", "/f?id_well=x%26y&z": "x&y"}
    df = spark.createDataFrame([(p,) for p in cases], "path string").select("path", query_parameter(F.col("path"), "id_well").alias("v"))
    assert {r.path: r.v for r in df.collect()} == cases


def test_fixed_text_wins_over_parameters(spark):
    routes = ["/wells", "/wells/{id}", "/wells/{name}", "/wells/new", "/{kind}/new", "/{kind}/{id}/log", "/wells/{id}/{part}", "/docs"]
    cases = {"/wells/7": "/wells/{id}", "/wells/new": "/wells/new", "/fields/new": "/{kind}/new", "/wells/": "<unmatched>",
             "/wells/7/log": "/wells/{id}/{part}", "/fields/7/log": "/{kind}/{id}/log", "/wells?x=/a/b": "/wells", "/Wells/7": "<unmatched>",
             "/wells/7/": "<unmatched>", "//new": "<unmatched>", None: "<unmatched>", "/wells/{id}": "/wells/{id}"}
    paths = spark.createDataFrame([(p,) for p in cases], "path string")
    found = resolve_endpoint(paths, spark.createDataFrame([(r,) for r in routes], "template string"))
    assert found.columns == ["path", "endpoint"] and {r.path: r.endpoint for r in found.collect()} == cases
