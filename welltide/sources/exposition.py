"""Metric exposition text: parsing archived text into samples, and rendering samples as text.

A sample line is ``name{label="value",...} value [timestamp]``. Label values escape backslash,
double quote and newline as ``\\\\``, ``\\"`` and ``\\n``, so values may hold commas, quotes and
braces: labels are extracted with a regular expression over quoted strings, never by splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.functions.format import exposition_number, label_escape

NAME = r"[A-Za-z_:][A-Za-z0-9_:]*"
LABEL_NAME = r"[A-Za-z_][A-Za-z0-9_]*"
# Possessive repeats: they never go back, so a label of any length is read in constant stack space.
LABEL_VALUE = r'"[^"\\]*+(?:\\[\\"n][^"\\]*+)*+"'
LABEL = f"{LABEL_NAME}={LABEL_VALUE}"
NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]Inf|NaN"
SAMPLE_LINE = (f"\\A({NAME})(?:\\{{((?:{LABEL}(?:,{LABEL})*+,?)?)\\}})? ({NUMBER})"
               f"(?: (-?[0-9]+))?\\z")
LABEL_PAIR = r'(' + LABEL_NAME + r')="([^"\\]*+(?:\\[\\"n][^"\\]*+)*+)"'
SENTINEL = "\u0000"


def _unescape(value: Column) -> Column:
    """``\\\\`` -> backslash, ``\\"`` -> quote, ``\\n`` -> newline, in one left-to-right reading."""
    protected = F.regexp_replace(value, r"\\\\", SENTINEL)
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(protected, r"\\n", "\n"),
                                             r'\\"', '"'), SENTINEL, "\\\\")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind``: ``skip`` (empty or comment), ``sample`` or ``malformed``."""
    line = F.col("line")
    return lines.withColumn(
        "kind", F.when((line == "") | line.startswith("#"), F.lit("skip"))
        .when(line.rlike(SAMPLE_LINE), F.lit("sample")).otherwise(F.lit("malformed")))


def parse_samples(lines: DataFrame) -> DataFrame:
    """Sample lines as rows: ``metric``, ``labels`` (name/value pairs sorted by name, values
    unescaped, ``le`` kept as text) and ``value``. Expects ``classify_lines`` output."""
    samples = lines.where(F.col("kind") == "sample")
    line = F.col("line")
    body = F.regexp_extract(line, SAMPLE_LINE, 2)
    names = F.regexp_extract_all(body, F.lit(LABEL_PAIR), 1)
    values = F.regexp_extract_all(body, F.lit(LABEL_PAIR), 2)
    pairs = F.arrays_zip(names.alias("name"), F.transform(values, _unescape).alias("value"))
    number = F.regexp_extract(line, SAMPLE_LINE, 3)
    value = (F.when(number == "+Inf", F.lit(float("inf")))
             .when(number == "-Inf", F.lit(float("-inf")))
             .when(number == "NaN", F.lit(float("nan")))
             .otherwise(number.try_cast("double")))
    cols = [c for c in lines.columns if c not in ("line", "kind")]
    return samples.select(*cols, "line", F.regexp_extract(line, SAMPLE_LINE, 1).alias("metric"),
                          F.array_sort(pairs).alias("labels"), value.alias("value"))


def parse_exposition(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed sample rows and malformed lines of a table of metric text lines."""
    classified = classify_lines(lines)
    return parse_samples(classified), classified.where(F.col("kind") == "malformed").drop("kind")


# Labels written for stored samples, in this order, when not empty; then le.
RENDER_LABELS = ("method", "endpoint", "status_code", "cpu", "mode")
HISTOGRAM_SUFFIXES = ("_bucket", "_sum", "_count")


def metric_family(metric: Column) -> Column:
    return F.regexp_replace(metric, r"_(bucket|sum|count)$", "")


def metric_type(metric: Column) -> Column:
    return (F.when(metric.rlike(r"_(bucket|sum|count)$"), F.lit("histogram"))
            .when(metric.endswith("_total"), F.lit("counter")).otherwise(F.lit("gauge")))


def render_sample_line(df: DataFrame) -> Column:
    """``name{labels} value`` for one stored sample row."""
    parts = [F.when(F.col(c) != "", F.concat(F.lit(f'{c}="'), label_escape(F.col(c)), F.lit('"')))
             for c in RENDER_LABELS]
    parts.append(F.when(F.col("le").isNotNull(),
                        F.concat(F.lit('le="'), exposition_number(F.col("le")), F.lit('"'))))
    labels = F.concat_ws(",", *parts)
    return F.concat(F.col("metric"),
                    F.when(labels != "", F.concat(F.lit("{"), labels, F.lit("}")))
                    .otherwise(F.lit("")),
                    F.lit(" "), exposition_number(F.col("value")))


def render_exposition(samples: DataFrame) -> DataFrame:
    """Metric text per snapshot (distinct ``instance``, ``ts``): for every metric family one
    ``# HELP`` and one ``# TYPE`` line, then one line per distinct sample.

    Returns ``instance``, ``ts``, ``family``, ``order``, ``line``; ``order`` sorts header lines
    before the family's samples.
    """
    distinct = samples.dropDuplicates()
    family = metric_family(F.col("metric"))
    lines = distinct.select("instance", "ts", family.alias("family"), F.lit(2).alias("order"),
                            render_sample_line(distinct).alias("line"))
    families = (distinct.select("instance", "ts", family.alias("family"),
                                metric_type(F.col("metric")).alias("type"))
                .groupBy("instance", "ts", "family").agg(F.max("type").alias("type")))
    help_lines = families.select("instance", "ts", "family", F.lit(0).alias("order"),
                                 F.concat(F.lit("# HELP "), F.col("family"), F.lit(" "),
                                          F.col("family"), F.lit(" (archived sample)"))
                                 .alias("line"))
    type_lines = families.select("instance", "ts", "family", F.lit(1).alias("order"),
                                 F.concat(F.lit("# TYPE "), F.col("family"), F.lit(" "),
                                          F.col("type")).alias("line"))
    return lines.unionByName(help_lines).unionByName(type_lines)

