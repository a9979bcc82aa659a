"""Alert summaries and descriptions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.functions.templates import render_template


def _by_rule(rules: Iterable, attribute: str) -> Column:
    chain = None
    for rule in rules:
        cond = F.col("rule") == F.lit(rule.name)
        text = render_template(getattr(rule, attribute))
        chain = F.when(cond, text) if chain is None else chain.when(cond, text)
    return chain if chain is not None else F.lit(None).cast("string")


def render_annotations(alerts: DataFrame, rules: Iterable) -> DataFrame:
    """Adds ``summary`` and ``description`` rendered from each alert's rule templates."""
    rules = list(rules)
    return alerts.withColumn("summary", _by_rule(rules, "summary")).withColumn(
        "description", _by_rule(rules, "description"))
