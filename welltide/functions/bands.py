"""Colour bands and value mappings of dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour steps of the dashboard's stat panels: a base colour, then (threshold, colour) steps.
# A value takes the colour of the highest step it reaches (>=).
SERVICE_STATUS_STEPS = ("red", [(1.0, "green")])
UPTIME_STEPS = ("red", [(99.5, "yellow"), (99.95, "green")])
ERROR_PERCENT_STEPS = ("green", [(0.5, "yellow"), (1.0, "red")])
LATENCY_P99_STEPS = ("green", [(3.0, "yellow"), (5.0, "red")])
CPU_STEPS = ("green", [(70.0, "yellow"), (85.0, "red")])
MEMORY_STEPS = ("green", [(75.0, "yellow"), (90.0, "red")])
ERROR_RATIO_STEPS = ("green", [(0.01, "orange"), (0.05, "red")])

# Text of the service status panel for the values of up.
STATUS_TEXT = {1.0: "ACTIVO", 0.0: "CAÍDO"}


def threshold_band(value: Column, steps: tuple[str, Sequence[tuple[float, str]]]) -> Column:
    """Colour of the highest step reached; NULL or NaN values have no colour."""
    base, thresholds = steps
    expr = None
    for limit, colour in sorted(thresholds, key=lambda s: -s[0]):
        cond = value >= F.lit(limit)
        expr = F.when(cond, F.lit(colour)) if expr is None else expr.when(cond, F.lit(colour))
    expr = F.lit(base) if expr is None else expr.otherwise(F.lit(base))
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string")).otherwise(expr)


def map_values(value: Column, mapping: dict[float, str] = STATUS_TEXT) -> Column:
    """Mapped text of a value, NULL for values without a mapping."""
    expr = None
    for key, text in mapping.items():
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr
