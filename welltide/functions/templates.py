"""Alert annotation templates filled from an alert row's columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from welltide.functions.format import humanize, humanize_percentage

PLACEHOLDER = re.compile(r"\{(\w+)\}")


def _field(name: str) -> Column:
    if name == "value_human":
        return humanize(F.col("value"))
    if name == "value_percent":
        return humanize_percentage(F.col("value"))
    return F.col(name)


def render_template(template: str | None) -> Column:
    """Concatenate the literal parts of ``template`` with its ``{column}`` fields, unescaped.

    ``{value_human}`` and ``{value_percent}`` format ``value`` for people. A NULL field makes
    the text NULL, as an unknown label would.
    """
    if template is None:
        return F.lit(None).cast("string")
    parts: list[Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(_field(m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")
