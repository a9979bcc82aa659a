"""Reading the query part of a logged path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decoded(text: Column) -> Column:
    """``+`` as a space and percent escapes as UTF-8; text with a malformed escape stays as it is."""
    return F.coalesce(F.try_url_decode(text), text)


def query_parameter(path: Column, name: str) -> Column:
    """Value of the last query parameter called ``name``: empty without a value, NULL if missing."""
    query = F.when(F.contains(path, F.lit("?")), F.substring(path, F.instr(path, "?") + 1, F.length(path)))
    named = F.filter(F.split(query, "&"), lambda p: decoded(F.substring_index(p, "=", 1)) == name)
    last = F.get(named, F.size(named) - 1)
    return F.when(F.contains(last, F.lit("=")), decoded(F.substring(last, F.instr(last, "=") + 1, F.length(last)))).when(last.isNotNull(), F.lit(""))
