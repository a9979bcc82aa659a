"""Strict calendar-date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """The date named by exactly ``YYYY-MM-DD`` in ASCII digits, else NULL.

    Slashes, missing zero padding, impossible days such as ``2026-02-30``, time parts, spaces,
    other hyphen characters, year 0000 and empty text all give NULL. A plain cast would accept
    several of them, so the shape is checked first.
    """
    shaped = text.rlike(ISO_DATE) & (F.substring(text, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))
