"""Quantiles interpolated from cumulative histogram buckets, as column expressions.

Buckets are an ``array<struct<le: double, value: double>>`` sorted by ``le``. The expression
makes the counts non-decreasing (running maximum), finds the first bucket whose count reaches
``rank = q * total`` and interpolates linearly inside it. The result is NULL without a ``+Inf``
bucket, with fewer than two buckets, or when the total is 0. A rank that falls in the ``+Inf``
bucket returns the largest finite bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def sorted_buckets(le: str = "le", value: str = "value") -> Column:
    """Aggregate: the group's buckets as a sorted array (one entry per bound)."""
    return F.array_sort(F.collect_list(F.struct(F.col(le).alias("le"),
                                                F.col(value).alias("value"))))


def bucket_quantile(q: Column | float, buckets: Column) -> Column:
    """Quantile ``q`` of ``buckets`` in one pass over the array.

    The total is the largest count (the running maximum ends there). A fold then carries the
    previous bound, the previous (non-decreasing) count and the answer once found.
    """
    q = F.lit(q) if not isinstance(q, Column) else q
    total = F.array_max(F.transform(buckets, lambda b: b.getField("value")))
    bound = F.struct(buckets.alias("b"), total.alias("t"), (q * total).alias("r"))
    return F.element_at(F.transform(F.array(bound), lambda x: _quantile(
        x.getField("b"), x.getField("t"), x.getField("r"))), 1)


def _quantile(buckets: Column, total: Column, rank: Column) -> Column:
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(0.0).alias("prev"),
                     F.lit(None).cast("double").alias("le"),
                     F.lit(None).cast("double").alias("res"))

    def step(acc: Column, b: Column) -> Column:
        count = F.greatest(acc.getField("prev"), b.getField("value"))
        lo, prev = acc.getField("lo"), acc.getField("prev")
        found = F.struct(lo.alias("lo"), prev.alias("prev"), b.getField("le").alias("le"),
                         (lo + (b.getField("le") - lo) * F.try_divide(rank - prev, count - prev))
                         .alias("res"))
        carry = F.struct(b.getField("le").alias("lo"), count.alias("prev"),
                         F.lit(None).cast("double").alias("le"),
                         F.lit(None).cast("double").alias("res"))
        return (F.when(acc.getField("le").isNotNull(), acc)
                .when(count >= rank, found).otherwise(carry))

    hit = F.aggregate(buckets, start, step)
    n = F.size(buckets)
    defined = ((n >= 2) & (F.element_at(buckets, -1).getField("le") == F.lit(INF))
               & (total > 0))
    last_finite = F.element_at(buckets, F.greatest(n - 1, F.lit(1))).getField("le")
    return F.element_at(F.transform(F.array(hit), lambda h: (
        F.when(~defined, F.lit(None).cast("double"))
        .when(h.getField("le") == F.lit(INF), last_finite)
        .otherwise(h.getField("res")))), 1)
