"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.sources.store import materialize


def _toward_least(links: DataFrame, strict: bool) -> DataFrame:
    """Link neighbours to the least node around them: for each node its larger neighbours, or, if
    not ``strict``, the node and its smaller neighbours."""
    if strict:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        out = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        out = (down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(least.select("a", F.col("m").alias("b"))))
    return out.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether the links form stars: every node has one smaller neighbour or none, never both a
    smaller and a larger one."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))))
    sides = ends.groupBy("node").agg((F.sum("smaller") + F.max("larger")).alias("sides"))
    return sides.where("sides > 1").count() == 0


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every linked node but the roots.

    ``links`` has two long columns ``a`` and ``b``. Each pass links neighbours to the least node
    around them, first the larger ones, then the smaller ones, which leaves a star around the root
    after a number of passes that grows with the logarithm of the component's size.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    while not _settled(links):
        links = materialize(_toward_least(_toward_least(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
