"""Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is part
of it.

The rows of a group are the leaves of a tree in which every three consecutive nodes become the digest
of their digests; the groups' top nodes form one more tree. Places are numbered across range
partitions, and a block of ``BLOCK`` places is hashed as one window: the node above a place stands in
the row of its first leaf, so its siblings are a fixed number of rows away on every level. The blocks'
own top nodes, far fewer, are hashed the same way. No window holds more than one block, however many
rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltide.sources.store import materialize

FAN = 3
LEVELS = 6  # levels of one block
BLOCK = FAN ** LEVELS
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256, as lowercase hex, of a row: per value its UTF-8 length, a colon and the value as
    text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place``, from 0, by ``order`` within their ``tree``, and the tree's ``size``."""
    sorted_ = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
               .withColumn("row", F.monotonically_increasing_id()))
    rows = materialize(sorted_, "manifest-order").withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    runs = runs.select("tree", "part", F.sum("rows").over(tree).alias("size"),
                       (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(runs, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def _hashed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``block``, the digest ``top`` of its uppermost node, and the ``proof``
    that leads there."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("node0", F.col("digest"))
    rows = Window.partitionBy("tree", "block").orderBy("place")
    below = [f"node{level}" for level in range(LEVELS + 1)]
    pairs = []
    for level, name in enumerate(below[:-1]):
        step = FAN ** level
        slot, first = F.floor(F.col("place") / step) % FAN, F.col("place") % step == 0
        away = lambda n: F.coalesce(F.lag(name, -n * step).over(rows), F.lit(""))
        nodes = nodes.withColumns({
            "left": F.when(slot == 2, F.concat(away(-2), away(-1))).when(slot == 1, away(-1)).otherwise(""),
            "right": F.when(slot == 0, F.concat(away(1), away(2))).when(slot == 1, away(1)).otherwise("")})
        several = F.col("size") > step  # a single node is the top already
        parent = F.when(several, F.sha2(F.concat(name, "right"), 256)).otherwise(F.col(name))
        nodes = nodes.withColumns({f"pair{level}": F.when(first & several, F.struct("left", "right")),
                                   below[level + 1]: F.when(F.col("place") % (FAN * step) == 0, parent)})
        pairs.append(f"pair{level}")
    above = lambda name: F.last(name, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (nodes.withColumns({"top": above(below[-1]), "proof": F.array_compact(F.array(*map(above, pairs))).cast(PROOF)})
            .drop("left", "right", *below, *pairs))


def _heads(hashed: DataFrame) -> DataFrame:
    """The top nodes of all blocks, as nodes of the next tree up."""
    return materialize(hashed.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")), "manifest-blocks")


def _below(hashed: DataFrame, heads: DataFrame, *columns: str) -> DataFrame:
    """``hashed`` with the proofs of its blocks' top nodes added, and ``columns`` taken from them."""
    upper = heads.select("tree", F.col("place").alias("block"), F.col("proof").alias("upper"), *columns)
    return (hashed.drop(*columns).join(upper, ["tree", "block"])
            .withColumn("proof", F.concat("proof", "upper")).drop("upper"))


def _proved(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``top`` of their tree and the ``proof`` that leads there."""
    hashed = _hashed(nodes)
    heads = _heads(hashed)
    if heads.where("size > 1").isEmpty():
        return hashed
    return _below(hashed, _proved(heads), "top")


def build_manifest(rows: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, from the digests in column ``leaf``.

    Leaves ascend by ``key`` within their ``group``, nulls first and equal keys by digest; groups
    ascend by their UTF-8 text, null first. ``proof`` has for each level the digests to the left and
    to the right of the node above the leaf, up to the root. All columns of ``rows`` are carried
    through the windows, so leave long texts out. An empty table gives no rows.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(named.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("digest"), carried.alias("carried"))
    hashed = _hashed(_numbered(leaves, "key", "digest"))
    heads = materialize(_proved(_heads(hashed)), "manifest-groups")
    groups = heads.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
    roots = materialize(_proved(_numbered(groups, "name")), "manifest-roots").select(
        F.col("name").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("last"))
    heads = (heads.withColumnRenamed("top", "subroot").join(roots, "tree")
             .withColumn("proof", F.concat("proof", "last")))
    return _below(hashed, heads, "subroot", "root").select("carried.*", "subroot", "root", "proof")
