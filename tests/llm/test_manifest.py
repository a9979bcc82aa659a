"""Manifest digests and proofs against a tree built by hand."""

import hashlib

import pytest

from pyspark.sql import functions as F

from welltide.llm import merkle

SCHEMA = "key long, source string, size int, text string, top string"  # some names are also used inside


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and for each the digests beside its ancestors."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [slice(i, i + 3) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k, leaves in enumerate(below[run]):
                for leaf in leaves:
                    proofs[leaf].append(("".join(nodes[run][:k]), "".join(nodes[run][k + 1:])))
        nodes, below = [digest(*nodes[run]) for run in runs], [sum(below[run], []) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:4]))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[n])]) for n in names]
    root, upper = tree([top for top, _ in trees])
    return sorted((leaf, top, root, *proof, *last) for n, (top, proofs), last in zip(names, trees, upper)
                  for (*_, leaf), proof in zip(sorted(groups[n]), proofs))


def build(df):
    rows = df.withColumn("leaf", merkle.leaf_digest(*[F.col(c) for c in ("key", "source", "size", "text")]))
    return merkle.build_manifest(rows, "leaf", group="source", key="key")


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_matches_a_tree_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    rows = [(i, f"s{i % 2}", i, f"text {i}\n", None) for i in range(40)]
    rows += [(None, None, None, None, None), (5, None, 5, "", "x"), (5, None, 5, "", "x"), (None, "", 1, "ñ 日本", "y"),
             (7, "é", 1, "word " * 50_000, "z"), (3, "z", 0, "a", "z"), (2, "z", 0, "b", "z")]
    found = build(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.leaf, r.subroot, r.root, *map(tuple, r.proof)) for r in found) == expected(rows)


def test_folding_a_changed_leaf_misses_the_root(spark):
    rows = [(i, "s", i, f"text {i}", None) for i in range(7)]
    built = build(spark.createDataFrame(rows, SCHEMA)).withColumn("other", F.when(F.col("key") == 3, F.lit("0" * 64)).otherwise(F.col("leaf")))
    good = built.where(merkle.fold(F.col("other"), F.col("proof")) == F.col("root"))
    assert sorted(r.key for r in good.collect()) == [0, 1, 2, 4, 5, 6]


def test_a_single_row_is_its_own_root_and_an_empty_table_has_none(spark):
    one = build(spark.createDataFrame([(1, "s", 1, "t", None)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    assert build(spark.createDataFrame([], SCHEMA)).count() == 0
