"""Fingerprints against the full sets of shingles."""

import random

import pytest

from pyspark.sql import functions as F

from welltide.llm.fingerprints import BELOW, LEAST, containment, fingerprint_texts, merge


def text(seed, n):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


LONG = text(1, 60_000)
# Made up for the test: null, blank, short, equal and very long texts; the last name is also a result's.
ROWS = [(1, None, "", 0), (2, " \n", None, 0), (3, "one two", "One TWO", 1), (4, "one two", "one two three", 1), (None, "a", None, 2),
        (5, LONG, " ".join(LONG.split()[:30_000]), 3), (5, LONG, " ".join(LONG.split()[:30_000]), 3),
        (6, text(2, 100), text(2, 100).upper(), 4), (7, text(3, 400), text(4, 9_000), 5), (8, " ".join(LONG.split()[:3_000]), LONG, 6)]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame(ROWS, "id long, a string, b string, containment int")
    return fingerprint_texts(rows, "a", "b").select("*", containment(F.col("a"), F.col("b")).alias("near"), merge(F.col("a"), F.col("b")).alias("both"))


def test_fingerprints_keep_hashes_below_the_threshold(found):
    assert found.columns == ["id", "a", "b", "containment", "near", "both"]
    for r in found.collect():
        assert r.a == sorted(set(r.a)) and (len(r.a) <= LEAST or max(r.a) < BELOW)
        if r.id == 5:  # 59,996 shingles, of which one in 32 is below the threshold
            assert 1_700 < len(r.a) < 2_050
        if r.id == 3:
            assert r.a == r.b and len(r.a) == 1


def test_containment_estimates_the_shared_share(found):
    near = {(r.id, r.containment): r.near for r in found.collect()}
    assert near[1, 0] == near[2, 0] == near[3, 1] == near[6, 4] == near[8, 6] == 1.0
    assert near[4, 1] == near[None, 2] == near[7, 5] == 0.0
    assert near[5, 3] == pytest.approx(0.5, abs=0.05)


def test_merged_fingerprints_equal_those_of_the_joined_shingles(spark):
    a, b = text(5, 3_000), text(6, 2_000)
    rows = spark.createDataFrame([(a, b, f"{a} {b}")], "a string, b string, both string")
    r = fingerprint_texts(rows, "a", "b", "both").select(merge(F.col("a"), F.col("b")).alias("merged"), "both").first()
    assert set(r.merged) <= set(r.both) and len(set(r.both) - set(r.merged)) <= 4  # shingles across the seam


def test_empty_table(spark):
    assert fingerprint_texts(spark.createDataFrame([], "id long, text string"), "text").count() == 0
