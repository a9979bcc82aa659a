"""Hard negatives against a comparison of every anchor with all rows."""

import numpy as np
import pytest

from welltide.llm import hard_negatives
from welltide.llm.hard_negatives import mine

SCHEMA = "vec_id long, embedding array<double>, label int, score string"  # the last name is also used inside


def expected(rows, every):
    taken = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            taken[i] = (str(label), [int(np.floor(256 * x)) for x in v] + [0] * (8 - len(v)))
    ids = np.array(sorted(taken))
    labels, matrix = np.array([taken[i][0] for i in ids]), np.array([taken[i][1] for i in ids])
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = matrix @ matrix[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]]
            out += [(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits[:5], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("chunk_bytes", [16 << 20, 700])
def test_windows_match_brute_force(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(hard_negatives, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 64)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 16)
    rng = np.random.default_rng(2)
    centre = rng.normal(size=8)
    rows = [(i, (centre + rng.normal(scale=0.4, size=8)).tolist(), i % 4 % 3, "x") for i in range(500)]
    rows += [(i, rows[3][1], i % 3, "tie") for i in range(500, 560)]  # equal scores
    rows += [rows[20], (600, None, 1, None), (601, [None] * 8, 1, None), (602, [float("nan")] * 8, 1, None), (603, centre.tolist(), None, None),
             (None, centre.tolist(), 1, None), (610, [], 1, None), (620, centre.tolist()[:3], 2, None), (640, (-centre).tolist(), 7, None)]
    found = mine(spark.createDataFrame(rows, SCHEMA), every=20)
    want = expected(rows, 20)
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want


def test_tables_without_anchors(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine(spark.createDataFrame([(1, [1.0], 1, "x")], SCHEMA)).count() == 0
