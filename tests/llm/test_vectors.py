"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np

import pytest

from welltide.llm import similar_vectors as module
from welltide.llm.similar_vectors import find_links, similar_vectors


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(scale=0.08, size=16)).tolist(), i % 3) for i in range(600)]
    rows += [(600, rows[1][1], 1), (601, [2 * x for x in rows[1][1]], 1), (602, [0.0] * 16, 1), (603, None, 1),
             (604, [float("nan")] * 16, 1), (605, rows[1][1], None), (None, rows[1][1], 1), (607, [], 1), (1, rows[1][1], 1)]
    good = [k for k, (_, v, label) in enumerate(rows) if v and label is not None and np.isfinite(v).all() and any(v)]
    unit = {k: np.array(rows[k][1]) / np.linalg.norm(rows[k][1]) for k in good}
    root, links = list(range(len(rows))), [0] * len(rows)
    for a in good:
        for b in good:
            if a != b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98:
                links[a] += 1
                if root[a] != root[b]:
                    root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for (i, _, _), r in zip(rows, root):
        least[r] = min(least.get(r, 1 << 62), 1 << 62 if i is None else i)
    want = [(i, n, None if least[r] == 1 << 62 else least[r]) for (i, _, _), n, r in zip(rows, links, root)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted((tuple(r)[:3] for r in found.collect()), key=str) == sorted(want, key=str)
    assert similar_vectors(found.sparkSession.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


class EvenNodes:
    """A graph in which a search reaches only every other node."""

    def search(self, vectors, queries, beam):
        sims = queries @ vectors.T
        sims[:, 1::2] = -np.inf
        ids = np.argsort(-sims, axis=1)[:, :beam]
        return np.take_along_axis(sims, ids, 1), ids


@pytest.mark.parametrize("large_group", [False, True])
def test_links_that_a_search_misses_are_found(large_group):
    rng = np.random.default_rng(3)
    vectors, queries = rng.normal(size=(500, 16)), rng.normal(size=(640, 16))
    if large_group:  # its many links must not make up for the one that is missed
        vectors[100:300], queries[0] = vectors[100], vectors[100]
        queries[-1] = vectors[7]
    else:
        queries[5] = vectors[7]
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    want = np.argwhere(unit(queries) @ unit(vectors).T >= 0.98)
    assert sorted(zip(*find_links(EvenNodes(), vectors, queries, 0.98))) == sorted(map(tuple, want))


def test_labels_of_several_shards_with_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_VECTORS", 150)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16))
    vectors[:300] = vectors[0] + rng.normal(scale=0.03, size=(300, 16))
    vectors[300:340] = vectors[400:440] + rng.normal(scale=0.03, size=(40, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()))
