"""Hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

import numpy as np

NEAR, FAR = 20, 4  # links of a node to its nearest neighbours, and to random nodes
CHUNK = 512
EXPANDED = 4  # nodes of a beam whose neighbours are visited in one step


def _best(sims: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` most similar of each row, in descending order."""
    if sims.shape[1] > n:
        top = np.argpartition(-sims, n - 1, axis=1)[:, :n]
        sims, ids = np.take_along_axis(sims, top, 1), np.take_along_axis(ids, top, 1)
    order = np.argsort(-sims, axis=1)
    return np.take_along_axis(sims, order, 1), np.take_along_axis(ids, order, 1)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the similarities and nodes of its ``beam`` best finds, -1 where there are
    fewer. ``entries`` has the start nodes of each query."""
    n, beam = len(queries), max(beam, entries.shape[1])
    sims, ids = np.full((n, beam), -np.inf, np.float32), np.full((n, beam), -1)
    seen = np.zeros((n, len(vectors) + 1), bool)
    rows = np.arange(n)[:, None]
    seen[rows, entries] = True
    entries = np.sort(entries, axis=1)
    first = np.diff(entries, axis=1, prepend=-1) > 0  # an entry may be given more than once
    sims[:, :entries.shape[1]] = np.where(first, np.einsum("qed,qd->qe", vectors[entries], queries), -np.inf)
    ids[:, :entries.shape[1]] = np.where(first, entries, -1)
    closed, active = np.zeros((n, beam), bool), np.arange(n)
    while len(active):
        s, i, c = sims[active], ids[active], closed[active]
        waiting = np.where(c | (i < 0), -np.inf, s)
        pick = np.argsort(-waiting, axis=1)[:, :EXPANDED]
        good = np.take_along_axis(waiting, pick, 1) > -np.inf
        if not good.all(axis=1).any():
            going = good.any(axis=1)
            active, s, i, c, pick, good = (x[going] for x in (active, s, i, c, pick, good))
            if not len(active):
                break
        np.put_along_axis(c, pick, True, 1)
        around = np.where(good[:, :, None], links[np.take_along_axis(i, pick, 1)], -1).reshape(len(active), -1)
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[seen[active[:, None], around]] = -1
        seen[active[:, None], around] = True
        seen[:, -1] = False
        found = np.einsum("qed,qd->qe", vectors[around], queries[active])
        found[around < 0] = -np.inf
        code = np.concatenate([i * 2 + c, around * 2], axis=1)
        s, code = _best(np.concatenate([s, found], axis=1), code, beam)
        sims[active], ids[active], closed[active] = s, np.where(s > -np.inf, code >> 1, -1), code & 1
        active = active[((ids[active] >= 0) & ~closed[active]).any(axis=1)]
    return sims, ids


def _link(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Links of one level: nodes join in chunks, find their neighbours by a search among those
    before and by comparison within the chunk, and are linked back."""
    n = len(vectors)
    near, sims = np.full((n, NEAR), -1), np.full((n, NEAR), -np.inf, np.float32)
    far = rng.integers(0, n, (n, FAR))
    for start in range(0, n, CHUNK):
        own = np.arange(start, min(n, start + CHUNK))
        s = vectors[own] @ vectors[own].T
        np.fill_diagonal(s, -np.inf)
        ids = np.broadcast_to(own, s.shape)
        if start:
            known = np.concatenate([near[:start], far[:start] % start], axis=1)
            found = beam_search(vectors[:start], known, vectors[own], rng.integers(0, start, (len(own), 4)), 2 * NEAR)
            s, ids = np.concatenate([s, found[0]], axis=1), np.concatenate([ids, found[1]], axis=1)
        s, ids = _best(s, ids, NEAR)
        a, b, w = np.repeat(own, s.shape[1]), ids.ravel(), s.ravel()
        old = np.repeat(np.arange(start), NEAR), near[:start].ravel(), sims[:start].ravel()
        a, b, w = (np.concatenate(x) for x in ((a, b, old[0]), (b, a, old[1]), (w, w, old[2])))
        good = (w > -np.inf) & (a >= 0) & (b >= 0)
        a, b, w = a[good], b[good], w[good]
        order = np.lexsort((b, -w, a))
        a, b, w = a[order], b[order], w[order]
        new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        a, b, w = a[new], b[new], w[new]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        kept = place < NEAR
        near[:own[-1] + 1], sims[:own[-1] + 1] = -1, -np.inf
        near[a[kept], place[kept]], sims[a[kept], place[kept]] = b[kept], w[kept]
    return np.concatenate([near, far], axis=1)


class Graph:
    """Levels of ever fewer nodes; a search descends from the smallest and enters each level at the
    nodes found above."""

    def __init__(self, vectors: np.ndarray):
        rng = np.random.default_rng(0)
        self.levels = []
        nodes = np.arange(len(vectors))
        while True:
            self.levels.append((nodes, _link(vectors[nodes], rng)))
            if len(nodes) <= 32:
                break
            nodes = np.sort(rng.choice(nodes, len(nodes) // 16 + 1, replace=False))

    def search(self, vectors: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and nodes of the ``beam`` best finds of each query."""
        entries = None
        for nodes, links in reversed(self.levels):
            if entries is None:
                at = np.tile(np.arange(min(4, len(nodes))), (len(queries), 1))
            else:
                at = np.searchsorted(nodes, np.where(entries < 0, entries[:, :1], entries))
            sims, found = beam_search(vectors[nodes], links, queries, at, beam if len(nodes) == len(vectors) else 8)
            entries = np.where(found >= 0, nodes[found], -1)[:, :8]
        return sims, found
