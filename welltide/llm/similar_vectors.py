"""Near-duplicate vectors: small-world graphs per shard, audited searches, verified links, components.

Vectors are compared within their label. Each label is cut into shards with a graph each, and every
vector searches every shard of its label. Before a search counts, some of its queries are also
answered by comparison with the whole shard. If one of their links or nearest nodes was missed, all
queries are answered that way, as are those with more links than a beam holds: for a shard's size
that costs less than wider beams. Each link found is verified by its cosine in double precision.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import batch_of, small_batches
from welltide.llm.components import component_roots
from welltide.llm.hnsw import Graph
from welltide.sources.store import materialize

SHARD_VECTORS, BEAM, AUDITED, NEAREST, QUERIES = 4096, 32, 64, 4, 512
NO_KEY = np.iinfo(np.int64).max


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each vector of ``a`` with the one beside it in ``b``, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    dot = lambda x, y: np.einsum("...d,...d->...", x, y)
    return dot(a, b) / (np.sqrt(dot(a, a)) * np.sqrt(dot(b, b)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def find_links(graph: Graph, vectors: np.ndarray, queries: np.ndarray, least: float,
               recall: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and node with a cosine of ``least`` or more."""
    unit, asked = _unit(vectors), _unit(queries)
    found, full, nearest, out, open_ = [], [], [], [], np.arange(len(queries))
    if BEAM < len(vectors):
        for at in range(0, len(queries), QUERIES):
            sims, ids = graph.search(unit, asked[at:at + QUERIES], BEAM)
            q, k = np.nonzero((sims >= least - 1e-5) & (ids >= 0))
            node = ids[q, k]
            good = cosines(queries[at + q], vectors[node]) >= least
            found.append(np.stack([at + q[good], node[good]]))
            full.append((sims[:, -1] >= least - 1e-5) & (ids[:, -1] >= 0))
            nearest.append(sims[:, :NEAREST])
        found, full, nearest = np.concatenate(found, axis=1), np.concatenate(full), np.concatenate(nearest)
        # Queries whose whole beam is linked may have more links, so only the others are settled.
        settled = np.flatnonzero(~full)
        audit = settled[np.unique(np.linspace(0, len(settled) - 1, AUDITED).astype(int))] if len(settled) else settled
        if len(audit) and _recall(unit, asked, vectors, queries, audit, least, found, nearest[audit]) >= recall:
            out.append(found[:, ~full[found[0]]])
            open_ = np.flatnonzero(full)
    out += [_compare(unit, asked, vectors, queries, open_[a:a + QUERIES], least) for a in range(0, len(open_), QUERIES)]
    return tuple(np.concatenate(out, axis=1)) if out else (np.zeros(0, int), np.zeros(0, int))


def _recall(unit, asked, vectors, queries, who, least, found, nearest) -> float:
    """Share of the links and of the nearest nodes, linked or not, that the search of some queries
    has found."""
    links = len(_compare(unit, asked, vectors, queries, who, least)[0])
    sims = -np.sort(-(asked[who] @ unit.T), axis=1)[:, :NEAREST]
    hits = np.isin(found[0], who).sum() + (nearest >= sims - 1e-5).sum()
    return hits / (links + sims.size)


def _compare(unit, asked, vectors, queries, who, least) -> np.ndarray:
    q, node = np.nonzero(asked[who] @ unit.T >= least - 1e-5)
    good = cosines(queries[who[q]], vectors[node]) >= least
    return np.stack([who[q[good]], node[good]])


def _local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least reachable node of each of ``n`` nodes by the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_vectors(table: DataFrame, least: float = 0.98, key: str = "vec_id",
                    vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link if their labels are equal and their cosine is at least ``least``. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the least key that links lead to, and
    ``kept`` marks the row that has it. Rows without a label, and vectors that are null, empty,
    zero or hold a null or non-finite component, link with nothing. Equal vectors are one node of
    the graph. A null key counts as larger than any other.
    """
    number = F.col("vector")
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = table.select(F.coalesce(F.col(key).cast("long"), F.lit(int(NO_KEY))).alias("key"), F.col(label).alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    valid = F.coalesce(F.col("label").isNotNull() & finite & F.exists(number, lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("name", F.when(valid, F.xxhash64("label", "vector")))
    nodes = materialize(rows.where("name is not null").groupBy("name")
                        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"),
                             F.min("key").alias("least"))
                        .withColumn("part", F.struct("label", F.size("vector").alias("width"))), "distinct-vectors")
    shards = nodes.groupBy("part").agg(F.ceil(F.count("*") / SHARD_VECTORS).alias("shards"))
    placed = nodes.join(shards, "part").withColumn("shard", F.expr("pmod(xxhash64(name), shards)"))

    def index(table: pa.Table) -> pa.Table:
        vectors = np.array(table.column("vector").to_pylist())
        names, copies = table.column("name").to_numpy(), table.column("copies").to_numpy()
        first = table.slice(0, 1)
        return pa.table({"part": first.column("part_name"), "shard": first.column("shard"),
                         "vectors": pa.array([pickle.dumps((names, copies, vectors), 5)], pa.binary()),
                         "graph": pa.array([pickle.dumps(Graph(_unit(vectors)), 5)], pa.binary())})

    graphs = materialize(placed.select(F.xxhash64("part").alias("part_name"), "shard", "name", "copies", "vector")
                         .groupBy("part_name", "shard").applyInArrow(index, "part bigint, shard bigint, vectors binary, graph binary"), "vector-shards")
    one, two = (graphs.select("part", F.col("shard").alias(s)) for s in ("a", "b"))
    pairs = (one.join(two, "part")
             .join(graphs.select("part", F.col("shard").alias("a"), F.col("vectors").alias("queries")), ["part", "a"])
             .join(graphs.select("part", F.col("shard").alias("b"), "vectors", "graph"), ["part", "b"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            asked, _, queries = pickle.loads(batch.column("queries")[0].as_py())
            names, copies, vectors = pickle.loads(batch.column("vectors")[0].as_py())
            q, node = find_links(pickle.loads(batch.column("graph")[0].as_py()), vectors, queries, least)
            links = np.bincount(q, copies[node], len(asked)).astype(int)
            everyone = np.concatenate([asked, names])
            root = everyone[_local_roots(q, node + len(asked), len(everyone))]
            yield batch_of(["name", "root", "links"], [pa.int64()] * 3,
                           [everyone, root, np.concatenate([links, np.zeros(len(names), int)])])

    found = materialize(pairs.select("queries", "vectors", "graph").mapInArrow(search, "name bigint, root bigint, links bigint"), "vector-links")
    roots = component_roots(found.select(F.col("name").alias("a"), F.col("root").alias("b")))
    # Every node finds itself with all its copies, one of which is the row in question.
    counts = found.groupBy("name").agg(F.greatest(F.sum("links") - 1, F.lit(0)).alias("n_links"))
    members = (nodes.select("name", "least").join(counts, "name").join(roots, F.col("name") == F.col("node"), "left")
               .select("name", "least", "n_links", F.coalesce("root", "name").alias("root")))
    members = materialize(members.join(members.groupBy("root").agg(F.min("least").alias("component")), "root")
                          .select("name", "n_links", "component"), "vector-groups")
    component = F.coalesce("component", "key")
    return (rows.select("key", "name").join(members, "name", "left")
            .select(F.nullif("key", F.lit(int(NO_KEY))).alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.nullif(component, F.lit(int(NO_KEY))).alias("component_id"), (F.col("key") == component).alias("kept")))
