"""Hard negatives: for each positive of an anchor, the most similar vectors of another label whose
score lies just below the positive's.

The positives' scores are the upper limits of overlapping windows. They also cut the scores into
disjoint slots, so every pair belongs to one slot only. Tasks keep the best ``negatives`` of each
slot; what is best below an upper limit is then found among the slots from there on down.

Anchors are compared with every row, ``CHUNK_BYTES`` of anchors at a time: these are sent to all tasks,
while the table of vectors stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welltide.llm.batches import batch_of, small_batches
from welltide.session import new_run_dir
from welltide.sources.store import materialize

SCALE = 256
LIMIT = 1 << 20  # of a scaled component, so that sums of products are exact in double precision
CHUNK_BYTES = 16 << 20
TILE_ROWS, TILE_ANCHORS = 1_024, 1_024
FOUND = "anchor bigint, slot bigint, id bigint, score bigint"


class Best:
    """The ``n`` highest scores under each key, ties by smaller id."""

    def __init__(self, keys: int, n: int):
        self.n, self.scores, self.ids = n, np.full((keys, n), -np.inf), np.zeros((keys, n), np.int64)

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last, last_id = self.scores[keys, -1], self.ids[keys, -1]
        good = (scores > last) | ((scores == last) & (ids < last_id))
        keys, scores, ids = keys[good], scores[good], ids[good]
        if not len(keys):
            return
        touched = np.unique(keys)
        keys = np.concatenate([keys, np.repeat(touched, self.n)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, keys))
        keys, scores, ids = keys[order], scores[order], ids[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        rank = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
        top = rank < self.n
        self.scores[keys[top], rank[top]], self.ids[keys[top], rank[top]] = scores[top], ids[top]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, rank = np.nonzero(self.scores > -np.inf)
        return keys, self.ids[keys, rank], self.scores[keys, rank].astype(np.int64)


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """List column as a matrix; shorter vectors end in zeros, longer ones are cut at ``width``."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max([width or 0, *sizes])))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out[:, :width]


def _search(vectors: DataFrame, anchors: pa.Table, same_label: bool, n: int, upper: np.ndarray, lower: np.ndarray) -> DataFrame:
    """The best ``n`` rows per anchor and slot that each task finds. Slot ``s`` holds the scores up to
    ``upper[:, s]``, which descends, and above the next limit; scores under ``lower`` are left out."""
    ids, labels = anchors.column("id").to_numpy(), anchors.column("label").combine_chunks()
    names = labels.unique()
    own = pc.index_in(labels, names).to_numpy()
    shared = vectors.sparkSession.sparkContext.broadcast((ids, names, own, _matrix(anchors.column("vector").combine_chunks()), upper, lower))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, names, own, matrix, upper, lower = shared.value
        slots = upper.shape[1]
        best = Best(len(ids) * slots, n)
        for batch in small_batches(batches, TILE_ROWS):
            rows, row_ids = _matrix(batch.column("vector"), matrix.shape[1]), batch.column("id").to_numpy()
            label = pc.fill_null(pc.index_in(batch.column("label"), names), -1).to_numpy()
            for at in range(0, len(ids), TILE_ANCHORS):
                part = slice(at, at + TILE_ANCHORS)
                scores = matrix[part] @ rows.T
                fits = ((own[part, None] == label) == same_label) & (scores <= upper[part, :1]) & (scores >= lower[part, None])
                if same_label:
                    fits &= ids[part, None] != row_ids
                a, r = np.nonzero(fits)
                score = scores[a, r]
                slot = (score[:, None] <= upper[part][a]).sum(axis=1) - 1
                best.add((a + at) * slots + slot, score, row_ids[r])
        keys, found, score = best.entries()
        yield batch_of(["anchor", "slot", "id", "score"], [pa.int64()] * 4, [ids[keys // slots], keys % slots, found, score])

    return vectors.select("id", "label", "vector").mapInArrow(run, FOUND)


def _first(found: DataFrame, n: int, *by: str) -> DataFrame:
    """The best ``n`` rows under each key with their ``rank``, from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and scaled ``vector`` of the rows that take part: none with a null key, label
    or vector, nor with a null or non-finite component. One row per key, the least if rows differ."""
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("double"))
    rows = (vectors.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & x.isNotNull() & finite)
            .select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("string").alias("label"), scaled.alias("vector")))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def mine(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, lowest: int = 80,
         key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Anchors are the rows whose key is divisible by ``every``. An anchor's positives are the
    ``positives`` best other rows of its label; each one's negatives are the ``negatives`` best rows of
    another label that score at least ``lowest`` percent of the positive and no more than it. A score
    is the inner product of the components times ``SCALE``, rounded down; higher ones come first, ties
    by smaller key. Components beyond ``LIMIT`` count as that limit, and missing ones as zeros. An
    anchor without positives, or a positive without negatives, gives no row.
    """
    rows = materialize(usable_vectors(vectors, key, vector, label), "scaled-vectors")
    anchors = rows.where(F.col("id") % every == 0)
    size = anchors.agg(F.sum(8 * F.size("vector") + 64)).first()[0] or 0
    chunks = -(-size // CHUNK_BYTES)
    chunk_of = F.pmod(F.xxhash64("id"), F.lit(max(1, chunks)))
    out = new_run_dir(rows.sparkSession, "hard-negatives")
    kinds = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    for chunk in range(chunks):
        part = anchors.where(chunk_of == chunk).toArrow()
        if part.num_rows:
            _mine_chunk(rows, part, positives, negatives, lowest).write.mode("append").parquet(out)
    if not chunks:
        return rows.sparkSession.createDataFrame([], kinds)
    return rows.sparkSession.read.schema(kinds).parquet(out)


def _mine_chunk(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, lowest: int) -> DataFrame:
    n, open_ = anchors.num_rows, np.full(anchors.num_rows, -np.inf)
    near = materialize(_first(_search(rows, anchors, True, positives, np.full((n, 1), np.inf), open_), positives, "anchor")
                       .select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    found = near.toArrow()
    order = np.argsort(ids := anchors.column("id").to_numpy())
    at = order[np.searchsorted(ids, found.column("anchor").to_numpy(), sorter=order)]
    limits = np.full((n, positives), -np.inf)  # unused places come last and hold nothing
    limits[at, found.column("positive").to_numpy() - 1] = found.column("positive_score").to_numpy()
    least = np.where(limits >= 0, limits, np.inf).min(axis=1)
    least = np.ceil(least * lowest / 100)  # no window reaches lower; a negative score has an empty one
    best = _first(_search(rows, anchors, False, negatives, limits, least), negatives, "anchor", "slot").drop("rank")
    windows = best.withColumn("positive", F.explode(F.sequence(F.lit(1), (F.col("slot") + 1).cast("int"))))
    fitting = windows.join(near, ["anchor", "positive"]).where(lowest * F.col("positive_score") <= 100 * F.col("score"))
    return _first(fitting, negatives, "anchor", "positive").select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
