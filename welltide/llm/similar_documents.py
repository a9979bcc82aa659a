"""Documents with nearly equal sets of word shingles, by parity sketches.

A set is hashed into blocks, and each block keeps the exclusive or of its shingles. One differing
shingle changes one block, so if two sets may differ in ``d`` shingles, more than ``d`` blocks leave
at least one untouched: documents that share a block value are candidates. The number of blocks
follows from the size band of the sets. A second sketch of single parity bits bounds the difference
from below by its Hamming distance and rejects most false candidates before sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import batch_of, list_column, pack, raw_texts, small_batches, unpack
from welltide.llm.components import component_roots
from welltide.llm.words import hash_windows, hash_words, mix, window_starts
from welltide.sources.store import discard, materialize, text_batches

LEAST_PERCENT = 70  # below, the sets of a band may differ in more shingles than the smallest has
SKETCH_WORDS = 16  # longs of parity bits per set
BLOCK_KEYS = 500_000  # block values of one task that are compared before the exchange
BUCKET_DOCS = 4_096
MEETING_BITS = 2  # so many leading bits of block values split a bucket into parts that meet one by one
FILTER_BITS = 1 << 26  # of the filter for candidate texts, 8 MB in every task
NO_KEY = np.iinfo(np.int64).max


def shingle_sets(raw: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and the text of each. A text with fewer than
    ``width`` words has one shingle, its whole sequence of words."""
    words, counts = hash_words([t.lower() for t in raw])
    at, text, _ = window_starts(counts, width)
    found, owner = [hash_windows(words, width)[at]], [text]
    first = np.cumsum(counts) - counts
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(mix(hash_windows(words, n)[first[short]] + np.uint64(n)))
            owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def set_names(shingles: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and name of each text's set; equal sets have equal names."""
    size = np.bincount(owner, minlength=n_texts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    ends = np.cumsum(size)
    return size, mix(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64)


class Bands:
    """Size bands of sets, the most shingles in which two similar sets of a band can differ, and the
    number of blocks that leaves one untouched."""

    def __init__(self, percent: int):
        if not LEAST_PERCENT <= percent <= 100:
            raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100")
        top = [1]
        while top[-1] < 1 << 40:
            top.append(max(top[-1] + 1, top[-1] * 5 // 4))
        self.percent, self.top = percent, np.array(top)
        self.differ = 2 * self.top * (100 - percent) // (100 + percent)
        smallest = np.append(1, percent * (self.top[:-1] + 1) // 100)
        self.blocks = np.array([self._enough(int(d), int(n)) for d, n in zip(self.differ, smallest)])

    @staticmethod
    def _enough(differ: int, size: int) -> int:
        """Least number of blocks of which a set of ``size`` nearly always fills more than
        ``differ``."""
        blocks = (differ + 1) * np.linspace(1, 3, 201)
        empty = blocks * np.exp(-size / blocks)
        good = np.flatnonzero(blocks - empty - 3 * np.sqrt(empty) >= differ + 1)
        return int(np.ceil(blocks[good[0] if len(good) else -1]))

    def of(self, size: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Texts and their bands: each set's own, and those above it that can hold a larger set similar
        to it."""
        own = np.searchsorted(self.top, size)
        texts, band, above = [np.arange(len(size))], [own], 1
        while len(near := np.flatnonzero(100 * size >= self.percent * (self.top[own + above - 1] + 1))):
            texts.append(near)
            band.append(own[near] + above)
            above += 1
        texts, band = np.concatenate(texts), np.concatenate(band)
        some = (self.differ[band] > 0) & (size[texts] > 0)
        return texts[some], band[some]


def block_values(shingles: np.ndarray, size: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Values of the non-empty blocks of each set, and the text of each.

    Empty blocks say nothing. A set with so many that all its untouched blocks could be empty is
    hashed into blocks once more; the partner of such a pair has the same empty blocks, so both
    meet in a later level.
    """
    values, owners, level = [], [], 0
    texts, band = bands.of(size)
    first = np.cumsum(size) - size
    while len(texts):
        n, blocks = size[texts], bands.blocks[band]
        at = np.repeat(first[texts] - np.cumsum(n) + n, n) + np.arange(n.sum())
        h = mix(shingles[at] + np.uint64(level + 1))
        offset = np.cumsum(blocks) - blocks
        block = np.repeat(offset, n) + ((h >> np.uint64(32)) * np.repeat(blocks, n).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(block)
        starts = np.flatnonzero(np.diff(block[order], prepend=-1))
        full = block[order][starts]
        which = np.searchsorted(offset, full, "right") - 1
        salt = mix((full - offset[which]).astype(np.uint64) + (band[which].astype(np.uint64) << np.uint64(40))
                   + (np.uint64(level) << np.uint64(52)))
        values.append(mix(np.bitwise_xor.reduceat(h[order], starts) + salt))
        owners.append(texts[which])
        again = np.bincount(which, minlength=len(texts)) <= bands.differ[band]
        texts, band, level = texts[again], band[again], level + 1
    return (np.concatenate(values), np.concatenate(owners)) if values else (np.zeros(0, np.uint64), np.zeros(0, int))


def parity_bits(shingles: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Sketches of ``64 * SKETCH_WORDS`` bits: each shingle flips one."""
    bits = 64 * SKETCH_WORDS
    at = owner * bits + (mix(shingles + np.uint64(0)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=n_texts * bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """``key``, ``size`` and ``name`` (null if empty) of every document's set, and its ``sketch``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shingles, owner = shingle_sets(raw_texts(batch, "text"), width)
            size, name = set_names(shingles, owner, n := batch.num_rows)
            sketch = list_column(pa.array(parity_bits(shingles, owner, n)), np.arange(n + 1) * SKETCH_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(size), pa.array(name, mask=size == 0), sketch],
                                             ["key", "size", "name", "sketch"])

    return docs.mapInArrow(run, "key bigint, size bigint, name bigint, sketch array<bigint>")


def _shared_blocks(docs: DataFrame, width: int, percent: int, n_docs: int) -> DataFrame:
    """``value`` and ``name`` for every block value that at least two different sets have."""
    bands, buckets = Bands(percent), max(8, n_docs // BUCKET_DOCS)

    def settle(values: np.ndarray, names: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Each value of one block of documents goes on once; further sets that have it are results
        already."""
        values, names = _distinct(values, names)
        again = np.zeros(len(values), bool)
        again[1:] = values[1:] == values[:-1]
        repeated = np.append(again[1:], False)[~again]
        if again.any():
            yield batch_of(["bucket", "data"], [pa.int64(), pa.binary()],
                           [[buckets + int(names[0] % np.uint64(buckets))], [pack((np.array([1]), values[again], names[again]))]])
        values, names = values[~again], names[~again]
        bucket = (values % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((names, bucket))
        values, names, repeated, bucket = values[order], names[order], repeated[order], bucket[order]
        bounds = np.flatnonzero(np.diff(bucket, prepend=-1))
        data = []
        for a, b in zip(bounds, np.append(bounds[1:], len(values))):
            sets, which = np.unique(names[a:b], return_inverse=True)
            data.append(pack((np.array([0]), values[a:b], sets, np.diff(which, prepend=0).astype(np.int32), np.packbits(repeated[a:b]))))
        yield batch_of(["bucket", "data"], [pa.int64(), pa.binary()], [bucket[bounds], data])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = [], 0
        for batch in small_batches(batches):
            shingles, owner = shingle_sets(raw_texts(batch, "text"), width)
            size, name = set_names(shingles, owner, batch.num_rows)
            values, texts = block_values(shingles, size, bands)
            if len(values):
                found.append((values, name[texts]))
                total += len(values)
            if total >= BLOCK_KEYS:
                yield from settle(*(np.concatenate(x) for x in zip(*found)))
                found, total = [], 0
        if found:
            yield from settle(*(np.concatenate(x) for x in zip(*found)))

    def part_of(part: int, values: np.ndarray, sets: np.ndarray, steps: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, ...]:
        here = values >> np.uint64(64 - MEETING_BITS) == part
        names = sets[np.cumsum(steps, dtype=np.int64)[here]]
        return values[here], names, np.unpackbits(repeated, count=len(values)).view(bool)[here]

    def meet(table: pa.Table) -> pa.Table:
        out, open_ = [], []
        for data in table.column("data").to_pylist():
            kind, values, *rest = unpack(data)
            if kind[0]:
                out.append((values, rest[0]))
            else:
                open_.append((values, *rest))
        for part in range(1 << MEETING_BITS) if open_ else ():
            values, names, repeated = (np.concatenate(x) for x in zip(*(part_of(part, *found) for found in open_)))
            order = np.argsort(values)
            values, names, repeated = values[order], names[order], repeated[order]
            same = values[1:] == values[:-1]
            some = repeated | np.append(same, False) | np.append(False, same)
            out.append((values[some], names[some]))
        columns = [np.concatenate(c).view(np.int64) for c in zip(*out)] if out else [[]] * 2
        return pa.Table.from_batches([batch_of(["value", "name"], [pa.int64()] * 2, columns)])

    rows = (docs.select("text").mapInArrow(emit, "bucket bigint, data binary")
            .groupBy("bucket").applyInArrow(meet, "value bigint, name bigint"))
    return rows.distinct()


def _distinct(values: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, ordered by value."""
    names = names.view(np.uint64)
    order = np.lexsort((names, values))
    values, names = values[order], names[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (names[1:] != names[:-1])
    return values[new], names[new]


def _may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, by their sizes and the distance of their
    sketches."""
    distance = sum(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS))
    return ((100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
            & ((100 + percent) * distance <= (100 - percent) * (F.col("size_a") + F.col("size_b"))))


def _filter_bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _filter_of(keys: DataFrame) -> np.ndarray:
    """One bit for every key, in bytes. The size is fixed; with more keys, more other texts pass."""
    found = (keys.select(_filter_bit("key").alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def _side(table: DataFrame, n: str, *columns: str) -> DataFrame:
    """A table of sets as side ``n`` of a pair."""
    return table.select(F.col("name").alias(n), *[F.col(c).alias(f"{c}_{n}") for c in columns])


def _sets_of(names: DataFrame, rows: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """``name`` and ``shingles`` of the named sets, made from the texts again.

    A filter keeps nearly all other texts from being hashed and exchanged; what still passes, or
    shares its key with a wanted text, goes when the sets are matched by name.
    """
    wanted = rows.sparkSession.sparkContext.broadcast(_filter_of(sketches.join(names, "name").select("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in small_batches(batches):
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)))
            shingles, owner = shingle_sets(raw_texts(batch, "text"), width)
            size, name = set_names(shingles, owner, batch.num_rows)
            column = list_column(pa.array(shingles.view(np.int64)), np.concatenate([[0], np.cumsum(size)]))
            yield pa.RecordBatch.from_arrays([pa.array(name), column], ["name", "shingles"])

    return (rows.select("text", _filter_bit("key").alias("bit")).mapInArrow(run, "name bigint, shingles array<bigint>")
            .join(names, "name", "left_semi").dropDuplicates(["name"]))


def _verified(close: DataFrame, rows: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set names whose similarity reaches ``percent``.

    Sets take more room than anything else here, so only those in a pair are made. They are exchanged
    once by name, which serves both sides of the pairs, and once to their partners.
    """
    close = materialize(close, "close-sets")
    names = materialize(close.select(F.explode(F.array("a", "b")).alias("name")).distinct(), "close-names")
    with text_batches(rows.sparkSession):
        sets = materialize(_sets_of(names, rows, sketches, width), "shingle-sets")
    both = (close.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
            .select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"),
                    (F.size("shingles_a") + F.size("shingles_b")).alias("sizes")))
    similar = materialize(both.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common")))
                          .select("a", "b"), "similar-sets")
    discard(close, names, sets)
    return similar


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents link if their sets of ``width``-word shingles (ASCII letters lower-cased) have at
    least ``percent`` (70 to 100) of their union in common; ``component_id`` is the least key that links lead
    to. No link is missed. Texts without words link with nothing; a null key counts as larger than
    any other; rows with equal sets are one node of the graph, so copies cost nothing further.

    Candidates are checked in two steps. First every set is compared with the most connected set
    of each block value it has. Then, for values whose sets still lie in different components, the
    remaining pairs across those components are compared by their sketches, and what passes by
    their sets.
    """
    rows = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(int(NO_KEY))).alias("key"), F.col(f"`{text}`").alias("text"))
    with text_batches(docs.sparkSession):
        profiles = materialize(_profiles(rows, width), "set-profiles")
        shared = materialize(_shared_blocks(rows, width, percent, profiles.count()), "shared-blocks")
    nodes = shared.select("name").distinct()
    sketches = materialize(profiles.join(nodes, "name").groupBy("name")
                           .agg(F.min("key").alias("key"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "set-sketches")

    # An original shares more blocks with its altered copies than they share with each other, so the
    # set with the most company is the one to compare the others with.
    sizes = materialize(shared.groupBy("value").agg(F.count("*").alias("sharing")), "block-sizes")
    company = materialize(shared.join(sizes, "value").groupBy("name").agg(F.sum("sharing").alias("company")), "set-company")
    ranked = materialize(shared.join(company, "name"), "ranked-blocks")
    centres = materialize(ranked.groupBy("value").agg(F.max(F.struct("company", "name")).alias("top"))
                          .select("value", F.col("top.name").alias("centre")), "block-centres")
    discard(ranked, company, sizes)
    stars = (shared.join(centres, "value").where("name != centre")
             .select(F.least("name", "centre").alias("a"), F.greatest("name", "centre").alias("b")).distinct())
    close = (stars.join(_side(sketches, "a", "size", "sketch"), "a").join(_side(sketches, "b", "size", "sketch"), "b")
             .where(_may_link(percent)).select("a", "b"))
    roots = component_roots(_verified(close, rows, sketches, width, percent))
    discard(centres)
    placed = materialize(shared.join(roots, F.col("name") == F.col("node"), "left")
                         .select("value", "name", F.coalesce("root", "name").alias("root")), "placed-blocks")
    mixed = materialize(placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                        .where("low != high").select("value"), "mixed-blocks")
    open_ = materialize(placed.join(mixed, "value").join(sketches.select("name", "size", "sketch"), "name"), "open-blocks")
    left, right = (_side(open_, n, "value", "root", "size", "sketch") for n in "ab")
    rest = (left.join(right, (F.col("value_a") == F.col("value_b")) & (F.col("a") < F.col("b"))
                      & (F.col("root_a") != F.col("root_b")) & _may_link(percent)).select("a", "b").distinct())
    more = _verified(rest, rows, sketches, width, percent)
    discard(open_, mixed, placed, shared, sketches)
    roots = component_roots(roots.toDF("a", "b").unionByName(more))
    members = profiles.join(roots, F.col("name") == F.col("node"), "left").select("key", "size", F.coalesce("root", "name").alias("root"))
    least = materialize(members.where("root is not null").groupBy("root").agg(F.min("key").alias("least")), "least-keys")
    return (members.join(least, "root", "left")
            .select(F.nullif("key", F.lit(int(NO_KEY))).alias(key), F.col("size").alias("n_shingles"),
                    F.nullif(F.coalesce("least", "key"), F.lit(int(NO_KEY))).alias("component_id")))
