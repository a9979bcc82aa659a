"""Removal of passages that occur earlier in the corpus.

A passage repeats if a window of ``width`` consecutive words also starts earlier. Windows meet by
an anchor: the least hash among the shorter word groups inside them. Neighbouring windows mostly
share it, so the exchange carries one entry for several windows, and the answer comes back as
ranges. Anchors of very frequent passages are found beforehand on a sample; their windows meet by
their own hash instead, which spreads them. The sample decides only where windows meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import batch_of, pack, raw_texts, small_batches, unpack
from welltide.llm.words import hash_windows, hash_words, mix, window_starts

BLOCK_WORDS = 1_000_000  # words of one task among which repeats are settled before the exchange
BUCKET_BYTES = 16 << 20  # text per bucket of the exchange
SAMPLE_DOCS, HOT_SHARE = 10_000, 0.002
NO_KEY = np.iinfo(np.int64).max
RANGES = "key bigint, version bigint, start int, length int"
RANGE_KINDS = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
RANGE_NAMES = ["key", "version", "start", "length"]


def anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the least hash of its groups of half its width, and where the first group
    with that hash starts."""
    group = max(1, width // 2)
    least, span = hash_windows(words, group), 1
    place = np.arange(len(least))
    while span < width - group + 1:
        step = min(span, width - group + 1 - span)
        n = len(least) - step
        right = least[step:] < least[:n]
        least, place = np.where(right, least[step:], least[:n]), np.where(right, place[step:], place[:n])
        span += step
    return least, place


def hot_anchors(docs: DataFrame, width: int) -> np.ndarray:
    """Anchors found in more than ``HOT_SHARE`` of a sample of documents."""
    n = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < (1 << 20) * min(1, SAMPLE_DOCS / max(n, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, counts = hash_words(raw_texts(batch, "text"))
            at, text, _ = window_starts(counts, width)
            if len(at):
                found = np.unique(np.stack([anchors(words, width)[0][at], text.astype(np.uint64)]), axis=1)[0]
                keys, times = np.unique(found, return_counts=True)
                often = times > 1
                yield batch_of(["anchor", "n"], [pa.int64()] * 2, [keys[often].view(np.int64), times[often]])

    least = max(10, int(HOT_SHARE * min(n, SAMPLE_DOCS)))
    rows = (sample.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least).orderBy(F.desc("n"))
            .limit(100_000).collect())
    return np.sort(np.array([r.anchor for r in rows], np.int64).view(np.uint64))


def _runs(same: np.ndarray) -> np.ndarray:
    """Starts of the runs in a sequence, given for each item whether it continues the one before."""
    return np.flatnonzero(~same)


def _ranges(key, version, start) -> list[np.ndarray]:
    """Neighbouring window starts joined to ranges."""
    order = np.lexsort((start, version, key))
    key, version, start = key[order], version[order], start[order]
    same = np.zeros(len(key), bool)
    same[1:] = (key[1:] == key[:-1]) & (version[1:] == version[:-1]) & (start[1:] - start[:-1] <= 1)
    first = _runs(same)
    last = np.append(first[1:], len(key)) - 1
    return [key[first], version[first], start[first], start[last] - start[first] + 1]


def _later(group: np.ndarray, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of items with equal ``group``, those after the least (key, start), and one with the least."""
    order = np.lexsort((start, key, group))
    g, k, s = group[order], key[order], start[order]
    same = np.zeros(len(g), bool)
    same[1:] = g[1:] == g[:-1]
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(g))))
    later = (k != k[first]) | (s != s[first])
    return order[later], order[~same]


def repeated_ranges(docs: DataFrame, width: int = 20) -> DataFrame:
    """Ranges of window starts whose windows also start earlier: ``key``, ``version`` (hash of the
    text), ``start``, ``length``. Expects ``key``, ``version`` and ``text``."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, size // BUCKET_BYTES)
    hot = spark.sparkContext.broadcast(hot_anchors(docs, width))

    def settle(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        """Entries of one block: runs of windows around one anchor, each kind of run once. No two
        windows of a run are equal, since the anchor has another place in each."""
        key, version, start, anchor, place, window = (np.concatenate(x) for x in zip(*found))
        same = np.zeros(len(key), bool)
        same[1:] = (anchor[1:] == anchor[:-1]) & (key[1:] == key[:-1]) & (version[1:] == version[:-1]) & (start[1:] == start[:-1] + 1) & (place[1:] == place[:-1] - 1)
        first = _runs(same)
        n = np.diff(first, append=len(key))
        nth = (np.arange(len(key)) - np.repeat(first, n)).astype(np.uint64)
        content = mix(np.add.reduceat(mix(window + nth), first) + anchor[first])
        later, kept = _later(content, key[first], start[first])
        if len(later):
            done = [key[first][later], version[first][later], start[first][later], n[later]]
            yield batch_of(["bucket", "data"], [pa.int64(), pa.binary()],
                           [[buckets + int(window[0] % np.uint64(buckets))], [pack((np.array([1]), *done))]])
        bucket = (mix(anchor[first[kept]]) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((start[first[kept]], key[first[kept]], bucket))
        kept, bucket = kept[order], bucket[order]
        bounds = np.flatnonzero(np.diff(bucket, prepend=-1))
        data = []
        for a, b in zip(bounds, np.append(bounds[1:], len(kept))):
            f, m = first[kept[a:b]], n[kept[a:b]]
            at = np.repeat(f, m) + np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
            short = window[at].view(np.uint8).reshape(-1, 8)[:, :5]
            docs_, which = np.unique(np.stack([key[f], version[f]]), axis=1, return_inverse=True)
            data.append(pack((np.array([0]), docs_, which.astype(np.int32).ravel(), start[f].astype(np.int32),
                              m.astype(np.int32), anchor[f], np.ascontiguousarray(short))))
        yield batch_of(["bucket", "data"], [pa.int64(), pa.binary()], [bucket[bounds], data])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in small_batches(batches):
            words, counts = hash_words(raw_texts(batch, "text"))
            at, text, within = window_starts(counts, width)
            if not len(at):
                continue
            anchor, place = (x[at] for x in anchors(words, width))
            window = hash_windows(words, width)[at]
            if len(hot.value):
                near = np.minimum(np.searchsorted(hot.value, anchor), len(hot.value) - 1)
                often = hot.value[near] == anchor
                anchor, place = np.where(often, window, anchor), np.where(often, at, place)
            key, version = (batch.column(c).to_numpy(zero_copy_only=False)[text] for c in ("key", "version"))
            found.append((key, version, within, anchor, place - at, window))
            size += len(at)
            if size >= BLOCK_WORDS:
                yield from settle(found)
                found, size = [], 0
        if found:
            yield from settle(found)

    def meet(table: pa.Table) -> pa.Table:
        out, open_ = [], []
        for data in table.column("data").to_pylist():
            kind, *arrays = unpack(data)
            (out if kind[0] else open_).append(arrays)
        if open_:
            who, start, n, anchor, window = ([] for _ in range(5))
            for docs_, which, *rest in open_:
                who.append(docs_[:, which])
                for column, values in zip((start, n, anchor, window), rest):
                    column.append(values)
            key, version = np.concatenate(who, axis=1)
            start, n, anchor, window = (np.concatenate(x) for x in (start, n, anchor, window))
            n = n.astype(np.int64)
            # A window can repeat only where its anchor does.
            _, group, times = np.unique(anchor, return_inverse=True, return_counts=True)
            kept = (times > 1)[group]
            at = np.flatnonzero(np.repeat(kept, n))
            n, group = n[kept], group[kept]
            wide = np.zeros((len(at), 8), np.uint8)
            wide[:, :5] = window[at]
            offset = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
            identity = mix(wide.view(np.uint64).ravel() ^ mix(np.repeat(anchor[kept], n)))
            k, v, s = np.repeat(key[kept], n), np.repeat(version[kept], n), np.repeat(start[kept], n) + offset
            later, _ = _later(identity, k, s)
            if len(later):
                out.append(_ranges(k[later], v[later], s[later]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
        return pa.Table.from_batches([batch_of(RANGE_NAMES, RANGE_KINDS, columns)])

    return (docs.select("key", "version", "text").mapInArrow(emit, "bucket bigint, data binary")
            .groupBy("bucket").applyInArrow(meet, RANGES))


def remove_repeats(docs: DataFrame, width: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``kept_text``, ``n_words`` and ``n_removed``: every word covered by a window of
    ``width`` words that also starts earlier (smaller key, or same key and earlier place) is gone,
    and the kept words are joined by single spaces.

    Windows are judged on the input. Null texts have no words; rows with a null key count as the
    last document; rows that share a key count as one document, so exact repeats of a row don't
    remove each other. Columns of ``docs`` with the three names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    inner = [f"c{i}" for i in range(len(kept))]
    own = [F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(int(NO_KEY))).alias("key"),
           F.xxhash64(F.col(f"`{text}`")).alias("version"), F.col(f"`{text}`").alias("text")]
    found = (repeated_ranges(docs.select(*own), width).groupBy("key", "version")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out, sizes, removed = [], [], []
            for t, starts, lengths in zip(raw_texts(batch, "text"), batch.column("starts").to_pylist(),
                                          batch.column("lengths").to_pylist()):
                words = t.split()
                sizes.append(len(words))
                if starts:
                    keep = np.ones(len(words), bool)
                    for a, n in zip(starts, lengths):
                        keep[a:a + n + width - 1] = False
                    words = list(compress(words, keep.tolist()))
                removed.append(sizes[-1] - len(words))
                out.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in inner), pa.array(out, pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64())], [*inner, "kept_text", "n_words", "n_removed"])

    fields = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(inner, kept))
    rows = (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, inner)], *own)
            .join(found, ["key", "version"], "left").select(*inner, "text", "starts", "lengths"))
    return (rows.mapInArrow(cut, f"{fields}, kept_text string, n_words bigint, n_removed bigint")
            .select(*[F.col(n).alias(c) for n, c in zip(inner, kept)], "kept_text", "n_words", "n_removed"))
