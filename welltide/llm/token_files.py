"""Tokenised corpora as succinct shards: documents in id order, one wavelet matrix per shard.

A shard is one row of a Parquet table: the ids of its documents, their lengths in tokens, and the
token ids of all of them as a wavelet matrix. So one compressed file serves training readers
(whole documents) as well as token access, counting and occurrence lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltide.llm.batches import load_tokenizer, small_batches
from welltide.llm.wavelet import WaveletMatrix
from welltide.sources.store import materialize

SHARD_SCHEMA = ("part int, shard int, doc_ids array<bigint>, lengths array<int>, n_tokens bigint, "
                "tokens binary")
CACHED_WORDS = 600_000
JOINED_WORDS, BETWEEN = 64, "\x01"
TEXTS = 1_024  # encoded together, so that a word they share is looked up once
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def without_last_marks(word: bytes) -> tuple[bytes, ...]:
    """A lower-case word and the punctuation after its last letter, which, apostrophes aside, is always
    a token unit of its own."""
    stem = word.rstrip(MARKS)
    return (stem, word[len(stem):]) if stem[-1:].islower() else (word,)


class WordEncoder:
    """Token ids of a lower-casing tokenizer that drops white space, through a cache of words."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.planes = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.dtype = np.uint16 if self.planes <= 16 else np.uint32
        self.between, = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.by_word = {}

    def _encode(self, parts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Packed token ids of every word. Words go through the tokenizer joined by a mark that
        none of them holds, since each call costs more than a word."""
        width = np.dtype(self.dtype).itemsize
        for ids in self._encode([f" {BETWEEN} ".encode().join(words[i:i + JOINED_WORDS]).decode()
                                 for i in range(0, len(words), JOINED_WORDS)]):
            start = 0
            for at in (np.flatnonzero(np.frombuffer(ids, self.dtype) == self.between) * width).tolist():
                yield ids[start:at]
                start = at + width
            yield ids[start:]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of every word, from the cache where it has them."""
        found = [*map(self.by_word.get, words)]
        missing = [i for i, ids in enumerate(found) if ids is None]
        parts = [without_last_marks(words[i]) for i in missing]
        unseen = list(set(chain.from_iterable(parts)).difference(self.by_word))
        self.by_word.update(zip(unseen, self._encode_words(unseen)))
        for i, part in zip(missing, parts):
            found[i] = self.by_word[words[i]] = b"".join(map(self.by_word.__getitem__, part))
        return found

    def encode(self, batch: pa.Array) -> list[bytes]:
        """Packed token ids of every text; null counts as the empty text."""
        if len(self.by_word) > CACHED_WORDS:
            self.by_word.clear()
        batch = pc.fill_null(batch, "")
        # Special tokens are matched before lower-casing, so texts that may hold one are kept whole.
        whole = pc.or_(pc.match_substring(batch, "<|"), pc.match_substring(batch, BETWEEN))
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(whole, "", batch)))
        distinct = words.flatten().dictionary_encode()
        found = self._word_ids(distinct.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        width = np.dtype(self.dtype).itemsize
        sizes, word = np.fromiter(map(len, found), np.int64, len(found)) // width, distinct.indices.to_numpy()
        ends = np.cumsum(np.append(0, sizes[word]))
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(found), self.dtype)[at].tobytes()
        bounds = (ends[words.offsets.to_numpy()] * width).tolist()
        out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            out[i], = self._encode([batch[i].as_py()])
        return out


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int,
                       shard_tokens: int = 2_000_000, key: str = "doc_id",
                       text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write shards in ascending ``key`` order.

    A shard closes with the document that brings it to ``shard_tokens``. Null and empty texts are
    written as the end id alone, rows with a null key come first, repeated rows are written each
    time, and an empty table gives an empty set of shards.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        end, width = np.array([end_id], encoder.dtype).tobytes(), np.dtype(encoder.dtype).itemsize
        keys, found, size, shard = [], [], 0, 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(found), encoder.dtype), encoder.planes)
            row = [part, shard, keys, [len(x) // width for x in found], matrix.n, matrix.to_bytes()]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)],
                                              ["part", "shard", "doc_ids", "lengths", "n_tokens", "tokens"])

        for batch in small_batches(batches, TEXTS):
            for doc, ids in zip(batch.column("key").to_pylist(), encoder.encode(batch.column("text"))):
                keys.append(doc)
                found.append(ids + end)
                size += len(found[-1]) // width
                if size >= shard_tokens:
                    yield close()
                    keys, found, size, shard = [], [], 0, shard + 1
        if keys:
            yield close()

    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(build, SHARD_SCHEMA).write.parquet(path))


def scan_documents(spark: SparkSession, path: str, summarise: Callable[[np.ndarray], object],
                   kind: str) -> DataFrame:
    """One row per document of the shards at ``path``: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens``, and ``value`` of SQL type ``kind``, which is what
    ``summarise`` makes of the document's token ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            part, shard, keys, lengths, matrix = (batch.column(c)[0] for c in
                                                  ("part", "shard", "doc_ids", "lengths", "tokens"))
            ids, ends = WaveletMatrix.from_bytes(matrix.as_py()).ids(), np.cumsum(lengths.as_py())
            starts = np.concatenate([[0], ends[:-1]])
            values = [summarise(ids[a:b]) for a, b in zip(starts, ends)]
            n = len(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * n, pa.int32()), pa.array([shard.as_py()] * n, pa.int32()),
                 pa.array(keys.as_py(), pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(ends - starts, pa.int64()), pa.array(values)],
                ["part", "shard", "doc_id", "within", "n_tokens", "value"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Offsets in two steps, so that no task sees more than the shards of a part or the parts.
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    offsets = materialize(
        sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
        .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("offset")),
        "shard-offsets")
    rows = shards.mapInArrow(read, "part int, shard int, doc_id bigint, within bigint, "
                                   f"n_tokens bigint, value {kind}")
    return (rows.join(offsets, ["part", "shard"])
            .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "value"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the shards at ``path`` with their token ids as array ``value``."""
    return scan_documents(spark, path, lambda ids: ids.astype(np.int32), "array<int>")


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of ``token``: ``doc_id`` and ``position`` in the document. Shards without the
    token are passed over after one count."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            matrix = WaveletMatrix.from_bytes(batch.column("tokens")[0].as_py())
            if matrix.count(token):
                at, ends = matrix.positions(token), np.cumsum(batch.column("lengths")[0].as_py())
                doc, keys = np.searchsorted(ends, at, "right"), batch.column("doc_ids")[0].as_py()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in doc], pa.int64()), pa.array(at - starts[doc], pa.int64())],
                    ["doc_id", "position"])

    return (spark.read.schema(SHARD_SCHEMA).parquet(path).select("doc_ids", "lengths", "tokens")
            .mapInArrow(find, "doc_id bigint, position bigint"))
