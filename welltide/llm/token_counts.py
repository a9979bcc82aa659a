"""Token counts through a digest cache.

Counting tokens is the slow part, and corpora repeat texts within and between runs. So every text
is reduced to a digest, counts are looked up in a stored cache under the digests of the text and of
the tokenizer file, and only distinct texts without an entry are encoded and appended to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import load_tokenizer, small_batches, texts
from welltide.sources.store import materialize, path_exists

CACHED_UNITS = 500_000
# White space around a space: there a word and the space before it may not be a unit of their own.
SPACE_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")


class UnitCounter:
    """Token counts of a byte-level tokenizer file, summed over cached words.

    A byte-level tokenizer starts a new unit at a space that follows a word, so the count of a text
    is the sum over its words, each with the space before it. Texts with longer runs of white
    space are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.by_word = {}

    def encoded_lengths(self, parts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def counts(self, batch: list[str]) -> list[int]:
        if len(self.by_word) > CACHED_UNITS:
            self.by_word.clear()
        whole = [bool(SPACE_RUN.search(t)) for t in batch]
        first = [t if w else t.split(" ", 1)[0] for t, w in zip(batch, whole)]
        rest = [[] if w else t.split(" ")[1:] for t, w in zip(batch, whole)]
        unseen = list(set().union(*rest).difference(self.by_word))
        self.by_word.update(zip(unseen, self.encoded_lengths([" " + w for w in unseen])))
        look_up = self.by_word.__getitem__
        return [n + sum(map(look_up, words)) for n, words in zip(self.encoded_lengths(first), rest)]


class PieceCounter:
    """Token counts of a sentencepiece model file."""

    def __init__(self, model_file: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def counts(self, batch: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(batch, num_threads=1)]


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> UnitCounter | PieceCounter:
    return (PieceCounter if tokenizer_file.endswith(".model") else UnitCounter)(tokenizer_file)


def tokenizer_version(tokenizer_file: str) -> str:
    """Digest of the tokenizer file; entries made with another version are never used."""
    with open(tokenizer_file, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def text_digest(text: Column) -> Column:
    """Digest of a text as it is encoded: byte-level tokenizers keep case and white space, so the
    only normal form is that null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` without their text, plus ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is the folder of the stored counts (``version``, ``digest``, ``n_tokens``); it is
    created when missing, and new counts are appended. Null and empty texts have no tokens,
    repeated rows keep a row each, an empty table gives an empty one. Columns of ``docs`` named
    ``n_bytes`` or ``n_tokens`` are replaced.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_file)
    distinct = (docs.select(text_digest(F.col(text)).alias("digest"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
                .groupBy("digest").agg(F.first("text").alias("text")))
    if path_exists(spark, cache):
        known = spark.read.parquet(cache).where(F.col("version") == version)
        distinct = distinct.join(known, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counter.counts(texts(batch, "text")), pa.int64())],
                ["digest", "n_tokens"])

    (distinct.mapInArrow(encode, "digest binary, n_tokens long")
     .select(F.lit(version).alias("version"), "digest", "n_tokens")
     .write.mode("append").parquet(cache))
    # Two runs at a time may both have added a text; one row each keeps the join below exact.
    counts = materialize(spark.read.parquet(cache).where(F.col("version") == version)
                         .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept],
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                        text_digest(F.col(text)).alias("_digest"))
    return (keyed.join(counts, "_digest", "left")
            .select(*[F.col(f"`{c}`") for c in kept], "n_bytes", "n_tokens"))
