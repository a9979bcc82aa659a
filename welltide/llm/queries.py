"""The operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltide.llm import (benchmark_matches, katz, language, pieces, repeated_passages,
                          similar_documents, similar_vectors, token_counts, token_files, warc)
from welltide.session import new_run_dir
from welltide.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more between neighbours."""
    return similar_vectors.similar_vectors(read_table(spark, base, "embeddings"))


def archived_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Pages written to archives at ``out`` and read back: payload size and digest, and whether the
    record is stored in full or refers to another one."""
    path = out or new_run_dir(spark, "page-archives")
    warc.write_archives(read_table(spark, base, "pages"), path)
    return (warc.read_archives(spark, path, with_payload=False)
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    "refers_to"))


def token_shards(spark: SparkSession, base: str, tokenizers: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Documents written as token shards at ``out`` and read back: each one's place, length and
    checksum."""
    path = out or new_run_dir(spark, "token-shards")
    token_files.write_token_shards(read_table(spark, base, "documents"),
                                   _tokenizer("word_bpe_49k.json", tokenizers), path, end_id=1)
    crc = lambda ids: zlib.crc32(ids.astype("<u4").tobytes())
    return (token_files.scan_documents(spark, path, crc, "bigint")
            .withColumnRenamed("value", "ids_crc32"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a language model that has not seen the held-out fold."""
    scored = katz.score_texts(read_table(spark, base, "documents"), _fold("doc_id", 7) != 2)
    return scored.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier, as counts and a digest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return (repeated_passages.remove_repeats(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fold."""
    docs = read_table(spark, base, "documents")
    model = language.train(docs.where(_fold("doc_id", 5) != 0))
    return language.identify(docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "text"),
                             model).drop("text")


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents.similar_groups(read_table(spark, base, "documents"), width=4, percent=85)


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    return benchmark_matches.find_passages(read_table(spark, base, "documents"),
                                           read_table(spark, base, "benchmark"))


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None,
                          cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.
    ``cache`` keeps counts between runs; without it a run starts with an empty cache."""
    counted = token_counts.count_tokens(read_table(spark, base, "documents").select("doc_id", "text"),
                                        _tokenizer("byte_bpe_50k.json", tokenizers),
                                        cache or new_run_dir(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_pieces(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded into pieces and decoded again, as token count and two digests."""
    coded = pieces.encode_pieces(read_table(spark, base, "documents").select("doc_id", "text"),
                                 _tokenizer("piece_bpe_32k.model", tokenizers))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
