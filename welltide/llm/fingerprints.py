"""Fingerprints of texts by a threshold on their shingle hashes.

A fingerprint holds every distinct shingle hash below a fixed fraction of the hash range, so that
texts of any length sample the same shingles, and two fingerprints tell which share of one text's
shingles the other holds, however unequal the texts are. Short texts would keep next to nothing, so
the ``LEAST`` smallest hashes stay in any case.

Fingerprints are arrays of hashes in ascending order. They merge without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import list_column, raw_texts, small_batches
from welltide.llm.similar_documents import shingle_sets

WIDTH = 5  # words per shingle
LEAST = 32
HASH_BITS = 63
BELOW = (1 << HASH_BITS) // 32  # every hash under this is kept


def _fingerprints(raw: list[bytes], width: int) -> pa.ListArray:
    shingles, owner = shingle_sets(raw, width)
    hashes = (shingles >> np.uint64(64 - HASH_BITS)).view(np.int64)
    size = np.bincount(owner, minlength=len(raw))
    rank = np.arange(len(hashes)) - np.repeat(np.cumsum(size) - size, size)
    kept = (hashes < BELOW) | (rank < LEAST)
    return list_column(pa.array(hashes[kept]), np.cumsum([0, *np.bincount(owner[kept], minlength=len(raw))]))


def fingerprint_texts(rows: DataFrame, *columns: str, width: int = WIDTH) -> DataFrame:
    """``rows`` with the text ``columns`` replaced by their fingerprints, other columns unchanged.

    Shingles are ``width`` consecutive words, ASCII letters lower-cased; a shorter text is one
    shingle. Null, empty and blank texts have the empty fingerprint. Equal texts have equal ones.
    """
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([_fingerprints(raw_texts(batch, c), width) if c in columns else batch.column(c)
                                              for c in names], names)

    kinds = {f.name: "array<bigint>" if f.name in columns else f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))


def _limit(fingerprint: Column) -> Column:
    """The hash up to which a fingerprint has every shingle of its text."""
    whole = F.size(fingerprint) < LEAST
    return F.when(whole, F.lit((1 << HASH_BITS) - 1)).otherwise(F.greatest(F.array_max(fingerprint), F.lit(BELOW - 1)))


def merge(a: Column, b: Column) -> Column:
    """Fingerprint of two texts together, as if it were taken from the union of their shingles."""
    limit = F.least(_limit(a), _limit(b))
    return F.array_sort(F.filter(F.array_union(a, b), lambda h: h <= limit))


def containment(a: Column, b: Column) -> Column:
    """Estimated share, 0 to 1, of the shingles of ``a``'s text that ``b``'s text holds. It is 1 for
    two texts without words, and 0 if only one is, or if no hash of ``a`` can be compared."""
    limit = F.least(_limit(a), _limit(b))
    comparable = F.filter(a, lambda h: h <= limit)
    share = F.size(F.array_intersect(comparable, b)) / F.greatest(F.size(comparable), F.lit(1))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(share)
