"""Benchmark passages in a corpus, found in spite of small edits.

A passage that occurs with at most ``k`` edits leaves one of its ``k + 1`` pieces untouched. So the
pieces of all items are searched exactly, in one pass over each text, and every hit is verified by
Myers' bit-parallel edit distance between the item and the text around the hit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import small_batches, texts

WORDS = re.compile(r"\w+")
MATCH_SCHEMA = "doc_id bigint, item_id bigint, distance int, match_end int, item_chars int"


def plain(text: str) -> str:
    """Lower-case words joined by single spaces: case, punctuation and line breaks don't count."""
    return " ".join(WORDS.findall(text.lower()))


def edit_distance(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and where that part ends."""
    masks, m = {}, len(pattern)
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best = full, 0, m, (m, 0)
    for at, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
        if score < best[0]:
            best = score, at
    return best


class PassageFinder:
    """Search structure for a bounded list of items. One with fewer than ``min_chars`` characters must
    occur unchanged and as whole words, so it is searched with the spaces around it."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, min_chars: int):
        self.items = [(i, t, int(edit_share * len(t))) if len(t) >= min_chars else (i, f" {t} ", 0) for i, t in items]
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for at, (_, t, k) in enumerate(self.items):
            cuts = [len(t) * j // (k + 1) for j in range(k + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(t[a:b], []).append((at, b))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        if places:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item found in ``text``, by its place in the list: distance and end."""
        found, tried, text = {}, set(), f" {text} "
        for end, places in self.pieces.iter(text) if self.items else ():
            for at, offset in places:
                _, item, k = self.items[at]
                start = end + 1 - offset
                # Hits of one occurrence lie within k of each other; windows wider by k cover all.
                if (at, start // (k + 1)) in tried or found.get(at, (1,))[0] == 0:
                    continue
                tried.add((at, start // (k + 1)))
                low = max(0, start // (k + 1) * (k + 1) - k)
                distance, stop = edit_distance(item, text[low:start + len(item) + 2 * k + 1])
                if distance <= k and distance < found.get(at, (k + 1,))[0]:
                    found[at] = distance, low + stop - 1 - item.endswith(" ")
        return found


def find_passages(docs: DataFrame, items: DataFrame, edit_share: float = 0.06, min_chars: int = 30,
                  block_chars: int = 4_000_000, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``distance`` (edits),
    ``match_end`` (in the text's plain form) and ``item_chars``.

    ``edit_share`` of an item's plain length may differ. An item with fewer than ``min_chars``
    characters would match by chance then, and must occur word by word. Items without words, null
    ones among them, match nothing.
    The items go to every task in blocks of about ``block_chars`` characters, each searched in a
    pass of its own, so any number of items works. Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_chars))
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        wanted = sorted({(r.id, p) for r in rows if (p := plain(r.text))}, key=str)
        shared = spark.sparkContext.broadcast(wanted)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value, edit_share, min_chars)
            for batch in small_batches(batches):
                found = [(doc, finder.items[at][0], distance, end, len(finder.items[at][1].strip()))
                         for doc, t in zip(batch.column("doc_id").to_pylist(), texts(batch, "text"))
                         for at, (distance, end) in finder.find(plain(t)).items()]
                columns = zip(*found) if found else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["doc_id", "item_id", "distance", "match_end", "item_chars"])

        part = source.mapInArrow(search, MATCH_SCHEMA)
        out = part if out is None else out.unionByName(part)
    return out
