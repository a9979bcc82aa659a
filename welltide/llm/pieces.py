"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

All words of a batch lie in flat numpy arrays of symbols. A round finds the best pair of every
word, merges its occurrences from the left in all words at once and closes the gaps; the rounds end
when no word has a pair left. The model file supplies pieces, scores and the text normalisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltide.llm.batches import list_column, small_batches, texts

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
CACHED_WORDS = 400_000
NO_RANK = np.int64(2 ** 40)


class PieceCodec:
    """Encoder and decoder of one BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = m.get_piece_size()
        special = [m.is_control(i) or m.is_unknown(i) or m.is_byte(i) for i in range(size)]
        pieces = {m.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the model has pieces across a word boundary")
        # Symbols: the pieces by id, then characters that are part of a piece but none themselves.
        self.symbols = dict(pieces)
        for c in sorted(set("".join(pieces)) - set(pieces)):
            self.symbols[c] = size + len(self.symbols)
        self.base = size + len(self.symbols) + 1
        order = {i: r for r, i in enumerate(sorted(pieces.values(), key=lambda i: -m.get_score(i)))}
        pairs = sorted((self.symbols[p[:k]] * self.base + self.symbols[p[k:]], order[i], i)
                       for p, i in pieces.items() for k in range(1, len(p))
                       if p[:k] in self.symbols and p[k:] in self.symbols)
        self.pair_key, self.pair_rank, self.pair_id = np.array([*pairs, (2 ** 62, NO_RANK, 0)], np.int64).T.copy()
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        text_of = {i: p.replace(SPACE, " ").encode() for p, i in pieces.items()}
        self.piece_bytes = [bytes([self.bytes.index(i)]) if m.is_byte(i) else text_of.get(i, b"")
                            for i in range(size)]
        self.by_word = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each word."""
        unknown, chars = self.base - 1, "".join(words)
        sym = np.fromiter((self.symbols.get(c, unknown) for c in chars), np.int64, len(chars))
        char_at = np.arange(len(chars))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(sym):
            key = sym[:-1] * self.base + sym[1:]
            at = np.searchsorted(self.pair_key, key)
            rank = np.where((self.pair_key[at] == key) & (word[:-1] == word[1:]), self.pair_rank[at], NO_RANK)
            rank, at = np.append(rank, NO_RANK), np.append(at, 0)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(sym)))
            merge = (rank == best) & (rank < NO_RANK)
            # Of overlapping pairs, every second one from the left is merged.
            first = np.flatnonzero(merge & ~np.append(False, merge[:-1]))
            run = np.flatnonzero(merge)
            merge[run] = (run - first[np.searchsorted(first, run, "right") - 1]) % 2 == 0
            sym[merge] = self.pair_id[at[merge]]
            open_, kept = best < NO_RANK, ~np.append(False, merge[:-1])
            done.append((word[~open_], char_at[~open_], sym[~open_]))
            sym, word, char_at = (x[open_ & kept] for x in (sym, word, char_at))
        if not done:
            return [b""] * len(words)
        word, char_at, sym = (np.concatenate(x) for x in zip(*done))
        order = np.lexsort((char_at, word))
        word, char_at, sym = word[order], char_at[order], sym[order]
        size, ids, owner = len(self.piece_bytes), sym, word
        if (sym >= size).any():  # characters without a piece become their bytes
            parts = [[s] if s < size else [self.bytes[b] for b in chars[c].encode()]
                     for s, c in zip(sym.tolist(), char_at.tolist())]
            ids, owner = np.array([i for p in parts for i in p]), np.repeat(word, [len(p) for p in parts])
        packed, ends = ids.astype("<i4").tobytes(), np.searchsorted(owner, np.arange(len(words)), "right")
        return [packed[4 * a:4 * b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, batch: list[str]) -> list[bytes]:
        """Packed 32-bit ids of every text, without control tokens."""
        if len(self.by_word) > CACHED_WORDS:
            self.by_word.clear()
        marked = map(self.model.normalize, batch)
        words = [WORD.findall(t) if SPACE * 2 in t else t.replace(SPACE, " " + SPACE).split(" ")
                 for t in marked]
        unseen = list(set().union(*words).difference(self.by_word))
        self.by_word.update(zip(unseen, self.encode_words(unseen)))
        return [b"".join(map(self.by_word.__getitem__, ws)) for ws in words]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; control tokens have none, and the space that encoding puts before
        the first word is dropped."""
        return b"".join(map(self.piece_bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text",
                  end: bool = True) -> DataFrame:
    """``docs`` plus ``ids`` (token ids, with the end id last if ``end``) and ``decoded``, the text
    read back from them.

    Null and empty texts give the end id alone and an empty ``decoded``; columns of ``docs`` with
    these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]
    inner = [f"c{i}" for i in range(len(kept))]
    source = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, inner)],
                         F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        tail = np.array([codec.model.eos_id()] * end, "<i4").tobytes()
        for batch in small_batches(batches):
            packed = [p + tail for p in codec.encode(texts(batch, "text"))]
            ids = np.frombuffer(b"".join(packed), "<i4")
            offsets = np.cumsum([0, *(len(p) // 4 for p in packed)])
            decoded = [codec.decode(ids[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in inner), list_column(pa.array(ids), offsets), pa.array(decoded, pa.string())],
                [*inner, "ids", "decoded"])

    fields = ", ".join(f"{n} {docs.schema[c].dataType.simpleString()}" for n, c in zip(inner, kept))
    out = source.mapInArrow(run, f"{fields}, ids array<int>, decoded string")
    return out.select(*[F.col(n).alias(c) for n, c in zip(inner, kept)], "ids", "decoded")
