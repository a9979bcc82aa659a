"""Words of texts as 64-bit hashes, computed for whole batches at a time.

A word is a run of bytes other than ASCII white space. Hashes are polynomials over the bytes of a
word, or over the words of a window, taken as differences of running sums.
"""

from __future__ import annotations

import numpy as np

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 20)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _powers[base] = tuple(both)
    return tuple(p[:n] for p in _powers[base])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of each span of values."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, one after the other, and the number of words of each."""
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.cumsum([1, *(len(t) + 1 for t in raw)])
    counts = np.diff(np.searchsorted(starts, bounds))
    return _spans(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE), counts


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, by the place of the first."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _spans(words, starts, starts + width, WORD_BASE)


def window_starts(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within one text: place of the first word among all words, text, and place
    in the text."""
    fits = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), fits)
    within = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
    return np.repeat(np.cumsum(counts) - counts, fits) + within, text, within
