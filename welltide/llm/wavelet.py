"""Wavelet matrix over a sequence of token ids: one bit plane per bit of an id, each with ranks.

Plane 0 holds the highest bit of every id in sequence order. Each next plane holds the next bit
after the ids were stably split by the previous one, zeros first. That order makes reading,
counting and locating ids a few rank or select steps per plane, on the packed bits alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits between two entries of the rank directory


class WaveletMatrix:
    def __init__(self, n: int, zeros: np.ndarray, planes: np.ndarray):
        """``planes``: packed bits of shape (planes, words of 64 bits), rows padded to a block."""
        self.n, self.zeros, self.planes = n, zeros, planes
        ones = np.bitwise_count(planes).reshape(len(planes), -1, BLOCK // 64).sum(2, dtype=np.int64)
        self.ranks = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(1)], axis=1)

    @classmethod
    def build(cls, ids: np.ndarray, n_planes: int) -> WaveletMatrix:
        n = len(ids)
        planes = np.zeros((n_planes, (n // BLOCK + 1) * BLOCK // 8), np.uint8)
        zeros = np.zeros(n_planes, np.int64)
        for k in range(n_planes):
            bits = (ids & ids.dtype.type(1 << (n_planes - 1 - k))) != 0
            packed = np.packbits(bits, bitorder="little")
            planes[k, :len(packed)] = packed
            # Places are several times faster than a mask, whose bits follow no pattern.
            low = np.flatnonzero(~bits)
            zeros[k] = len(low)
            ids = ids[np.concatenate([low, np.flatnonzero(bits)])]
        return cls(n, zeros, planes.view(np.uint64))

    def to_bytes(self) -> bytes:
        """Length, number of planes, zeros per plane and packed bits; ranks are rebuilt on reading."""
        head = np.array([self.n, len(self.planes), *self.zeros], "<i8")
        return head.tobytes() + self.planes.astype("<u8", copy=False).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        n, n_planes = np.frombuffer(data, "<i8", 2)
        zeros = np.frombuffer(data, "<i8", n_planes, offset=16)
        planes = np.frombuffer(data, "<u8", offset=16 + 8 * int(n_planes)).reshape(n_planes, -1)
        return cls(int(n), zeros, planes)

    def _bits(self, k: int) -> np.ndarray:
        return np.unpackbits(self.planes[k].view(np.uint8), count=self.n,
                             bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """The whole sequence: the splits undone from the last plane to the first."""
        small = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.n, small)
        for k in reversed(range(len(self.planes))):
            bits, before = self._bits(k), np.empty(self.n, small)
            before[np.flatnonzero(~bits)] = out[:self.zeros[k]]
            before[np.flatnonzero(bits)] = out[self.zeros[k]:] | small(1 << (len(self.planes) - 1 - k))
            out = before
        return out

    def _rank1(self, k: int, at: np.ndarray) -> np.ndarray:
        """Ones of plane ``k`` before each position."""
        block, within = at // BLOCK, at % BLOCK
        starts = np.arange(0, BLOCK, 64)
        words = self.planes[k].reshape(-1, BLOCK // 64)[np.minimum(block, len(self.planes[k]) * 64 // BLOCK - 1)]
        kept = np.clip(within[:, None] - starts, 0, 64).astype(np.uint64)
        mask = np.where(kept == 64, ~np.uint64(0), (np.uint64(1) << (kept % np.uint64(64))) - np.uint64(1))
        return self.ranks[k, block] + np.bitwise_count(words & mask).sum(1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for k in range(len(self.planes)):
            ones = self._rank1(k, at)
            bit = self._rank1(k, at + 1) > ones
            out = out * 2 + bit
            at = np.where(bit, self.zeros[k] + ones, at - ones)
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last split."""
        low, high = 0, end
        for k in range(len(self.planes)):
            ones = self._rank1(k, np.array([low, high]))
            if token >> (len(self.planes) - 1 - k) & 1:
                low, high = (self.zeros[k] + ones).tolist()
            else:
                low, high = low - int(ones[0]), high - int(ones[1])
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` in the sequence, or before position ``end``."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """Every position of ``token``, ascending: its range is followed back up by select."""
        if token >> len(self.planes):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(token, self.n))
        for k in reversed(range(len(self.planes))):
            if token >> (len(self.planes) - 1 - k) & 1:
                at = np.flatnonzero(self._bits(k))[at - self.zeros[k]]
            else:
                at = np.flatnonzero(~self._bits(k))[at]
        return at
