"""Elias-Fano coding of rising numbers, searched many at a time."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """``width`` low bits of each number, one after another, with room to read eight bytes anywhere."""
    parts = []
    for i in range(0, len(values), 1 << 18):  # a multiple of eight numbers fills whole bytes
        bits = np.unpackbits(values[i : i + (1 << 18)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        parts.append(np.packbits(bits[:, :width].ravel(), bitorder="little"))
    return np.concatenate([*parts, np.zeros(16, np.uint8)])


class EliasFano:
    """A rising sequence of distinct numbers below 2**63.

    The low bits of each number are packed side by side. The high bits are a bit vector: a one
    per number, a zero at the end of each group of numbers with equal high bits. These zeros
    are monotone pointers to where groups begin, found through a count of zeros per word.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.shape, self.low, self.high, self.zeros = (arrays[k] for k in ("shape", "low", "high", "zeros"))
        self.size, self.width = int(self.shape[0]), int(self.shape[1])
        # The packed bits as a number that starts at every byte.
        self.words = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
        """Arrays that hold ``values``, which rise and stay below ``universe``."""
        n = len(values)
        width = min(56, max(0, (universe // max(1, n)).bit_length() - 1))
        groups = (universe >> width) + 1
        bits = np.zeros(-(-(n + groups + 1) // 64) * 64, np.uint8)
        bits[(values.astype(_U) >> _U(width)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))])
        return {"shape": np.array([n, width], np.int64), "low": _pack(values, width), "high": high, "zeros": zeros}

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Where the k-th zero of the high bits stands, counting from 0."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left = (k - self.zeros[word]).astype(np.int64)
        x, at = ~self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(x & _U((1 << half) - 1)).astype(np.int64)
            up = left >= ones
            left -= ones * up
            at += half * up
            x = x >> (up * half).astype(_U)
        return at

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.width
        return (self.words[bit >> 3] >> (bit & 7).astype(_U)) & _U((1 << self.width) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each of ``values`` in the sequence, -1 for those it lacks."""
        if not self.size or not len(values):
            return np.full(len(values), -1, np.int64)
        values = values.astype(_U)
        group = (values >> _U(self.width)).astype(np.int64)
        low = np.where(group > 0, self._zero(np.maximum(group - 1, 0)) - group + 1, 0)
        end = self._zero(group) - group
        wanted, high = values & _U((1 << self.width) - 1), end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):  # binary search inside each group
            mid = (low[open_] + high[open_]) >> 1
            less = self._low(mid) < wanted[open_]
            low[open_[less]] = mid[less] + 1
            high[open_[~less]] = mid[~less]
            open_ = open_[low[open_] < high[open_]]
        found = low < end
        found[found] = self._low(low[found]) == wanted[found]
        return np.where(found, low, -1)
