"""Minimal perfect hashing: distinct keys numbered without gaps, in a few bits a key."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers, different for every ``seed``."""
    x = keys.astype(_U) + _U((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class MinimalHash:
    """Numbers 0 to n - 1 for n distinct keys.

    Keys are hashed into a bit vector with two bits for each. A key alone on its bit stays
    there; those that share one go on to a further vector. A key's number is how many bits
    are set before its own. Keys that were not built in get some number or -1, so callers
    compare the key stored under the number.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.levels, self.bits, self.before = (arrays[k] for k in ("levels", "bits", "before"))

    @staticmethod
    def encode(keys: np.ndarray) -> dict[str, np.ndarray]:
        """Arrays that hold the numbering of ``keys``, which are distinct."""
        levels, vectors = [0], [np.zeros(0, np.uint8)]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = (mixed(keys, len(levels)) % _U(size)).astype(np.int64)
            users = np.bincount(at, minlength=size)
            vectors.append(np.packbits(users == 1, bitorder="little"))
            levels.append(levels[-1] + size)
            keys = keys[users[at] > 1]
        bits = np.concatenate(vectors).view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        return {"levels": np.array(levels, np.int64), "bits": bits, "before": before}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each of ``keys``."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.levels[:-1], self.levels[1:])):
            if not len(left):
                break
            at = (mixed(keys[left], level + 1) % _U(end - start)).astype(np.int64) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(_U)
            here = (word >> bit) & _U(1) == 1
            found[left[here]] = self.before[at[here] >> 6] + np.bitwise_count(word[here] & ((_U(1) << bit[here]) - _U(1)))
            left = left[~here]
        return found
