"""Shingle sets and MinHash signatures of hashed words, as numpy arrays."""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
SHINGLE = 5
#: Bins of a signature, and how they group into bands.
BINS, ROWS = 128, 4
BANDS = BINS // ROWS

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                dtype=np.uint64)
_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1))
#: For each bin, all bins in a random order of its own, in which an empty bin looks for a value.
_PROBES = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of a document's shingles, given its hashed words in order.

    Fewer than ``SHINGLE`` words form one shingle, none form no shingle.
    """
    w = words.view(np.uint64)
    if len(w) == 0:
        return w
    width = min(SHINGLE, len(w))
    n = len(w) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total + mix(w[i : i + n] + _ODD[i]) * _ODD[i]
    return np.unique(mix(total))


def signature(s: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the smallest hash of each bin, empty bins filled from others.

    The top bits of a hash name its bin, so sorted hashes hold each bin's smallest first. An
    empty bin takes the value of the first filled bin in its own random order, which keeps
    the chance that two sets agree in a bin equal to their similarity.
    """
    first = np.searchsorted(s, _EDGES)
    filled = np.append(first[1:], len(s)) > first
    values = s[np.minimum(first, len(s) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        source = _PROBES[empty, np.argmax(filled[_PROBES[empty]], axis=1)]
        values[empty] = values[source]
    return values


def bands(signatures: np.ndarray) -> np.ndarray:
    """One hash per band for each row of ``signatures``."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        total = mix(total * _ODD[i] + rows[:, :, i])
    return total


def set_key(s: np.ndarray) -> tuple[int, int]:
    """Two 64-bit hashes that name a set."""
    return int(mix(s).sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(s + _ODD[1])).view(np.int64))
