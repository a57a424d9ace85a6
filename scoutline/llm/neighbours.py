"""Exact nearest neighbours by cosine over a block-max inverted index."""

from __future__ import annotations

import numpy as np

#: Vectors in a block.
BLOCK = 64


class BlockMaxIndex:
    """Sparse unit vectors in blocks, with each term's largest weight per block.

    A query adds those weights up to a bound for each block, and visits blocks from the
    highest bound down until no block can beat the worst neighbour found.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        """``vectors`` holds (distinct term numbers, weights) pairs."""
        self.size = len(vectors)
        blocks = -(-self.size // BLOCK) if self.size else 0
        rows = np.concatenate([np.full(len(t), i) for i, (t, _) in enumerate(vectors)] or [np.empty(0, int)]).astype(np.int64)
        terms = np.concatenate([t for t, _ in vectors] or [np.empty(0, int)]).astype(np.int64)
        weights = np.concatenate([w for _, w in vectors] or [np.empty(0)]).astype(np.float64)
        self.best = np.zeros((n_terms, blocks))
        np.maximum.at(self.best, (terms, rows // BLOCK), weights)
        cell = terms * blocks + rows // BLOCK
        order = np.argsort(cell, kind="stable")
        self.rows, self.weights = rows[order], weights[order]
        self.starts = np.searchsorted(cell[order], np.arange(n_terms * blocks + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors with a positive cosine: their numbers and cosines.

        Nearest first; the lower number wins a tie.
        """
        blocks = self.best.shape[1]
        if not len(terms) or not blocks:
            return np.empty(0, np.int64), np.empty(0)
        bound = weights @ self.best[terms]
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(ids) == k and bound[b] < scores[-1] - 1e-12:
                break
            sums = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                cell = t * blocks + b
                own = slice(self.starts[cell], self.starts[cell + 1])
                sums[self.rows[own] - b * BLOCK] += w * self.weights[own]
            hit = np.flatnonzero(sums > 0)
            ids, scores = np.append(ids, hit + b * BLOCK), np.append(scores, np.round(sums[hit], 12))
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
        return ids, scores
