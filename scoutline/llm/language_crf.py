"""A linear-chain conditional random field that labels each word with its language.

A word's features are its affixes, its character n-grams and its entry in a learned lexicon;
learned transitions keep neighbouring words in one language unless the words say otherwise.
Labels are posterior probabilities from the forward-backward algorithm, run over many
documents at once: documents are ordered by length, and step t handles the t-th word of all
documents that have one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

_WORD = re.compile(r"[^\W\d_]+")
#: Most distinct words whose potentials a model keeps when it starts on further texts.
MAX_CACHED_WORDS = 400_000
#: Words of texts that are labelled together.
MAX_PART_WORDS = 2_000_000


def tokens(text: str | None) -> list[str]:
    """The lower-cased words of the whole text; none if it has no letter but only number signs such as ½."""
    found = _WORD.findall((text or "").lower())
    return found if any(c.isalpha() for word in found for c in word) else []


def word_spans(text: str | None) -> np.ndarray:
    """Where each word of the whole text begins and ends; nothing if it has no letter."""
    found = [m.span() for m in _WORD.finditer(text or "")]
    return np.array(found if tokens(text) else [], np.int64).reshape(-1, 2)


def word_features(word: str) -> list[str]:
    """Affixes of one to three letters, n-grams of two and three, and the word itself."""
    marked = f"^{word}$"
    found = {marked}
    for n in (1, 2, 3):
        found.add("<" + word[:n])
        found.add(">" + word[-n:])
    for n in (2, 3):
        found.update(marked[i : i + n] for i in range(len(marked) - n + 1))
    return list(found)


def time_major(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many sequences reach each step, and where each step's block starts.

    ``lengths`` must not increase.
    """
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    return active, np.concatenate([[0], np.cumsum(active)])


def posteriors(scores: np.ndarray, active: np.ndarray, at: np.ndarray, transitions: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Label probabilities of every word by forward-backward.

    ``scores`` are positive word potentials in time-major order, ``transitions`` and ``start``
    positive potentials. Messages are rescaled at every step, so long texts don't underflow.
    """
    out = np.empty_like(scores)
    message = None
    for t, n in enumerate(active):
        block = scores[at[t] : at[t + 1]]
        message = (start if message is None else message[:n] @ transitions) * block
        message /= message.sum(axis=1, keepdims=True)
        out[at[t] : at[t + 1]] = message
    behind = np.ones((0, scores.shape[1]), scores.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        if len(behind) < n:  # sequences that end here
            behind = np.concatenate([behind, np.ones((n - len(behind), scores.shape[1]), scores.dtype)])
        own = out[at[t] : at[t + 1]]
        own *= behind
        own /= own.sum(axis=1, keepdims=True)
        behind = (behind * scores[at[t] : at[t + 1]]) @ transitions.T
        behind /= behind.sum(axis=1, keepdims=True)
    return out


@dataclass
class LanguageModel:
    """Learned weights: ``features`` number the rows of ``weights``, which has a column per language."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    start: np.ndarray
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def _potentials(self, found: list[str]) -> np.ndarray:
        """The row of each word in the table of potentials, which grows by the new words."""
        new = [w for w in set(found) if w not in self._rows]
        if new:
            get = self.features.get
            ids = [[i for f in word_features(w) if (i := get(f)) is not None] for w in new]
            sizes = np.array([len(x) for x in ids])
            flat = np.array([i for x in ids for i in x], np.int64)
            sums = np.concatenate([np.zeros((1, self.weights.shape[1])), np.cumsum(self.weights[flat], axis=0, dtype=float)])
            ends = np.cumsum(sizes)
            z = sums[ends] - sums[ends - sizes]
            z = np.exp(np.clip(z - z.max(axis=1, keepdims=True), -30, 0)).astype(np.float32)
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            self._scores.append(z)
        return np.fromiter(map(self._rows.__getitem__, found), np.int32, len(found))

    def _parts(self, texts: list, words_of) -> Iterator[tuple[int, list[np.ndarray]]]:
        """The potentials' rows of the texts' words in parts of bounded size, each with the place of its first text."""
        at = 0
        while at < len(texts):
            if len(self._rows) > MAX_CACHED_WORDS:
                self._rows, self._scores = {}, []
            rows, size, first = [], 0, at
            while at < len(texts) and size < MAX_PART_WORDS:
                rows.append(self._potentials(words_of(texts[at])))
                size += len(rows[-1])
                at += 1
            yield first, rows

    def predict(self, texts: list[str | None]) -> list[tuple[str | None, float]]:
        """The language that the words of each text most likely have, and its mean probability.

        A text without a letter gives (None, 0.0).
        """
        out: list[tuple[str | None, float]] = [(None, 0.0)] * len(texts)
        for first, rows in self._parts(texts, tokens):
            order, lengths, active, starts, p = self._labels(rows)
            total = np.zeros((len(order), len(self.languages)))
            for t, n in enumerate(active):
                total[:n] += p[starts[t] : starts[t + 1]]
            for i, mean in zip(order.tolist(), total / lengths[:, None]):
                out[first + i] = (self.languages[int(mean.argmax())], float(min(1.0, mean.max())))
        return out

    def runs(self, texts: list[str | None]) -> list[list[tuple[int, int, int, str, float]]]:
        """Each text's runs of neighbouring words whose likeliest language is the same.

        A run is the place of its first character, the place after its last, its number of words,
        the language and the mean probability of that language over the run's words.
        """
        spans = [word_spans(text) for text in texts]
        out: list[list[tuple[int, int, int, str, float]]] = [[] for _ in texts]
        for first, rows in self._parts(list(zip(texts, spans)), lambda x: [x[0][a:b].lower() for a, b in x[1]]):
            order, lengths, _, starts, p = self._labels(rows)
            best, chance = p.argmax(axis=1), p.max(axis=1)
            for rank, (i, n) in enumerate(zip(order.tolist(), lengths.tolist())):
                own = starts[:n] + rank
                cuts = np.flatnonzero(np.diff(best[own], prepend=-1))
                ends, sums = np.append(cuts[1:], n), np.add.reduceat(chance[own].astype(float), cuts)
                span = spans[first + i]
                out[first + i] = [
                    (int(span[a, 0]), int(span[b - 1, 1]), int(b - a), self.languages[best[own[a]]], float(min(1.0, total / (b - a))))
                    for a, b, total in zip(cuts, ends, sums)
                ]
        return out

    def _labels(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities of all words, in time-major order.

        Also returns which texts have words, longest first, their lengths, and the steps' sizes and starts.
        """
        lengths = np.array([len(r) for r in rows], np.int64)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        lengths = lengths[order]
        active, starts = time_major(lengths)
        if not len(order):
            return order, lengths, active, starts, np.empty((0, len(self.languages)))
        packed = np.empty(starts[-1], np.int32)
        for rank, i in enumerate(order):
            packed[starts[: lengths[rank]] + rank] = rows[i]
        self._scores = [np.concatenate(self._scores)]
        return order, lengths, active, starts, posteriors(self._scores[0][packed], active, starts, self.transitions, self.start)


def spliced(texts: list[list[str]], labels: list[int], length: int, count: int, seed: int) -> tuple[list[list[str]], np.ndarray]:
    """Code-switched training sequences: runs of words from documents of random languages."""
    rng = np.random.default_rng(seed)
    by: dict[int, list[list[str]]] = {}
    for t, y in zip(texts, labels):
        if t:
            by.setdefault(y, []).append(t)
    kinds, sequences, wanted = sorted(by), [], np.empty((count, length), np.int64)
    for row in range(count):
        own: list[str] = []
        while len(own) < length:
            y = kinds[rng.integers(len(kinds))]
            t = by[y][rng.integers(len(by[y]))]
            a = rng.integers(len(t))
            run = t[a : a + 1 + rng.geometric(1 / 12)]
            wanted[row, len(own) : len(own) + len(run)] = y
            own += run
        sequences.append(own[:length])
    return sequences, wanted


def fit(texts: list[str], languages: list[str], sequences: int = 4_000, length: int = 24, steps: int = 120, batch: int = 200,
        min_count: int = 3, seed: int = 3) -> LanguageModel:
    """Maximise the conditional likelihood of spliced sequences by AdaGrad.

    Features seen in fewer than ``min_count`` places of the sequences are left out.
    """
    names = sorted(set(languages))
    k = len(names)
    words, wanted = spliced([tokens(t) for t in texts], [names.index(x) for x in languages], length, sequences, seed)
    by_word = {w: word_features(w) for s in words for w in s}
    seen = Counter(f for s in words for w in s for f in by_word[w])
    features = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= min_count))}
    known = {w: np.array([features[f] for f in fs if f in features], np.int64) for w, fs in by_word.items()}
    weights, moves, first = np.zeros((len(features), k)), np.zeros((k, k)), np.zeros(k)
    squares = [np.full_like(x, 1e-6) for x in (weights, moves, first)]
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        pick = rng.integers(len(words), size=batch)
        ids = [known[w] for t in range(length) for w in (words[i][t] for i in pick)]  # time-major
        sizes = np.array([len(x) for x in ids])
        flat, place = np.concatenate(ids), np.repeat(np.arange(len(ids)), sizes)
        scores = np.stack([np.bincount(place, weights[flat, j], len(ids)) for j in range(k)], axis=1)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
        active, at = np.full(length, batch), np.arange(length + 1) * batch
        turn, begin = np.exp(moves), np.exp(first)
        p = posteriors(potentials.copy(), active, at, turn, begin)
        truth = np.eye(k)[wanted[pick].T.ravel()]
        error = truth - p
        grad = np.stack([np.bincount(flat, error[place, j], len(features)) for j in range(k)], axis=1)
        # Expected transitions: forward message, transition, potential and backward message of neighbours.
        ahead, behind = _messages(potentials, length, batch, turn, begin)
        pairs = np.einsum("tbi,ij,tbj->tbij", ahead[:-1], turn, behind[1:])
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        seen_pairs = np.einsum("tbi,tbj->ij", truth.reshape(length, batch, k)[:-1], truth.reshape(length, batch, k)[1:])
        grads = (grad / batch - 1e-4 * weights, (seen_pairs - pairs.sum(axis=(0, 1))) / batch, error[:batch].sum(axis=0) / batch)
        for x, g, s in zip((weights, moves, first), grads, squares):
            s += g * g
            x += 0.3 * g / np.sqrt(s)
    return LanguageModel(names, features, weights.astype(np.float32), np.exp(moves).astype(np.float32), np.exp(first).astype(np.float32))


def _messages(potentials: np.ndarray, length: int, batch: int, turn: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward messages, and backward messages times the potentials, of equal-length sequences."""
    e = potentials.reshape(length, batch, -1)
    ahead, behind = np.empty_like(e), np.empty_like(e)
    for t in range(length):
        m = (begin if t == 0 else ahead[t - 1] @ turn) * e[t]
        ahead[t] = m / m.sum(axis=1, keepdims=True)
    for t in range(length - 1, -1, -1):
        m = e[t] if t == length - 1 else e[t] * (behind[t + 1] @ turn.T)
        behind[t] = m / m.sum(axis=1, keepdims=True)
    return ahead, behind
