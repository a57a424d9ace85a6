"""A bigram language model stored as an Elias-Fano trie.

Spark counts words and word pairs over the whole training corpus. The trie's first level
holds the vocabulary in shards by word hash; a word's number is its place in that order. The
second level holds, in shards by context, the numbers of the words that follow each context,
counted from the context's own start, so that the whole level rises and Elias-Fano pointers
lead to each context's successors. Smoothed probabilities are quantised to 16 bits. A context
that is very frequent has shards of its own, split by the word that follows, so no shard grows
with the corpus. Shards are built by separate tasks, written to the shared folder and
memory-mapped by the tasks that score text, so no task or driver ever holds the model in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import fold, lower_ascii, read, words
from scoutline.llm.elias_fano import EliasFano
from scoutline.llm.shared_files import map_arrays, save_arrays
from scoutline.sources.storage import new_folder, written

#: Rows whose id falls in fold 2 of this many are held out from learning.
FOLDS, HELD_OUT = 7, 2
#: Stands for the end of a text; white space, so no word equals it.
END = "\n"
#: Most words in a shard of the vocabulary, and counted pairs in a shard of the second level, about.
SHARD_WORDS, SHARD_PAIRS = 2_000_000, 4_000_000
#: Quantisation step of log10 probabilities.
STEP = 1 / 2048
#: Words of texts that are looked up together.
PART_WORDS = 1_500_000


def _hashed(docs: DataFrame) -> DataFrame:
    """Each text as the hashes of its words and of one end."""
    tokens = F.concat(words(lower_ascii(F.col("text"))), F.array(F.lit(END)))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), F.transform(tokens, lambda w: F.xxhash64(w)).alias("words")
    )


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch in parts of bounded size: which rows, their words, and each row's length."""
    column = batch.column("words")
    flat, ends = column.flatten().to_numpy(), column.offsets.to_numpy().astype(np.int64)
    ends = ends - ends[0]
    a = 0
    while a < len(ends) - 1:
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + PART_WORDS, side="right")) - 1)
        yield slice(a, b), flat[ends[a] : ends[b]], np.diff(ends[a : b + 1])
        a = b


def _previous(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The word before each; a text's first word follows the end that closes the text."""
    before = np.roll(ids, 1)
    ends = np.cumsum(lengths)
    before[ends - lengths] = ids[ends - 1]
    return before


def _squeeze(numbers: np.ndarray) -> bytes:
    """Small numbers compressed with equal bytes of all of them together."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _codes(log_p: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-log_p / STEP), 65535).astype(np.uint16)


@dataclass
class NgramModel:
    """Where the trie lies and how it is divided; the levels themselves stay in files."""

    folder: str
    word_bits: int
    starts: np.ndarray
    total: int
    contexts_per_shard: int
    #: Numbers and counts of the contexts with shards of their own, and the first such shard of each.
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_shards: np.ndarray
    #: log10 of the share that these contexts keep for words never seen after them.
    frequent_spare: np.ndarray
    #: Which of the shards from ``frequent_shards[0]`` on hold any pair.
    frequent_filled: np.ndarray

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    @cached_property
    def _open(self) -> dict:
        return {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_open"}

    def _shard(self, name: str) -> tuple[EliasFano, dict[str, np.ndarray]]:
        if name not in self._open:
            arrays = map_arrays(self.folder, name)
            self._open[name] = EliasFano(arrays), arrays
        return self._open[name]

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and training counts of sorted distinct word hashes; -1 and 0 for unknown words."""
        ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        shard, rest = split_hash(hashes, self.word_bits)
        for s in np.unique(shard):
            if self.starts[s] == self.starts[s + 1]:
                continue
            mine = np.flatnonzero(shard == s)
            index, arrays = self._shard(f"words-{s}")
            place = index.find(rest[mine])
            known = place >= 0
            ids[mine[known]] = place[known] + self.starts[s]
            counts[mine[known]] = arrays["counts"][place[known]]
        return ids, counts

    def places(self, contexts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The second-level shard of each pair of known words, and the number that orders it there."""
        shard = contexts // self.contexts_per_shard
        key = (contexts - shard * self.contexts_per_shard) * self.size + ids
        if len(self.frequent):
            i = np.minimum(np.searchsorted(self.frequent, contexts), len(self.frequent) - 1)
            own = np.flatnonzero(self.frequent[i] == contexts)
            i = i[own]
            parts = self.frequent_shards[i + 1] - self.frequent_shards[i]
            shard[own] = self.frequent_shards[i] + ids[own] // -(-self.size // parts)
            key[own] = ids[own]
        return shard, key

    def frequent_in(self, shard: int) -> int:
        """Which frequent context a shard belongs to, -1 for a shard of many contexts."""
        return int(np.searchsorted(self.frequent_shards, shard, side="right")) - 1

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts alone, one count added to each."""
        return np.log10((counts + 1) / (self.total + self.size + 1))

    def pair_scores(self, before: np.ndarray, ids: np.ndarray, base: np.ndarray) -> np.ndarray:
        """log10 probability of each word after another.

        A word has its discounted share of what followed its context in training, and of the share
        that the context keeps for new words as much as ``base`` says. After an unknown word only
        ``base`` is left.
        """
        out, known = base.copy(), np.flatnonzero(before >= 0)
        shard, key = self.places(before[known], np.maximum(ids[known], 0))
        for s in np.unique(shard):
            mine = np.flatnonzero(shard == s)
            at, own = known[mine], self.frequent_in(s)
            if own >= 0 and not self.frequent_filled[s - self.frequent_shards[0]]:
                out[at] += self.frequent_spare[own]
                continue
            index, arrays = self._shard(f"pairs-{s}")
            out[at] += self.frequent_spare[own] if own >= 0 else arrays["backoff"][key[mine] // self.size] * -STEP
            place = index.find(key[mine])
            seen = (place >= 0) & (ids[at] >= 0)
            out[at[seen]] = np.log10(10 ** (arrays["shares"][place[seen]] * -STEP) + 10 ** out[at[seen]])
        return out


def split_hash(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each word hash (its top ``bits``) and the 63 bits that order it there."""
    u = hashes.view(np.uint64)
    return (u >> np.uint64(64 - bits)).astype(np.int64), ((u << np.uint64(bits)) >> np.uint64(1)).astype(np.int64)


def _word_level(folder: str, bits: int, most: int):
    def build(table: pa.Table) -> pa.Table:
        shard, rest = split_hash(table.column("word").to_numpy(), bits)
        order = np.argsort(rest)
        counts = table.column("n").to_numpy()[order]
        save_arrays(folder, f"words-{shard[0]}", EliasFano.encode(rest[order], 1 << 63) | {"counts": counts})
        frequent = np.flatnonzero(counts > most)
        return pa.table({
            "shard": [int(shard[0])], "size": [len(order)], "total": [int(counts.sum())],
            "frequent": pa.array([frequent.tolist()], pa.list_(pa.int64())), "counts": pa.array([counts[frequent].tolist()], pa.list_(pa.int64())),
        })

    return build


def _pair_level(model: NgramModel):
    def build(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_unsqueeze(x.as_py())) for x in table.column("steps")])
        counts = np.concatenate([_unsqueeze(x.as_py()) for x in table.column("counts")])
        order = np.argsort(keys)
        keys, sums = keys[order], np.cumsum(counts[order])
        last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        keys, counts = keys[last], np.diff(sums[last], prepend=0)
        shard = table.column("shard")[0].as_py()
        own, context = model.frequent_in(shard), keys // model.size
        size = 1 if own >= 0 else min(model.contexts_per_shard, model.size - shard * model.contexts_per_shard)
        # Discounts by count from how often counts 1 to 4 occur; a shard is a random part of all pairs, or of a context's.
        of = np.bincount(np.minimum(counts, 5), minlength=6).astype(float)
        y = of[1] / max(1.0, of[1] + 2 * of[2])
        discount = np.array([0.0] + [np.clip(i - (i + 1) * y * of[i + 1] / max(1.0, of[i]), 0.05 * i, 0.999 * i) for i in (1, 2, 3)])
        taken = discount[np.minimum(counts, 3)]
        total = model.frequent_counts[own : own + 1] if own >= 0 else np.maximum(np.bincount(context, counts, size), 1)
        spare = np.maximum(np.bincount(context, taken, size), 1e-30) / total
        save_arrays(model.folder, f"pairs-{shard}", EliasFano.encode(keys, size * model.size) | {
            "shares": _codes(np.log10((counts - taken) / total[context])), "backoff": _codes(np.log10(spare)),
        })
        return pa.table({"shard": [shard], "context": [own], "spare": [float(spare[0])]})

    return build


def _count_pairs(model: NgramModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, lengths in _parts(batch):
                found, back = np.unique(hashes, return_inverse=True)
                ids = model.word_ids(found)[0]
                order = np.argsort(ids)
                rank = np.empty(len(ids), np.int64)
                rank[order] = np.arange(len(ids))
                back = rank[back]
                # Pairs of places among the part's own words fit one number, however large the vocabulary.
                pairs, counts = np.unique(_previous(back, lengths) * len(ids) + back, return_counts=True)
                ids = ids[order]
                shard, keys = model.places(ids[pairs // len(ids)], ids[pairs % len(ids)])
                order = np.argsort(shard, kind="stable")
                shard, keys, counts = shard[order], keys[order], counts[order]
                cuts = np.flatnonzero(np.diff(shard, prepend=-1))
                ends = np.append(cuts[1:], len(keys))
                steps = np.diff(keys, prepend=0)  # sorted pairs differ by little
                steps[cuts] = keys[cuts]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard[cuts]), pa.array([_squeeze(steps[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
                    pa.array([_squeeze(counts[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
                ], ["shard", "steps", "counts"])

    return count


def train(docs: DataFrame, shard_pairs: int = SHARD_PAIRS) -> NgramModel:
    """Count the whole training fold of ``docs`` and write the trie; see the module's notes.

    A shard of the second level gets about ``shard_pairs`` counted pairs. A word that occurs more
    than a quarter as often has shards of its own.

    Texts that are NULL or empty hold one end and no words.
    """
    spark = docs.sparkSession
    hashed = _hashed(docs).filter("NOT held_out").select("words")
    vocabulary = written(hashed.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "vocabulary")
    folder = new_folder(spark, "ngram-trie")
    bits = max(1, (vocabulary.count() // SHARD_WORDS).bit_length())
    shards = vocabulary.groupBy(F.shiftrightunsigned("word", 64 - bits).alias("of")).applyInArrow(
        _word_level(folder, bits, shard_pairs // 4), "shard bigint, size bigint, total bigint, frequent array<bigint>, counts array<bigint>"
    ).collect()  # one row per shard, and in all at most four frequent words for each shard of pairs
    shards.sort(key=lambda r: r["shard"])
    sizes = np.zeros(1 << bits, np.int64)
    for r in shards:
        sizes[r["shard"]] = r["size"]
    starts, total = np.concatenate([[0], np.cumsum(sizes)]), sum(r["total"] for r in shards)
    per_shard = max(1, -(-int(starts[-1]) // (1 + total // shard_pairs)))
    frequent = np.array([starts[r["shard"]] + i for r in shards for i in r["frequent"]], np.int64)
    counts = np.array([n for r in shards for n in r["counts"]], np.int64)
    own_shards = -(-int(starts[-1]) // per_shard) + np.concatenate([[0], np.cumsum(-(-counts // shard_pairs))])
    model = NgramModel(folder, bits, starts, total, per_shard, frequent, counts, own_shards, np.zeros(len(frequent)),
                       np.zeros(own_shards[-1] - own_shards[0], bool))
    pairs = hashed.mapInArrow(_count_pairs(model), "shard bigint, steps binary, counts binary")
    built = pairs.groupBy("shard").applyInArrow(_pair_level(model), "shard bigint, context bigint, spare double")
    written_shards = built.collect()  # one row per shard
    for r in written_shards:
        if r["context"] >= 0:
            model.frequent_filled[r["shard"] - own_shards[0]] = True
            model.frequent_spare[r["context"]] += r["spare"]
    model.frequent_spare = np.log10(model.frequent_spare)
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """The log10 probability of every whole text of ``docs``, its end included.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``:
    ``base_score`` counts single words only, ``score`` also what each word follows. NULL counts
    as an empty text, which is one end.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, hashes, lengths in _parts(batch):
                found, back = np.unique(hashes, return_inverse=True)
                ids, counts = model.word_ids(found)
                base = model.base(counts)
                before = _previous(back, lengths)
                pairs, place = np.unique(before * len(found) + back, return_inverse=True)
                word = pairs % len(found)
                scores = model.pair_scores(ids[pairs // len(found)], ids[word], base[word])
                starts = np.cumsum(lengths) - lengths
                add = lambda x: np.add.reduceat(x, starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[rows], batch.column("held_out")[rows], pa.array(lengths), pa.array(add((counts[back] > 0).astype(np.int64))),
                    pa.array(np.full(len(lengths), model.total)), pa.array(add(base[back])), pa.array(add(scores[place])),
                ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _hashed(docs).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )


def document_scores_of(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` with a model of its own training fold."""
    return score_texts(docs, train(docs))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document of ``documents`` with a model of its training fold."""
    return document_scores_of(read(spark, base, "documents"))
