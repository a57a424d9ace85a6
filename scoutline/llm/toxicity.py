"""Toxicity scores from the nearest labelled examples.

Labelled documents become TF-IDF vectors over the words that lean toxic, each weighted by how
strong the evidence for it is, so rare telling words count too. A document is
scored by the votes of its nearest examples, weighted by cosine, and the votes are calibrated
on the examples themselves. The neighbours are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import fold, free_name, read, words
from scoutline.llm.neighbours import BlockMaxIndex
from scoutline.sources.storage import written

#: Most labelled documents to learn from, picked by a hash of their ids.
MAX_EXAMPLES = 20_000
#: Most marker words that vectors are made of.
MAX_TERMS = 5_000
#: A marker word is at least this many times as common in toxic as in all examples.
MIN_LIFT = 2.0
#: Log-likelihood ratio from which a word's weight rises; at or below it a word says nothing.
LEAST_GAIN = 7.0
#: Length of the part of a vector that no two texts share, so that weak words alone give low cosines.
REST = 4.0
#: Examples that vote on a document.
NEIGHBOURS = 25
#: Rows whose id falls in fold 0 of this many are held out from learning.
FOLDS = 5

_WORD = re.compile(r"[^\W\d_]+")


def count_terms(text: str | None, vocabulary: dict[str, int] | None = None) -> Counter:
    """How often each word (or each number in ``vocabulary``) occurs in the whole text."""
    found = _WORD.findall((text or "").lower())
    return Counter(found) if vocabulary is None else Counter(vocabulary[w] for w in found if w in vocabulary)


def labelled_examples(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """At most ``most`` labelled documents outside the held-out fold: ``doc_id, toxic, text``.

    Rows without a label are left out; of repeated labels the higher counts. Of near copies
    one stays, or all words of a copied toxic text would look like signs of toxicity: copies
    nearly always share the smallest or the largest hash of their five-word shingles.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").filter(fold(F.col("doc_id"), FOLDS) != 0)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1)))
    found = texts.join(F.broadcast(known), F.col("text_id") == F.col("doc_id")).select(
        "doc_id", "toxic", "text", words(F.col("text")).alias("words")
    ).withColumn("hashes", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 5)))).withColumns(
        {"low": F.array_min("hashes"), "high": F.array_max("hashes")}
    )
    single = found.dropDuplicates(["low"]).dropDuplicates(["high"])
    return written(single.select("doc_id", "toxic", "text"), "toxicity-examples")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        per = (Counter(), Counter())
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            per[int(toxic > 0)].update(set(count_terms(text)))
        terms = list(per[0].keys() | per[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([per[1][t] for t in terms], pa.int64()),
             pa.array([per[0][t] for t in terms], pa.int64())], ["term", "n_toxic", "n_clean"],
        )


def marker_words(examples: DataFrame, n_toxic: int, n_clean: int, most: int = MAX_TERMS) -> list[tuple[str, int, float]]:
    """The words that lean toxic, with the number of examples that hold each and its evidence.

    Evidence rises with the log-likelihood ratio from 0 at LEAST_GAIN to 1 where, among all the
    words tested, none would be expected to be as one-sided by chance.
    """
    counts = examples.mapInArrow(_term_counts, "term string, n_toxic bigint, n_clean bigint").groupBy("term").agg(
        F.sum("n_toxic").alias("k1"), F.sum("n_clean").alias("k0")
    )
    counts = written(counts, "toxicity-terms")
    size, share = counts.count(), n_toxic / max(1, n_toxic + n_clean)
    term = lambda k, p: F.when(k > 0, k * F.log(k / ((F.col("k1") + F.col("k0")) * p))).otherwise(0.0)
    gain = 2 * (term(F.col("k1"), share) + term(F.col("k0"), 1 - share))
    kept = counts.filter(F.col("k1") >= MIN_LIFT * share * (F.col("k1") + F.col("k0"))).withColumn("gain", gain)
    kept = kept.filter(F.col("gain") > LEAST_GAIN).orderBy(F.desc("gain"), "term").limit(most)
    sure = max(3 * np.log(max(size, 2)), LEAST_GAIN + 1)
    return [(r["term"], r["k1"] + r["k0"], min(1.0, (r["gain"] - LEAST_GAIN) / (sure - LEAST_GAIN))) for r in kept.collect()]


@dataclass
class ToxicityModel:
    """Everything needed to score a text; its size is bounded by MAX_EXAMPLES and MAX_TERMS."""

    vocabulary: dict[str, int]
    term_weights: np.ndarray
    index: BlockMaxIndex
    labels: np.ndarray
    ids: np.ndarray
    share: float
    blank_share: float
    votes: np.ndarray
    rates: np.ndarray

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found = count_terms(text, self.vocabulary)
        terms = np.fromiter(found.keys(), np.int64, len(found))
        weights = (1 + np.log(np.fromiter(found.values(), float, len(found)))) * self.term_weights[terms]
        return terms, weights / np.hypot(np.linalg.norm(weights), REST)

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the neighbours weighted by cosine, drawn to the overall share by one vote."""
        return float((cosines @ self.labels[near] + self.share) / (cosines.sum() + 1))

    def score(self, text: str | None) -> tuple[float, np.ndarray, np.ndarray]:
        """Probability that ``text`` is toxic, with its nearest examples and their cosines."""
        near, cosines = self.index.search(*self.vector(text), NEIGHBOURS)
        if not len(near):
            return self.blank_share, near, cosines
        return float(np.interp(self.vote(near, cosines), self.votes, self.rates)), near, cosines


def _rising(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic rate by vote, made to rise by merging neighbouring groups, for interpolation."""
    groups: list[list[float]] = []  # sum of votes, toxic, size
    order = np.argsort(votes, kind="stable")
    for part in np.array_split(order, max(1, min(20, len(order) // 10))):
        groups.append([votes[part].sum(), labels[part].sum(), len(part)])
        while len(groups) > 1 and groups[-2][1] / groups[-2][2] >= groups[-1][1] / groups[-1][2]:
            last = groups.pop()
            groups[-1] = [x + y for x, y in zip(groups[-1], last)]
    at = [g[0] / g[2] for g in groups]
    # One made-up toxic and one clean document at the ends keep rates inside (0, 1).
    rates = [(g[1] + g[0] / g[2]) / (g[2] + 1) for g in groups]
    return np.array([0.0, *at, 1.0]), np.maximum.accumulate(np.array([0.0, *rates, 1.0]))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from the labelled documents outside the held-out fold.

    Without toxic examples every text scores the same low rate.
    """
    examples = labelled_examples(docs, labels)
    n = {bool(r[0]): r[1] for r in examples.groupBy(F.col("toxic") > 0).count().collect()}
    n_toxic, n_clean = n.get(True, 0), n.get(False, 0)
    terms = marker_words(examples, n_toxic, n_clean) if n_toxic else []
    total = n_toxic + n_clean
    share = (n_toxic + 0.5) / (total + 2)
    model = ToxicityModel(
        {t: i for i, (t, _, _) in enumerate(terms)}, np.array([sure * np.log(1 + total / df) for _, df, sure in terms]),
        BlockMaxIndex([], len(terms)), np.empty(0), np.empty(0), share, share, np.array([0.0, 1.0]), np.array([0.0, 1.0]),
    )

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_terms(t, model.vocabulary) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic").cast(pa.int64()), pa.array([list(f.elements()) for f in found], pa.list_(pa.int32()))],
                ["doc_id", "toxic", "terms"],
            )

    kind = examples.schema["doc_id"].dataType.simpleString()
    rows = examples.mapInArrow(marked, f"doc_id {kind}, toxic bigint, terms array<int>").orderBy("terms", "doc_id").collect()
    names = [t for t, _, _ in terms]
    full = [r for r in rows if r["terms"]]
    blank = [r["toxic"] > 0 for r in rows if not r["terms"]]
    model.blank_share = min((sum(blank) + share) / (len(blank) + 1), share)
    vectors = [model.vector(" ".join(names[t] for t in r["terms"])) for r in full]
    model.index = BlockMaxIndex(vectors, len(terms))
    model.labels = np.array([float(r["toxic"] > 0) for r in full])
    model.ids = np.array([r["doc_id"] for r in full])
    votes = []
    for i, v in enumerate(vectors):  # each example's vote by the others
        near, cosines = model.index.search(*v, NEIGHBOURS + 1)
        other = near != i
        votes.append(model.vote(near[other][:NEIGHBOURS], cosines[other][:NEIGHBOURS]))
    if votes:
        model.votes, model.rates = _rising(np.array(votes), model.labels)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every row of ``docs``, read from its whole text.

    Returns ``doc_id, held_out, score, predicted, evidence``: ``held_out`` marks the fold that
    nothing was learned from, ``evidence`` lists the nearest examples and their cosines. NULL
    and empty texts, and texts without marker words, score the toxic rate of such examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.score(t) for t in batch.column("text").to_pylist()]
            evidence = [[{"doc_id": model.ids[i].item(), "cosine": float(c)} for i, c in zip(near, cosines)] for _, near, cosines in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), batch.column("text_hash"), pa.array([f[0] for f in found], pa.float64()),
                 pa.array(evidence, pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("cosine", pa.float64())])))],
                ["doc_id", "held_out", "text_hash", "score", "evidence"],
            )

    rows = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(
        scored, f"doc_id {kind}, held_out boolean, text_hash bigint, score double, evidence array<struct<doc_id:{kind},cosine:double>>"
    ).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "text_hash")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows predicted toxic, all columns as they were."""
    row, text = free_name(docs, "toxic_doc"), free_name(docs, "toxic_text")
    toxic = score_toxicity(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias(row), F.col("text_hash").alias(text))
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic[row]) & (F.xxhash64(docs["text"]) == toxic[text]), "left_anti")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document of ``documents`` for toxicity, as ``labels`` marks it."""
    return score_toxicity(read(spark, base, "documents"), read(spark, base, "labels")).drop("text_hash")
