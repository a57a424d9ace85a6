"""Language identification of documents by labelling their words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutline.llm import language_crf
from scoutline.llm.common import fold, read

#: Most labelled documents of each language to learn from, picked by a hash of their ids.
MAX_DOCS_PER_LANGUAGE = 300
#: Rows whose id falls in fold 2 of this many are held out from learning.
FOLDS, HELD_OUT = 4, 2
#: The language of texts without letters.
UNDETERMINED = "und"


def train(docs: DataFrame, most: int = MAX_DOCS_PER_LANGUAGE) -> language_crf.LanguageModel | None:
    """Learn a model from ``text`` and ``lang`` outside the held-out fold; None without such rows."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    ranked = labelled.select("lang", F.xxhash64("doc_id", F.lit("sample")).alias("place"), "text")
    # The smallest hashes of each language: a threshold first, so that only few texts are ranked.
    sizes = ranked.groupBy("lang").count().withColumnRenamed("lang", "of").collect()
    near = F.lit(False)
    for r in sizes:
        share = min(1.0, 3 * most / r["count"] + 30 / r["count"])
        near = near | ((F.col("lang") == r["of"]) & (F.pmod("place", F.lit(1 << 62)) < int(share * (1 << 62))))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    rows = ranked.filter(near).withColumn("rank", first).filter(F.col("rank") <= most).orderBy("lang", "rank").collect()
    if not rows:
        return None
    return language_crf.fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every row of ``docs``, read from its whole text.

    Returns ``doc_id, held_out, lang_pred, score``: ``held_out`` marks the fold that nothing was
    learned from, ``score`` is the mean probability of the language over the text's words.
    Texts that are NULL or have no letter are 'und' with score 0, as is every text if no row
    has a language to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = model.predict(texts) if model else [(None, 0.0)] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array([x or UNDETERMINED for x, _ in found]), pa.array([s for _, s in found])],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "text")
    return rows.mapInArrow(label, f"doc_id {kind}, held_out boolean, lang_pred string, score double")


def language_runs(docs: DataFrame) -> DataFrame:
    """The languages inside every text of ``docs``: one row per run of words in one language.

    Returns ``doc_id, run, start, length, n_words, lang, score``: ``run`` numbers a text's runs from 0,
    ``start`` (from 0) and ``length`` count characters of the original text, and ``score`` is the mean
    probability of the language over the run's words. Texts that are NULL or have no letter have no
    runs, and nothing has any if no row has a language to learn from. Repeated rows repeat their runs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    names = ["run", "start", "length", "n_words", "lang", "score"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = model.runs(batch.column("text").to_pylist()) if model else []
            rows = [(i, k, a, b - a, n, lang, p) for i, runs in enumerate(found) for k, (a, b, n, lang, p) in enumerate(runs)]
            if rows:
                text, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), *map(pa.array, columns)], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, run bigint, start bigint, length bigint, n_words bigint, lang string, score double"
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Identify the language of every document of ``documents``."""
    return identify_languages(read(spark, base, "documents"))
