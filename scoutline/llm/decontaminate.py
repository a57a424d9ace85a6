"""Benchmark decontamination: find benchmark passages in training text and take them out.

Benchmark items become windows of ``WINDOW`` consecutive words. Their hashes form a set that
every task holds; each document's own windows are hashed and looked up in one pass over the
text, and a hit counts only when the words themselves agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import free_name, lower_ascii, read, words
from scoutline.sources.storage import written

#: Everything between words: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word, and what separates words, in text whose A-Z are not yet lower-cased.
CASED_WORD, CASED_SEPARATORS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words in a window; shorter items are one window.
WINDOW = 10
#: Most benchmark windows that are sent to every task; a larger set is joined by shuffling.
MAX_BROADCAST_WINDOWS = 2_000_000


def test_windows(items: DataFrame, width: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of the items: ``hash, width, window`` and the ``items`` holding each.

    Items with NULL or no words have no window. A NULL item id reads as ''.
    """
    w = items.select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(lower_ascii(F.col(text_col)), SEPARATORS).alias("words")
    ).filter(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("width") + 1))
    return (
        w.select("item", "words", "width", starts.alias("at"))
        .select("item", "width", F.slice("words", F.col("at"), F.col("width")).alias("window"))
        .groupBy("window", "width").agg(F.collect_set("item").alias("items"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _window_hashes(w: Column, width: int) -> Column:
    """Position, width and hash of each window of ``width`` words."""
    return F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1))),
        lambda i: F.struct(i.alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice(w, i, width)).alias("hash")),
    )).otherwise(F.array().cast("array<struct<at:int,width:int,hash:bigint>>"))


def _covered(spans: Column) -> Column:
    """How many positions the (at, width) spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(acc, s):
        end = F.greatest(acc["end"], s["at"] + s["width"])
        return F.struct((acc["n"] + end - F.greatest(acc["end"], s["at"])).alias("n"), end.alias("end"))

    return F.aggregate(F.array_sort(spans), start, add)["n"]


def find_hits(docs: DataFrame, items: DataFrame, width: int = WINDOW, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Which words of each document lie inside a window of a benchmark item.

    Returns one row per row of ``docs``: ``doc_id, text_hash, n_words, n_hit, items`` (sorted
    item ids) and ``spans`` (first word and width of each hit window). NULL and empty texts
    have no words and no hits; repeated rows are judged one by one.
    """
    windows = written(test_windows(items, width), "test-windows")
    widths = [r[0] for r in windows.select("width").distinct().collect()]  # at most ``width`` values
    windows = windows.withColumnRenamed("width", "w_width").withColumnRenamed("hash", "w_hash")
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    none = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("width"), F.lit(None).cast("long").alias("hash")))
    own = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
        words(lower_ascii(F.col(text_col)), SEPARATORS).alias("words"),
    )
    # The first element stands for the document itself, so that documents without hits stay.
    scanned = own.withColumn(
        "w", F.explode(F.concat(none, *[_window_hashes(F.col("words"), n) for n in sorted(widths)]))
    )
    hit = (
        (F.col("w.hash") == F.col("w_hash")) & (F.col("w.width") == F.col("w_width"))
        & (F.slice("words", F.greatest(F.col("w.at"), F.lit(1)), F.col("w.width")) == F.col("window"))
    )
    found = scanned.join(windows, hit, "left").filter("w.at = 0 OR w_hash IS NOT NULL").select(
        "row", "doc_id", "text_hash", F.when(F.col("w.at") == 0, F.size("words")).alias("n_words"),
        F.when(F.col("w.at") > 0, F.struct("w.at", "w.width")).alias("span"), "items",
    )
    return found.groupBy("row", "doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_list("span").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select("doc_id", "text_hash", "n_words", _covered(F.col("spans")).alias("n_hit"), "items", "spans")


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans``; what stands between the other words is kept."""
    seps, own = F.split(text, CASED_WORD), words(text, CASED_SEPARATORS)
    gone = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))
    kept = F.transform(
        own, lambda w, i: F.when(F.array_contains(gone, i + 1), "").otherwise(F.concat(w, F.get(seps, i + 1)))
    )
    return F.concat(F.get(seps, F.lit(0)), F.array_join(kept, ""))


def decontaminate(docs: DataFrame, items: DataFrame, remove: str = "document", width: int = WINDOW,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    ``remove="document"`` drops every document with a hit; ``remove="span"`` cuts the hit
    words out of its text and keeps the rest. Documents without hits stay as they are.
    """
    doc, text, spans = (free_name(docs, n) for n in ("hit_doc", "hit_text", "hit_spans"))
    hits = find_hits(docs, items, width, id_col, text_col).filter("n_hit > 0").select(
        F.col("doc_id").alias(doc), F.col("text_hash").alias(text), F.col("spans").alias(spans)
    ).dropDuplicates([doc, text])
    same = docs[id_col].eqNullSafe(hits[doc]) & (F.xxhash64(docs[text_col]) == hits[text])
    if remove == "document":
        return docs.join(hits, same, "left_anti")
    cut = F.when(F.col(spans).isNull(), docs[text_col]).otherwise(_without_spans(docs[text_col], F.col(spans)))
    return docs.join(hits, same, "left").select(*[cut.alias(c) if c == text_col else docs[c] for c in docs.columns])


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Count, for every document, the words that lie inside passages of ``benchmark``."""
    found = find_hits(read(spark, base, "documents"), read(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
