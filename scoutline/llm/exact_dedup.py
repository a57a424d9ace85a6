"""Exact deduplication by a tree merge of digest runs.

Every input partition reduces its texts to a run: one entry per digest with the best row
seen and a count. Partitions then exchange runs in binomial rounds: each round merges
``FAN_IN`` neighbouring runs into one, spread over the cluster by digest, and keeps one
entry per digest again. A digest shared by a third of all rows therefore reaches no task
more than ``FAN_IN`` times a round. Digests are SHA-256 values verified by the length of
the normalised text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import free_name, read
from scoutline.sources.storage import written

#: Characters that do not count when texts are compared: space, and tab to carriage return.
IGNORED = " \t\n\x0b\x0c\r"
#: Runs merged into one in each round.
FAN_IN = 8


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.length(text).alias("n_points"), F.translate(text, IGNORED, "").alias("norm"),
    ).select(
        "doc_id", "n_points", F.sha2(F.col("norm").cast("binary"), 256).alias("digest"),
        F.octet_length("norm").alias("n_norm"),
    )


def merge_runs(digests: DataFrame, runs: int) -> DataFrame:
    """One row per digest: the row that stays and the group's size, merged in rounds.

    ``digests`` has ``doc_id, n_points, digest, n_norm``; ``runs`` is its partition count.
    The longest original text stays, then the smallest doc_id (NULL counts as smallest).
    """
    best = F.min(F.struct((-F.col("n_points")).alias("neg_points"), F.col("doc_id"))).alias("best")
    merged = digests.withColumn("run", F.spark_partition_id()).groupBy("digest", "n_norm", "run").agg(
        best, F.count(F.lit(1)).alias("size")
    )
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).groupBy(
            "digest", "n_norm", "run"
        ).agg(F.min("best").alias("best"), F.sum("size").alias("size"))
    return merged.select("digest", "n_norm", F.col("best.doc_id").alias("keep_id"),
                         (-F.col("best.neg_points")).alias("keep_points"), "size")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, the row of its group of equal texts that stays.

    Texts are equal when identical without the characters of ``IGNORED``; NULL counts as
    empty, and empty texts form a group. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256, n_points``. Repeated rows count each time, and each is ``kept`` if one is.
    """
    digests = written(_digests(docs, id_col, text_col), "digests")
    groups = merge_runs(digests, digests.rdd.getNumPartitions())
    return digests.join(groups, ["digest", "n_norm"]).select(
        "doc_id", "keep_id", F.col("size").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"), "n_points",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per group of equal texts, all columns as they were.

    Rows that repeat an id and a text are one document and leave one row. Only the small
    list of rows to drop is joined, so where few texts repeat Spark sends it to every task
    and the texts stay where they are.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    row, digest = free_name(docs, "row_key"), free_name(docs, "text_digest")
    text = F.coalesce(F.col(text_col), F.lit(""))
    gone = groups.filter(~F.col("kept")).select(F.col("doc_id").alias(row), F.col("text_sha256").alias(digest)).distinct()
    keyed = docs.withColumn(digest, F.sha2(F.translate(text, IGNORED, "").cast("binary"), 256))
    left = keyed.join(
        gone, keyed[id_col].eqNullSafe(gone[row]) & (keyed[digest] == gone[digest]), "left_anti"
    )
    repeated = groups.filter("kept AND group_size > 1").groupBy("doc_id", "text_sha256").count().filter("count > 1")
    if repeated.isEmpty():
        return left.drop(digest)
    return left.dropDuplicates([id_col, digest]).drop(digest)


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group every document of ``documents`` with its exact copies and name the one that stays."""
    return duplicate_groups(read(spark, base, "documents")).drop("n_points")
