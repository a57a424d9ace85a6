"""Near-duplicate documents by one-permutation MinHash.

Documents become sets of five-word shingles. Documents with equal sets are one node. Nodes
whose signatures agree in a band share a bucket, and each bucket proposes a star: links from
one centre to its other members, so a bucket of n documents costs n - 1 candidates and not
n squared. The first centre is the member that shares most buckets with others, as the
original of a family of copies does. Every candidate is confirmed on the full sets. Later
rounds propose links only between parts of a bucket that are still apart, with other
centres, until a round joins nothing. What is still apart then is settled by the rare
shingles that two similar sets must share, so no link depends on which centres were drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm import sketches
from scoutline.llm.common import free_name, lower_ascii, read, words
from scoutline.llm.components import components
from scoutline.sources.storage import written

#: Least similarity of linked documents: shared shingles in per cent of all their shingles.
MIN_PERCENT = 75
#: Most candidate documents whose ids are sent to every task; more are joined by shuffling.
MAX_BROADCAST_IDS = 5_000_000


def _hashed_words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    w = words(lower_ascii(F.col(text_col)))
    return docs.select(F.col(id_col).alias("doc_id"), F.transform(w, lambda x: F.xxhash64(x)).alias("words"))


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    ends = ends - ends[0]
    return (flat[a:b] for a, b in zip(ends, ends[1:]))


def _list_array(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64), pa.int64()))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.empty(0, np.uint64)
    for batch in batches:
        sets = [sketches.shingles(w) for w in _lists(batch.column("words"))]
        full = [i for i, s in enumerate(sets) if len(s)]
        keys = [sketches.set_key(s) if len(s) else (None, None) for s in sets]
        banded = [none] * len(sets)
        if full:
            found = sketches.bands(np.stack([sketches.signature(sets[i]) for i in full]))
            for i, row in zip(full, found):
                banded[i] = row
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
             pa.array([k[1] for k in keys], pa.int64()), _list_array(banded)],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [sketches.shingles(w) for w in _lists(batch.column("words"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _list_array(sets)], ["node", "shingles"])


def _shingle_sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The full shingle sets of the documents in ``nodes``."""
    name = free_name(docs, "wanted")
    wanted = nodes.select(F.col("node").alias(name))
    if wanted.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    hashed = _hashed_words(docs.join(wanted, docs[id_col] == F.col(name), "left_semi"), id_col, text_col)
    kind = hashed.schema["doc_id"].dataType.simpleString()
    return written(hashed.mapInArrow(_sets, f"node {kind}, shingles array<bigint>").dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    sizes = (F.size("set_a"), F.size("set_b"))
    return (
        pairs.join(a, "a").join(b, "b")
        .filter(100 * F.least(*sizes) >= min_percent * F.greatest(*sizes))
        .filter(100 * shared >= min_percent * (sizes[0] + sizes[1] - shared)).select("a", "b")
    )


def _stars(members: DataFrame, parts: DataFrame, round_no: int) -> DataFrame:
    """Candidate pairs ``a, b``: in each bucket, one centre with one member of every other part."""
    m = members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    rank = F.struct((-F.col("shared")).alias("rank"), "node", "part") if round_no == 1 else F.struct(
        F.xxhash64("node", "bucket", F.lit(round_no)).alias("rank"), "node", "part"
    )
    apart = m.groupBy("bucket", "part").agg(F.min(rank).alias("one"))
    centres = apart.groupBy("bucket").agg(F.min("one").alias("centre"), F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    return (
        apart.join(centres, "bucket").filter("one.node != centre.node")
        .select(F.least("one.node", "centre.node").alias("a"), F.greatest("one.node", "centre.node").alias("b")).distinct()
    )


def _rare_pairs(members: DataFrame, parts: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Candidate pairs ``a, b`` of nodes in different parts: all that can be similar enough.

    Only nodes of buckets with several parts are open; in a bucket of two, the star has tested
    the only pair. Shingles are ordered from rare to common, those of a single part first.
    The first shingle that two sets share bounds what they can share after it, so similar sets
    meet early in both, and a passage common to many texts proposes nothing by itself unless
    it could make them similar.
    """
    m = members.filter("size > 2").join(parts, "node", "left").select("node", "bucket", F.coalesce("component", "node").alias("part"))
    apart = m.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high")
    nodes = written(m.join(apart, "bucket").select("node", "part").distinct(), "open-nodes")
    rows = sets.join(nodes, "node").select("node", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    across = rows.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("times"), F.min("part").alias("low"), F.max("part").alias("high")
    ).filter("low != high").select("shingle", "times")
    listed = rows.join(across, "shingle").groupBy("node", "part", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("across")
    )
    # A similar set shares at least min_percent of this one, so it shares one of the first ``early``.
    own = F.col("n") - F.size("across")
    early = F.floor(F.col("n") * (100 - min_percent) / 100).cast("int") + 1 - own
    first = listed.withColumn("early", early).filter("early > 0").select(
        "node", "part", "n", own.alias("own"), F.posexplode(F.slice("across", 1, F.col("early"))).alias("place", "entry")
    ).select("node", "part", F.col("entry.shingle").alias("shingle"), "n", (F.col("n") - F.col("own") - F.col("place")).alias("ahead"))
    first = written(first, "early-shingles")
    x, y = first.alias("x"), first.alias("y")
    most = F.least("x.ahead", "y.ahead")
    return x.join(
        y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.part") != F.col("y.part"))
        & (most * (100 + min_percent) >= min_percent * (F.col("x.n") + F.col("y.n")))
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """For every row of ``docs``, its shingle count and the component of its near-duplicates.

    Returns ``doc_id, n_shingles, component_id, kept``; ``component_id`` is the smallest
    doc_id reachable over links and ``kept`` marks that document. Texts without words, and
    rows without a doc_id, are linked with nothing. Rows that repeat a doc_id are one document.
    """
    hashed = _hashed_words(docs, id_col, text_col)
    kind = hashed.schema["doc_id"].dataType.simpleString()
    rows = written(hashed.mapInArrow(
        _sketch, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    ), "sketches")
    nodes = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")
    )
    banded = written(nodes.select("node", F.explode("bands").alias("bucket")), "buckets")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = banded.join(shared, "bucket")
    members = written(members.join(members.groupBy("node").agg(F.sum("size").alias("shared")), "node"), "bucket-members")

    links = rows.limit(0).select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    parts = links.toDF("node", "component")
    candidates = members.select("node").distinct()
    sets = _shingle_sets(docs, candidates, id_col, text_col)
    round_no = 0
    while True:
        round_no += 1
        found = written(_confirmed(_stars(members, parts, round_no), sets, min_percent), "near-links")
        if found.isEmpty():
            break
        links = links.union(found)
        parts = components(links)
    found = written(_confirmed(_rare_pairs(members, parts, sets, min_percent), sets, min_percent), "near-links")
    if not found.isEmpty():
        parts = components(links.union(found))

    # A document hangs on the node of its set, and a node on its component.
    node_of = nodes.select("set_a", "set_b", "node").join(parts, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component", "doc_id"))
    return rows.join(node_of, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, min_percent: int = MIN_PERCENT, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns as they were."""
    gone = free_name(docs, "near_copy")
    copies = near_duplicates(docs, min_percent, id_col, text_col).filter("NOT kept").select(F.col("doc_id").alias(gone))
    return docs.join(copies, docs[id_col] == copies[gone], "left_anti")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group every document of ``documents`` with its near-duplicates."""
    return near_duplicates(read(spark, base, "documents"))
