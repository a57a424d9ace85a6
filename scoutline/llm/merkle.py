"""Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Rows of a group are leaves in the order of their ids; each digest above covers two below it,
up to the group's root, and the groups' roots form one more tree. Nodes are kept in logs in
the order in which they are completed, so nothing written is ever changed. A node that covers
``2**level`` leaves from a multiple of that number on has a place that follows from these
numbers alone, and so have its siblings: proofs are read off by position, without pointers.

Builders take aligned blocks of leaves. A block's root depends on no other block, so blocks are
built side by side, and their roots are the leaves of the next round.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutline.llm.common import fold, read
from scoutline.sources.storage import written

#: Levels that one builder completes: blocks have two to this power leaves.
BLOCK_LEVELS = 12
#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Most groups whose roots are sent to every task; more are joined by shuffling.
MAX_BROADCAST_GROUPS = 10_000
STEPS = "array<struct<digest:string,left:boolean>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each led by its size in bytes, so that no two rows read alike; NULL is ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place in the order of the columns ``order``, from 0, over the whole table.

    Rows are sorted in ranges and written once; places follow from the ranges' sizes.
    """
    sorted_ = written(
        rows.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
        .select("*", F.monotonically_increasing_id().alias("_id")), "numbered",
    ).withColumn("_range", F.shiftright("_id", 33))
    sizes = sorted_.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_range", (before - F.col("_first")).alias("_start"))  # one row per range
    return sorted_.join(starts, "_range").withColumn(name, F.col("_id") + F.col("_start")).drop("_id", "_range", "_start")


def position(level: np.ndarray | int, place: np.ndarray, leaves: int) -> np.ndarray:
    """Where a log of ``leaves`` leaves holds node number ``place`` of a level.

    Before leaf m, a log holds 2m - (ones in m) nodes: all that the first m leaves complete.
    Nodes cut short by the end of the log are completed after all others, from below.
    """
    complete = lambda m: 2 * m - np.bitwise_count(m).astype(np.int64)
    last_leaf = ((place + 1) << level) - 1
    whole_levels = (leaves & -leaves).bit_length() - 1  # levels whose last node is whole
    cut = complete(np.int64(leaves)) + level - whole_levels - 1
    return np.where(last_leaf < leaves, complete(np.minimum(last_leaf, leaves)) + level, cut)


def node(*digests: bytes) -> bytes:
    """The digest of a node from those below it, all as hexadecimal text."""
    return hashlib.sha256(b"".join(digests)).hexdigest().encode()


def build_log(leaves: list[bytes], levels: int) -> list[bytes]:
    """The nodes of ``levels`` levels over ``leaves``, each written as soon as it is complete."""
    log, open_ = [], [[] for _ in range(levels + 1)]

    def complete(digest: bytes, level: int) -> None:
        log.append(digest)
        if level < levels:
            open_[level].append(digest)
            if len(open_[level]) == 2:
                pair, open_[level] = open_[level], []
                complete(node(*pair), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if open_[level]:
            rest, open_[level] = open_[level], []
            complete(node(*rest), level + 1)
    return log


def siblings(log: np.ndarray, leaves: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """For every leaf and level, the digest beside its path ('' if there is none), and whether it stands left."""
    places = np.arange(leaves)
    found, left = np.zeros((levels, leaves), log.dtype), np.zeros((levels, leaves), bool)
    for level in range(levels):
        beside = (places >> level) ^ 1
        there = beside <= (leaves - 1) >> level
        found[level, there] = log[position(level, beside[there], leaves)]
        left[level] = there & (beside & 1 == 0)
    return found.T, left.T


def _build(done: int):
    """Write the log of one block, whose leaves lie ``done`` levels above the rows."""

    def build(table: pa.Table) -> pa.Table:
        digests = [d.as_py().encode() for d in table.sort_by("place").column("digest")]
        height = table.column("height")[0].as_py()
        log = build_log(digests, min(BLOCK_LEVELS, height - done))
        return pa.table({
            "tree": table.column("tree")[:1], "block": table.column("block")[:1], "height": table.column("height")[:1],
            "log": pa.array([b"".join(log)], pa.binary()), "top": [log[-1].decode()],
        })

    return build


def _prove(done: int):
    """Lead every leaf of a block to its root, and on by the steps of the block's root."""

    def prove(leaves: pa.Table, logs: pa.Table) -> pa.Table:
        leaves, size = leaves.sort_by("place"), len(leaves)
        levels = min(BLOCK_LEVELS, leaves.column("height")[0].as_py() - done)
        log = np.frombuffer(logs.column("log")[0].as_buffer(), "S64")
        above = logs.column("above")[0].as_py() or []
        digest, left = siblings(log, size, levels)
        digest = np.hstack([digest, np.tile(np.array([s["digest"] for s in above], "S64"), (size, 1))])
        left = np.hstack([left, np.tile(np.array([s["left"] for s in above], bool), (size, 1))])
        steps = pa.StructArray.from_arrays([pa.array(digest.astype(str).ravel(), pa.string()), pa.array(left.ravel())], ["digest", "left"])
        ends = pa.array(np.arange(size + 1) * digest.shape[1], pa.int32())
        return leaves.append_column("steps", pa.ListArray.from_arrays(ends, steps))

    return prove


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """Build a tree over the leaves of each ``tree`` and prove every leaf.

    ``leaves`` has ``tree``, ``place`` (from 0 in each tree), ``height`` (the tree's levels above
    its leaves) and ``digest``; further columns are kept. Adds ``steps``: for each level up to the
    root, the ``digest`` beside the path ('' if there is none) and whether it stands ``left``.
    """
    tallest = leaves.agg(F.max("height")).first()[0] or 0
    block, rounds, nodes = F.shiftright("place", BLOCK_LEVELS), [], leaves
    for done in range(0, tallest, BLOCK_LEVELS):
        nodes = nodes.filter(F.col("height") > done).withColumn("block", block)
        logs = written(nodes.select("tree", "block", "height", "place", "digest").groupBy("tree", "block").applyInArrow(
            _build(done), "tree bigint, block bigint, height int, log binary, top string"
        ), "merkle-log")
        rounds.append((done, nodes, logs))
        nodes = logs.select("tree", F.col("block").alias("place"), "height", F.col("top").alias("digest"))
    above = None
    for done, nodes, logs in reversed(rounds):
        known = logs.select("tree", "block", "log")
        if above is None:
            known = known.withColumn("above", F.lit(None).cast(STEPS))
        else:
            known = known.join(above.select("tree", F.col("place").alias("block"), F.col("steps").alias("above")), ["tree", "block"], "left")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = nodes.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(
            _prove(done), f"{fields}, steps {STEPS}"
        ).drop("block")
    alone = leaves.filter("height = 0").withColumn("steps", F.array().cast(STEPS))
    return alone if above is None else above.unionByName(alone)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to by the digests beside its path."""
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(
        F.when(step["left"], F.concat(step["digest"], below)).otherwise(F.concat(below, step["digest"])).cast("binary"), 256
    ))


def _height(leaves: Column) -> Column:
    """Levels above so many leaves."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0).cast("int")


def _small(table: DataFrame) -> DataFrame:
    """``table``, sent to every task if its rows are few enough."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_GROUPS else table


def prove_rows(rows: DataFrame) -> DataFrame:
    """Prove every row by its ``digest``: first within its ``group``, then among all groups.

    Rows of a group are ordered by ``id``, groups by name, NULL first in both; equal ids are
    ordered by digest. ``rows`` keeps its columns and gains ``subroot`` (the group's), ``root`` and
    ``steps`` from the row to the root. A group of any size is spread over many builders.
    """
    placed = written(numbered(rows, ["group", "id", "digest"], "place"), "merkle-leaves")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves"))
    groups = written(numbered(groups, ["group"], "tree"), "merkle-groups").withColumn("height", _height(F.col("leaves")))
    near = _small(groups.select(F.col("group").alias("_group"), "tree", "first", "height"))
    leaves = placed.join(near, placed["group"].eqNullSafe(F.col("_group"))).withColumn("place", F.col("place") - F.col("first")).drop("_group", "first")
    proved = written(prove_leaves(leaves), "merkle-proofs")
    subroots = proved.filter("place = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), _height(F.lit(groups.count())).alias("height"),
        folded(F.col("digest"), F.col("steps")).alias("digest"),
    )
    tops = written(prove_leaves(written(subroots, "merkle-subroots")), "merkle-top").select(
        F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("_above"),
        folded(F.col("digest"), F.col("steps")).alias("root"),
    )
    return proved.join(_small(tops), "tree").withColumn("steps", F.concat("steps", "_above")).select(*rows.columns, "subroot", "root", "steps")


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Prove every document by language, and try the proofs on rows of which every seventh was altered.

    An altered row has one character more in ``n_chars``; rows without a count stay as they are.
    """
    docs = read(spark, base, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    more = fields | {"n_chars": F.col("n_chars").cast("decimal(38,0)") + 1}
    rows = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), row_digest(*fields.values()).alias("digest"),
        F.when(fold(F.col("doc_id"), 7) == 0, row_digest(*more.values())).alias("altered"),
    )
    proved = prove_rows(rows)
    result = proved.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.col("steps")["digest"], "").cast("binary"), 256).alias("proof_sha256"),
        folded(F.coalesce("altered", "digest"), F.col("steps")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
