"""Alignment of two tokenizers: which tokens of one cover the bytes of which tokens of the other.

Every text is encoded once by both vocabularies, and the ids are stored. A first pass aligns
them and gathers, for each pair of ids that overlap, the number of documents that hold it. The
distinct pairs are numbered by minimal perfect hashes, so that counts are plain vectors which
parts of the corpus add up; each pair is stored under its number, to verify what is looked up.
A second pass aligns the documents again and looks their pairs up. Hashes and counts lie in
files that tasks map into memory.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoutline.llm.common import read
from scoutline.llm.minimal_hash import MinimalHash, mixed
from scoutline.llm.shared_files import map_arrays, save_arrays
from scoutline.llm.vocabulary import (
    byte_letters, byte_level_tokens, disputed_characters, piece_tokens, shared_file, tokenizer_file,
)
from scoutline.sources.storage import new_folder, written

#: Distinct pairs in a shard, counted rows that one task adds up, and vectors added in one round.
SHARD_PAIRS, PART_ROWS, FAN_IN = 1_000_000, 4_000_000, 8
#: Bytes of text, tokens and pairs that a task handles together.
PART_BYTES, PART_TOKENS, PART_PAIRS = 4_000_000, 1_000_000, 2_000_000


#: The words that byte-level vocabularies split texts into; merges stay inside a word.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a task remembers, and the longest word it remembers.
REMEMBERED, LONGEST = 500_000, 64


def spans(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of consecutive rows whose sizes add up to ``most`` or less; a larger row stands alone."""
    ends, a = np.cumsum(sizes), 0
    while a < len(ends):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - sizes[a] + most, side="right")))
        yield slice(a, b)
        a = b


def id_type(size: int) -> str:
    """How the ids of a vocabulary of ``size`` entries are stored."""
    return "<u2" if size <= 1 << 16 else "<u4"


def per_document(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each document's end to the next's."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends], prepend=0)


def among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in ``others``; both rise and end alike."""
    return others[np.searchsorted(others, values)] == values if len(values) else np.zeros(0, bool)


class WordIds(dict):
    """The packed token ids of each word, merged once and remembered."""

    def __init__(self, tokenizer: Tokenizer, kind: str):
        super().__init__()
        self._merge, self._letters, self._kind = tokenizer.model.tokenize, byte_letters(), kind

    def __missing__(self, word: str) -> bytes:
        ids = np.array([t.id for t in self._merge("".join([self._letters[b] for b in word.encode()]))], self._kind).tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def byte_level_encoder(file: bytes, disputed: str):
    """A function that gives the packed ids of a text as the library encodes it, and the bytes of every token."""
    tokenizer = Tokenizer.from_str(file.decode())
    tokenizer.encode_special_tokens = True
    known = byte_level_tokens(tokenizer)
    kind = id_type(len(known))
    words, doubtful = regex.compile(BYTE_LEVEL_WORDS), regex.compile(f"[{disputed}]" if disputed else r"(?!)")
    ids = WordIds(tokenizer, kind).__getitem__

    def encode(text: str) -> bytes:
        if not text.isascii() and doubtful.search(text):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, kind).tobytes()
        return b"".join(map(ids, words.findall(text)))

    return encode, known, kind


def encoded(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text, led by a space, in both vocabularies.

    Returns ``doc_id, a, b`` with ids packed as ``id_type`` says. A text that is NULL or
    empty, or that a vocabulary does not give back byte by byte, has no tokens.
    """
    spark, disputed = docs.sparkSession, disputed_characters()
    files = shared_file(spark, byte_file), shared_file(spark, piece_file)
    if json.loads(files[0].value)["normalizer"] or not json.loads(files[0].value)["pre_tokenizer"].get("use_regex"):
        raise ValueError("the first vocabulary does not merge the bytes of whole texts word by word")
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, known_a, kind_a = byte_level_encoder(files[0].value, disputed)
        second = SentencePieceProcessor(model_proto=files[1].value)
        known_b = piece_tokens(second)
        bytes_a, bytes_b, kind_b = known_a.__getitem__, known_b.__getitem__, id_type(len(known_b))
        for batch in batches:
            column = batch.column("text")
            for rows in spans(np.array([len(t.as_py()) for t in column], np.int64), PART_BYTES):
                texts, a, b = column[rows].to_pylist(), [], []
                for text, y in zip(texts, second.encode(texts, num_threads=1)):
                    whole, x = b" " + text.encode(), first(" " + text)
                    same = text and b"".join(map(bytes_b, y)) == whole == b"".join(map(bytes_a, np.frombuffer(x, kind_a).tolist()))
                    a.append(x if same else b"")
                    b.append(np.array(y if same else [], kind_b).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["doc_id", "a", "b"]
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, a binary, b binary")


@dataclass
class Aligned:
    """Several documents laid end to end: tokens, the bytes where they end, and overlapping pairs."""

    rows: slice
    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(batch: pa.RecordBatch, lengths_a: np.ndarray, lengths_b: np.ndarray) -> Iterator[Aligned]:
    """Align the documents of a batch of ``encoded``, some at a time."""
    columns, kinds = (batch.column("a"), batch.column("b")), (id_type(len(lengths_a)), id_type(len(lengths_b)))
    sizes = [pc.binary_length(c).to_numpy().astype(np.int64) // np.dtype(k).itemsize for c, k in zip(columns, kinds)]
    for rows in spans(sizes[0] + sizes[1], PART_TOKENS):
        a, b = (np.frombuffer(b"".join(c[rows].to_pylist()), k).astype(np.int64) for c, k in zip(columns, kinds))
        ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
        # Two tokens overlap in exactly one stretch between neighbouring ends of either side.
        cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=0) > 0]
        yield Aligned(rows, a, b, ends_a, ends_b, sizes[0][rows], sizes[1][rows], np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts))


@dataclass
class PairCounts:
    """Where the counts of all pairs lie: shards by hash of the pair."""

    folder: str
    shards: int
    width: int
    best: np.ndarray
    opened: dict[int, tuple] = field(default_factory=dict)

    def _shard(self, s: int) -> tuple[MinimalHash, np.ndarray, np.ndarray]:
        if s not in self.opened:
            index = map_arrays(self.folder, f"pairs-{s}")
            self.opened[s] = MinimalHash(index), index["keys"], map_arrays(self.folder, f"counts-{s}")["counts"]
        return self.opened[s]

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """How many documents hold each of ``pairs``; 0 for pairs that none holds."""
        out, shard = np.zeros(len(pairs), np.int64), shard_of(pairs, self.shards)
        for s in np.unique(shard):
            mine = np.flatnonzero(shard == s)
            index, keys, counts = self._shard(int(s))
            place = index.find(pairs[mine])
            known = (place >= 0) & (keys[place] == pairs[mine])
            out[mine[known]] = counts[place[known]]
        return out


def shard_of(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(pairs, 0) % np.uint64(shards)).astype(np.int64)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of all parts with their counts added up."""
    pairs, counts = (np.concatenate(x) for x in zip(*parts))
    found, back = np.unique(pairs, return_inverse=True)
    return found, np.bincount(back, counts, len(found)).astype(np.int64)


def _held_pairs(lengths_a: np.ndarray, lengths_b: np.ndarray):
    """Documents that hold each pair, added up for a task's documents as far as they fit in memory."""
    width = len(lengths_b)

    def rows(parts):
        pairs, counts = _merged(parts)
        for i in range(0, len(pairs), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(x[i : i + (1 << 17)]) for x in (pairs, counts)], ["pair", "docs"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for found in align(batch, lengths_a, lengths_b):
                doc = np.searchsorted(np.cumsum(found.sizes_a), found.link_a, side="right")
                pair = found.a[found.link_a] * width + found.b[found.link_b]
                held = np.unique(doc * (len(lengths_a) * width) + pair) % (len(lengths_a) * width)
                parts.append((held, np.ones(len(held), np.int64)))
                size += len(held)
                if size > PART_PAIRS:
                    parts = [_merged(parts)]
                    size = len(parts[0][0])
                    if size > PART_PAIRS // 2:
                        yield from rows(parts)
                        parts, size = [], 0
        if parts:
            yield from rows(parts)

    return gather


def _vectors(folder: str):
    """Add the counts of one part of a shard's rows into a vector over the shard's numbers."""

    def add(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        index = map_arrays(folder, f"pairs-{shard}")
        place = MinimalHash(index).find(table.column("pair").to_numpy())
        counts = np.bincount(place, table.column("docs").to_numpy(), len(index["keys"])).astype(np.int64)
        return pa.table({"shard": [shard], "part": [table.column("part")[0].as_py()], "counts": pa.array([counts.tobytes()], pa.binary())})

    return add


def _sum_vectors(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
    return pa.table({"shard": table.column("shard")[:1], "part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def count_pairs(tokens: DataFrame, lengths_a: np.ndarray, lengths_b: np.ndarray) -> PairCounts:
    """Count, over all documents of ``encoded``, how many hold each overlapping pair of ids."""
    width, folder = len(lengths_b), new_folder(tokens.sparkSession, "token-pairs")
    held = written(tokens.mapInArrow(_held_pairs(lengths_a, lengths_b), "pair bigint, docs bigint"), "held-pairs")
    pairs = written(held.select("pair").distinct(), "distinct-pairs")
    shards = 1 + pairs.count() // SHARD_PAIRS
    parts = 1 + held.count() // (shards * PART_ROWS)

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array(shard_of(batch.column("pair").to_numpy(), shards))
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def number(table: pa.Table) -> pa.Table:
        shard, keys = table.column("shard")[0].as_py(), table.column("pair").to_numpy()
        index = MinimalHash.encode(keys)
        placed = np.empty_like(keys)
        placed[MinimalHash(index).find(keys)] = keys
        save_arrays(folder, f"pairs-{shard}", index | {"keys": placed})
        return pa.table({"shard": [shard]})

    def keep(table: pa.Table) -> pa.Table:
        shard, counts = table.column("shard")[0].as_py(), np.frombuffer(table.column("counts")[0].as_buffer(), np.int64)
        save_arrays(folder, f"counts-{shard}", {"counts": counts})
        token = map_arrays(folder, f"pairs-{shard}")["keys"] // width
        best = np.zeros(len(lengths_a), np.int64)
        np.maximum.at(best, token, counts)
        return pa.table({"token": np.flatnonzero(best), "best": best[best > 0]})

    pairs.mapInArrow(sharded, "shard bigint, pair bigint").groupBy("shard").applyInArrow(number, "shard bigint").count()
    rows = held.mapInArrow(sharded, "shard bigint, pair bigint, docs bigint")
    vectors = rows.withColumn("part", F.spark_partition_id().cast("long") % parts).groupBy("shard", "part").applyInArrow(
        _vectors(folder), "shard bigint, part bigint, counts binary"
    )
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.withColumn("part", F.col("part") % parts).groupBy("shard", "part").applyInArrow(_sum_vectors, vectors.schema)
    best = np.zeros(len(lengths_a), np.int64)
    top = vectors.groupBy("shard").applyInArrow(keep, "token bigint, best bigint").groupBy("token").agg(F.max("best").alias("best"))
    for token, count in top.collect():  # at most one row per vocabulary entry
        best[token] = count
    return PairCounts(folder, shards, width, best)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary and of a piece vocabulary in every document.

    Returns one row per row of ``docs``: ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups``,
    the stretches between bytes where tokens of both end; ``n_links``, the overlapping pairs of
    tokens; ``n_best``, the links whose pair no other pair of the same first id exceeds in
    documents; ``count_sum``, the documents of all links' pairs added up; and ``groups_sha256``,
    the SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``. Texts are read whole. Those that
    are NULL or empty, or that a vocabulary alters, have no tokens: zeros and ''. Repeated rows
    and ids are documents of their own.
    """
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    lengths_a, lengths_b = (np.array([len(t) for t in x], np.int64) for x in (byte_level_tokens(first), piece_tokens(second)))
    tokens = written(encoded(docs, byte_file, piece_file, id_col, text_col), "token-ids")
    counts = count_pairs(tokens, lengths_a, lengths_b)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # How a token is written: 0 and 1 for the first vocabulary inside and at the end of a group, 2 and 3 for the second.
        ids = [str(i) for i in range(max(len(lengths_a), len(lengths_b)))]
        label = [i + end for end in ",|,;" for i in ids].__getitem__
        for batch in batches:
            for found in align(batch, lengths_a, lengths_b):
                last_a, last_b = np.cumsum(found.sizes_a), np.cumsum(found.sizes_b)
                pair, back = np.unique(found.a[found.link_a] * counts.width + found.b[found.link_b], return_inverse=True)
                held = counts.of(pair)
                best = (held == counts.best[pair // counts.width])[back]
                links = np.searchsorted(found.link_a, last_a)  # links before each document's end
                group_a, group_b = among(found.ends_a, found.ends_b), among(found.ends_b, found.ends_a)
                # A group's tokens of the first vocabulary stand before those of the second.
                ends_a, ends_b = np.flatnonzero(group_a) + 1, np.flatnonzero(group_b) + 1
                of_a, of_b = np.cumsum(group_a) - group_a, np.cumsum(group_b) - group_b
                written_as = np.empty(len(found.a) + len(found.b), np.int64)
                written_as[np.arange(len(found.a)) + np.concatenate([[0], ends_b])[of_a]] = found.a + len(ids) * group_a
                written_as[np.arange(len(found.b)) + np.append(ends_a, 0)[of_b]] = found.b + len(ids) * (2 + group_b)
                digests, start = [], 0
                for end in last_a + last_b:
                    text = "".join(map(label, written_as[start:end].tolist()))[:-1]
                    digests.append(hashlib.sha256(text.encode()).hexdigest() if text else "")
                    start = end
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[found.rows], pa.array(found.sizes_a), pa.array(found.sizes_b), pa.array(per_document(group_a, last_a)),
                    pa.array(np.diff(links, prepend=0)), pa.array(per_document(best, links)), pa.array(per_document(held[back], links)),
                    pa.array(digests, pa.string()),
                ], names)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(look_up, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:-1]) + ", groups_sha256 string")


def aligned_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Align both vocabularies in every document of ``documents``."""
    return align_documents(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json", folder), tokenizer_file("piece_bpe_32k.model", folder))
