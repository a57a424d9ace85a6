"""Write pages to Zstandard-compressed WARC archives and read them back.

An archive starts with a skippable frame that holds its compression dictionary, followed by
one frame per record. Pages with equal payloads are stored once: the page with the smallest
id is a ``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.llm.common import read
from scoutline.llm.shared_files import replacing
from scoutline.sources.storage import new_folder

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
#: Payloads under this many bytes are never stored as revisits.
MIN_REVISIT_BYTES = 100
#: Pages whose payloads the dictionary is trained on, and its most bytes.
DICTIONARY_PAGES, DICTIONARY_BYTES = 1_000, 64 * 1024
#: Time stamped on records; archives of the same pages are equal.
RECORD_DATE = "1970-01-01T00:00:00Z"

_PREFIX = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_type string, page_id string, refers_to string, uri string, payload_bytes bigint, payload_digest string, payload binary"
)


def encode_record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One uncompressed WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c for c in url or "" if c >= " " and c != "\x7f")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_PREFIX}{page_id}>",
        f"WARC-Date: {RECORD_DATE}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_PREFIX}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8").partition(":") for x in lines)}


def decode_record(record: bytes) -> dict:
    """The fields of one record, after checking its headers, lengths and digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError("a record does not start with a WARC header")
    named = _headers(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - named.keys()
    if missing:
        raise ValueError(f"a record lacks {sorted(missing)}")
    length = int(named["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {named['warc-record-id']} is not {length} bytes long")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
    digest = named["warc-payload-digest"].removeprefix("sha256:")
    own = lambda name: named[name][1 + len(_PREFIX) : -1] if name in named else None
    if named["warc-type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {named['warc-record-id']} does not hold the payload it names")
    return {
        "record_type": named["warc-type"], "page_id": own("warc-record-id"), "refers_to": own("warc-refers-to"),
        "uri": named.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if named["warc-type"] == "response" else None,
    }


def write_archive(out: BinaryIO, records: Iterator[bytes], dictionary: bytes) -> None:
    """Write the dictionary's skippable frame, then a frame with its content size per record."""
    stored = zstandard.ZstdCompressor().compress(dictionary)
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(stored)) + stored)
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    for record in records:
        out.write(packer.compress(record))


def read_archive(data: bytes) -> Iterator[dict]:
    """Decode an archive's records one frame at a time."""
    view = memoryview(data)
    magic, size = struct.unpack_from("<II", view)
    if magic != DICTIONARY_MAGIC or 8 + size > len(view):
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = bytes(view[8 : 8 + size])
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    at = 8 + size
    while at < len(view):
        frame = unpacker.decompressobj()
        parts, start = [], at
        while not frame.eof:  # a frame's compressed length is only known once it is decoded
            if start >= len(view):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(view[start : start + 65536]))
            start = min(start + 65536, len(view))
        at = start - len(frame.unused_data)
        yield decode_record(b"".join(parts))


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A compression dictionary from at most DICTIONARY_PAGES pages; empty if they are too few."""
    rows = pages.filter(F.length(html_col) > 0).select(F.substring(html_col, 1, 8192).alias("html")).limit(DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r["html"].encode() for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page with its payload, digest and, for repeated payloads, the page it refers to.

    A NULL page has an empty payload.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("payload"), F.sha2(html, 256).alias("digest"))
    repeated = own.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    ).filter("n > 1").select("digest", "first")
    return own.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> int:
    """Write a record for every page under ``folder``, which all executors must reach.

    Each task writes one archive named after its partition, so a repeated task replaces its
    archive. Returns the record count.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages, html_col))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        count, name = 0, f"pages-{TaskContext.get().partitionId():06d}.warc.zst"

        def records() -> Iterator[bytes]:
            nonlocal count
            batch = first
            while batch is not None:
                for r in batch.to_pylist():
                    count += 1
                    yield encode_record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"])
                batch = next(batches, None)

        with replacing(folder, name) as out:
            write_archive(out, records(), shared.value)
        yield pa.RecordBatch.from_arrays([pa.array([count], pa.int64())], ["records"])

    rows = plan_records(pages, id_col, url_col, html_col).select(
        F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string")
    )
    return rows.mapInArrow(write, "records bigint").agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives under ``folder``, with the payloads of responses."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in read_archive(content.as_buffer()):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(f, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for f, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    return archives.mapInArrow(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page of ``pages`` and report what the archives hold."""
    pages = read(spark, base, "pages")
    folder = new_folder(spark, "warc")
    if not write_warc(pages, folder):
        return spark.createDataFrame([], f"page_id {pages.schema['page_id'].dataType.simpleString()}, payload_bytes bigint, "
                                         "payload_digest string, record_type string, refers_to string")
    kind = pages.schema["page_id"].dataType
    return read_warc(spark, folder).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
