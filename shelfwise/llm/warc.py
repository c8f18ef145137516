"""Write pages to WARC archives and read them back record by record.

Each record is a gzip member of its own. The reader goes through an archive once: it inflates
member by member in bounded steps, takes the payload by its content length and checks its digest.
Of pages with equal payloads of at least ``least_shared`` bytes, the one with the smallest key is a
response and the others are revisits that carry no payload but name that response.

Tasks write archives to shared storage through its own file system client, under names that no
other attempt uses. A written manifest says which archives count, so a retried or speculative
task leaves no double records. Payloads are found equal by digest and key alone, and each input
partition reports one smallest key per digest, so one page copied many times stays cheap.

A null payload is empty. Repeated rows give repeated records; only a key above the smallest one
becomes a revisit. Rows without a key are always responses. Different pages may share a key. An empty table gives no archive and no rows. An archive that breaks off or a
payload that fails its digest raises an error.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ship_package

BLOCK = 1 << 16
ARCHIVE_BYTES = 256 << 20
LEAST_SHARED = 100
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_CONTENT = "payload binary"


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    payload: bytes


def record_bytes(headers: dict[str, str], payload: bytes) -> bytes:
    """One record as a gzip member."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(payload)}"]
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return deflate.compress(head) + deflate.compress(payload) + deflate.compress(b"\r\n\r\n") + deflate.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, inflated block by block."""
    rest = stream.read(BLOCK)
    while rest:
        inflate, content = zlib.decompressobj(31), bytearray()
        while not inflate.eof:
            if not rest and not (rest := stream.read(BLOCK)):
                raise ValueError("the archive ends inside a record")
            content += inflate.decompress(rest, BLOCK * 16)
            rest = inflate.unconsumed_tail or inflate.unused_data
        yield bytes(content)
        rest = rest or stream.read(BLOCK)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of one archive in order, framed by content length, digests verified."""
    for member in _members(stream):
        head, found, body = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not found or not version.startswith("WARC/"):
            raise ValueError("a gzip member holds no record header")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        if len(body) != size + 4 or body[size:] != b"\r\n\r\n":
            raise ValueError("a record's length differs from its header")
        payload = body[:size]
        if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != headers["WARC-Payload-Digest"].removeprefix("sha256:"):
            raise ValueError(f"a payload of {headers['WARC-Record-ID']} fails its digest")
        yield Record(headers, payload)


def _headers(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, run: str, date: str) -> dict[str, str]:
    def name(key: int | None) -> str:
        return f"<urn:page:{run}:{digest}:{'' if key is None else key}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(size),
    }
    if url:
        headers["WARC-Target-URI"] = "".join(url.split())
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(refers_to)}
    return headers


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    archive_bytes: int = ARCHIVE_BYTES, least_shared: int = LEAST_SHARED,
) -> DataFrame:
    """Write one record per page to ``folder`` and return the manifest: ``archive, records, bytes``."""
    ship_package(spark)
    content = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    given = pages.select(F.col(f"`{key}`").cast("long").alias("page_id"), F.col(f"`{url}`").cast("string").alias("url"), content.alias("payload"))
    known = given.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    shared = (
        known.where(F.col("size") >= least_shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(F.col("last") > F.col("first"))
        .select(F.col("digest").alias("shared_digest"), "first")
    )
    revisits = known.select("page_id", "digest").join(shared, F.col("digest") == F.col("shared_digest")).where(F.col("page_id") > F.col("first"))
    named = known.join(
        revisits.select(F.col("page_id").alias("revisit"), "shared_digest", "first").distinct(),
        (F.col("page_id") == F.col("revisit")) & (F.col("digest") == F.col("shared_digest")), "left",
    ).select("page_id", "url", "payload", "digest", "size", "first")
    run, target = uuid.uuid4().hex, folder.rstrip("/")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(target)
        store.create_dir(root, recursive=True)
        sink, done, name, count, size = None, [], "", 0, 0

        def close() -> None:
            if sink is not None:
                sink.close()
                done.append((name, count, size))

        for batch in batches:
            for row in zip(*batch.columns):
                page_id, address, body, digest, length, first = (x.as_py() for x in row)
                if sink is None or size >= archive_bytes:
                    close()
                    name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                record = record_bytes(_headers(page_id, address, digest, length, first, run, date), body if first is None else b"")
                sink.write(record)
                count, size = count + 1, size + len(record)
        close()
        columns = list(zip(*done)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["archive", "records", "bytes"]
        )

    named.mapInArrow(write, "archive string, records bigint, bytes bigint").write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """Every record of the manifest's archives; revisits have no payload of their own."""
    ship_package(spark)
    target = folder.rstrip("/")
    archives = spark.read.parquet(f"{target}/manifest").select("archive")
    schema = f"{RECORDS}, {_CONTENT}" if with_payload else RECORDS

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(target)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][: 6 if with_payload else 5]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"][: len(kinds)]
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{archive}", compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(_row(record)[: len(kinds)])
                        held += len(record.payload) if with_payload else 64
                        if held > 8 << 20:
                            yield _batch(rows, kinds, names)
                            rows, held = [], 0
                yield _batch(rows, kinds, names)

    # A given number of partitions stays as it is, however small the table of names.
    return archives.repartition(max(1, archives.count())).mapInArrow(read, schema)


def _row(record: Record) -> tuple:
    headers = record.headers

    def key(name: str) -> int | None:
        key = headers.get(name, "").rstrip(">").rpartition(":")[2]
        return int(key) if key else None

    return (
        key("WARC-Record-ID"), int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        headers["WARC-Type"], key("WARC-Refers-To"), record.payload,
    )


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system client and path of a folder given as a path or a URI."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)
