"""Web archives (WARC 1.1) written in deterministic shards, and read back.

Pages are sorted into ranges of ids. A range is written as files that roll
over at a compressed size, with record headers and digests made anew, so the
same pages give the same bytes on any cluster. A file gets its name only when
it is complete, and readers open only files that the manifest lists: a task
that is lost or runs twice leaves nothing that is read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import fresh_path

MANIFEST = "file string, shard long, part int, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = "none"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{NO_ID if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    name = (uri or "").strip("<>").rpartition(":")[2]
    return int(name) if name not in ("", NO_ID) else None


def record(kind: str, uri: str, date: str, block: bytes, extra: list[tuple[str, str | None]]) -> bytes:
    """One compressed record; each is a gzip member of its own."""
    fields = [("WARC-Type", kind), ("WARC-Record-ID", uri), ("WARC-Date", date), *extra, ("WARC-Block-Digest", f"sha1:{base32_sha1(block)}"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    extra = [
        ("WARC-Target-URI", None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is None:
        return record("response", record_uri(page_id), date, block + payload, extra)
    return record("revisit", record_uri(page_id), date, block, [*extra, ("WARC-Profile", PROFILE), ("WARC-Refers-To", record_uri(refers_to))])


class ArchiveFile:
    """A file under a temporary name until it is closed."""

    def __init__(self, folder: str, shard: int | None, part: int, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.name = f"pages-{NO_ID if shard is None else shard}-{part:05d}.warc.gz"
        self.shard, self.part, self.records, self.bytes, self.digest = shard, part, 0, 0, hashlib.sha256()
        self.path = f"{self.folder}/.{self.name}-{uuid.uuid4().hex}"
        self.store.create_dir(self.folder)
        self.out = self.store.open_output_stream(self.path, compression=None)
        self.add(record("warcinfo", f"<urn:file:{self.name}>", date, b"format: WARC File Format 1.1\r\n", [("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")]))
        self.records = 0

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.records += 1
        self.bytes += len(data)

    def close(self) -> tuple:
        self.out.close()
        self.store.move(self.path, f"{self.folder}/{self.name}")
        return self.name, self.shard, self.part, self.records, self.bytes, self.digest.hexdigest()

    def discard(self) -> None:
        self.out.close()
        self.store.delete_file(self.path)


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to): of pages with equal html of at least
    ``least_bytes`` bytes, all but the one with the largest id refer to it."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.where(F.octet_length(html) >= least_bytes).select("page_id", F.sha1(html).alias("digest"))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages")
    return digests.join(last, "digest").where(~F.col("refers_to").eqNullSafe(F.col("page_id"))).select("page_id", "digest", "refers_to")


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    ids_per_shard: int = 2048,
    file_bytes: int = 256 << 20,
    date: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to a new ``folder`` and return its manifest.

    The folder is a path or URI that executors share. Null html is an empty
    payload, a null url is left out, pages without an id come in a shard of
    their own; other columns are ignored. Repeated ids are all written. No
    pages give an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, open_file = [], None
        noted, revisits = None, {}  # of one page id, by digest
        try:
            for batch in batches:
                for shard, page_id, digest, refers_to, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if noted != page_id:
                        noted, revisits = page_id, {}
                    if digest is not None:
                        revisits[digest] = refers_to
                        continue
                    refers_to = revisits.get(hashlib.sha1((html or "").encode()).hexdigest()) if revisits else None
                    if open_file is None or shard != open_file.shard or open_file.bytes >= file_bytes:
                        part = 0
                        if open_file is not None:
                            part = open_file.part + 1 if shard == open_file.shard else 0
                            done.append(open_file.close())
                        open_file = ArchiveFile(folder, shard, part, date)
                    open_file.add(page_record(page_id, url, html, refers_to, date))
            if open_file is not None:
                done.append(open_file.close())
                open_file = None
        finally:
            if open_file is not None:
                open_file.discard()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "shard", "part", "records", "bytes", "sha256"), d, strict=True)) for d in done], pa.schema([("file", pa.string()), ("shard", pa.int64()), ("part", pa.int32()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    notes = find_revisits(pages, least_revisit_bytes)
    rows = pages.unionByName(notes, allowMissingColumns=True).withColumn("shard", F.floor(F.col("page_id") / ids_per_shard))
    # a page's notes come right before it, so the html moves once
    rows = rows.select("shard", "page_id", "digest", "refers_to", "url", "html").repartition("shard")
    ordered = rows.sortWithinPartitions("shard", "page_id", F.desc_nulls_last("digest"), "url", "html")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    reader, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(reader.decompress(chunk))
            chunk = b""
            if reader.eof:
                yield b"".join(parts)
                chunk, reader, parts = reader.unused_data, zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def parse_record(data: bytes) -> dict | None:
    """A page's record as a row; None for records that are no pages."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    if f"sha1:{base32_sha1(block)}" != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return {
        "page_id": page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": page_of(fields.get("WARC-Refers-To")),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of all files that the manifest of ``folder`` lists."""
    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for data in members(stream):
                        if (row := parse_record(data)) is not None:
                            rows.append(row)
                            size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # The names are few bytes, so without a count Spark would give them all to one task.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def archived_pages(spark, folder: str) -> DataFrame:
    """Write all pages as archives in the shared folder, read them back, and list the records."""
    target = fresh_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(spark, target).drop("payload", "url")
