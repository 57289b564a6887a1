"""WARC archives: written by tasks as one gzip member per record, read back in byte ranges.

A reader task owns the records that start inside its range. It looks for gzip's first bytes, and
since those also turn up inside compressed data, it takes a place for a record only if the bytes
there inflate to a WARC header. Archives of any size are thus read by many tasks without an index.

Files are opened through ``pyarrow.fs``, which covers local and mounted folders and the usual
object stores.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.llm.common import saved, table
from pixelfold.session import arrow_map, fresh_dir

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
READ_BYTES = 1 << 20
RECORD_ID = "urn:x-page:"
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
RECORD_ARROW = pa.schema([(n, t) for n, t in zip(
    ("record_id", "record_type", "target_uri", "payload_digest", "payload_bytes", "refers_to", "payload"),
    (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()))])


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def record_bytes(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, whose Content-Length is that of
    the payload it leaves out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}" if m[0] != "%" else "%", uri)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def archive_writer(folder: str, date: str):
    """Writes the rows of a task to one archive and returns its name, bytes and records. The name is
    new for every attempt, so what a lost or repeated attempt leaves behind is never listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = out = None
        size = n = 0
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, path = opened(uri)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                data = record_bytes(row["record_id"], row["uri"], row["payload"], digest, row["refers_to"], date)
                out.write(data)
                size, n = size + len(data), n + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "bytes": [size], "records": [n]}, pa.schema([("file", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))

    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``page_id, url, html`` as archives below ``folder`` and returns the list of files.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest ``page_id`` is
    written in full and the others refer to it. Repeated rows of that page are all written in full,
    as are pages without an id whose payload no page with an id shares. A null html is an empty
    payload.
    """
    rows = pages.select("page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (
        rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("full"), F.count("*").alias("n"))
        .filter("n > 1").select(F.col("digest").alias("same"), "full")
    )
    name = lambda c: F.concat(F.lit(RECORD_ID), F.coalesce(c.cast("string"), F.lit("")))
    is_copy = F.col("full").isNotNull() & ~F.col("full").eqNullSafe(F.col("page_id"))
    rows = rows.join(shared, F.col("digest") == F.col("same"), "left").select(
        name(F.col("page_id")).alias("record_id"), "uri", "payload", "digest", F.when(is_copy, name(F.col("full"))).alias("refers_to")
    )
    return saved(arrow_map(rows, archive_writer(folder, date), "file string, bytes long, records long"), "warc-files")


class Source:
    """Reads any part of a file through one buffer."""

    def __init__(self, uri: str):
        store, path = opened(uri)
        self.file, self.start, self.data = store.open_input_file(path), 0, b""
        self.size = self.file.size()

    def part(self, at: int, size: int) -> bytes:
        size = max(0, min(size, self.size - at))
        if not self.start <= at <= at + size <= self.start + len(self.data):
            self.start, self.data = at, self.file.read_at(max(size, READ_BYTES), at)
        return self.data[at - self.start : at - self.start + size]


def is_record(source: Source, at: int) -> bool:
    try:
        return zlib.decompressobj(31).decompress(source.part(at, 4096), 5) == b"WARC/"
    except zlib.error:
        return False


def next_record(source: Source, at: int, end: int) -> int | None:
    """The first record that starts in [at, end)."""
    while at < end:
        part = source.part(at, min(READ_BYTES, end - at + len(GZIP_MAGIC) - 1))
        found = part.find(GZIP_MAGIC)
        if found < 0:
            if len(part) < len(GZIP_MAGIC):
                return None
            at += len(part) - len(GZIP_MAGIC) + 1
        elif is_record(source, at + found):
            return at + found
        else:
            at += found + 1
    return None


def inflate(source: Source, at: int) -> tuple[bytes, int]:
    """The member at a place, and where it ends. A member that breaks off is an error."""
    unpack, out = zlib.decompressobj(31), []
    while not unpack.eof:
        part = source.part(at, 1 << 16)
        if not part:
            raise EOFError(f"a record breaks off at byte {at}")
        out.append(unpack.decompress(part))
        at += len(part) - len(unpack.unused_data)
    return b"".join(out), at


def parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields["content-length"])]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
    bare = lambda k: fields[k].strip("<>") if k in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": len(block) if size is None else size, "refers_to": bare("warc-refers-to"), "payload": block,
    }


def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for job in batch.to_pylist():
            source, rows, held = Source(job["file"]), [], 0
            at = next_record(source, job["start"], job["end"])
            while at is not None:
                data, at = inflate(source, at)
                rows.append(parsed(data))
                held += len(data)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
                    rows, held = [], 0
                at = next_record(source, at, job["end"])
            yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of archives listed with ``file`` and ``bytes``, whoever wrote them."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.select("file", "bytes", start.alias("start")).select("file", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    n = ranges.count()
    return arrow_map(ranges.repartition(max(1, n)), read_ranges, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reads the archives back: payload size and digest, and for pages whose
    content another page holds, which one."""
    files = write_archives(table(spark, folder, "pages"), fresh_dir(spark, "warc"))
    number = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read_archives(files).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", number(F.col("refers_to")).alias("refers_to")
    )
