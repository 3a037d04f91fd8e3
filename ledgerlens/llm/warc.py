"""Web archives (WARC 1.1) with a two-level capture index.

Pages are written as records, each a gzip member of its own, so that any record can be
read by its byte range.  The index sorts captures by URL with the host reversed
(``org,example,www)/path``) into compressed blocks; a sparse directory keeps the first
and last key and the byte range of every block.  A lookup searches the directory by
bisection, then reads one block and one record.

All files go to a folder that driver and executors share, by any file system that
Arrow knows.  A task that is run again writes new files; the tables of records and
blocks name those of the attempt that counted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.urls import host_of

#: Payloads below this many bytes are always written in full.
LEAST_SHARED = 1000

#: An archive file is closed beyond this size; captures per index block.
FILE_BYTES, BLOCK_LINES = 1 << 30, 1000

CAPTURES = "key string, file string, offset long, size long"
BLOCKS = "first string, last string, file string, offset long, size long, captures long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def capture_key(url: Column) -> Column:
    """The URL with its host reversed and without its scheme, so that a domain's pages sort together; null: empty."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(host, F.lit(")"), rest), F.lit(""))


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response, or of a revisit that leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + html
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """A record as a row of RECORDS.  The digest of a response is computed from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    stated = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_bytes": int(http.rpartition(b": ")[2]),
        "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(), "payload": None if revisit else payload,
    }


class _Files:
    """Appends to files of a shared folder, a new one whenever the last is full."""

    def __init__(self, folder: str, suffix: str) -> None:
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.system.create_dir(self.folder, recursive=True)
        self.base, self.suffix, self.out, self.offset = folder, suffix, None, 0

    def append(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None or self.offset >= FILE_BYTES:
            self.close()
            self.name = f"{uuid.uuid4().hex}{self.suffix}"
            self.out, self.offset = self.system.open_output_stream(f"{self.folder}/{self.name}", compression=None), 0
        self.out.write(data)
        self.offset += len(data)
        return f"{self.base}/{self.name}", self.offset - len(data), len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


class _Ranges:
    """Reads byte ranges; the last file stays open."""

    def __init__(self) -> None:
        self.name, self.file = None, None

    def read(self, name: str, offset: int, size: int) -> bytes:
        if name != self.name:
            system, path = fs.FileSystem.from_uri(name)
            self.name, self.file = name, system.open_input_file(path)
        return self.file.read_at(size, offset)


def _write_records(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, ".warc.gz")
        for batch in batches:
            rows = []
            for key, page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append((key, *files.append(gzip.compress(record(page_id, url, html, digest, refers_to, date), 4, mtime=0))))
            if rows:
                yield pa.record_batch([*map(pa.array, zip(*rows, strict=True))], ["key", "file", "offset", "size"])
        files.close()
    return write


def _write_blocks(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(folder, ".cdx.gz")
        held: list[tuple] = []

        def block(lines: list[tuple]) -> pa.RecordBatch:
            text = "".join(json.dumps(line, ensure_ascii=False) + "\n" for line in lines)
            place = files.append(gzip.compress(text.encode(), mtime=0))
            return pa.RecordBatch.from_pylist([dict(zip(
                ("first", "last", "file", "offset", "size", "captures"), (lines[0][0], lines[-1][0], *place, len(lines)), strict=True))])

        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(held) >= BLOCK_LINES:
                yield block(held[:BLOCK_LINES])
                held = held[BLOCK_LINES:]
        if held:
            yield block(held)
        files.close()
    return write


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record below ``folder``, a new
    folder that all executors share, and index them.

    The payload is the html in UTF-8, empty for null.  Of records with equal payloads of
    LEAST_SHARED bytes or more, that with the largest page_id is a response and others
    are revisits of it; rows that repeat that page_id, and rows without an id, are
    responses too.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    shared = rows.where(F.length("html") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original")
    refers_to = F.when(F.col("page_id") < F.col("original"), F.col("original"))
    (rows.join(shared, "digest", "left")
     .select(capture_key(F.col("url")).alias("key"), "page_id", "url", "html", "digest", refers_to.alias("refers_to"))
     .mapInArrow(_write_records(f"{folder}/archive", date), CAPTURES).write.parquet(f"{folder}/captures"))
    captures = pages.sparkSession.read.parquet(f"{folder}/captures")
    (captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
     .mapInArrow(_write_blocks(f"{folder}/index"), BLOCKS).write.parquet(f"{folder}/directory"))


def _captures(batch: pa.RecordBatch, ranges: _Ranges, wanted: list[str] | None) -> Iterator[tuple]:
    """The captures of a batch of directory rows; of the ``wanted`` keys, ascending, only theirs."""
    for row in batch.to_pylist():
        if wanted is not None and bisect_left(wanted, row["first"]) == bisect_right(wanted, row["last"]):
            continue
        lines = [json.loads(x) for x in gzip.decompress(ranges.read(row["file"], row["offset"], row["size"])).splitlines()]
        if wanted is None:
            yield from lines
            continue
        keys = [line[0] for line in lines]
        for key in wanted[bisect_left(wanted, row["first"]) : bisect_right(wanted, row["last"])]:
            yield from lines[bisect_left(keys, key) : bisect_right(keys, key)]


def _find(wanted: list[str] | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = _Ranges()
        for batch in batches:
            if rows := list(_captures(batch, ranges, wanted)):
                yield pa.record_batch([*map(pa.array, zip(*rows, strict=True))], ["key", "file", "offset", "size"])
    return find


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = _Ranges()
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for part in range(0, batch.num_rows, 200):
            places = zip(*(c.to_pylist() for c in batch.slice(part, 200).select(["file", "offset", "size"]).columns), strict=True)
            yield pa.RecordBatch.from_pylist([parse(gzip.decompress(ranges.read(*place))) for place in places], schema=kind)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that the index knows, by range reads in file order; a revisit has no payload."""
    captures = spark.read.parquet(f"{folder}/directory").mapInArrow(_find(None), CAPTURES)
    stretch = F.floor(F.col("offset") / (32 << 20))
    return captures.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInArrow(_read_records, RECORDS)


def look_up(spark: SparkSession, folder: str, urls: list[str]) -> DataFrame:
    """The records of some URLs (http and https are one).  Each part of the directory is
    searched by bisection; only blocks that can hold a URL are read."""
    asked = spark.createDataFrame([(u,) for u in urls], "url string").select(capture_key(F.col("url"))).distinct()
    wanted = sorted(r[0] for r in asked.collect())
    return spark.read.parquet(f"{folder}/directory").mapInArrow(_find(wanted), CAPTURES).mapInArrow(_read_records, RECORDS)
