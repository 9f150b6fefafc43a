"""Write pages as WARC archives and read archives back, also damaged ones.

The writer stores each page as a ``response`` record. Pages with the same large
payload are stored once, and the others become ``revisit`` records that name it.
The reader takes plain and gzip-compressed archives. Where a record fails its
checks, it searches for the next version line or gzip member that begins a valid
record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.llm.scratch import written
from cinebias.session import shared_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_PIECE = 1 << 14
_END = b"\r\n\r\n"


def sha1_hex(name: str) -> str:
    """The hexadecimal SHA-1 of a digest header in base 32 or 16; empty if it is neither."""
    digest = name.removeprefix("sha1:")
    try:
        return base64.b32decode(digest).hex() if len(digest) == 32 else bytes.fromhex(digest).hex()
    except ValueError:
        return ""


def write_archives(pages: DataFrame, path: str, min_shared_bytes: int = 1000, pages_per_file: int = 2000, file_bytes: int = 1 << 28) -> None:
    """Write one WARC/1.1 record for each row (page_id, url, html) to files in ``path``.

    The payload is the html in UTF-8, empty if null. Of equal payloads of at least
    ``min_shared_bytes`` bytes the one with the largest page_id is a response and
    the rest revisit it. Rows without a page_id are always responses. Repeated rows
    give repeated records; further columns are ignored. Large pages go to files of
    their own with fewer pages, so that a file has about ``file_bytes`` at most
    unless a single page is larger.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    shared = written(rows.where((F.col("size") >= min_shared_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
                     .agg(F.max("page_id").alias("first"), F.min("page_id").alias("last")).where("first <> last").select(F.col("digest").alias("of"), "first"), "shared-payloads")
    rows = rows.join(shared, (F.col("digest") == F.col("of")) & (F.col("page_id") < F.col("first")), "left")
    revisit = F.col("first").isNotNull()

    name = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    lines = lambda *parts: F.concat_ws("\r\n", *[F.lit(p) if isinstance(p, str) else p for p in parts])
    head = lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "size"), "", "")
    block = F.when(revisit, head).otherwise(F.concat(head, "html"))
    record = lines("WARC/1.1", F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
                   F.concat(F.lit("WARC-Record-ID: "), name(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
                   F.concat(F.lit("WARC-Target-URI: "), "url"), "WARC-Date: 1970-01-01T00:00:00Z",
                   F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
                   F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first").cast("string")))),
                   F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")), "Content-Type: application/http; msgtype=response",
                   F.concat(F.lit("Content-Length: "), F.octet_length(block)), "", block)
    # The text writer stores the strings byte by byte and ends each with the blank lines that end a record.
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + F.coalesce(F.octet_length("url"), F.lit(0))
    largest = pages.agg(F.max(size)).first()[0] or 0
    low, high = -1, max(1, file_bytes // pages_per_file)
    while low < largest:
        part = rows if low < 0 and high >= largest else rows.where((size > low) & (size <= high))
        part.select(record).write.mode("errorifexists" if low < 0 else "append").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", min(pages_per_file, max(1, file_bytes // high))).text(path)
        low, high = high, high * 16


@dataclass
class Record:
    """One WARC record; ``start`` and ``end`` are its place in the file as stored."""

    start: int
    end: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""

    def payload(self) -> tuple[dict[str, str], bytes]:
        """The HTTP headers and body of an http block, else no headers and the whole block."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, body = self.block.partition(_END)
        return _headers(head.partition(b"\r\n")[2]), body


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if line)
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _plain_record(data: bytes, at: int) -> Record | str:
    """The record at a position, or why there is none."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    head_end = data.find(_END, version.end() - 2)
    if head_end < 0:
        return "headers don't end"
    headers = _headers(data[version.end():head_end])
    length = headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return "no length"
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != _END:
        return "length doesn't meet the record's end"
    record = Record(at, end + 4, headers, data[start:end])
    digest = headers.get("warc-payload-digest", "")
    if digest.startswith("sha1:") and headers.get("warc-type") != "revisit":
        if sha1_hex(digest) != hashlib.sha1(record.payload()[1]).hexdigest():
            return "digest differs"
    return record


def _member(data: bytes, at: int) -> list[Record | tuple[int, int, str]] | str:
    """The records and gaps in the gzip member at a position, each with the member's place, or why there is no record."""
    unzip, view, end, plain = zlib.decompressobj(31), memoryview(data), at, []
    try:
        while not unzip.eof and end < len(data):  # in pieces, as the unzipper copies what follows the member
            plain.append(unzip.decompress(view[end:end + _PIECE]))
            end = min(len(data), end + _PIECE)
    except zlib.error as error:
        return f"gzip: {error}"
    if not unzip.eof:
        return "gzip member doesn't end"
    end -= len(unzip.unused_data)
    found = list(salvage(b"".join(plain), packed=False))
    if not any(isinstance(x, Record) for x in found):
        return found[0][2] if found else "gzip member is empty"
    return [replace(x, start=at, end=end) if isinstance(x, Record) else (at, end, x[2]) for x in found]


def salvage(data: bytes, packed: bool = True) -> Iterator[Record | tuple[int, int, str]]:
    """All valid records of an archive, and (start, end, reason) for the bytes between them.

    Gzip members are unpacked if ``packed``, and may hold any number of records.
    """
    at, bad, reason = 0, None, ""
    while at < len(data):
        record = _member(data, at) if packed and data[at:at + 2] == b"\x1f\x8b" else _plain_record(data, at)
        if not isinstance(record, str):
            if bad is not None:
                yield bad, at, reason
                bad = None
            found = record if isinstance(record, list) else [record]
            yield from found
            at = next(x.end for x in found if isinstance(x, Record))
        else:
            if bad is None:
                bad, reason = at, record
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
    if bad is not None:
        yield bad, len(data), reason


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap of the archives in ``path``, one file at a time.

    Columns: path, start and end (bytes), ``gap`` (why these bytes were passed
    over, null for a record), record_type, record_id, url, refers_to, payload,
    payload_bytes and payload_digest (hexadecimal SHA-1, both of the full payload,
    also for a revisit). A file must fit into a task's memory.
    """
    schema = ("path STRING, start LONG, end LONG, gap STRING, record_type STRING, record_id STRING, url STRING, refers_to STRING, payload BINARY, payload_bytes LONG, payload_digest STRING")
    names = [c.split()[0] for c in schema.split(", ")]

    def row(file: str, found) -> dict:
        if not isinstance(found, Record):
            return dict(zip(names, (file, *found)))
        http, body = found.payload()
        digest = found.headers.get("warc-payload-digest", "")
        revisit = found.headers.get("warc-type") == "revisit"
        full = http.get("content-length", "") if revisit else ""
        return {"path": file, "start": found.start, "end": found.end, "record_type": found.headers.get("warc-type"), "record_id": found.headers.get("warc-record-id"),
                "url": found.headers.get("warc-target-uri"), "refers_to": found.headers.get("warc-refers-to"), "payload": None if revisit else body,
                "payload_bytes": int(full) if full.isdigit() else len(body),
                "payload_digest": sha1_hex(digest) if revisit and digest.startswith("sha1:") else hashlib.sha1(body).hexdigest()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n in ("start", "end", "payload_bytes") else pa.string()) for n in names])
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(row(file.as_py(), found))
                    size += len(rows[-1].get("payload") or b"")
                    if size > 4_000_000 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = f"{shared_dir(spark)}/corpus-scratch/{uuid.uuid4().hex}-archives"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_archives(spark, path).where("gap is null").select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
