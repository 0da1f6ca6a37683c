"""Writes and reads web archives (WARC, one gzip member a record).

Every writing task makes one file.  A file counts once its task has succeeded:
the list of files is itself a stored table, so files of failed attempts are
never read.  Readers split files into byte ranges.  A task searches its range
for the first gzip magic whose member decodes to a WARC header and reads every
record that starts inside the range, also where it ends beyond.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.common import stored, table, work_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RANGE = 32 << 20  # bytes of an archive that one task reads
FILES = "path string, length long, records long"
RECORDS = ("record_type string, record_id string, url string, payload_digest string, refers_to string, "
           "payload_bytes long, payload binary, intact boolean")


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Adds refers_to: the largest key with the same payload, null for that row itself.

    Payloads of fewer than ``least_bytes`` bytes never refer.  Payloads are
    compared by SHA-256, in a table without them; only the rows that repeat
    one are joined back.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    keys = stored(pages.where(F.octet_length(body) >= least_bytes)
                  .select(F.col(key).alias("_key"), F.sha2(body, 256).alias("_same")), "payloads")
    last = keys.groupBy("_same").agg(F.max("_key").alias("refers_to"), F.count("*").alias("_n")).where("_n > 1")
    repeats = keys.join(last, "_same").where("_key != refers_to").select("_key", "refers_to").distinct()
    return pages.drop("refers_to").join(repeats, F.col(key) == F.col("_key"), "left").drop("_key")


def _record(key, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:record:{key}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str, url: str, payload: str) -> DataFrame:
    """Writes a record per row and returns the files written (path, length, records).

    Rows with refers_to become revisit records without the payload.  A null
    payload is empty; a null url leaves its header out.  ``folder`` is a path
    or URI that every worker can write to.
    """
    rows = pages.select(F.col(key).cast("string").alias("k"), F.col(url).alias("u"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("p"),
                        F.col("refers_to").cast("string").alias("r"))

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, length, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for b in batches:
            for k, u, p, r in zip(*b.columns):
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = gzip.compress(_record(k.as_py(), u.as_py(), p.as_py(), r.as_py(), date), 6, mtime=0)
                out.write(member)
                length, records = length + len(member), records + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "length": [length], "records": [records]})

    return stored(rows.mapInArrow(write, FILES), "archives")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of the archives under a path or glob, without reading them."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


class _Window:
    """Bytes of a file from a moving position on."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        new = self.file.read(CHUNK)
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.data, self.at = self.data[n:], self.at + n


def _member(window: _Window) -> tuple[bytes, int] | None:
    """(content, compressed length) of the record at the window's start; None
    if no whole gzip member with a WARC header starts there."""
    unpack, out, used, checked = zlib.decompressobj(31), [], 0, False
    while not unpack.eof:
        if used == len(window.data) and not window.more():
            return None
        piece = window.data[used:used + CHUNK] if checked else window.data[used:used + 512]
        used += len(piece)
        try:
            out.append(unpack.decompress(piece))
        except zlib.error:
            return None
        if not checked and sum(map(len, out)) >= 5:
            if not b"".join(out).startswith(b"WARC/"):
                return None
            checked = True
    content = b"".join(out)
    return (content, used - len(unpack.unused_data)) if content.startswith(b"WARC/") else None


def records_in_range(file, start: int, end: int):
    """Content of every record that starts in [start, end)."""
    window = _Window(file, start)
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.at >= end:
            return
        if member := _member(window):
            yield member[0]
            window.skip(member[1])
        else:
            window.skip(1)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(content: bytes) -> dict:
    """One record's columns.  payload_bytes is the full payload's length, also
    for revisits; intact tells whether a payload present has its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"), "payload_digest": digest, "refers_to": fields.get("warc-refers-to"),
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else payload, "intact": revisit or digest in (None, own)}


def read_archives(files: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """Records of the archives in ``files`` (path, length), read by byte range.

    Damaged members are passed over; the next sound record is found by its magic.
    """
    ranges = (files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))).alias("start"))
        .select("path", "start", F.least("length", F.col("start") + range_bytes).alias("end")))
    ranges = ranges.repartition(max(1, ranges.count()))

    def read(batches):
        schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
                            ("payload_digest", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("intact", pa.bool_())])
        for b in batches:
            for r in b.to_pylist():
                store, path = fs.FileSystem.from_uri(r["path"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for content in records_in_range(file, r["start"], r["end"]):
                        rows.append(parse(content))
                        size += len(content)
                        if size > 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archives every page, repeated payloads once, and reads the archives back."""
    pages = mark_revisits(table(spark, location, "pages").select("page_id", "url", "html"), "page_id", "html")
    files = write_archives(pages, work_dir(spark, "warc"), "page_id", "url", "html")

    def key(column: str):
        return F.regexp_extract(column, r"^<urn:record:(.*)>$", 1).cast("long")

    return read_archives(files).select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), key("refers_to")).alias("refers_to"))
