"""Web pages in WARC archives: written with one gzip member per record, read back in sequence.

A payload that was stored before is not stored again: one record of each group of equal
payloads is a response, the others are revisits that refer to it. Responses and revisits carry
the HTTP header, so a revisit still tells the length of its payload.

The reader inflates a member piece by piece, takes exactly the bytes that Content-Length
announces, and checks the payload against its digest, so that memory does not grow with the
archive. Archives are read in parallel, one task for each.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import files
from claimwise.session import run_dir

CHUNK = 1 << 18
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """A record that is cut off, framed wrongly or does not match its digest."""


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{quote(record_id, safe='')}>" if record_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def record_bytes(record_id: str | None, url: str | None, payload: bytes, digest: str, date: str,
                 refers_to: str | None = None) -> bytes:
    """One WARC record, gzipped; a revisit if refers_to is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_urn(record_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=string.punctuation)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    z = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join((z.compress("\r\n".join(head).encode() + b"\r\n\r\n"), z.compress(block),
                     z.compress(b"\r\n\r\n"), z.flush()))


class _Member:
    """The bytes of one gzip member, inflated as they are asked for."""

    def __init__(self, stream, start: bytes):
        self._stream, self._in, self._out, self._z = stream, start, b"", zlib.decompressobj(31)

    def _more(self) -> bool:
        while not self._z.eof:
            data = self._in or self._stream.read(CHUNK)
            if not data:
                raise DamagedArchive("the archive ends inside a record")
            self._out += self._z.decompress(data, CHUNK)
            self._in = self._z.unconsumed_tail
            if self._out:
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while mark not in self._out:
            before = len(self._out)
            if not self._more() or len(self._out) == before:
                raise DamagedArchive("a record has no end of header")
        head, _, self._out = self._out.partition(mark)
        return head

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self._out and not self._more():
                raise DamagedArchive("a record is shorter than its Content-Length")
            piece, self._out = self._out[:n], self._out[n:]
            n -= len(piece)
            yield piece

    def close(self) -> bytes:
        """Check the end of the record and return the bytes after it."""
        while self._more_at_end():
            pass
        if self._out != b"\r\n\r\n":
            raise DamagedArchive("a record is longer than its Content-Length")
        return self._z.unused_data

    def _more_at_end(self) -> bool:
        return len(self._out) <= 4 and not self._z.eof and self._more()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _plain_id(urn: str | None) -> str | None:
    return unquote(urn[12:-1]) if urn and urn.startswith("<urn:record:") else urn


def read_records(stream, with_payload: bool = True) -> Iterator[dict]:
    """The records of an archive in order. Raises DamagedArchive where one is not whole.

    The payload of an HTTP record is what follows its header; that of any other record, such as
    warcinfo, is its whole block. A revisit has the length that its HTTP header names, or null. A
    record without a digest gets that of its payload, and none if it is a revisit; digests other
    than SHA-1 are passed on unchecked.
    """
    rest = stream.read(CHUNK)
    while rest:
        member = _Member(stream, rest)
        head = _fields(member.until(b"\r\n\r\n"))
        length, http = int(head["content-length"]), {}
        if length and head.get("content-type", "").startswith("application/http"):
            block = member.until(b"\r\n\r\n")
            http, length = _fields(block), length - len(block) - 4
            if length < 0:
                raise DamagedArchive("an HTTP header is longer than its record")
        digest, kept, size = hashlib.sha1(), [], 0
        for piece in member.take(length):
            digest.update(piece)
            size += len(piece)
            if with_payload:
                kept.append(piece)
        revisit, found = head["warc-type"] == "revisit", base64.b32encode(digest.digest()).decode()
        stated = head.get("warc-payload-digest", None if revisit else f"sha1:{found}")
        if not revisit and stated.startswith("sha1:") and stated != f"sha1:{found}":
            raise DamagedArchive(f"{head['warc-record-id']} does not match its digest")
        named = http.get("content-length")
        yield {"record_id": _plain_id(head["warc-record-id"]), "record_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"), "refers_to": _plain_id(head.get("warc-refers-to")),
               "payload_digest": stated and stated.removeprefix("sha1:"),
               "payload_bytes": size if not revisit else named and int(named),
               "payload": b"".join(kept) if with_payload and not revisit else None}
        rest = member.close() or stream.read(CHUNK)


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
               payload_col: str = "html", min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record per row into archives under folder; return the table of archives.

    Of the rows whose payloads are equal and have at least min_revisit_bytes bytes, the one with
    the largest id is the response and the others revisit it. A null payload is an empty one. A
    row without an id is a response under a random id, and so is every row that repeats the
    response's id. A null URL is left out of the record. An empty table gives no archive with
    records. date is the time of capture, by default now.

    The payloads are moved once, to meet the id to which they refer; a payload that fills a
    third of the table is split over tasks by adaptive execution.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    largest = (rows.where(F.octet_length("payload") >= min_revisit_bytes)
               .groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
               .select("digest", "first"))
    rows = rows.join(largest, "digest", "left").select(
        F.col("id").cast("string"), "url", "payload", "digest",
        F.when(F.col("id") != F.col("first"), F.col("first")).cast("string").alias("refers_to"))

    def write(batches):
        name, out, n = None, None, 0
        for batch in batches:
            if out is None:
                name, out = files.create(folder, ".warc.gz")
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(r[3])).decode()
                out.write(record_bytes(r[0], r[1], r[2], digest, date, r[4]))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [n]})

    return files.write_listed(rows, folder, write, "file string, records long")


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the table lists in `file`."""
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                        for n, t in (x.split() for x in RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                fs, path = files.locate(name)
                rows, size = [], 0
                with fs.open_input_stream(path) as stream:
                    for record in read_records(stream, with_payload):
                        rows.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.one_file_each(archives.select("file")).mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list what the archives hold, page by page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    archives = write_warc(pages, run_dir(spark, "warc"))
    return read_warc(archives, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri")
