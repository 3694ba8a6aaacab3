import gzip
import hashlib
import io

import pytest

from claimwise.llm import warc
from claimwise.session import run_dir

PAGES = [(1, "http://a/ü", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "é" * 300_000),
         (None, "http://e", "no id")]


def test_round_trip_and_revisits(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r.record_id: r for r in warc.read_warc(warc.write_warc(pages, run_dir(spark, "warc"))).collect()}
    assert len(got) == len(PAGES)
    assert (got["1"].record_type, got["1"].refers_to, got["1"].payload) == ("revisit", "2", None)
    assert (got["3"].record_type, got["3"].refers_to) == ("revisit", "4") and got["1"].payload_bytes == 11
    assert got["5"].payload.decode() == "é" * 300_000 and got["2"].record_type == "response"
    assert warc.read_warc(warc.write_warc(pages.limit(0), run_dir(spark, "warc"))).count() == 0


def test_small_payloads_are_stored_each_time(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = warc.read_warc(warc.write_warc(pages, run_dir(spark, "warc"), min_revisit_bytes=12))
    assert got.where("record_type = 'revisit'").count() == 0


def test_damaged_archives_are_refused():
    digest = warc.base64.b32encode(hashlib.sha1(b"text").digest()).decode()
    whole = warc.record_bytes("1", "http://a", b"text", digest, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(whole * 3))] == [b"text"] * 3
    other = gzip.compress(gzip.decompress(whole).replace(b"text\r\n", b"tex!\r\n"))  # a payload changed for the test
    for data in (whole[:-20], whole + whole[:30], other):
        with pytest.raises(warc.DamagedArchive):
            list(warc.read_records(io.BytesIO(data)))


def test_records_of_other_writers():
    """Records made up for the test, with fewer headers than this library writes."""
    def record(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", f"Content-Length: {len(block)}", *more]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    archive = (record("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields")
               + record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody", http)
               + record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody", http, "WARC-Payload-Digest: md5:x")
               + record("revisit", b"", http))
    got = list(warc.read_records(io.BytesIO(archive)))
    assert [(r["record_type"], r["payload"], r["payload_bytes"]) for r in got] == [
        ("warcinfo", b"software: x\r\n", 13), ("response", b"body", 4), ("response", b"body", 4), ("revisit", None, None)]
    assert got[1]["payload_digest"] == warc.base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    assert got[2]["payload_digest"] == "md5:x" and got[3]["payload_digest"] is None
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(record("response", b"HTTP/1.1 200 OK", http))))
