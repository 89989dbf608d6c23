"""Archives give every page back, and repeated payloads are stored once."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from shelfprice.llm.warc import deduplicate_archives, page_records, parse, read_archives, write_archives

PAGES = [(1, "http://a/1", "<p>one</p>"), (5, "http://a/5", "<p>one</p>"), (3, None, "<p>one</p>"), (2, "http://a/ 2", "a\r\n\r\nWARC/1.1\r\n\r\n"),
         (4, "http://a/4", None), (6, "http://a/6", ""), (7, "u", "é" * 5000), (8, "u", "last\r\n\r\n"), (None, "u", "none"), (9, "u", "<P>one</P>")]


def test_round_trip_and_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    write_archives(page_records(pages), first)
    back = {r.page_id: r for r in read_archives(spark, first).collect()}
    assert {i: bytes(r.payload).decode() for i, r in back.items()} == {i: h or "" for i, _, h in PAGES}
    deduplicate_archives(spark, first, second)
    rows = {r.page_id: r for r in read_archives(spark, second).collect()}
    names = {r.record_id: i for i, r in rows.items()}
    assert {i: names[r.refers_to] for i, r in rows.items() if r.record_type == "revisit"} == {1: 5, 3: 5, 4: 6}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[page_id].payload_bytes == len(payload)
        assert bytes(rows[page_id].payload) == (b"" if rows[page_id].record_type == "revisit" else payload)
    third = str(tmp_path / "third")
    deduplicate_archives(spark, first, third, least_bytes=1)
    assert {r.page_id for r in read_archives(spark, third).where("record_type = 'revisit'").collect()} == {1, 3}


def test_no_pages(spark, tmp_path):
    write_archives(page_records(spark.createDataFrame([], "page_id long, url string, html string")), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def record(kind, block, **headers):
    """A record as other crawlers write it, made up for the test."""
    lines = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\n{lines}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_crawlers(spark, tmp_path):
    http, image = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", bytes(range(256))
    page = {"WARC_Target_URI": "http://b/", "Content_Type": "application/http; msgtype=response", "WARC_Date": "2024-05-06T07:08:09Z"}
    records = [record("warcinfo", b"software: x\r\n", WARC_Record_ID="<urn:i>", Content_Type="application/warc-fields"),
               record("request", b"GET / HTTP/1.1\r\n\r\n", WARC_Record_ID="<urn:q>", Content_Type="application/http; msgtype=request"),
               record("response", http + image, WARC_Record_ID="<urn:1>", WARC_IP_Address="192.0.2.1", **page),
               record("response", http + image, WARC_Record_ID="<urn:2>", **page),
               record("response", http, WARC_Record_ID="<urn:3>", **page)]
    folder = tmp_path / "other"
    folder.mkdir()
    (folder / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (folder / "plain.warc").write_bytes(record("response", b"<p>one</p>", WARC_Record_ID="<urn:4>", Content_Type="text/html"))
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    crawls = [str(tmp_path / "a"), str(tmp_path / "b")]
    for crawl in crawls:
        write_archives(page_records(pages, F.lit("2025-01-02 03:04:05")), crawl)
    target = str(tmp_path / "target")
    deduplicate_archives(spark, [str(folder), *crawls], target)
    deduplicate_archives(spark, target, target + "2")
    for result in (target, target + "2"):
        rows = {r.record_id: r for r in read_archives(spark, result).collect()}
        assert len(rows) == 6 + 2 * len(PAGES)
        assert rows["urn:i"].payload == b"software: x\r\n" and rows["urn:q"].record_type == "request"
        assert rows["urn:1"].record_type == "revisit" and rows["urn:1"].refers_to == "urn:2" and rows["urn:1"].http_head == http
        assert rows["urn:1"].refers_to_date == "2024-05-06T07:08:09Z" and "192.0.2.1" in rows["urn:1"].other_headers
        assert rows["urn:2"].payload == image and rows["urn:2"].http_head == http
        assert rows[rows["urn:4"].refers_to].page_id == 5 and rows[rows["urn:3"].refers_to].page_id == 6
        kept = [r for r in rows.values() if r.record_type == "response"]
        assert len({bytes(r.payload) for r in kept}) == len(kept) == 1 + len({h or "" for _, _, h in PAGES})
    for file in (tmp_path / "a").glob("part-*"):
        whole = file.read_bytes()
        assert whole == b"" or list(parse(whole))
        assert whole.count(b"\x1f\x8b\x08") >= len(list(parse(whole)))  # a member per record


def test_broken_archives_are_errors():
    whole = record("response", b"some text", WARC_Record_ID="<urn:1>")
    assert [r["payload"] for r in parse(whole * 2)] == [b"some text"] * 2 and list(parse(b"")) == []
    for broken in (whole[:-8], gzip.compress(whole)[:-12], b"no archive"):
        with pytest.raises((EOFError, ValueError)):
            list(parse(broken))


def test_records_beyond_one_member(spark, tmp_path):
    pages = spark.range(2).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.expr("repeat(concat('x', id), 9000000)").alias("html"))
    write_archives(page_records(pages), str(tmp_path / "long"))
    assert {(r.page_id, len(r.payload)) for r in read_archives(spark, str(tmp_path / "long")).collect()} == {(0, 18_000_000), (1, 18_000_000)}
