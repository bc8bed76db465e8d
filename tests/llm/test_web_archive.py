"""Archives: exact round trips through segments and chunks; all pages are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from paysentry.llm import web_archive
from paysentry.llm.web_archive import payload_of, read_pages, read_records, transfer, write_archive

LONG = "".join(random.Random(4).choices("abc é日\r\n", k=1_500_000))
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (3, None, None), (4, "http://c.example/", ""),
         (5, "http://d.example/\r\nX: y", "body\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
         (6, "http://long.example/", LONG), (7, "http://long.example/copy", LONG), (8, "http://longer.example/", LONG + LONG),
         (None, "http://none.example/", "<p>one</p>"), (None, "http://none.example/2", "only here")]


def _kept(spark, path):
    return read_pages(read_records(spark, path)).collect()


def test_pages_come_back(spark, scratch):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    write_archive(pages.repartition(3), f"{scratch}/archive")
    rows = _kept(spark, f"{scratch}/archive")
    assert len(rows) == len(PAGES)
    names = {r.record_id: r.page_id for r in rows}
    texts = {(i, u and " ".join(u.split())): (t or "").encode() for i, u, t in PAGES}
    for r in rows:
        text = texts[r.page_id, r.url]
        same = [i for i, _, t in PAGES if (t or "").encode() == text]
        first = min((i for i in same if i is not None), default=None)
        assert r.digest == "sha1:" + base64.b32encode(hashlib.sha1(text).digest()).decode()
        if r.page_id == first:
            assert (r.warc_type, bytes(r.payload), r.refers_to) == ("response", text, None)
        else:
            assert (r.warc_type, r.payload, names[r.refers_to]) == ("revisit", None, first)


def test_equal_rows_and_small_payloads(spark, scratch):
    rows = [(1, "u", LONG), (1, "u", LONG), (2, "u", "tiny"), (3, "u", "tiny")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive", least_revisit=10)
    found = sorted((r.page_id, r.warc_type, len(r.payload)) for r in _kept(spark, f"{scratch}/archive"))
    size = len(LONG.encode())
    assert found == [(1, "response", size), (1, "response", size), (2, "response", 4), (3, "response", 4)]


def test_many_small_records(spark, scratch):
    """Record ends fall on the ends of read buffers in every way."""
    text = F.concat(F.repeat(F.lit("x"), (F.col("id") % 37).cast("int")), F.col("id").cast("string"))
    pages = spark.range(60_000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), text.alias("html")).coalesce(1)
    write_archive(pages, f"{scratch}/archive")
    assert read_records(spark, f"{scratch}/archive").count() == 60_000


def test_no_pages(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/archive")
    assert _kept(spark, f"{scratch}/archive") == []


def test_incomplete_records_have_no_payload(spark, scratch):
    write_archive(spark.createDataFrame([(1, "u", LONG + LONG)], "page_id long, url string, html string"), f"{scratch}/archive")
    records = read_records(spark, f"{scratch}/archive")
    last = records.agg(F.max("segment")).first()[0]
    assert last > 2
    for lost in (2, last):
        assert [r.payload for r in read_pages(records.where(F.coalesce("segment", F.lit(0)) != lost)).collect()] == [None]


def test_archives_of_other_writers(spark, scratch):
    """One gzip member for each record, and other records between the pages."""
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo",
               b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 27\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nhi"]
    os.makedirs(f"{scratch}/archive")
    with open(f"{scratch}/archive/other.warc.gz", "wb") as out:
        out.writelines(gzip.compress(r + b"\r\n\r\n") for r in records * 2)
    assert [bytes(r.payload) for r in _kept(spark, f"{scratch}/archive")] == [b"hi", b"hi"]


def test_chunks():
    for size in (0, 1, web_archive.CHUNK, web_archive.CHUNK * 2 + 5):
        payload = os.urandom(size)
        assert payload_of(transfer(payload)) == payload
    head = b"HTTP/1.1 200 OK\r\ntransfer-encoding:  Chunked\r\n\r\n"
    assert payload_of(head + b"3;name=value\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert payload_of(head + b"zz\r\nabc") is None and payload_of(head + b"9\r\nabc\r\n0\r\n\r\n") is None
