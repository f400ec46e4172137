"""Pages come back from archives as they went in."""

import hashlib

from pyspark.sql import functions as F
from starweave.llm.warc import RECORD, read_pages, read_records, reassembled, write_archives

PAGE = "page_id long, url string, html string"


def test_round_trip_with_copies_and_long_pages(spark):
    long_page, copy = "<p>é</p>" * 30_000, "<b>copy</b>" * 200
    pages = [
        (1, "http://a.example/ü?q=1\r\nX: y", long_page),
        (2, None, copy),
        (3, "http://b.example/", copy),
        (5, "http://b.example/", copy),
        (5, "http://b.example/", copy),
        (6, "", None),
        (7, "x", ""),
        (8, "x", "short"),
        (9, "x", "short"),
        (None, "x", "no number"),
    ]
    files = write_archives(spark.createDataFrame(pages, PAGE))
    got = read_pages(files).collect()
    expected = [(p, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for p, _, h in pages]
    key = lambda row: (row[0] is None, row)
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest) for r in got], key=key) == sorted(expected, key=key)
    assert sorted((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == [(2, 5), (3, 5), (5, 5)]
    assert all(r.complete for r in got)
    assert [r.payload.decode() for r in got if r.page_id == 1] == [long_page]
    assert read_records(files).filter("record_type = 'continuation'").count() > 10


def test_segments_are_ordered_and_checked(spark):
    rows = [
        ("continuation", "c2", "r1", 3, 6, None, None, None, b"ef"),
        ("response", "r1", None, 1, None, None, "d", "u", b"ab"),
        ("continuation", "c1", "r1", 2, None, None, None, None, b"cd"),
        ("continuation", "c1", "r1", 2, None, None, None, None, b"cd"),  # stored twice
        ("response", "r2", None, 1, None, None, None, None, b"ab"),
        ("continuation", "c4", "r2", 3, 6, None, None, None, b"ef"),  # its second segment is missing
    ]
    whole = reassembled(spark.createDataFrame(rows, RECORD)).select("record_id", "block", "complete", "record_type")
    got = {r.record_id: (bytes(r.block), r.complete, r.record_type) for r in whole.collect()}
    assert got == {"r1": (b"abcdef", True, "response"), "r2": (b"abef", False, "response")}


def test_no_pages(spark):
    assert read_pages(write_archives(spark.createDataFrame([], PAGE))).select(F.count("*")).first()[0] == 0


def test_large_page_ids_next_to_a_null(spark):
    html = "<p>" + "x" * 2000
    rows = [(2**60 + 1, "http://a/", html), (2**60 + 3, "http://b/", html), (None, "http://c/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {(r.page_id, r.refers_to) for r in read_pages(write_archives(pages)).collect()}
    assert found == {(2**60 + 1, 2**60 + 3), (2**60 + 3, None), (None, None)}
