"""Round trips through WARC files."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fiscalflow.llm.web_archive import archive_index, chunked, http_payload, read_archives, write_archives


def test_round_trip_with_segments_and_revisits(spark, tmp_path):
    rng = random.Random(2)
    bodies = ["".join(rng.choice("abé\r\n<>0ß") for _ in range(n)) for n in (0, 1, 99, 100, 5000, 20000, 70000)] + ["WARC/1.1\r\n\r\n" * 50, None]
    pages = [(i, rng.choice(["http://a/é b", None, "http://x\r\ny"]), bodies[i % len(bodies)]) for i in range(60)] + [(None, "http://null", bodies[4])]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "'x' as digest", "1 as record_id").repartition(4)
    path = str(tmp_path / "archive")
    write_archives(table, path, segment_bytes=3000)
    found = read_archives(spark, path).collect()
    assert len(found) == len(pages)
    first = {}
    for page, _, body in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        first.setdefault(body or "", page)
    ids = {r["record_id"].split(":")[2]: r for r in found}
    for page, _, body in pages:
        r, raw = ids["" if page is None else str(page)], (body or "").encode()
        assert r["digest"] == "sha256:" + hashlib.sha256(raw).hexdigest()
        if len(raw) >= 100 and first[body] != page:
            assert r["type"] == "revisit" and r["refers_to"].split(":")[2] == str(first[body]) and bytes(r["payload"]) == b""
        else:
            assert r["type"] == "response" and r["refers_to"] is None and bytes(r["payload"]) == raw


def test_a_lost_segment_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x" * 10000), (2, "http://b", "y")], "page_id bigint, url string, html string")
    path = str(tmp_path / "archive")
    write_archives(pages, path, segment_bytes=3000)
    text = spark.read.option("lineSep", "WARC/1.1\r\n").text(path).filter((F.col("value") != "") & ~F.col("value").contains("Segment-Number: 2"))
    broken = str(tmp_path / "broken")
    text.select(F.concat(F.lit("WARC/1.1\r\n"), F.expr("rtrim('\r\n', value)"))).write.option("lineSep", "\r\n\r\n").text(broken)
    assert {r["record_id"].split(":")[2]: r["payload"] for r in read_archives(spark, broken).collect()} == {"1": None, "2": b"y"}


def test_chunked_framing():
    for n in (0, 1, 8191, 8192, 30000):
        assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(b"z" * n)) == b"z" * n
    with pytest.raises(ValueError):
        http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabcd\r\n0\r\n\r\n")


def test_index_has_a_line_for_every_page(spark):
    """Repeated rows, short and long payloads, and one that needs several segments."""
    pages = [(1, "http://a", "x" * 200), (1, "http://a", "x" * 200), (2, "http://b", "x" * 200), (2, "http://b", "x" * 200), (3, "http://c", "short"), (4, "http://d", None), (5, "http://e", "é" * 50_000), (5, "http://e", "é" * 50_000)]
    found = archive_index(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    expected = []
    for page, _, body in pages:
        raw = (body or "").encode()
        expected.append((page, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if page == 2 else "response", 1 if page == 2 else None))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_index_of_no_pages(spark):
    assert archive_index(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
