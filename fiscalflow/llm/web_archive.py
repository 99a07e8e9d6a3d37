"""Writes pages as WARC files and reads such files back.

Long records are split into segments; reading groups the continuation records
by the record they began with, puts them in order, checks the total length and
decodes the chunked transfer framing. A page that repeats the payload of
another is stored as a short revisit record.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalflow.session import scratch_path, stored

END = "\r\n\r\n"
CHUNK = 8192
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_RECORD = "record_id string, type string, refers_to string, uri string, digest string, origin string, segment int, total bigint, block binary"


def _headed(first: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = [first, *[f"{k}: {v}" for k, v in fields.items() if v is not None]]
    return "\r\n".join(lines).encode() + END.encode() + block


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP chunked transfer framing."""
    parts = [b"%x\r\n%s\r\n" % (len(part), part) for part in (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))]
    return b"".join([*parts, b"0\r\n\r\n"])


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, without its headers and any chunked framing."""
    head, _, body = block.partition(END.encode())
    if not re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head):
        return body
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _records(segment_bytes: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The WARC records of pages: one each, or several segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                revisit = page["refers_to"] is not None
                framing = {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": None if revisit else "chunked"}
                block = _headed("HTTP/1.1 200 OK", framing, b"" if revisit else chunked(page["payload"]))
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                out = []
                for k, part in enumerate(parts, 1):
                    name = page["record_id"] if k == 1 else f"{page['record_id']}/{k}"
                    fields = {
                        "WARC-Type": ("revisit" if revisit else "response") if k == 1 else "continuation",
                        "WARC-Record-ID": f"<{name}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": None if page["uri"] is None else _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", page["uri"]),
                        "WARC-Payload-Digest": f"sha256:{page['digest']}" if k == 1 else None,
                        "WARC-Refers-To": f"<{page['refers_to']}>" if revisit else None,
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                        "WARC-Segment-Number": k if len(parts) > 1 else None,
                        "WARC-Segment-Origin-ID": f"<{page['record_id']}>" if k > 1 else None,
                        "WARC-Segment-Total-Length": len(block) if k == len(parts) > 1 else None,
                        "Content-Type": "application/http; msgtype=response" if k == 1 else None,
                        "Content-Length": len(part),
                    }
                    out.append(_headed("WARC/1.1", fields, part))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    return run


def identified_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """(id, uri, payload, digest, record_id) of every page; the record ID depends on nothing but the row itself."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("uri"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    return rows.withColumn("record_id", F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.hex(F.xxhash64("id", "uri", "digest"))))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_bytes: int = 100, segment_bytes: int = 32_768, records_per_file: int = 8_000) -> None:
    """Write every row of ``pages`` to gzipped WARC files in the new folder ``path``.

    Of pages with an equal payload of at least ``revisit_bytes``, the one with
    the smallest ID keeps it and the others refer to it. A null payload is
    empty; a null ID comes after all others. Rows that repeat a page are
    written as often, under one record ID. A file holds at most
    ``records_per_file`` records of ``segment_bytes`` each, which a reader has
    to keep in memory at once.
    """
    rows = identified_pages(pages, id_col, url_col, payload_col)
    long = rows.filter(F.octet_length("payload") >= revisit_bytes)
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "record_id"))
    repeated = long.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", F.col("first.record_id").alias("first"))
    rows = rows.join(stored(repeated, "repeated-payloads"), "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.select("record_id", "uri", "payload", "digest", "refers_to").mapInArrow(_records(segment_bytes, date), "record binary")
    # The text writer puts the blank lines that end a record after each row.
    records.select(F.col("record").cast("string")).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of each record of an uncompressed WARC stream."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("the last record is cut off")
        yield headers, block


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORD.split(", ")]
    types = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        for content in batch.column("content"):
            raw = content.as_py()
            rows, held = [], 0
            for h, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(raw)) if raw[:2] == b"\x1f\x8b" else io.BytesIO(raw)):
                bare = lambda name, h=h: h[name].strip("<>") if name in h else None
                number, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
                origin = bare("warc-segment-origin-id") or (bare("warc-record-id") if number else None)
                rows.append((bare("warc-record-id"), h["warc-type"], bare("warc-refers-to"), h.get("warc-target-uri"), h.get("warc-payload-digest"), origin, number and int(number), total and int(total), block))
                held += len(block)
                if held > 8_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)


def _join_segments(table: pa.Table) -> pa.Table:
    """One record from its segments; an incomplete one gets a null block."""
    parts = {r["segment"]: r for r in table.to_pylist()}
    block = b"".join(parts[k]["block"] for k in sorted(parts))
    total = next((r["total"] for r in parts.values() if r["total"] is not None), None)
    whole = sorted(parts) == list(range(1, len(parts) + 1)) and total == len(block)
    head = parts.get(1) or {**parts[min(parts)], "record_id": parts[min(parts)]["origin"], "type": None, "refers_to": None, "digest": None}
    return pa.Table.from_pylist([{**head, "block": block if whole else None}], schema=table.schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payload = [None if b.as_py() is None else http_payload(b.as_py()) for b in batch.column("block")]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("record_id", "type", "refers_to", "uri", "digest")], pa.array(payload, pa.binary())], names=["record_id", "type", "refers_to", "uri", "digest", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, type, refers_to, uri, digest, payload) of every HTTP record in the WARC files under ``path``.

    Segments may lie in any order and in different files. The payload is null
    when segments are missing or their total length is wrong.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_parse, _RECORD).filter(F.col("type").isin("response", "revisit", "continuation"))
    joined = records.filter("origin is not null").groupBy("origin").applyInArrow(_join_segments, _RECORD)
    whole = records.filter("origin is null").union(joined)
    return whole.mapInArrow(_payloads, "record_id string, type string, refers_to string, uri string, digest string, payload binary")


def archive_index(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and list, for every row, what the archives hold of it: size and digest of the payload, and what it repeats."""
    spark = pages.sparkSession
    path = scratch_path(spark, "web-archive")
    write_archives(pages, path)
    page = lambda c: F.split(c, ":")[2].try_cast("bigint")
    found = read_archives(spark, path).select("record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("sha"))
    found = stored(found.dropDuplicates(["record_id"]), "archive-index")
    # A revisit has the payload of the record that it refers to.
    full = found.select(F.col("record_id").alias("refers_to"), F.col("bytes").alias("full_bytes"), F.col("sha").alias("full_sha"))
    revisits = found.filter("type = 'revisit'").join(full, "refers_to", "left").select("record_id", "type", "refers_to", F.col("full_bytes").alias("bytes"), F.col("full_sha").alias("sha"))
    # Rows that repeat a page share a record; each gets its own line.
    repeats = identified_pages(pages).groupBy("record_id").agg(F.count("*").cast("int").alias("n")).filter("n > 1")
    every = found.filter("type = 'response'").unionByName(revisits).join(stored(repeats, "repeated-pages"), "record_id", "left")
    return every.withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(1))))).select(
        page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("sha").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    return archive_index(spark.read.parquet(f"{folder}/pages.parquet"))
