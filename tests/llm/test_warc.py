"""Archives read back as they were written, against a plain statement of which records are stored."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from pathcredit.llm import warc

# Made-up pages: repeated payloads and rows, empty and null ones, line ends in urls, rows without an id.
PAGES = [
    (7, "http://a.example/x", "<p>same</p>"),
    (3, "http://a.example/y", "<p>same</p>"),
    (9, "http://a.example/z", "<p>same</p>"),
    (9, "http://a.example/z", "<p>same</p>"),
    (1, "http://b.example/\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n"),
    (2, None, None),
    (4, "", ""),
    (5, "http://c.example", "x" * 3_000_000),
    (None, "http://d.example", "<p>same</p>"),
    (None, None, None),
]
SCHEMA = "page_id long, url string, html string, payload int, first int"  # the last two clash with inner names


@pytest.fixture(scope="module")
def pages(spark):
    spark.dataSource.register(warc.WarcSource)
    return spark.createDataFrame([(*p, 1, 2) for p in PAGES], SCHEMA).repartition(3)


def _archived(spark, pages, least_bytes=0):
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    records = warc.with_revisits(pages, "page_id", "url", F.col("html"), least_bytes)
    records.write.format("warc").mode("append").save(folder)
    return folder, spark.read.format("warc").load(folder).collect()


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_records_come_back(spark, pages, least_bytes):
    _, found = _archived(spark, pages, least_bytes)
    want = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        first = min((j for j, _, h in PAGES if j is not None and (h or "") == (html or "")), default=i)
        revisit = i is not None and i > first and len(payload) >= least_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want.append((str(i), len(payload), digest, "revisit" if revisit else "response", str(first) if revisit else "None", None if revisit else payload))
    got = [
        (str(r["record_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], str(r["refers_to"]), None if r["payload"] is None else bytes(r["payload"]))
        for r in found
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_each_record_is_a_gzip_member_that_others_can_read(spark, pages):
    folder, found = _archived(spark, pages)
    assert not [f for f in os.listdir(folder) if not f.endswith(".warc.gz")]
    members, unpacked = 0, b""
    for name in os.listdir(folder):
        rest = open(f"{folder}/{name}", "rb").read()
        unpacked += gzip.decompress(rest)
        while rest:
            unpacker = zlib.decompressobj(wbits=31)
            assert unpacker.decompress(rest).startswith(b"WARC/1.1\r\n")
            rest, members = unpacker.unused_data, members + 1
    assert members == len(found) == len(PAGES)
    assert b"\r\nWARC-Target-URI: http://b.example/%0D%0AWARC-Type:%20x\r\n" in unpacked


def test_no_pages_make_no_records(spark, pages):
    folder, found = _archived(spark, pages.limit(0))
    assert found == [] and os.listdir(folder) == []


def _member(text: bytes) -> bytes:
    return gzip.compress(text)


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda b: b[:-9], "ends within a record"),
        (lambda b: b + b"junk", "not a gzip member"),
        (lambda b: _member(gzip.decompress(b).replace(b"<p>", b"<q>")), "does not match"),
        (lambda b: _member(gzip.decompress(b) * 2), "does not end with its gzip member"),
        (lambda b: _member(gzip.decompress(b).replace(b"Content-Length: ", b"Content-Length: 9")), "shorter than"),
    ],
)
def test_damage_is_noticed(damage, message):
    row = {"record_id": "1", "url": "u", "payload": b"<p>", "payload_bytes": 3, "payload_sha1": hashlib.sha1(b"<p>").hexdigest(), "refers_to": None}
    whole = b"".join(warc.record_bytes(row, "2025-01-01T00:00:00Z"))
    assert [r["payload"] for r in warc.records(io.BytesIO(whole * 2))] == [b"<p>"] * 2
    with pytest.raises(warc.ArchiveError, match=message):
        list(warc.records(io.BytesIO(damage(whole))))
