import base64
import hashlib
import os
import random

from pyspark.sql import functions as F

from railcast.llm.storage import new_folder
from railcast.llm.warc import archive_pages, page_of, read_archives


def test_round_trip(spark):
    # Made-up pages: copies, empty ones, line ends inside, one of several MB.
    draw = random.Random(4)
    bodies = [f"<html>\r\n\r\n<p>{' '.join(draw.choices(['river', 'stone', 'é'], k=90))}</p>" for _ in range(300)]
    rows = [(i, f"http://a.example/{i}", draw.choice(bodies)) for i in range(500)]
    rows += [(600, None, None), (601, "http://a b\r\nc/", ""), (602, "u", "x" * 3_000_000), (None, "u", bodies[0])]
    rows += [(700, "u", "same"), (700, "u", "same"), (None, "u", "alone"), (None, "u", "alone")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS digest")
    manifest = archive_pages(frame.repartition(3), new_folder(spark, "test-archives"))
    records = read_archives(manifest).select("*", page_of(F.col("record_id")).alias("page")).collect()
    assert sum(r.records for r in manifest.collect()) == len(records) == len(rows)

    largest, payloads = {}, {}
    for page, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    for record in records:
        if record.record_type == "response":
            payloads[record.payload_digest] = record.payload.decode()
    got = [(str(r.page), payloads[r.payload_digest], r.payload_bytes, r.record_type, r.refers_to) for r in records]
    expected = []
    for page, _, html in rows:
        first = largest[html or ""]
        own = first in (page, -1)
        size = len((html or "").encode())
        expected.append((str(page), html or "", size, "response" if own else "revisit", None if own else f"urn:page:{first}"))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert base64.b32encode(hashlib.sha1(b"same").digest()).decode() in payloads

    for row in manifest.collect():
        with open(row.path.removeprefix("file://"), "rb") as archive:
            assert archive.read(4) == b"\x5d\x2a\x4d\x18"
        assert os.path.getsize(row.path.removeprefix("file://")) == row.bytes


def test_few_pages_and_none(spark):
    frame = spark.createDataFrame([(1, "u", "tiny")], "page_id int, url string, html string")
    assert [r.payload for r in read_archives(archive_pages(frame, new_folder(spark, "test-archives"))).collect()] == [b"tiny"]
    assert read_archives(archive_pages(frame.limit(0), new_folder(spark, "test-archives"))).count() == 0
