"""Web archives written, read back and filtered, from small made-up pages."""

from __future__ import annotations

import gzip
import io
from hashlib import sha256

from pyspark.sql import functions as F

from rackline.llm.warc import HEADERS, archive_pages, archived_pages, read_archives, read_records, record_bytes

LONG = "<p>" + "é" * 60 + "</p>"


def test_round_trip(spark, scratch_dir):
    rows = [(5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, None, LONG), (9, None, LONG), (1, "http://a/1", "short"),
            (2, "http://a/2\r\nX: y", "short"), (4, "u", None), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 20), (None, "n", LONG),
            (8, "big", "ab\n" * 1_000_000)]
    path = f"{scratch_dir}/pages"
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = archived_pages(spark, path).collect()
    expected = []
    for i, _, html in rows:
        body = (html or "").encode()
        copy = html == LONG and i != 3
        expected.append((i, len(body), sha256(body).hexdigest(), "revisit" if copy else "response", 3 if copy else None))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    payload = {r["record_id"]: r["payload"] for r in read_archives(spark, path).where("record_type = 'response'").collect()}
    assert payload == {f"<urn:page:{i}>": (h or "").encode() for i, _, h in rows if h != LONG or i == 3}


def test_damaged_payloads_show(spark, scratch_dir):
    # Made-up damage: the stored payload is shorter than the record's headers say.
    row = {"record_type": "response", "record_id": "<urn:page:1>", "target_uri": "u", "record_date": None, "refers_to": None,
           "payload_digest": "sha256:" + sha256(b"whole payload").hexdigest(), "payload_bytes": 13, "payload": b"whole"}
    with open(f"{scratch_dir}/cut.warc", "wb") as file:
        file.write(record_bytes(row))
    found = archived_pages(spark, f"{scratch_dir}/cut.warc").first()
    assert (found["payload_bytes"], found["payload_digest"]) == (5, sha256(b"whole").hexdigest())


def test_header_predicates_reach_the_reader(spark, scratch_dir):
    path = f"{scratch_dir}/pages"
    pages = [(i, f"http://{'ab'[i % 2]}.example/{i}", LONG if i < 5 else f"{i}" * 200) for i in range(20)]
    archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = read_archives(spark, path).where(
        (F.col("record_type") == "response") & F.col("target_uri").startswith("http://a.") & (F.col("payload_bytes") > 300))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter" in plan and "StartsWith" not in plan.split("Filter")[1].split("\n")[0]
    assert sorted(int(r["target_uri"].rsplit("/", 1)[1]) for r in found.collect()) == [10, 12, 14, 16, 18]


def test_foreign_archives(spark, scratch_dir):
    # A made-up archive as other tools write them: plain, with record types and headers not used here.
    body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    record = lambda kind, mime, block: (f"WARC/1.0\r\nwarc-type: {kind}\r\nX-Other: 1\r\nContent-Type: {mime}\r\n"
                                        f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    data = record("warcinfo", "application/warc-fields", b"software: x\r\n") + record("response", "application/http", body)
    for stream in (io.BytesIO(data), gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(data[:80]) + gzip.compress(data[80:])))):
        rows = list(read_records(stream, lambda h: True, payload=True))
        assert [(r[0], r[-2], r[-1]) for r in rows] == [("warcinfo", 13, b"software: x\r\n"), ("response", 5, b"hello")]
    for wanted in ("warcinfo", "response"):
        rows = list(read_records(io.BytesIO(data), lambda h, w=wanted: h["record_type"] == w, payload=False))
        assert [r[0] for r in rows] == [wanted] and len(rows[0]) == len(HEADERS) + 1
    with open(f"{scratch_dir}/one.warc", "wb") as file:
        file.write(data)
    assert read_archives(spark, f"{scratch_dir}/one.warc", payload=False).count() == 2


def test_empty_table(spark, scratch_dir):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch_dir}/none")
    assert archived_pages(spark, f"{scratch_dir}/none").count() == 0
