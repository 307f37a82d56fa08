"""Archives written and read back, and transactions put together. All captures are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from aerolake.llm import warc


def test_round_trip(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb\r\n\r\nWARC/1.0"
    pages = [(5, "http://a.example/x?y", "same é"), (3, "http://a.example", "same é"), (9, None, None), (4, "http://b.example/\r\nX: y", "")]
    pages += [(7, "http://c.example/", tricky), (8, "http://c.example/long", "long " * 400_000), (11, "x", "same é")]
    captures = spark.createDataFrame([(*p, 1) for p in pages], "capture_id long, url string, payload string, digest int")
    warc.write_archives(captures.repartition(2), str(tmp_path / "a"))
    records = warc.read_records(spark, str(tmp_path / "a"))
    assert records.count() == 3 * len(pages) and records.where("not complete").count() == 0
    rows = warc.assemble_captures(records).collect()
    assert len(rows) == len(pages)
    by_id = {bytes(r["metadata"][0]["payload"]).decode().strip(): r for r in rows}
    names = {r["record_id"]: n for n, r in by_id.items()}
    text = {p[0]: (p[2] or "") for p in pages}
    for number, said in text.items():
        r = by_id[f"capture-id: {number}"]
        first = min(n for n in text if text[n] == said)
        digest = base64.b32encode(hashlib.sha1(said.encode()).digest()).decode()
        assert r["capture"]["declared_digest"] == f"sha1:{digest}"
        assert len(r["requests"]) == 1 and r["requests"][0]["head"].startswith("GET /")
        if number == first:
            assert r["capture"]["type"] == "response" and bytes(r["capture"]["payload"]).decode() == said
            assert r["capture"]["payload_digest"] == digest
        else:
            assert r["capture"]["type"] == "revisit" and names[r["capture"]["refers_to"]] == f"capture-id: {first}"


def test_foreign_archives(spark, tmp_path):
    def record(kind, name, content, *headers):
        lines = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: " + name, *headers, b"Content-Length: %d" % len(content)]
        return gzip.compress(b"\r\n".join(lines) + b"\r\n\r\n" + content + b"\r\n\r\n")

    os.makedirs(tmp_path / "b")
    http = b"Content-Type: application/http; msgtype=response"
    data = record(b"warcinfo", b"<i>", b"software: x") + record(b"response", b"<r>", b"HTTP/1.1 200 OK\r\n\r\n\xff\x00\r\n\r\nz", http)
    data += record(b"metadata", b"<m>", b"k: v", b"warc-concurrent-to: <r>") + record(b"request", b"<q>", b"GET /", b"WARC-Concurrent-To: <gone>")
    (tmp_path / "b" / "one.warc.gz").write_bytes(data)
    (tmp_path / "b" / "two.warc.gz").write_bytes(gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <t>\r\nContent-Length: 99\r\n\r\ncut"))
    rows = {r["record_id"]: r for r in warc.assemble_captures(warc.read_records(spark, str(tmp_path / "b"))).collect()}
    assert set(rows) == {"<r>", "<gone>", "<t>"}
    assert bytes(rows["<r>"]["capture"]["payload"]) == b"\xff\x00\r\n\r\nz" and len(rows["<r>"]["metadata"]) == 1
    assert rows["<gone>"]["capture"] is None and len(rows["<gone>"]["requests"]) == 1
    assert rows["<t>"]["capture"]["complete"] is False


def test_record_ends_at_every_place_around_the_end_of_a_read_buffer(spark, tmp_path):
    def record(name, content):
        return b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (name, len(content), content)

    os.makedirs(tmp_path / "d")
    for shift in range(24):
        around = len(record(b"<a>", b"x" * 10_000)) - 10_000
        first = record(b"<a>", b"x" * (65_536 + 12 - shift - around - 4) + b"\r\n\r\n")
        (tmp_path / "d" / f"{shift}.warc").write_bytes(first + record(b"<b>", b"GET /\r\n\r\n") + record(b"<c>", b""))
    rows = warc.read_records(spark, str(tmp_path / "d")).collect()
    assert sorted(r["record_id"] for r in rows) == ["<a>"] * 24 + ["<b>"] * 24 + ["<c>"] * 24
    assert all(r["complete"] for r in rows)
    assert {bytes(r["payload"]) for r in rows if r["record_id"] == "<b>"} == {b"GET /\r\n\r\n"}


def test_no_captures(spark, tmp_path):
    empty = spark.createDataFrame([], "capture_id long, url string, payload string")
    warc.write_archives(empty, str(tmp_path / "c"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "c"))).count() == 0
