"""Web archives: round trips, magic strings inside payloads, and the index of equal payloads."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from finmart.llm import warc


def sha(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def archived(spark, rows):
    got = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got}, len(got)


def test_round_trip_with_records_inside_payloads(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = ["", None, "a", "é\r\n\r\n", f"x{inner}y", inner, inner * 3, "WARC/1.0\r\n", "ends with WARC/1.0\r\n", "same", "same", "z" * 70_000]
    rows = [(i, None if i == 2 else f"http://host/{i}\r\nContent-Length: 1", t) for i, t in enumerate(texts)]
    got, n = archived(spark, rows)
    assert n == len(rows)
    for i, t in enumerate(texts):
        assert got[i][:2] == (len((t or "").encode()), sha(t)), i
    assert got[0][2:] == ("revisit", 1) and got[1][2:] == ("response", None)
    assert got[9][2:] == ("revisit", 10) and got[10][2:] == ("response", None)


def test_archives_split_at_any_byte(spark):
    inner = "WARC/1.0\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    rows = [(i, f"http://host/{i}", f"{i}" * (i % 50) + inner * (i % 3)) for i in range(400)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got, n = archived(spark, rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert n == 400 and all(got[i][:2] == (len(h), sha(h)) for i, _, h in rows)


def test_both_versions_are_read(spark, tmp_path):
    record = "WARC/1.{}\r\nWARC-Type: response\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    texts = ["one", "in WARC/1.0\r\n and WARC/1.1\r\n", "WARC/1.", "four"]
    for name, versions in (("old", "0000"), ("new", "1111"), ("both", "0110")):
        (tmp_path / name).write_bytes("".join(record.format(v, len(t), t) for v, t in zip(versions, texts, strict=True)).encode())
    got = sorted((r["file"].rsplit("/", 1)[1], r["payload_digest"]) for r in warc.read_archives(spark, str(tmp_path)).collect())
    assert got == sorted((name, sha(t)) for name in ("old", "new", "both") for t in texts)


def test_records_have_a_date(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "http://host/1", "x")], "page_id long, url string, html string"), str(tmp_path / "out"))
    text = b"".join(x.read_bytes() for x in (tmp_path / "out").glob("part-*")).decode()
    assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)


def test_no_pages_and_null_keys(spark):
    assert archived(spark, []) == ({}, 0)
    got, n = archived(spark, [(None, None, "x"), (3, None, "x"), (3, None, "x")])
    assert n == 3 and got[None][2:] == ("revisit", 3) and got[3][2:] == ("response", None)


@pytest.mark.parametrize("least", [0, 5])
def test_short_payloads_can_stay_responses(spark, least):
    df = spark.createDataFrame([(1, "d", 4), (2, "d", 4)], "page_id long, payload_digest string, payload_bytes long")
    kinds = {r["page_id"]: r["record_type"] for r in warc.mark_revisits(df, least_bytes=least).collect()}
    assert kinds == {1: "response" if least else "revisit", 2: "response"}
