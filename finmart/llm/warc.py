"""Web archives: write pages as WARC records, find the true records of archives, and index equal payloads."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.session import fresh_dir, stored

MAGIC = "WARC/1."  # then the minor version, 0 or 1, and a line break
BREAK = "\r\n\r\n"
_LENGTH = re.compile(rb"(?mi)^Content-Length: *(\d+) *\r?$")
_NAMED = {name: re.compile(rb"(?mi)^" + name.encode() + rb": *(.*?) *\r?$") for name in ("WARC-Record-ID", "WARC-Target-URI")}
_PIECES = "file string, block long, at long, size long, record_id string, uri string, after long, digest string, payload_bytes long"


def write_archives(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html") -> None:
    """Write one response record a row, one archive a task, to a folder in any file system that Spark writes.

    A null payload is an empty one. A null key or address leaves its header out; line breaks in an
    address are percent-encoded, so it can't end the header. The date of a record is the time of writing.
    """

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    address = F.replace(F.replace(F.col(uri), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    body = F.coalesce(F.col(payload), F.lit(""))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = [F.lit(f"{MAGIC}0\r\nWARC-Type: response\r\n"), header("WARC-Date", written), F.coalesce(header("WARC-Record-ID", F.format_string("<urn:page:%d>", F.col(key))), F.lit("")) if dict(pages.dtypes)[key] != "string" else F.coalesce(header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col(key), F.lit(">"))), F.lit(""))]
    headers += [F.coalesce(header("WARC-Target-URI", address), F.lit("")), F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(BREAK)]
    pages.select(F.concat(*headers, body).alias("value")).write.option("lineSep", BREAK).text(path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parsed(body: bytes) -> tuple[str | None, str | None, int, int] | None:
    """Record id, address, header length and payload length of what follows a magic string, or None if no header does."""
    end = body.find(b"\r\n\r\n")
    if end < 0 or not body.startswith((b"0\r\n", b"1\r\n")) or not (length := _LENGTH.search(body, 0, end + 2)):
        return None
    found = [m[1].decode(errors="replace") if (m := x.search(body, 0, end + 2)) else None for x in _NAMED.values()]
    return found[0], found[1], end + 4, int(length[1])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between magic strings, in tasks that each read a part of an archive; ``value`` is what follows a magic string."""
    found = spark.read.option("lineSep", MAGIC).text(path)
    return found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """Each piece with the number of bytes before it in its part of the file; a part's pieces come in order."""
    part, at = None, 0
    for batch in batches:
        for file, block, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (file, block) != part:
                part, at = (file, block), 0
            yield file, block, at, value
            at += len(value) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each piece would be as a record: where the next record would begin after it, and its payload's digest if it is whole."""
    rows: list[tuple] = []
    names = [x.split()[0] for x in _PIECES.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64()}[x.split()[1]] for x in _PIECES.split(", ")]

    def sent() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
        rows.clear()
        return out

    for file, block, at, value in _located(batches):
        found = _parsed(value)
        if found is None:
            rows.append((file, block, at, len(value), None, None, None, None, None))
        else:
            record, uri, head, length = found
            whole = len(value) >= head + length
            rows.append((file, block, at, len(value), record, uri, head + length + 4, _digest(value[head : head + length]) if whole else None, length))
        if len(rows) >= 10_000:
            yield sent()
    if rows:
        yield sent()


def _leaps(part: pd.DataFrame) -> pd.DataFrame:
    """Point each candidate of a part of a file past the last record that it leads to within the part."""
    to = dict(zip(part["offset"], part["next"], strict=True))
    for offset in sorted(to, reverse=True):
        to[offset] = to.get(to[offset], to[offset])
    return part.assign(next=part["offset"].map(to))


def _followed(part: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a part that the chain from its entries passes through."""
    to = dict(zip(part["offset"], part["next"], strict=True))
    reached = set(part.loc[part["entry"], "offset"])
    for offset in sorted(to):
        if offset in reached:
            reached.add(to[offset])
    return part.loc[part["offset"].isin(reached), ["file", "offset"]]


def _true_records(candidates: DataFrame) -> DataFrame:
    """``file, offset`` of the records that a chain of successors reaches from the start of a file.

    A magic string inside a payload also gives a candidate, but no true record ends where it stands.
    Tasks follow chains within their part of a file; pointer jumping then joins the parts, in a number of
    rounds that is the logarithm of the parts of a file.
    """
    links = candidates.select("file", "block", "offset", "next")
    jumps = stored(links.groupBy("file", "block").applyInPandas(_leaps, links.schema).select("file", "offset", "next"), "archive-jumps")
    reached, known = jumps.where("offset = 0").select("file", "offset"), -1
    while True:
        reached = stored(reached.unionByName(jumps.join(reached, ["file", "offset"]).select("file", F.col("next").alias("offset"))).distinct(), "archive-reached")
        if (n := reached.count()) == known:
            break
        known = n
        further = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "next"], "left").select("file", "offset", F.coalesce("beyond", "next").alias("next")), "archive-jumps")
    marked = links.join(reached.withColumn("entry", F.lit(True)), ["file", "offset"], "left").select("file", "block", "offset", "next", F.coalesce("entry", F.lit(False)).alias("entry"))
    return marked.groupBy("file", "block").applyInPandas(_followed, "file string, offset long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``file, offset, record_id, uri, payload_bytes, payload_digest`` of every true record of plain WARC files (1.0 and 1.1) in a folder.

    Files are split among tasks at any byte. Records with a magic string in their payload are put together
    from their pieces. A file that doesn't begin with a record gives none.
    """
    pieces = stored(_pieces(spark, path).mapInArrow(_candidates, _PIECES), "archive-pieces")
    blocks = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC)).alias("length"))
    before = F.coalesce(F.sum("length").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = stored(blocks.select("file", "block", before.alias("before")), "archive-blocks")
    # The first piece of a file stands before its first magic string; every other one follows a magic string.
    begin = F.col("before") + F.col("at")
    placed = pieces.join(blocks, ["file", "block"]).withColumns({"offset": begin - len(MAGIC), "next": begin + F.col("after")})
    candidates = placed.where("next IS NOT NULL AND offset >= 0")
    records = stored(candidates.join(_true_records(candidates), ["file", "offset"]).select("file", "offset", "next", "record_id", "uri", "payload_bytes", "digest"), "archive-records")
    broken = records.where("digest IS NULL").select("file", F.col("offset").alias("start"), "next", "payload_bytes")
    if broken.isEmpty():
        return records.select("file", "offset", "record_id", "uri", "payload_bytes", F.col("digest").alias("payload_digest"))

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, block, at, value in _located(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in ((file, pa.string()), (block, pa.int64()), (at, pa.int64()), (value, pa.binary()))], names=["file", "block", "at", "value"])

    @F.pandas_udf("string")
    def joined(parts: pd.Series, length: pd.Series) -> pd.Series:
        whole = (MAGIC.encode().join(x) for x in parts)
        return pd.Series([_digest((b := x)[(h := b.find(b"\r\n\r\n") + 4) : h + n]) for x, n in zip(whole, length, strict=True)])

    files = broken.select("file").distinct()
    text = _pieces(spark, path).join(files, "file", "left_semi").select("file", "block", "value").mapInArrow(bodies, "file string, block long, at long, value binary")
    text = text.join(blocks, ["file", "block"]).select("file", (begin - len(MAGIC)).alias("offset"), "value")
    inside = text.join(broken, (text["file"] == broken["file"]) & (text["offset"] >= broken["start"]) & (text["offset"] < broken["next"])).drop(text["file"])
    parts = inside.groupBy("file", "start", "payload_bytes").agg(F.transform(F.array_sort(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]).alias("parts"))
    mended = parts.select("file", F.col("start").alias("offset"), joined("parts", "payload_bytes").alias("mended"))
    out = records.join(mended, ["file", "offset"], "left")
    return out.select("file", "offset", "record_id", "uri", "payload_bytes", F.coalesce("digest", "mended").alias("payload_digest"))


def mark_revisits(records: DataFrame, key: str = "page_id", least_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``refers_to``: of equal payloads the record with the largest key is the response, the others revisit it.

    Payloads under ``least_bytes`` are all responses, and so are records that share the largest key. A null
    key is smaller than any other. Only digests and keys are shuffled.
    """
    same = ["payload_digest", "payload_bytes"]
    first = records.where(F.col("payload_bytes") >= least_bytes).groupBy(*same).agg(F.max(key).alias("kept"))
    out = records.join(first, same, "left")
    revisit = F.col("kept").isNotNull() & ~F.col(key).eqNullSafe(F.col("kept"))
    return out.withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("kept"))}).drop("kept")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` rows as archives in a new shared folder, read them back and index equal payloads."""
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    found = read_archives(pages.sparkSession, path)
    key = F.regexp_extract(F.coalesce("record_id", F.lit("")), r"^<urn:page:(-?\d+)>$", 1)
    return mark_revisits(found.withColumn("page_id", F.when(key != "", key).cast(pages.schema["page_id"].dataType)), least_bytes=least_bytes)
