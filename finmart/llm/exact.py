"""Exact duplicates among long documents, found by comparing lists of chunk identifiers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.blocks import Block, span_hashes, text_blocks
from finmart.session import stored

WINDOW = 16
CUT_BITS = 10
BITS = 63
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(block: Block) -> np.ndarray:
    """Where texts are cut: at their ends, and wherever a hash of the last ``WINDOW`` bytes has ``CUT_BITS`` zero bits.

    The places depend on nothing but those bytes, so equal passages are cut alike wherever they stand.
    """
    total = np.zeros(len(block.data) + 1, np.uint32)
    np.cumsum(_GEAR[block.data], dtype=np.uint32, out=total[1:])
    rolled = (total[WINDOW:] - total[:-WINDOW]) * np.uint32(2654435761)
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + WINDOW
    # A cut needs a whole window in its own text, else it would depend on the text before.
    cuts = cuts[block.bounds[np.searchsorted(block.bounds, cuts) - 1] + WINDOW <= cuts]
    return np.union1d(cuts, block.bounds[1:][np.diff(block.bounds) > 0])


def _chunked(column: pa.Array, bits: int) -> Iterator[tuple[int, bytes, list[int], list[bytes]]]:
    """Row, normalised text, fingerprints and contents of the chunks of each text; only A-Z change case."""
    for block in text_blocks(column):
        lower = block.data + ((block.data >= 65) & (block.data <= 90)).astype(np.uint8) * np.uint8(32)
        block = Block(block.first, lower, block.bounds)
        ends = chunk_ends(block)
        starts = np.r_[0, ends[:-1]].astype(np.int64) if len(ends) else ends
        prints = (span_hashes(lower, starts, ends) >> np.uint64(64 - bits)).astype(np.int64) if len(ends) else ends
        at, whole = np.searchsorted(ends, block.bounds, "right"), lower.tobytes()
        for i in range(block.texts):
            own = slice(at[i], at[i + 1])
            text = whole[block.bounds[i] : block.bounds[i + 1]]
            yield block.first + i, text, prints[own].tolist(), [whole[s:e] for s, e in zip(starts[own].tolist(), ends[own].tolist(), strict=True)]


def chunk_contents(docs: DataFrame, text: str, bits: int = BITS) -> DataFrame:
    """``print, chunk``: fingerprint and content of every chunk. Within a batch a content is sent on once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, int] = {}
            for _, _, prints, parts in _chunked(batch.column(0), bits):
                found.update(zip(parts, prints, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(found.values(), pa.int64()), pa.array(found.keys(), pa.binary())], names=["print", "chunk"])

    return docs.select(F.col(text).alias("text")).mapInArrow(cut, "print long, chunk binary")


def clashing_chunks(docs: DataFrame, text: str, bits: int = BITS) -> dict[bytes, int]:
    """Numbers for different chunks that have the same fingerprint.

    All chunk contents are compared, each moving once. With 63-bit fingerprints even 10^11 different
    chunks have only hundreds of such pairs, so those few may come to the driver.
    """
    contents = chunk_contents(docs, text, bits)
    doubtful = stored(contents.distinct().groupBy("print").count().where("count > 1").select("print"), "chunk-clashes")
    if doubtful.isEmpty():
        return {}
    found = sorted((r["print"], bytes(r["chunk"])) for r in contents.join(doubtful, "print", "left_semi").distinct().collect())
    return {chunk: i for i, (_, chunk) in enumerate(found)}


def recipes(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int], bits: int = BITS) -> DataFrame:
    """``key, text_sha256, recipe``: the identifiers of a document's chunks in order.

    A chunk's identifier is its fingerprint, followed by its number (below zero) where others share the fingerprint.
    """

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sha, lists = [], []
            for _, whole, prints, parts in _chunked(batch.column(1), bits):
                sha.append(hashlib.sha256(whole).hexdigest())
                lists.append(prints if not numbers else [x for p, c in zip(prints, parts, strict=True) for x in ((p, -1 - numbers[c]) if c in numbers else (p,))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sha, pa.string()), pa.array(lists, pa.list_(pa.int64()))], names=["key", "text_sha256", "recipe"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(made, rows.select("key", F.lit("").alias("text_sha256"), F.expr("CAST(NULL AS array<bigint>)").alias("recipe")).schema)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = BITS) -> DataFrame:
    """``key, keep_id, group_size, kept, text_sha256``, a row for each document: which of equal texts stays.

    Texts are equal when they are the same after lower-casing A-Z; a null is an empty text. The largest key
    stays; rows that repeat it stay too, and a null key never does beside another. Texts are cut into chunks by
    content. Once the chunks' identifiers are verified, only lists of identifiers are grouped and joined.
    """
    made = stored(recipes(docs, key, text, clashing_chunks(docs, text, bits), bits), "recipes")
    groups = made.groupBy("recipe").agg(F.count("*").alias("group_size"), F.max("key").alias("keep_id"))
    found = made.join(groups, "recipe")
    return found.select(F.col("key").alias(key), "keep_id", "group_size", F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
