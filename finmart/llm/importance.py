"""Draw the documents that look most like a target text collection, by hashed counts of their n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.grams import BREAKS
from finmart.session import stored

BUCKETS = 10_000
# Bytes of a text as the scanner reads them: A-Z lower-cased, separators as blanks.
_READ = bytes(0x20 if BREAKS[b] else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


@cache
def _run(words: int) -> regex.Pattern:
    """So many words in a row, from the start of a word to the end of one."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def gram_counts(text: bytes, words: int) -> tuple[Counter[bytes], int]:
    """How often each run of 1 to ``words`` consecutive words stands in a text, and the number of its words.

    Separators become single blanks first, so a match of the text is the n-gram itself. Matches may
    overlap: a run starts at every word.
    """
    line = regex.sub(rb" +", b" ", text.translate(_READ))
    found = Counter(match[0] for match in _run(1).finditer(line, overlapped=True))
    n_words = found.total()
    for n in range(2, words + 1):
        found.update(match[0] for match in _run(n).finditer(line, overlapped=True))
    return found, n_words


def _hashed(rows: DataFrame, words: int, buckets: int) -> DataFrame:
    """Replace the last column, a text, by its sparse vector of bucket counts and its numbers of words and n-grams."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, counts, sizes, features, ends = [], [], [], [], [0]
            for text in batch.column(batch.num_columns - 1):
                grams, n_words = gram_counts(text.as_py() or b"", words)
                own = Counter()
                for gram, n in grams.items():
                    own[crc32(gram) % buckets] += n
                slots += own.keys()
                counts += own.values()
                sizes.append(n_words)
                features.append(own.total())
                ends.append(len(slots))
            vectors = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, kind)) for x, kind in ((slots, pa.int32()), (counts, pa.int64()))]
            new = [*vectors, pa.array(sizes, pa.int64()), pa.array(features, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=[*batch.schema.names[:-1], "_slots", "_counts", "_words", "n_features"])

    none = {"_slots": "array<int>", "_counts": "array<bigint>", "_words": "bigint", "n_features": "bigint"}
    schema = rows.select(*rows.columns[:-1], *[F.expr(f"CAST(NULL AS {kind})").alias(name) for name, kind in none.items()]).schema
    return rows.mapInArrow(hashed, schema)


def _bucket_totals(vectors: DataFrame, buckets: int) -> np.ndarray:
    """The sum of all vectors. A task sends one row a bucket at most, and so many rows come to the driver."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            slots, counts = (c.flatten().to_numpy() for c in batch.columns)
            np.add.at(total, slots, counts)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    found = vectors.select("_slots", "_counts").mapInArrow(summed, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    k, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + k) / ((a + 1) * (t + k)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighted(vectors: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the vectors by ``weight``, the sum of the gains of a document's n-grams."""

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, counts = (batch.column(name) for name in ("_slots", "_counts"))
            total = np.r_[0, np.cumsum(gains[slots.flatten().to_numpy()] * counts.flatten().to_numpy())]
            ends = np.r_[0, np.cumsum(slots.value_lengths().to_numpy())]
            new = pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], new], names=[*kept, "weight"])

    kept = [c for c in vectors.columns if c not in ("_slots", "_counts")]
    return vectors.mapInArrow(weighted, vectors.select(*kept, F.lit(0).cast("long").alias("weight")).schema)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", words: int = 1, buckets: int = BUCKETS, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more, without replacement, those like ``target`` more likely.

    Features are the runs of 1 to ``words`` words, hashed into ``buckets`` buckets. A document's ``weight`` is
    the sum of its features' gains, and ``score`` adds random noise (Gumbel's distribution, from a hash of
    seed and key): taking the highest scores is a draw with odds that follow the weights. The drawn documents have
    a ``rank`` from 1, ties going to the smaller key and a null key last; for all others it is null.

    Every row stays, without its text and with ``n_features``, ``weight``, ``score`` and ``rank``, which replace columns of
    those names. A null or empty text has no features. Repeated rows are documents of their own.
    """
    new = ("n_features", "weight", "score", "rank")
    kept = [docs[c] for c in docs.columns if c == key or c not in (text, *new)]
    vectors = stored(_hashed(docs.select(*kept, docs[text].cast("binary").alias("_text")), words, buckets), "bucket-counts")
    wanted = _hashed(target.select(F.col(text).cast("binary").alias("_text")), words, buckets)
    gains = bucket_gains(_bucket_totals(vectors, buckets), _bucket_totals(wanted, buckets))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    scored = _weighted(vectors, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))
    return _ranked(scored.withColumn("_short", F.col("_words") < least_words), key, percent).select(*[c for c in docs.columns if c == key or c not in (text, *new)], *new)


def _ranked(scored: DataFrame, key: str, percent: int) -> DataFrame:
    """Add the rank of the highest scores. Rows are dealt out by ranges of the order, so that no task sorts them all."""
    order = [F.col("_short"), F.col("score").desc(), F.col(key).asc_nulls_last()]
    dealt = stored(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "scores")
    # One row a range: where its ranks begin, and how many documents are drawn in all.
    sizes = dealt.where(~F.col("_short")).groupBy("_range").agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = F.floor(F.sum("_rows").over(Window.partitionBy()) * percent / 100)
    begins = sizes.select("_range", before.alias("_before"), drawn.alias("_drawn"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    rank = F.when(~F.col("_short") & (place <= F.col("_drawn")), place).cast("long")
    return dealt.join(begins, "_range", "left").withColumn("rank", rank)
