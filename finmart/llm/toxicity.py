"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.blocks import BLOCK_BYTES, text_pieces, word_spans
from finmart.llm.grams import BLANK, BREAKS, gram_counts, packed_grams
from finmart.session import stored

ORDER = 8
DISCOUNT = 0.75
ALPHABET = 256
# The curve is fitted on margins by models that haven't seen the text: each part of the texts is scored by the others.
PARTS = 4
# Texts whose margins are equal to so many digits are one point of the curve, with their number as its weight.
MARGIN_DIGITS = 3
# A word's log-likelihoods are divided by its length, and by no less than this many bytes.
SHORTEST = 8
TOP_WORDS = 3
# Bits that mark labelled keys: 16 MB, however many labels there are.
SLOTS = 2**27
_BYTE = np.uint64(8)


def _without_first_byte(grams: np.ndarray) -> np.ndarray:
    """Packed n-grams as they are without their first byte."""
    out = grams.copy()
    for k in range(1, ORDER):
        here = grams >> np.uint64(8 * k) > 0
        out[here] = grams[here] & np.uint64((1 << 8 * k) - 1)
    return out


def _contexts(grams: np.ndarray) -> np.ndarray:
    """Where each group of sorted n-grams that differ in their last byte only begins."""
    before = grams >> _BYTE
    return np.flatnonzero(np.r_[True, before[1:] != before[:-1]])


def shared_chances(grams: np.ndarray) -> np.ndarray:
    """The probability of each n-gram's last byte after the bytes before it but the first, by distinct n-grams.

    A shorter n-gram counts once for every byte that it follows, in texts of either class, and what is unseen
    backs off to the next shorter one, down to equal chances for all bytes. Where an n-gram's shorter one stands is looked
    up afterwards, so that only the distinct n-grams of each length are held at once.
    """
    shorter, n = np.unique(_without_first_byte(grams), return_counts=True)
    n = n.astype(np.int32)
    chances = np.full(len(shorter), 1 / ALPHABET) if (shorter < ALPHABET).all() else shared_chances(shorter)
    first = _contexts(shorter)
    kinds = np.diff(first, append=len(shorter))
    chances *= np.repeat(DISCOUNT * kinds, kinds)
    chances += n
    chances -= DISCOUNT
    chances /= np.repeat(np.add.reduceat(n, first, dtype=np.int64), kinds)
    return chances[np.searchsorted(shorter, _without_first_byte(grams))]


@dataclass
class ToxicityModel:
    """Log-ratios, toxic to ordinary, of a byte after up to 7 others of its word (``seen``), and of the backoff weights of the bytes before (``backoff``).

    Both are sorted n-grams with their values; what neither class has seen counts the same in both.
    """

    seen: tuple[np.ndarray, np.ndarray]
    backoff: tuple[np.ndarray, np.ndarray]
    slope: float = 4.0
    offset: float = -4.0

    @classmethod
    def fit(cls, grams: np.ndarray, toxic: np.ndarray, plain: np.ndarray) -> ToxicityModel:
        """From distinct packed n-grams and how often each class has them."""
        if (grams[1:] < grams[:-1]).any():
            by = np.argsort(grams)
            grams, toxic, plain = grams[by], toxic[by], plain[by]
        if not len(grams):
            return cls((grams, np.zeros(0)), (grams, np.zeros(0)))
        shared, first = shared_chances(grams), _contexts(grams)
        size = np.diff(first, append=len(grams))

        def logs(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            total, kinds = np.add.reduceat(n, first), np.add.reduceat(n > 0, first, dtype=np.int64)
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            chances = np.maximum(n - DISCOUNT, 0)
            chances /= np.repeat(np.maximum(total, 1), size)
            chances += np.repeat(weight, size) * shared
            return np.log(chances, out=chances), np.log(weight)

        seen, backoff = logs(toxic)
        other = logs(plain)
        seen -= other[0]
        backoff -= other[1]
        return cls((grams, seen), (grams[first] >> _BYTE, backoff))

    def word_ratios(self, grams: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The length-normalised log-likelihood ratio of each word."""

        def found(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row = np.minimum(np.searchsorted(table[0], wanted), len(table[0]) - 1)
            return table[0][row] == wanted, table[1][row]

        total = np.zeros(len(grams) + 1)
        if len(self.seen[0]):
            known, ratio = found(self.seen, grams)
            other = np.flatnonzero(~known)
            known, weight = found(self.backoff, grams[other] >> _BYTE)
            ratio[other] = np.where(known, weight, 0)
            ratio[grams == BLANK] = 0
            np.cumsum(ratio, out=total[1:])
        return (total[ends] - total[starts]) / np.maximum(ends - starts, SHORTEST)

    def margins(self, column: pa.Array) -> np.ndarray:
        """The mean ratio of each text's ``TOP_WORDS`` most toxic words; words that a text doesn't have count as 0."""
        top = np.full((len(column), TOP_WORDS), -np.inf)
        for block in text_pieces(column, BLOCK_BYTES // 2, BREAKS):
            starts, ends, at = word_spans(block, BREAKS)
            ratios = self.word_ratios(packed_grams(block, ORDER).view(np.uint64), starts, ends)
            some = np.flatnonzero(np.diff(at) > 0)
            for k in range(TOP_WORDS if len(some) else 0):
                best = np.maximum.reduceat(ratios, at[some])
                rows = top[block.first + some]
                rows[:, -1] = np.maximum(rows[:, -1], best)
                top[block.first + some] = -np.sort(-rows, 1)
                # The next round is for the words after this one.
                text = np.repeat(np.arange(len(some)), np.diff(at)[some])
                first = np.flatnonzero(ratios == best[text])
                ratios[first[np.unique(text[first], return_index=True)[1]]] = -np.inf
        return np.where(np.isinf(top), 0, top).mean(1)

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def _calibrated(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to the label, by Newton's method with a small penalty."""
    x, w = np.stack([margins, np.ones_like(margins)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (p - labels)) + 0.05 * w
        w = w - np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def _likely_labelled(docs: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` whose key is in ``known``, and few others.

    Each known key marks a bit by its hash. With these marks tasks leave out most texts without a label before a shuffle.
    """
    if docs.schema[key].dataType != known.schema[key].dataType:
        return docs  # Equal keys of two types have different hashes.
    slot = f"pmod(xxhash64(`{key}`), {SLOTS}L) + 1"
    marked = known.selectExpr(f"{slot} AS slot").selectExpr("bitmap_bucket_number(slot) AS bucket", "bitmap_bit_position(slot) AS at")
    marks = marked.repartition("bucket").groupBy("bucket").agg(F.expr("bitmap_construct_agg(at)").alias("marks"))
    at = f"bitmap_bit_position({slot})"
    byte = f"cast(conv(hex(substring(marks, int({at} div 8) + 1, 1)), 16, 10) AS int)"
    return docs.join(F.broadcast(marks), F.expr(f"bitmap_bucket_number({slot}) = bucket AND getbit({byte}, int({at} % 8)) = 1"), "left_semi")


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit the models on all labelled texts (1 toxic, 0 ordinary).

    Spark counts every n-gram of these texts. The driver gets one row for each distinct n-gram, so what it holds grows with
    the words of the corpus, not with its texts. For the curve from margins to probabilities each text is scored by models of
    the other parts. Without texts of both labels every text scores the same.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    known = labels.groupBy(key).agg(F.max(label).cast("long").alias("label"))
    part = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(PARTS))
    texts = _likely_labelled(docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")), labels, key).join(known, key)
    texts = stored(texts.select("text", "label", part.alias("part")), "labelled-texts")
    counts = gram_counts(texts.withColumn("kind", F.col("part") * 2 + F.col("label")), "text", "kind", ORDER)
    # A row for each n-gram with its counts by part and label, so that no model needs a shuffle.
    by_kind = [F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(2 * PARTS)]
    counts = stored(counts.groupBy("gram").agg(*by_kind), "labelled-grams")

    def fitted(parts: list[int]) -> ToxicityModel:
        toxic, plain = (sum(F.col(f"n{2 * i + y}") for i in parts) for y in (1, 0))
        found = counts.select("gram", toxic.alias("toxic"), plain.alias("plain")).where("toxic + plain > 0").toArrow()
        grams, toxic, plain = (found[c].to_numpy() for c in ("gram", "toxic", "plain"))
        del found  # The fit needs this memory.
        return ToxicityModel.fit(grams.view(np.uint64), toxic, plain)

    def margins(others: Broadcast, own: DataFrame) -> pd.DataFrame:
        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(others.value.margins(batch.column(1)))], names=["label", "margin"])

        found = own.select("label", "text").mapInArrow(scored, "label long, margin double")
        return found.groupBy("label", F.round("margin", MARGIN_DIGITS).alias("margin")).agg(F.count("*").alias("n")).toPandas()

    curve = []
    for i in range(PARTS):
        others = docs.sparkSession.sparkContext.broadcast(fitted([k for k in range(PARTS) if k != i]))
        curve.append(margins(others, texts.where(F.col("part") == i)))
        others.destroy()
    points = pd.concat(curve).groupby(["label", "margin"], as_index=False)["n"].sum()
    model = fitted([*range(PARTS)])
    if points["label"].nunique() == 2:
        model.slope, model.offset = _calibrated(*(points[c].to_numpy() for c in ("margin", "label", "n")))
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is toxic. Every row stays; null and empty texts score as a text without a toxic word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.probability(shared.value.margins(batch.column(batch.num_columns - 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names=batch.schema.names)

    kept = [docs[c] for c in docs.columns if c not in (text, into)]
    rows = docs.select(*kept, docs[text].alias(into))
    return rows.mapInArrow(scored, rows.withColumn(into, F.lit(0.0)).schema)
