"""Text quality from a small convolutional network over bytes, trained and run in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.blocks import BLOCK_BYTES, Block, span_hashes, text_blocks, word_spans

CHANNELS = 8
STRIDE = 4
CHUNK = 16
FILTERS = 16
SAMPLE_ROWS = 1_000
EPOCHS = 10


def chunk_bytes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts out for overlapping chunks of ``CHUNK`` bytes, one every ``STRIDE`` bytes of every whole text.

    Returns the bytes with zeros between texts, a flag for bytes of words that repeat the word before
    them, and the first chunk of each text. An empty text has one chunk of zeros.
    """
    length = np.diff(block.bounds)
    chunks = np.maximum(-(-length // STRIDE), 1)
    first = np.r_[0, np.cumsum(chunks + CHUNK // STRIDE - 1)]
    shift = np.repeat(first[:-1] * STRIDE - block.bounds[:-1], length)
    to = np.arange(len(block.data)) + shift
    data, repeats = np.zeros(first[-1] * STRIDE, np.uint8), np.zeros(first[-1] * STRIDE, np.float32)
    data[to] = block.data
    starts, ends, at = word_spans(block)
    same = np.zeros(len(starts), bool)
    if len(starts):
        words = span_hashes(block.data, starts, ends)
        same[1:] = words[1:] == words[:-1]
        same[at[:-1][at[:-1] < len(same)]] = False
        flags = np.zeros(len(block.data) + 1, np.int8)
        flags[starts[same]] += 1
        flags[ends[same]] -= 1
        repeats[to] = np.cumsum(flags[:-1], dtype=np.int8)
    return data, repeats, first


@dataclass
class QualityNetwork:
    """Bytes to ``CHANNELS`` values (the last says whether a word repeats), chunks to filters, largest value of each, one probability."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    top: np.ndarray
    offset: float

    @classmethod
    def fresh(cls, seed: int = 7) -> QualityNetwork:
        random = np.random.default_rng(seed)
        table = random.normal(0, 0.5, (256, CHANNELS)).astype(np.float32)
        table[:, -1] = 0
        return cls(table, random.normal(0, (2 / (CHUNK * CHANNELS)) ** 0.5, (CHUNK * CHANNELS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), random.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)

    def pooled(self, data: np.ndarray, repeats: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of every filter at every chunk, and each text's largest."""
        inputs = self.bytes[data]
        inputs[:, -1] = repeats
        # A chunk is CHUNK / STRIDE steps; each step is multiplied once and added to the chunks it belongs to.
        steps = CHUNK // STRIDE
        parts = self.filters.reshape(steps, STRIDE * CHANNELS, FILTERS).transpose(1, 0, 2).reshape(STRIDE * CHANNELS, -1)
        made = (inputs.reshape(-1, STRIDE * CHANNELS) @ parts).reshape(-1, steps, FILTERS)
        out = made[:, 0].copy()
        for j in range(1, steps):
            out[:-j] += made[j:, j]
        gaps = (first[1:, None] - np.arange(1, steps)).ravel()
        out[gaps] = -np.inf
        return out, np.maximum.reduceat(out, first[:-1])

    def probability(self, column: pa.Array) -> np.ndarray:
        found = np.empty(len(column))
        for block in text_blocks(column, BLOCK_BYTES // 8):  # the values of all filters take many times the text's size
            _, top = self.pooled(*chunk_bytes(block))
            z = np.maximum(top + self.bias, 0) @ self.top + self.offset
            found[block.first : block.first + block.texts] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return found

    def fit(self, column: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the log-loss. Only the chunk with a filter's largest value takes part in that filter's gradient."""
        random, n = np.random.default_rng(seed), len(column)
        names = ("bytes", "filters", "bias", "top")
        mean, square, step = {k: 0.0 for k in (*names, "offset")}, {k: 0.0 for k in (*names, "offset")}, 0
        for epoch in range(epochs):
            order = random.permutation(n)
            for rows in np.array_split(order, max(1, n // batch)):
                step += 1
                for block in text_blocks(column.take(pa.array(rows)), 1 << 40):
                    data, repeats, first = chunk_bytes(block)
                    values, top = self.pooled(data, repeats, first)
                    hidden = np.maximum(top + self.bias, 0)
                    error = 1 / (1 + np.exp(-np.clip(hidden @ self.top + self.offset, -30, 30))) - labels[rows]
                    back = (error[:, None] * self.top) * (hidden > 0) / len(rows)
                    grads = {"top": hidden.T @ error / len(rows), "offset": error.mean(), "bias": back.sum(0), "filters": np.zeros_like(self.filters), "bytes": np.zeros_like(self.bytes)}
                    for i in range(block.texts):
                        best = (first[i] + values[first[i] : first[i + 1]].argmax(0)) * STRIDE
                        window = best[:, None] + np.arange(CHUNK)
                        inputs = self.bytes[data[window]]
                        inputs[..., -1] = repeats[window]
                        grads["filters"] += inputs.reshape(FILTERS, -1).T * back[i]
                        np.add.at(grads["bytes"], data[window], (self.filters.T * back[i][:, None]).reshape(FILTERS, CHUNK, CHANNELS))
                    grads["bytes"][:, -1] = 0
                    for k, g in grads.items():
                        mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                        change = rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                        setattr(self, k, (getattr(self, k) - change).astype(np.float32) if k != "offset" else float(self.offset - change))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityNetwork:
    """Fit the network on a sample of labelled rows, ``rows`` of each label at most; their whole texts go to the driver.

    The sample is drawn by a hash of the key, so it is the same in every run. Without labelled texts the
    network gives every text the same score.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("label"))
    sample = None
    for y in (0, 1):
        part = known.where(F.col("label") == y).orderBy(F.xxhash64(key), key).limit(rows)
        sample = part if sample is None else sample.unionByName(part)
    texts = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text"))
    # The sample has 2 * rows short rows at most, whatever the size of the tables, so a broadcast is safe.
    found = texts.join(F.broadcast(sample), key).orderBy(F.xxhash64(key), key, "text").select("text", "label").toArrow()
    network = QualityNetwork.fresh()
    if found.num_rows == 0:
        network.top[:] = 0
        return network
    y = found["label"].to_numpy().astype(np.float32)
    network.fit(pa.concat_arrays(found["text"].chunks), y)
    return network


def score(docs: DataFrame, network: QualityNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality. Every row stays; null and empty texts are scored as no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.probability(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], names=batch.schema.names)

    rows = docs.select(*[docs[c] for c in docs.columns if c not in (text, into)], docs[text].alias(into))
    return rows.mapInArrow(scored, rows.withColumn(into, F.lit(0.0)).schema)
