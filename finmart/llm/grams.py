"""Byte n-grams inside words, packed into integers, and their counts by class over a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.blocks import Block, byte_set, text_blocks

BLANK = 0x20
# Bytes that end a word: ASCII without letters and digits. Bytes of longer characters belong to words.
BREAKS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_FOLDED = np.where(BREAKS, BLANK, np.arange(256)).astype(np.uint8)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)


def packed_grams(block: Block, order: int) -> np.ndarray:
    """For each byte the last ``order`` bytes of its word up to it, and one blank where the word begins.

    A-Z count as a-z. The value is the gram's bytes as one number, its last byte lowest; bytes between
    words have the value of a blank.
    """
    folded = _FOLDED[block.data].astype(np.int64)
    blank = folded == BLANK
    first = block.bounds[:-1][block.bounds[:-1] < len(folded)]
    gram = folded.copy()
    for _ in range(order - 1):
        longer = np.empty_like(gram)
        longer[1:] = gram[:-1] << 8
        longer[first] = BLANK << 8
        longer |= folded
        longer[blank] = BLANK
        gram = longer
    return gram


def gram_counts(docs: DataFrame, text: str, label: str, order: int) -> DataFrame:
    """``label, gram, n``: how often each n-gram stands in the texts of each label (a long), all rows counted.

    A task sums what it has read before anything is shuffled, and sends its sums on whenever they reach
    a fixed number of n-grams, so its memory is bounded.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held = 0

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            labels, grams, n = (np.concatenate(x) for x in zip(*parts, strict=True))
            by = np.lexsort((grams, labels))
            labels, grams, n = labels[by], grams[by], n[by]
            new = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (labels[1:] != labels[:-1])])
            return labels[new], grams[new], np.add.reduceat(n, new)

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in parts[0]], names=["label", "gram", "n"])

        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                grams = packed_grams(block, order)
                of = np.repeat(labels[block.first : block.first + block.texts], np.diff(block.bounds))
                for value in np.unique(of):
                    found, n = np.unique(grams[(of == value) & (grams != BLANK)], return_counts=True)
                    parts.append((np.full(len(found), value), found, n))
                    held += len(found)
                if held > 4_000_000:
                    parts[:] = [summed()]
                    held = len(parts[0][0])
                    if held > 2_000_000:
                        yield sent()
                        parts.clear()
                        held = 0
        if held:
            parts[:] = [summed()]
            yield sent()

    rows = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).cast("long").alias("label"), F.col(text).alias("text"))
    return rows.mapInArrow(counted, "label long, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n"))
