"""Text columns as NumPy byte arrays, a bounded block of whole texts at a time.

The operators that need per-byte work read Arrow batches inside Spark tasks. Handling the bytes of
many texts in one array keeps that work vectorised; blocks keep its memory bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_RANDOM = np.random.default_rng(20240229)
_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Block:
    """``data``: the UTF-8 bytes of whole texts, one after the other; text i is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; a null is an empty text, a longer text a block of its own."""
    column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    octets = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        to = min(to, len(column))
        yield Block(at, octets[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given spans (ends included)."""
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low : high + 1] = True
    return table


def pieces(block: Block, limit: int, breaks: np.ndarray) -> Iterator[Block]:
    """A block with one text of more than ``limit`` bytes as several, each cut after one of ``breaks``; any other block as it is.

    All pieces of a text have its row as ``first``. Only a stretch without a break can make a piece longer.
    """
    at, end = 0, len(block.data)
    while end - at > limit and block.texts == 1:
        to = at + limit
        while to < end and not (cut := np.flatnonzero(breaks[block.data[at:to]])).size:
            to = min(2 * to - at, end)
        if to == end:
            break
        to = at + int(cut[-1]) + 1
        yield Block(block.first, block.data[at:to], np.array([0, to - at]))
        at = to
    yield Block(block.first, block.data[at:], np.array([0, end - at])) if at else block


def text_pieces(column: pa.Array, limit: int, breaks: np.ndarray) -> Iterator[Block]:
    """``text_blocks`` with longer texts in pieces."""
    for block in text_blocks(column, limit):
        yield from pieces(block, limit, breaks)


SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))


def word_spans(block: Block, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs without ``breaks``, never across texts), and where each text's words begin."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~breaks[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, block.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, the same wherever the span stands; A-Z count as a-z."""
    n = len(data) + 1
    if len(_POWERS[0]) < n:
        _POWERS[:] = _powers(_STEP, n), _powers(_STEP_INVERSE, n)
    codes = _CODES.copy()
    codes[65:91] = codes[97:123]
    total = np.zeros(n, np.uint64)
    np.cumsum(codes[data] * _POWERS[0][: n - 1], out=total[1:])
    return mix((total[ends] - total[starts]) * _POWERS[1][starts] + (ends - starts).astype(np.uint64))
