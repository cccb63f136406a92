"""A1-style spreadsheet addresses: column letters, cell references, ranges and index lists.

Positions are 1-based: column ``A`` is 1, ``Z`` 26, ``AA`` 27; row ``1`` is the first row. These
helpers turn the address parameters of the grid operators into integer bounds.
"""

from __future__ import annotations

import re

_CELL = re.compile(r"^([A-Za-z]+)([0-9]+)$")


def col_index(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters.strip().upper():
        if not "A" <= ch <= "Z":
            raise ValueError(f"not a column name: {letters!r}")
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def col_letters(index: int) -> str:
    out = ""
    while index > 0:
        index, rem = divmod(index - 1, 26)
        out = chr(ord("A") + rem) + out
    return out


def cell_ref(ref: str) -> tuple[int, int]:
    """``G1`` -> (row 1, col 7)."""
    m = _CELL.match(ref.strip())
    if not m:
        raise ValueError(f"not a cell reference: {ref!r}")
    return int(m.group(2)), col_index(m.group(1))


def cell_range(ref: str) -> tuple[int, int, int, int]:
    """``B2:D5`` -> (first_row, last_row, first_col, last_col); a single cell is a 1x1 range."""
    parts = ref.split(":")
    if len(parts) == 1:
        r, c = cell_ref(parts[0])
        return r, r, c, c
    if len(parts) != 2:
        raise ValueError(f"not a cell range: {ref!r}")
    (r1, c1), (r2, c2) = cell_ref(parts[0]), cell_ref(parts[1])
    return min(r1, r2), max(r1, r2), min(c1, c2), max(c1, c2)


def _index_list(spec: str, parse) -> list[tuple[int, int]]:
    out = []
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        if ":" in item:
            a, b = item.split(":", 1)
            lo, hi = parse(a), parse(b)
            out.append((min(lo, hi), max(lo, hi)))
        else:
            v = parse(item)
            out.append((v, v))
    return out


def column_list(spec: str) -> list[tuple[int, int]]:
    """``A:D,G,M:N,AB`` -> inclusive column ranges [(1, 4), (7, 7), (13, 14), (28, 28)]."""
    return _index_list(spec, col_index)


def row_list(spec: str) -> list[tuple[int, int]]:
    """``1:5,10`` -> inclusive row ranges [(1, 5), (10, 10)]."""
    return _index_list(spec, lambda s: int(s.strip()))
