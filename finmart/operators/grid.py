"""Relational operators over spreadsheet cells.

A sheet is a ``(path, sheet)`` pair, and the cell table holds one row per non-empty cell with
1-based ``row`` and ``col``. An empty cell has no row, so "next empty row" questions are answered
from the sheet's extent (its largest occupied row and column) and the run of occupied positions
that starts at the offset. Every operator works on all sheets at once: sheets are a grouping key, never a loop.
Windows are partitioned by sheet and run over the distinct occupied columns or rows of one sheet,
which the spreadsheet format bounds (16,384 columns and 1,048,576 rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.a1 import cell_range, cell_ref, column_list, row_list

SHEET = ("path", "sheet")
CELL_COLUMNS = ("path", "sheet", "row", "col", "text", "num", "ts")


def in_ranges(c: Column, ranges: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | (c == lo) if lo == hi else cond | c.between(lo, hi)
    return cond


def extents(cells: DataFrame) -> DataFrame:
    """Largest occupied row and column of every sheet."""
    return cells.groupBy(*SHEET).agg(F.max("row").alias("n_rows"), F.max("col").alias("n_cols"))


def grid_select(cells: DataFrame, columns: str | None = None, rows: str | None = None) -> DataFrame:
    """Cells in a column list (``A:D,G``) and/or a row list (``1:5,10``), both inclusive."""
    cond = F.lit(True)
    if columns:
        cond = cond & in_ranges(F.col("col"), column_list(columns))
    if rows:
        cond = cond & in_ranges(F.col("row"), row_list(rows))
    return cells.where(cond).select(*CELL_COLUMNS)


def grid_range(cells: DataFrame, ref: str) -> DataFrame:
    """Cells inside an inclusive rectangle (``B2:D5``) or at one cell (``G1``)."""
    r1, r2, c1, c2 = cell_range(ref)
    return cells.where(F.col("row").between(r1, r2) & F.col("col").between(c1, c2)).select(*CELL_COLUMNS)


def grid_find(cells: DataFrame, value: str, start: str = "A1") -> DataFrame:
    """First cell whose text equals ``value``, column by column, at or after ``start``."""
    r0, c0 = cell_ref(start)
    hits = cells.where((F.col("text") == F.lit(value)) & (F.col("row") >= r0) & (F.col("col") >= c0))
    first = hits.groupBy(*SHEET).agg(F.min(F.struct("col", "row")).alias("at"))
    return first.select(*SHEET, F.col("at.row").alias("row"), F.col("at.col").alias("col"))


def _next_free(occupied: DataFrame, axis: str, start: int, limit: DataFrame, limit_col: str) -> DataFrame:
    """Smallest position >= ``start`` and <= the sheet's ``limit_col`` missing from ``occupied``.

    ``occupied`` holds distinct positions >= ``start``. Numbered in order, the positions of the run
    that begins at ``start`` are exactly those with ``pos - number == start - 1``, so the first free
    position is ``start`` plus the length of that run: one window and one aggregate, no join of
    candidates against occupied positions.
    """
    by_pos = Window.partitionBy(*SHEET).orderBy(axis)
    numbered = occupied.where(F.col(axis) >= start).withColumn("_n", F.row_number().over(by_pos))
    run = numbered.groupBy(*SHEET).agg(F.count_if(F.col(axis) - F.col("_n") == start - 1).alias("_run"))
    free = limit.select(*SHEET, limit_col).join(run, list(SHEET), "left").select(
        *SHEET, (F.lit(start) + F.coalesce(F.col("_run"), F.lit(0))).alias("free"), limit_col
    )
    return free.where(F.col("free") <= F.col(limit_col)).select(*SHEET, "free")


def grid_next_row(cells: DataFrame, columns: str, start_row: int = 1) -> DataFrame:
    """Per sheet: the next row from ``start_row`` with a cell in ``columns``, and the next without.

    ``-1`` when there is none; empty rows beyond the sheet's extent are never returned.
    """
    ext = extents(cells)
    occ = (
        cells.where(in_ranges(F.col("col"), column_list(columns)) & (F.col("row") >= start_row))
        .select(*SHEET, "row")
        .distinct()
    )
    filled = occ.groupBy(*SHEET).agg(F.min("row").alias("filled"))
    free = _next_free(occ, "row", start_row, ext, "n_rows")
    out = ext.join(filled, list(SHEET), "left").join(free, list(SHEET), "left")
    return out.select(
        *SHEET,
        F.coalesce("filled", F.lit(-1)).cast("int").alias("next_filled_row"),
        F.coalesce("free", F.lit(-1)).cast("int").alias("next_empty_row"),
    )


def grid_next_col(cells: DataFrame, rows: str, start_col: int = 1) -> DataFrame:
    """Per sheet: the next column from ``start_col`` with a cell in ``rows``, and the next without."""
    ext = extents(cells)
    occ = (
        cells.where(in_ranges(F.col("row"), row_list(rows)) & (F.col("col") >= start_col))
        .select(*SHEET, "col")
        .distinct()
    )
    filled = occ.groupBy(*SHEET).agg(F.min("col").alias("filled"))
    free = _next_free(occ, "col", start_col, ext, "n_cols")
    out = ext.join(filled, list(SHEET), "left").join(free, list(SHEET), "left")
    return out.select(
        *SHEET,
        F.coalesce("filled", F.lit(-1)).cast("int").alias("next_filled_col"),
        F.coalesce("free", F.lit(-1)).cast("int").alias("next_empty_col"),
    )


def islands(positions: DataFrame, axis: str) -> DataFrame:
    """Number the runs of consecutive positions of each sheet: (path, sheet, axis, table_no)."""
    by_pos = Window.partitionBy(*SHEET).orderBy(axis)
    p = positions.withColumn("_run", F.col(axis) - F.row_number().over(by_pos))
    return p.select(*SHEET, axis, F.dense_rank().over(Window.partitionBy(*SHEET).orderBy("_run")).alias("table_no"))


def grid_split_columns(cells: DataFrame, rows: str = "1:70", limit: int = 0) -> DataFrame:
    """Side-by-side tables: runs of columns occupied within the row band, numbered from the left."""
    band = cells.where(in_ranges(F.col("row"), row_list(rows)))
    cols = islands(band.select(*SHEET, "col").distinct(), "col")
    if limit > 0:
        cols = cols.where(F.col("table_no") <= limit)
    t = band.join(cols, [*SHEET, "col"])
    return t.groupBy(*SHEET, "table_no").agg(
        F.min("col").alias("first_col"),
        F.max("col").alias("last_col"),
        F.min("row").alias("first_row"),
        F.max("row").alias("last_row"),
        F.count(F.lit(1)).alias("n_cells"),
    ).select(*SHEET, F.col("table_no").cast("int"), "first_col", "last_col", "first_row", "last_row", "n_cells")


def grid_split_rows(cells: DataFrame, columns: str = "A:J", start_row: int = 1, limit: int = 0) -> DataFrame:
    """Stacked tables: runs of rows occupied within the column band, numbered from the top."""
    band = cells.where(in_ranges(F.col("col"), column_list(columns)) & (F.col("row") >= start_row))
    rows_ = islands(band.select(*SHEET, "row").distinct(), "row")
    if limit > 0:
        rows_ = rows_.where(F.col("table_no") <= limit)
    t = band.join(rows_, [*SHEET, "row"])
    return t.groupBy(*SHEET, "table_no").agg(
        F.min("row").alias("first_row"),
        F.max("row").alias("last_row"),
        F.min("col").alias("first_col"),
        F.max("col").alias("last_col"),
        F.count(F.lit(1)).alias("n_cells"),
    ).select(*SHEET, F.col("table_no").cast("int"), "first_row", "last_row", "first_col", "last_col", "n_cells")


def grid_table_at(cells: DataFrame, anchor: str, has_header: bool = True) -> DataFrame:
    """Bounds of the table anchored at ``anchor`` in every sheet.

    Columns run from the anchor column to just before the first column where both the anchor row
    and the first data row are empty (or to the sheet's last column). Rows run from the anchor row
    to just before the first row with no cell in those columns (or to the sheet's last row).
    """
    a, c0 = cell_ref(anchor)
    b = a + 1 if has_header else a
    ext = extents(cells)
    head = cells.where(F.col("row").isin(a, b) & (F.col("col") >= c0)).select(*SHEET, "col").distinct()
    free_col = _next_free(head, "col", c0, ext, "n_cols")
    bounds = ext.join(free_col, list(SHEET), "left").select(
        *SHEET,
        "n_rows",
        F.coalesce(F.col("free") - 1, F.col("n_cols")).alias("last_col"),
    ).where(F.col("last_col") >= c0)
    inside = cells.join(bounds.select(*SHEET, "last_col"), list(SHEET)).where(
        F.col("col").between(F.lit(c0), F.col("last_col")) & (F.col("row") >= a)
    )
    occ_rows = inside.select(*SHEET, "row").distinct()
    free_row = _next_free(occ_rows, "row", a, bounds, "n_rows")
    bounds = bounds.join(free_row, list(SHEET), "left").select(
        *SHEET, "last_col", F.coalesce(F.col("free") - 1, F.col("n_rows")).alias("last_row")
    ).where(F.col("last_row") >= a)
    counted = inside.join(bounds.select(*SHEET, "last_row"), list(SHEET)).where(F.col("row") <= F.col("last_row"))
    n = counted.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n_cells"))
    return bounds.join(n, list(SHEET), "left").select(
        *SHEET,
        F.lit(a).cast("int").alias("first_row"),
        F.col("last_row").cast("int"),
        F.lit(c0).cast("int").alias("first_col"),
        F.col("last_col").cast("int"),
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
    )


def table_cells(cells: DataFrame, bounds: DataFrame) -> DataFrame:
    """Cells of ``cells`` inside per-sheet ``bounds`` (first_row, last_row, first_col, last_col)."""
    b = bounds.select(*SHEET, "first_row", "last_row", "first_col", "last_col")
    return cells.join(b, list(SHEET)).where(
        F.col("row").between(F.col("first_row"), F.col("last_row"))
        & F.col("col").between(F.col("first_col"), F.col("last_col"))
    )


def grid_promote_header(cells: DataFrame, header_row: int) -> DataFrame:
    """Cells below ``header_row`` named by the text of their column's header cell."""
    head = cells.where((F.col("row") == header_row) & F.col("text").isNotNull()).select(
        *SHEET, "col", F.col("text").alias("header")
    )
    body = cells.where(F.col("row") > header_row)
    return body.join(head, [*SHEET, "col"]).select(*SHEET, "row", "col", "header", "text", "num", "ts")


def grid_marker_blocks(
    cells: DataFrame,
    start_text: str = "PAY PERIOD",
    start_col: int = 1,
    end_text: str = "TOTAL",
    end_col: int = 2,
    head_rows: int = 4,
    tail_rows: int = 3,
) -> DataFrame:
    """Repeated blocks from a start marker to the next end marker below it.

    Markers are read only in their own columns. A block starts at the first start marker, ends at
    the first end marker below it, and the next block starts at the first start marker below that
    end. A start with no end below it opens a last block with a NULL end. Data rows are the block
    rows after ``head_rows`` and before the last ``tail_rows``.
    """
    is_start = (F.col("col") == start_col) & (F.col("text") == F.lit(start_text))
    is_end = (F.col("col") == end_col) & (F.col("text") == F.lit(end_text))
    marks = cells.where(is_start | is_end).groupBy(*SHEET, "row").agg(F.max(is_start).alias("starts"), F.max(is_end).alias("ends"))
    # Going down a sheet, a row with only a start leaves a block open and a row with only an end leaves none open,
    # whatever came before. A row with both ends an open block or opens one. So a row's state follows
    # from the last row with one marker and the number of rows with both since then.
    both = (F.col("starts") & F.col("ends")).cast("int")
    down = Window.partitionBy(*SHEET).orderBy("row")
    above = down.rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.withColumn("turns", F.sum(both).over(down))
    single = F.when(F.col("starts") != F.col("ends"), F.struct(F.col("starts").alias("opened"), "turns"))
    marks = marks.withColumns({"last": F.last(single, ignorenulls=True).over(above), "so_far": F.coalesce(F.max("turns").over(above), F.lit(0))})
    turned = (F.col("so_far") - F.coalesce("last.turns", F.lit(0))) % 2 == 1
    marks = marks.withColumn("inside", F.coalesce("last.opened", F.lit(False)) != turned)
    opens, closes = F.col("starts") & ~F.col("inside"), F.col("ends") & F.col("inside")
    marks = marks.withColumns({"opens": opens, "closes": closes}).withColumn("block_no", F.sum(F.col("opens").cast("int")).over(down))
    blocks = marks.where("opens OR closes").groupBy(*SHEET, "block_no").agg(
        F.max(F.when(F.col("opens"), F.col("row"))).alias("start_row"), F.max(F.when(F.col("closes"), F.col("row"))).alias("end_row")
    )
    first = F.col("start_row") + head_rows
    last = F.col("end_row") - tail_rows
    ok = F.col("end_row").isNotNull() & (last >= first)
    return blocks.select(
        *SHEET,
        F.col("block_no").cast("int"),
        F.col("start_row").cast("int"),
        F.col("end_row").cast("int"),
        F.when(ok, first).cast("int").alias("first_data_row"),
        F.when(ok, last).cast("int").alias("last_data_row"),
    )
