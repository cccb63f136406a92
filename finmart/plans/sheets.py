"""Grid jobs over the raw spreadsheet cells, with the address parameters of the workbook layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.operators import grid as GR
from finmart.sources.tables import Tables


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).sheet_cells


def grid_select(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, columns: str = "A:D,G,M:N,AB") -> DataFrame:
    """Cells of every sheet in a column list."""
    return GR.grid_select(_cells(spark, data_dir), columns=columns)


def grid_range(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, ref: str = "A1:G4") -> DataFrame:
    """Cells of every sheet inside an A1-style rectangle."""
    return GR.grid_range(_cells(spark, data_dir), ref)


def grid_find(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, value: str = "Department Number", start: str = "A3"
) -> DataFrame:
    """First cell of every sheet whose text equals a value, searching column by column."""
    return GR.grid_find(_cells(spark, data_dir), value, start)


def grid_next_row(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, columns: str = "A:B", start_row: int = 3) -> DataFrame:
    """Next filled and next empty row of every sheet within given columns."""
    return GR.grid_next_row(_cells(spark, data_dir), columns, start_row)


def grid_next_col(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, rows: str = "1:2", start_col: int = 2) -> DataFrame:
    """Next filled and next empty column of every sheet within given rows."""
    return GR.grid_next_col(_cells(spark, data_dir), rows, start_col)


def grid_split_columns(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, rows: str = "1:70", limit: int = 0) -> DataFrame:
    """Side-by-side tables of every sheet within a row band."""
    return GR.grid_split_columns(_cells(spark, data_dir), rows, limit)


def grid_split_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, columns: str = "A:J", start_row: int = 7, limit: int = 0
) -> DataFrame:
    """Stacked tables of every sheet within a column band."""
    return GR.grid_split_rows(_cells(spark, data_dir), columns, start_row, limit)


def grid_table_at(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, anchor: str = "A4") -> DataFrame:
    """Bounds of the table with a header row anchored at a cell of every sheet."""
    return GR.grid_table_at(_cells(spark, data_dir), anchor, has_header=True)


def grid_promote_header(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, sheet: str = "Prod.MH UOS", header_row: int = 2
) -> DataFrame:
    """Cells of the goal sheets named by the header text of their column."""
    cells = _cells(spark, data_dir).where(F.col("sheet") == sheet)
    return GR.grid_promote_header(cells, header_row).drop("sheet")


def grid_marker_blocks(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pay-period blocks of every sheet, from the start marker to the next end marker."""
    return GR.grid_marker_blocks(_cells(spark, data_dir))
