"""Extractors: spreadsheet cells to fact rows.

Each extractor works on the cells of many workbooks at once. Positions inside a table are turned
into columns by conditional aggregation per sheet row (``max(when(col == k, value))``), so a
workbook is never handled as a unit on one machine and layouts that shift by a row or a column
between files are handled by anchors found in the data (``grid_find``, ``grid_table_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.a1 import cell_ref, col_index, row_list
from finmart.operators import grid as GR
from finmart.operators.dimensions import attach_dept_names, name_status, resolve_names
from finmart.operators.paycal import with_period_start
from finmart.schemas import MONEY

SHEET = GR.SHEET
BLANK = "(Blank)"


def _at(rel: int, value: str = "num") -> Column:
    """The ``value`` of the cell at position ``rel`` inside its block, per grouped row."""
    return F.max(F.when(F.col("rel") == rel, F.col(value)))


# Workload sheets (volume and UOS year blocks).


def column_blocks(cells: DataFrame, rows: str = "1:70") -> DataFrame:
    """Per occupied column of the band: its block (table_no) and the block's first column."""
    band = cells.where(GR.in_ranges(F.col("row"), row_list(rows)))
    cols = GR.islands(band.select(*SHEET, "col").distinct(), "col")
    first = cols.groupBy(*SHEET, "table_no").agg(F.min("col").alias("first_col"), F.max("col").alias("last_col"))
    return cols.join(first, [*SHEET, "table_no"])


def _workload_cells(cells: DataFrame, max_row: int) -> DataFrame:
    """Cells of the band with their block, position inside the block and the block's year layout."""
    band = cells.where(F.col("row").between(1, max_row))
    cb = column_blocks(band, f"1:{max_row}")
    c = band.join(cb, [*SHEET, "col"]).withColumn("rel", F.col("col") - F.col("first_col"))
    year_info = (
        c.where(F.col("row") == 1)
        .groupBy(*SHEET, "table_no")
        .agg(_at(2).alias("y3"), _at(3).alias("y4"))
        .select(
            *SHEET,
            "table_no",
            F.col("y3").isNull().alias("has_unit"),
            F.coalesce(F.col("y3"), F.col("y4")).cast("int").alias("year"),
        )
    )
    return c.join(year_info, [*SHEET, "table_no"], "left")


def attach_units(cells: DataFrame, max_row: int = 70) -> DataFrame:
    """Unit of every id found in any block, read from the first block's unit column.

    For an id present several times in the first block the lowest-placed row wins. The unit is NULL
    when the id is absent from the first block or its unit cell is empty.
    """
    c = _workload_cells(cells, max_row).where(F.col("row") >= 3)
    rows = c.groupBy(*SHEET, "table_no", "row").agg(_at(0, "text").alias("dept_id"), _at(2, "text").alias("unit"))
    ids = rows.where(F.col("dept_id").isNotNull()).select(*SHEET, "dept_id").distinct()
    first = (
        rows.where((F.col("table_no") == 1) & F.col("dept_id").isNotNull())
        .groupBy(*SHEET, "dept_id")
        .agg(F.max_by("unit", "row").alias("unit"))
    )
    return ids.join(first, [*SHEET, "dept_id"], "left").select(*SHEET, "dept_id", "unit")


def extract_volumes(cells: DataFrame, max_row: int = 70) -> DataFrame:
    """One row per department, month and month cell holding a number, from the year blocks.

    A block's year is the number in row 1 of its third column, or of its fourth column when the
    block has a unit column. Columns are id, name, the unit if present, then twelve months.
    """
    c = _workload_cells(cells, max_row).where(F.col("row") >= 3)
    first_month = F.when(F.col("has_unit"), F.lit(3)).otherwise(F.lit(2))
    rows = c.groupBy(*SHEET, "table_no", "row").agg(_at(0, "text").alias("dept_id"), _at(1, "text").alias("dept_name"))
    m = c.withColumn("month_no", F.col("rel") - first_month + 1).where(
        F.col("month_no").between(1, 12) & F.col("num").isNotNull() & F.col("year").isNotNull()
    )
    vals = m.join(rows, [*SHEET, "table_no", "row"]).select(
        *SHEET,
        "dept_id",
        "dept_name",
        F.make_date(F.col("year"), F.col("month_no").cast("int"), F.lit(1)).alias("month"),
        F.col("num").alias("volume"),
    )
    units = attach_units(cells, max_row)
    kind = F.when(F.col("sheet") == "UOS", F.lit("uos")).otherwise(F.lit("volume"))
    out = vals.join(units, [*SHEET, "dept_id"], "left")
    return out.select("path", kind.alias("kind"), "dept_id", "dept_name", "month", "volume", "unit")


# Supporting workbook: budget, goals, prior-year UOS, contracted hours.


def budget_rows(data_cells: DataFrame, columns: str = "A:J", start_row: int = 7) -> DataFrame:
    """Rows of the first stacked table of the budget sheet that have a cell in column A."""
    t = GR.grid_split_rows(data_cells, columns, start_row, limit=1)
    inside = GR.table_cells(data_cells, t)
    r = inside.groupBy("path", "row").agg(
        F.max(F.when(F.col("col") == 1, F.lit(True))).alias("has_a"),
        F.max(F.when(F.col("col") == 1, F.col("text"))).alias("dept_id"),
        F.max(F.when(F.col("col") == 2, F.col("text"))).alias("dept_name"),
        F.max(F.when(F.col("col") == 3, F.col("num"))).alias("budget_fte"),
        F.max(F.when(F.col("col") == 6, F.col("num"))).alias("budget_prod_hrs"),
        F.max(F.when(F.col("col") == 7, F.col("num"))).alias("budget_volume"),
        F.max(F.when(F.col("col") == 9, F.col("num"))).alias("hourly_rate"),
    )
    return r.where(F.col("has_a")).drop("has_a").withColumnRenamed("row", "budget_row")


def goal_rows(goal_cells: DataFrame, anchor: str = "A2") -> DataFrame:
    """``ID`` and ``GOAL`` columns of the goal table, located by header text."""
    bounds = GR.grid_table_at(goal_cells, anchor, has_header=True)
    a = int(cell_ref(anchor)[0])
    inside = GR.table_cells(goal_cells, bounds)
    head = inside.where(F.col("row") == a).select("path", "sheet", "col", F.col("text").alias("header"))
    body = inside.where(F.col("row") > a).join(head, ["path", "sheet", "col"])
    return body.groupBy("path", "row").agg(
        F.max(F.when(F.col("header") == "ID", F.col("text"))).alias("dept_id"),
        F.max(F.when(F.col("header") == "GOAL", F.col("num"))).alias("goal"),
    )


def prior_uos_rows(uos_cells: DataFrame, anchor: str = "R3") -> DataFrame:
    """Id (first column) and annual total (last column) of the table at ``anchor``, no header."""
    bounds = GR.grid_table_at(uos_cells, anchor, has_header=False)
    inside = GR.table_cells(uos_cells, bounds)
    return inside.groupBy("path", "row").agg(
        F.max(F.when(F.col("col") == F.col("first_col"), F.col("text"))).alias("dept_id"),
        F.max(F.when(F.col("col") == F.col("last_col"), F.col("num"))).alias("budget_uos"),
    )


def join_budget_inputs(cells: DataFrame) -> DataFrame:
    """Budget rows left-joined to goal rows and prior-year UOS rows on id text, per workbook."""
    b = budget_rows(cells.where(F.col("sheet") == "Data"))
    g = goal_rows(cells.where(F.col("sheet") == "Prod.MH UOS")).where(F.col("dept_id").isNotNull())
    u = prior_uos_rows(cells.where(F.col("sheet") == "UOS")).where(F.col("dept_id").isNotNull())
    j = b.join(g.select("path", "dept_id", "goal"), ["path", "dept_id"], "left")
    j = j.join(u.select("path", "dept_id", "budget_uos"), ["path", "dept_id"], "left")
    return j


def extract_budget(cells: DataFrame) -> DataFrame:
    """One budget row per department row, zero-filled, per supporting workbook."""
    j = join_budget_inputs(cells)
    z = F.lit(0.0)
    return j.select(
        "path",
        "dept_id",
        "dept_name",
        F.coalesce("budget_fte", z).alias("budget_fte"),
        F.coalesce("budget_prod_hrs", z).alias("budget_prod_hrs"),
        F.coalesce(F.col("budget_volume"), z).cast("long").alias("budget_volume"),
        F.coalesce("budget_uos", z).alias("budget_uos"),
        F.coalesce("goal", z).alias("budget_prod_hrs_per_uos"),
        F.coalesce("hourly_rate", z).alias("hourly_rate"),
    )


def extract_contracted(cells: DataFrame, cutoff_cell: str = "G1", anchor: str = "A4") -> DataFrame:
    """One row per department row and year of the contracted-hours sheet, with the cut-off date."""
    prod = cells.where(F.col("sheet") == "ProdHrs")
    cr, cc = cell_ref(cutoff_cell)
    cutoff = prod.where((F.col("row") == cr) & (F.col("col") == cc)).select(
        "path", F.to_date("ts").alias("cutoff_date")
    )
    bounds = GR.grid_table_at(prod, anchor, has_header=True)
    a = int(cell_ref(anchor)[0])
    inside = GR.table_cells(prod, bounds).withColumn("run", F.floor((F.col("col") - 3) / 3).cast("int"))
    runs = (
        inside.where((F.col("row") == a) & (F.col("col") >= 3) & (((F.col("col") - 3) % 3) == 0))
        .select("path", "run", F.split(F.col("text"), " ").getItem(0).try_cast("int").alias("year"))
    )
    ids = inside.where(F.col("row") > a).groupBy("path", "row").agg(
        F.max(F.when(F.col("col") == 1, F.col("text"))).alias("dept_id"),
        F.max(F.when(F.col("col") == 2, F.col("text"))).alias("dept_name"),
    )
    vals = (
        inside.where((F.col("row") > a) & (F.col("col") >= 3))
        .groupBy("path", "row", "run")
        .agg(
            F.max(F.when((F.col("col") - 3) % 3 == 1, F.col("num"))).alias("hrs"),
            F.max(F.when((F.col("col") - 3) % 3 == 2, F.col("num"))).alias("ttl_dept_hrs"),
        )
    )
    grid = ids.join(runs, "path").join(vals, ["path", "row", "run"], "left")
    out = grid.join(cutoff, "path", "left")
    return out.select(
        "path",
        "dept_id",
        "dept_name",
        "year",
        "hrs",
        F.coalesce("ttl_dept_hrs", F.lit(0.0)).alias("ttl_dept_hrs"),
        "cutoff_date",
    )


# Ledger workbooks.

LEDGER_COLUMNS = {"A": "ledger_acct", "B": "name", "C": "spend_category", "D": "revenue_category"}
LEDGER_AMOUNTS = {"E": "actual", "F": "budget", "L": "actual_ytd", "M": "budget_ytd"}


MONTH_TEXT = r"Month to Date:\s*([0-9]{1,2})/([0-9]{4})"


def ledger_candidates(cells: DataFrame) -> DataFrame:
    """Candidate ledger rows (every row below the header with a cell in A:F or L:M), unresolved.

    The header row is the first ``Ledger Account`` cell; the month is read from the
    ``Month to Date: MM/YYYY`` text in column E one row above it. A file without either fails the
    job with its path in the message.
    """
    files = cells.select("path").distinct()
    head = GR.grid_find(cells, "Ledger Account", "A1").select("path", "sheet", F.col("row").alias("h"))
    month_cells = cells.where(F.col("col") == col_index("E")).select(
        "path", "sheet", (F.col("row") + 1).alias("h"), F.col("text").alias("month_text")
    )
    info = files.join(head, "path", "left").join(month_cells, ["path", "sheet", "h"], "left")
    mm = F.regexp_extract("month_text", MONTH_TEXT, 1).try_cast("int")
    yyyy = F.regexp_extract("month_text", MONTH_TEXT, 2).try_cast("int")
    month = F.when(mm.between(1, 12) & yyyy.isNotNull(), F.make_date(yyyy, mm, F.lit(1)))
    info = info.select(
        "path",
        F.coalesce(
            F.col("sheet"), F.raise_error(F.concat(F.lit("ledger file without a 'Ledger Account' header: "), F.col("path")))
        ).alias("sheet"),
        "h",
        F.coalesce(month, F.raise_error(F.concat(F.lit("ledger file without a readable month: "), F.col("path")))).alias(
            "month"
        ),
    )
    wanted = [col_index(k) for k in (*LEDGER_COLUMNS, *LEDGER_AMOUNTS)]
    body = cells.where(F.col("col").isin(wanted)).join(info, ["path", "sheet"]).where(F.col("row") > F.col("h"))
    agg = [F.max(F.when(F.col("col") == col_index(k), F.col("text"))).alias(v) for k, v in LEDGER_COLUMNS.items()]
    agg += [F.max(F.when(F.col("col") == col_index(k), F.col("num"))).alias(v) for k, v in LEDGER_AMOUNTS.items()]
    return body.groupBy("path", "sheet", "row", "month").agg(*agg)


def extract_ledger(cells: DataFrame, aliases: DataFrame, departments: DataFrame) -> DataFrame:
    """Ledger rows of every monthly ledger workbook, cost centers resolved through the aliases."""
    cand = ledger_candidates(cells)
    resolved = resolve_names(cand.where(F.col("name").isNotNull()), aliases, "name")

    def blank(c: str) -> Column:
        return F.when(F.col(c) == BLANK, F.lit("")).otherwise(F.col(c))

    out = resolved.select(
        "path",
        "month",
        blank("ledger_acct").alias("ledger_acct"),
        "dept_id",
        F.lit(None).cast("string").alias("dept_name"),
        blank("spend_category").alias("spend_category"),
        blank("revenue_category").alias("revenue_category"),
        *[F.round(F.col(v), 2).cast(MONEY).alias(v) for v in LEDGER_AMOUNTS.values()],
    )
    return attach_dept_names(out, departments)


# Payroll workbooks.

HISTORY_COLUMNS = {"C": "reg_hrs", "D": "overtime_hrs", "G": "prod_hrs", "M": "nonprod_hrs", "N": "total_hrs", "AB": "total_fte"}
PERIOD_TOTALS = {
    "Total Productive Hours": "prod_hrs",
    "Total Non-Productive Hours": "nonprod_hrs",
    "Total Productive/Non-Productive Hours": "total_hrs",
    "Total FTE": "total_fte",
}


def history_candidates(cells: DataFrame) -> DataFrame:
    """Data rows of the pay-period blocks of yearly history workbooks, names unresolved.

    The year is the four digits before ``.xlsx``; the period number is the number under each
    block's start marker. Blocks without an end marker are skipped (``grid_marker_blocks`` reports
    them). Each block's data rows are generated from its bounds and joined to the cells by
    position, so no cell is compared with every block.
    """
    hist = cells.where(F.col("path").contains("/history/"))
    blocks = GR.grid_marker_blocks(hist).where(F.col("first_data_row").isNotNull())
    period_no = hist.where(F.col("col") == 1).select(
        *SHEET, (F.col("row") - 1).alias("start_row"), F.col("num").alias("period_no")
    )
    blocks = blocks.join(period_no, [*SHEET, "start_row"], "left")
    rows = blocks.select(
        *SHEET,
        "period_no",
        F.explode(F.sequence(F.col("first_data_row"), F.col("last_data_row"))).alias("row"),
    )
    wanted = [2, *[col_index(k) for k in HISTORY_COLUMNS]]
    body = hist.where(F.col("col").isin(wanted)).join(rows, [*SHEET, "row"])
    agg = [F.max(F.when(F.col("col") == 2, F.col("text"))).alias("name")]
    agg += [F.max(F.when(F.col("col") == col_index(k), F.col("num"))).alias(v) for k, v in HISTORY_COLUMNS.items()]
    out = body.groupBy(*SHEET, "row", "period_no").agg(*agg).where(F.col("name").isNotNull())
    year = F.regexp_extract("path", r"([0-9]{4})\.xlsx$", 1)
    n = F.col("period_no").cast("long").cast("string")
    label = F.concat(year, F.lit("-"), F.when(F.length(n) < 2, F.lpad(n, 2, "0")).otherwise(n))
    return out.withColumn("pay_period", label)


def unterminated_blocks(cells: DataFrame) -> DataFrame:
    """Pay-period blocks of yearly history workbooks that have no end marker before the next block begins.

    A block is ``skipped`` when no end marker follows at all, so its hours are lost; else it is ``merged`` with
    later periods, and their hours are filed under its own.
    """
    is_start = (F.col("col") == 1) & (F.col("text") == "PAY PERIOD")
    is_end = (F.col("col") == 2) & (F.col("text") == "TOTAL")
    marks = cells.where(is_start | is_end).groupBy(*SHEET, "row").agg(F.max(is_start).alias("starts"), F.max(is_end).alias("ends"))
    below = Window.partitionBy(*SHEET).orderBy("row").rowsBetween(1, Window.unboundedFollowing)
    marks = marks.withColumns({f"next_{m}": F.min(F.when(F.col(f"{m}s"), F.col("row"))).over(below) for m in ("start", "end")})
    found = marks.where("starts AND (next_end IS NULL OR next_end > next_start)")
    numbers = cells.where("col = 1 AND num IS NOT NULL").select(*SHEET, (F.col("row") - 1).alias("row"), F.col("num").cast("long").cast("string").alias("n"))
    found = found.join(numbers, [*SHEET, "row"], "left")
    year = F.nullif(F.regexp_extract("path", r"([0-9]{4})\.xlsx$", 1), F.lit(""))
    return found.select(
        *SHEET,
        F.col("row").alias("start_row"),
        F.concat(year, F.lit("-"), F.when(F.length("n") < 2, F.lpad("n", 2, "0")).otherwise(F.col("n"))).alias("pay_period"),
        F.col("next_start").alias("next_start_row"),
        F.when(F.col("next_end").isNull(), "skipped").otherwise("merged").alias("effect"),
    )


def period_candidates(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Data rows of per-period payroll workbooks, located from the ``Department Number`` header.

    ``labels`` maps each file path to its pay-period label. Measures are taken by offset from the
    header cell, or, for the four totals, from the column whose header text names them.
    """
    pp = cells.join(labels.select("path", "pay_period"), "path")
    anchor = GR.grid_find(pp, "Department Number", "A1").select(*SHEET, F.col("row").alias("h"), F.col("col").alias("c"))
    pc = pp.join(anchor, list(SHEET))
    heads = pc.where((F.col("row") == F.col("h")) & F.col("text").isin(list(PERIOD_TOTALS))).select(
        *SHEET, F.col("col").alias("col"), F.col("text").alias("header")
    )
    body = pc.where(F.col("row") > F.col("h") + 1).join(heads, [*SHEET, "col"], "left")
    rel = F.col("col") - F.col("c")
    agg = [
        F.max(F.when(rel >= 0, F.lit(True))).alias("is_data"),
        F.max(F.when(rel == 1, F.col("text"))).alias("name"),
        F.max(F.when(rel == 2, F.col("num"))).alias("reg_hrs"),
        F.max(F.when(rel == 4, F.col("num"))).alias("double_time"),
        F.max(F.when(rel == 6, F.col("num"))).alias("overtime"),
    ]
    agg += [F.max(F.when(F.col("header") == h, F.col("num"))).alias(v) for h, v in PERIOD_TOTALS.items()]
    rows = body.groupBy(*SHEET, "row", "pay_period").agg(*agg).where(F.col("is_data"))
    return rows.withColumn("overtime_hrs", F.col("double_time") + F.col("overtime")).drop("is_data")


def _hours_rows(cand: DataFrame, aliases: DataFrame, departments: DataFrame, settings: Settings) -> DataFrame:
    resolved = resolve_names(cand, aliases, "name")
    out = resolved.select(
        "path",
        "pay_period",
        F.lit(None).cast("date").alias("start_date"),
        "dept_id",
        F.lit(None).cast("string").alias("dept_name"),
        "reg_hrs",
        "overtime_hrs",
        "prod_hrs",
        "nonprod_hrs",
        "total_hrs",
        "total_fte",
    )
    out = attach_dept_names(out, departments)
    return with_period_start(out, settings).select(*out.columns)


def extract_hours_history(cells: DataFrame, aliases: DataFrame, departments: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours rows per department and pay period from the yearly history workbooks."""
    cand = history_candidates(cells)
    z = F.lit(0.0)
    cand = cand.select(
        "path",
        "pay_period",
        "name",
        F.coalesce("reg_hrs", z).alias("reg_hrs"),
        F.coalesce("overtime_hrs", z).alias("overtime_hrs"),
        "prod_hrs",
        "nonprod_hrs",
        "total_hrs",
        F.coalesce("total_fte", z).alias("total_fte"),
    )
    return _hours_rows(cand, aliases, departments, settings)


def extract_hours(cells: DataFrame, labels: DataFrame, aliases: DataFrame, departments: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours rows per department from the per-pay-period payroll workbooks."""
    cand = period_candidates(cells, labels).where(F.col("name").isNotNull())
    return _hours_rows(cand, aliases, departments, settings)


def unmatched_names(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (path, name) pairs that no alias resolves, with ``unknown`` or ``ambiguous``."""
    names = candidates.select("path", "name").where(F.col("name").isNotNull()).distinct()
    st = name_status(names, aliases, "name")
    return st.where(F.col("reason").isNotNull()).select("path", "name", "reason")
