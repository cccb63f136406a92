"""From made-up workbooks through published snapshots to reports, with revisions and stops in between."""

from __future__ import annotations

import datetime as dt

import pytest

from finmart.plans import reporting, snapshots
from finmart.schemas import INPUT_SCHEMAS
from finmart.sources.tables import Tables
from tests import worked_example as W
from tests.tables import write_tables

FIRST, LATER = dt.datetime(2023, 7, 5, 10), dt.datetime(2023, 7, 9, 10)


def placed(path, sheet, modified, *lines):
    """Cells of a sheet from ``(row, first column, values...)``; None leaves a cell empty."""
    out = []
    for row, col, *values in lines:
        for c, v in enumerate(values, col):
            if v is not None:
                text, ts = (v if isinstance(v, str) else None), (v if isinstance(v, dt.datetime) else None)
                out.append((path, sheet, row, c, text, None if text or ts else float(v), ts, modified))
    return out


def ledger_book(month, rows, modified=FIRST):
    lines = [(4, 5, f"Month to Date: {month}"), (5, 1, "Ledger Account", "Cost Center", "Spend", "Revenue", "Actual", "Budget")]
    for i, (acct, name, spend, revenue, actual, budget) in enumerate(rows, 6):
        lines += [(i, 1, acct, name, spend, revenue, actual, budget), (i, 12, actual * 6, budget * 6)]
    return placed(f"ledger/x/GL Detail {month[3:]}-{month[:2]}.xlsx", "Sheet1", modified, *lines)


LEDGER = [(r[1], {"CC_A": "Alpha Ward", "CC_B": "Beta Clinic"}[r[2]], r[4] or "(Blank)", r[5] or "(Blank)", float(r[6]), float(r[7])) for r in W.LEDGER if r[1] != "60300"]


def hours_book(period, year, hours):
    head = (3, 1, "Department Number", "Name", "Regular", "Call-back", "Double-time", "Premium", "Overtime", "Total Productive Hours", "Total Non-Productive Hours", "Total Productive/Non-Productive Hours", "Total FTE")
    reg, over, prod, non, total, fte = hours
    return placed(f"payroll/x/PP#{period} {year} Hours by Cost Center.xlsx", "Report", FIRST, head, (4, 1, "sub"), (5, 1, "1", "Alpha Ward", reg, 0, 0, 0, over, prod, non, total, fte))


def support_book():
    """The workload, budgets and contracted hours of the worked example."""
    path = "support/x/Support Workbook.xlsx"
    months = [20.0] * 6
    sheets = {
        # The prior year's block starts in column R and carries the budgeted units of service.
        "UOS": [(1, 4, 2023), (3, 1, "CC_A", "Alpha Ward", "RVUs", *months, *[None] * 6, 120), (1, 20, 2022), (3, 18, "CC_A", "Alpha Ward", *[0.0] * 12, 100), (4, 18, "CC_B", "Beta Clinic", *[0.0] * 12, 100), (2, 4, *["m"] * 12, "Total"), (2, 18, *["m"] * 14, "Total")],
        "STATS": [(1, 4, 2023), (3, 1, "CC_B", "Beta Clinic", "Visits"), (2, 4, *["m"] * 12, "Total")],
        "Data": [(7, 1, "CC_A", "Alpha Ward", 1.0, 0, 0, 90.0, 0, None, 25.0), (8, 1, "CC_B", "Beta Clinic", 1.0, 0, 0, 90.0, 0, None, 35.0)],
        "Prod.MH UOS": [(2, 1, "ID", "GOAL"), (3, 1, "CC_A", 0.5), (4, 1, "CC_B", 0.5)],
        "ProdHrs": [(1, 7, dt.datetime(2023, 6, 30)), (4, 1, "ID", "Name", "2022 Employee ProdHrs YE", "2022 Contracted YE", "2022 TOTAL", "2023 Employee ProdHrs YE", "2023 Contracted YE", "2023 TOTAL"), (5, 1, "CC_A", "Alpha Ward", 0, 1044, 900, 0, 12, 500), (6, 1, "CC_B", "Beta Clinic", 0, None, None, 0, None, 10)],
    }
    return [cell for sheet, lines in sheets.items() for cell in placed(path, sheet, FIRST, *lines)]


ALIASES = [("Alpha Ward", "CC_A"), ("Beta Clinic", "CC_B")]
BOOKS = support_book() + ledger_book("06/2023", LEDGER) + hours_book(6, 2023, W.HOURS[0][4:10]) + hours_book(13, 2023, W.HOURS[1][4:10])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The dimension tables of the worked example beside its workbooks; no fact tables."""
    tables = {k: v for k, v in W.tables().items() if k in ("departments", "dept_groups", "stmt_layout")}
    late = ledger_book("06/2023", [(a, n, s, r, 700.0 if a == "50000" else x, b) for a, n, s, r, x, b in LEDGER[:-1]], LATER) + ledger_book("05/2023", [("50000", "Beta Clinic", "Nursing", "(Blank)", 8.0, 9.0)], LATER)
    stale = ledger_book("05/2023", [("50000", "Beta Clinic", "Nursing", "(Blank)", 1.0, 1.0)], FIRST)
    return write_tables(spark, str(tmp_path_factory.mktemp("books")), dept_aliases=ALIASES, sheet_cells=BOOKS, sheet_updates=late + stale, **tables)


def rows(df):
    return sorted(repr(tuple(r)) for r in df.select(*sorted(df.columns)).collect())


def test_scorecard_from_workbooks(spark, folder, tmp_path):
    found = snapshots.workbooks_to_scorecard(spark, folder, W.SETTINGS, str(tmp_path / "s"))
    got = {(r["group_id"], str(r["month"])): r.asDict() for r in found.collect()}
    june = got["G", "2023-06-01"]
    # Worked out by hand for the example. Without the 70 of supplies, expenses are 700 of 120 units.
    expected = {
        "ytm_uos": 120, "month_uos": 20, "uos_unit": "RVUs", "revenue_per_volume": 80, "target_revenue_per_volume": 84, "variance_revenue_per_volume": -4,
        "expense_per_volume": 35, "target_hours_per_volume": 0.9, "hours_per_volume": 1.0, "variance_hours_per_volume_pct": 11, "hourly_rate": 30,
        "fte_variance_dollars": -360, "contracted_hours": 12, "prior_year_contracted_fte": 0.5, "contracted_hours_month": "Jun 2023",
    }
    assert {k: june[k] if isinstance(v, str) else pytest.approx(june[k]) for k, v in expected.items()} == expected
    # The sixth pay period paid in 2023 starts on 25 February.
    assert {m for _, m in got} == {f"2023-0{m}-01" for m in range(2, 7)}


def test_reports_from_a_snapshot_equal_those_of_its_stored_tables(spark, folder, tmp_path):
    t = Tables(spark, folder)
    made = snapshots.publish_files(spark, t.sheet_cells, t.dept_aliases, t.departments, str(tmp_path / "s"), W.SETTINGS)
    from_snapshot = snapshots.SnapshotTables(made, folder)
    for name in ("dept_groups", "stmt_layout", *snapshots.WAREHOUSE_TABLES.values()):
        getattr(from_snapshot, name).write.parquet(f"{tmp_path}/t/{name}.parquet")
    for report in (reporting.kpi_status, reporting.hours_history, reporting.contracted_fte):
        assert rows(report(spark, from_snapshot, W.SETTINGS)) == rows(report(spark, str(tmp_path / "t"), W.SETTINGS))


def test_quarantine_report_names_what_the_ingest_holds_back(spark, folder, tmp_path):
    t = Tables(spark, folder)
    # A row without a total and one without an account; the figures are made up.
    broken = ledger_book("04/2023", [(None, "Alpha Ward", "a", "b", 1.0, 1.0), ("5", "Beta Clinic", "a", "b", 1.0, 1.0), ("6", "Alpha Ward", "a", "b", 1.0, 1.0)])
    broken = [c for c in broken if not (c[2] in (7, 8) and c[3] == 12)]
    cells = t.sheet_cells.unionByName(spark.createDataFrame(broken, INPUT_SCHEMAS["sheet_cells"]))
    small = write_tables(spark, str(tmp_path / "d"), dept_aliases=ALIASES, departments=W.DEPARTMENTS, sheet_cells=[tuple(r) for r in cells.collect()])
    got = sorted((r["table_name"], r["column_name"], r["n_rows"], r["dept_ids"]) for r in snapshots.quarantine_report(spark, small).collect())
    assert got == [("ledger", "actual_ytd", 2, ["CC_A", "CC_B"]), ("ledger", "ledger_acct", 1, ["CC_A"])]
    made = snapshots.publish_files(spark, cells, t.dept_aliases, t.departments, str(tmp_path / "s"))
    assert {r["table_name"] for r in made.quarantine(snapshots.FILE_TABLES).collect()} == {"ledger"}


class Stopped(Exception):
    pass
