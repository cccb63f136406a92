"""Extractors give back the rows laid out in small hand-made workbooks (names made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from finmart.operators import extract as EX
from finmart.schemas import INPUT_SCHEMAS
from finmart.sources import files as FI

MOD = dt.datetime(2025, 1, 5)


def _cells(spark, books: dict[str, dict[str, dict[tuple[int, int], object]]]):
    rows = []
    for path, sheets in books.items():
        for sheet, cells in sheets.items():
            for (r, c), v in cells.items():
                text = v if isinstance(v, str) else None
                ts = v if isinstance(v, dt.datetime) else None
                num = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                rows.append((path, sheet, r, c, text, num, ts, MOD))
    return FI.kept_cells(spark.createDataFrame(rows, INPUT_SCHEMAS["sheet_cells"]))


@pytest.fixture(scope="module")
def dims(spark):
    aliases = spark.createDataFrame(
        [("Ward One", "CC_1"), ("WARD ONE", "CC_1"), ("Ward Two", "CC_2"), ("Shared Name", "CC_1"), ("shared name", "CC_2")],
        "alias string, dept_id string",
    )
    depts = spark.createDataFrame([("CC_1", "Ward One"), ("CC_2", "Ward Two")], "dept_id string, dept_name string")
    return aliases, depts


def test_ledger_workbook(spark, dims):
    aliases, depts = dims
    sheet = {(1, 1): "Income Statement", (4, 5): "Month to Date: 03/2024"}
    head = ["Ledger Account", "Cost Center", "Spend Category", "Revenue Category", "Actual", "Budget"]
    for c, h in enumerate(head, start=1):
        sheet[(5, c)] = h
    sheet[(5, 12)], sheet[(5, 13)] = "YTD Actual", "YTD Budget"
    body = [
        ("5000:Salaries", "ward one", "Nursing", "(Blank)", 100.004, 90, 300, 270),
        ("4100:Patient", "Ward Two", "(Blank)", "Inpatient", -50, -40, -150, -120),
        ("6000:Supplies", "Unknown Ward", "Gloves", "(Blank)", 5, 5, 15, 15),
        ("6000:Supplies", "Shared Name", "Gloves", "(Blank)", 7, 7, 21, 21),
        ("6000:Supplies", "Ward Two", None, "(Blank)", 3, 3, 9, 9),
    ]
    for i, (a, b, c, d, e, f, l_, m) in enumerate(body, start=6):
        for col, v in zip((1, 2, 3, 4, 5, 6, 12, 13), (a, b, c, d, e, f, l_, m)):
            if v is not None:
                sheet[(i, col)] = v
    sheet[(12, 1)], sheet[(12, 5)] = "Total", 65
    cells = _cells(spark, {"ledger/s/GL Detail 2024-03.xlsx": {"Sheet1": sheet}})
    got = sorted(tuple(r)[1:] for r in EX.extract_ledger(cells, aliases, depts).collect())
    m = dt.date(2024, 3, 1)
    assert got == sorted([
        (m, "5000:Salaries", "CC_1", "Ward One", "Nursing", "", Decimal("100.00"), Decimal("90.00"), Decimal("300.00"), Decimal("270.00")),
        (m, "4100:Patient", "CC_2", "Ward Two", "", "Inpatient", Decimal("-50.00"), Decimal("-40.00"), Decimal("-150.00"), Decimal("-120.00")),
        (m, "6000:Supplies", "CC_2", "Ward Two", None, "", Decimal("3.00"), Decimal("3.00"), Decimal("9.00"), Decimal("9.00")),
    ])
    names = EX.unmatched_names(EX.ledger_candidates(cells).select("path", "name"), aliases).collect()
    assert sorted((r["name"], r["reason"]) for r in names) == [("Shared Name", "ambiguous"), ("Unknown Ward", "unknown")]


def test_ledger_workbook_without_month_fails(spark, dims):
    aliases, depts = dims
    cells = _cells(spark, {"ledger/s/GL Detail 2024-03.xlsx": {"Sheet1": {(5, 1): "Ledger Account", (6, 1): "x", (6, 2): "Ward Two"}}})
    with pytest.raises(Exception, match="readable month"):
        EX.extract_ledger(cells, aliases, depts).collect()


def test_per_period_payroll_workbook(spark, dims):
    aliases, depts = dims
    sheet = {(1, 1): "Hours and FTE", (3, 2): "Department Number"}
    heads = {3: "Department Name", 4: "Regular Hrs", 5: "Call-Back Hrs", 6: "Double Time Hrs", 7: "Premium Hrs",
             8: "Overtime 1.5x Hrs", 9: "Total FTE", 10: "Total Productive Hours", 11: "Total Non-Productive Hours",
             12: "Total Productive/Non-Productive Hours"}
    for c, h in heads.items():
        sheet[(3, c)] = h
    sheet[(4, 4)] = "Hours"
    sheet.update({(5, 2): 1, (5, 3): "Ward One", (5, 4): 100, (5, 5): 9, (5, 6): 2, (5, 8): 3, (5, 9): 1.5, (5, 10): 105, (5, 11): 10, (5, 12): 115})
    sheet.update({(6, 2): 2, (6, 3): "Ward Two", (6, 4): 50, (6, 8): 1, (6, 9): 0.7, (6, 10): 51, (6, 11): 5, (6, 12): 56})
    cells = _cells(spark, {"payroll/s/pp#5 2024 Hours by Cost Center.xlsx": {"Report": sheet}})
    labels = FI.period_from_path(cells.select("path"))
    got = {r["dept_id"]: r for r in EX.extract_hours(cells, labels, aliases, depts).collect()}
    a, b = got["CC_1"], got["CC_2"]
    assert (a["pay_period"], a["start_date"]) == ("2024-05", dt.date(2024, 2, 10))
    assert (a["reg_hrs"], a["overtime_hrs"], a["prod_hrs"], a["nonprod_hrs"], a["total_hrs"], a["total_fte"]) == (100, 5, 105, 10, 115, 1.5)
    # Double-time is empty for the second ward, so its overtime is NULL.
    assert b["overtime_hrs"] is None and b["dept_name"] == "Ward Two"


def test_history_workbook(spark, dims):
    aliases, depts = dims
    sheet = {}

    def block(start, period, rows):
        sheet[(start, 1)], sheet[(start, 2)] = "PAY PERIOD", "END DATE"
        sheet[(start + 1, 1)] = period
        sheet[(start + 2, 1)], sheet[(start + 3, 3)] = "Dept", "Hrs"
        r = start + 4
        for name, reg, ot, prod, nonprod, total, fte in rows:
            sheet[(r, 2)] = name
            for col, v in zip((3, 4, 7, 13, 14, 28), (reg, ot, prod, nonprod, total, fte)):
                if v is not None:
                    sheet[(r, col)] = v
            r += 1
        sheet[(r, 2)], sheet[(r + 1, 2)], sheet[(r + 2, 2)] = "Subtotal Hourly", "Subtotal Salaried", "TOTAL"
        return r + 3

    nxt = block(3, 1, [])
    nxt = block(nxt + 2, 2, [("Ward One", 10, None, 10, 2, 12, None), ("Ward Two", 5, 1, 6, 1, 7, 0.1)])
    sheet[(nxt + 2, 1)] = "PAY PERIOD"
    cells = _cells(spark, {"payroll/s/history/Hours History 2023.xlsx": {"Sheet1": sheet}})
    got = sorted(tuple(r)[1:] for r in EX.extract_hours_history(cells, aliases, depts).collect())
    start = dt.date(2022, 12, 31)
    assert got == [
        ("2023-02", start, "CC_1", "Ward One", 10.0, 0.0, 10.0, 2.0, 12.0, 0.0),
        ("2023-02", start, "CC_2", "Ward Two", 5.0, 1.0, 6.0, 1.0, 7.0, 0.1),
    ]


def test_support_workbook(spark):
    stats = {(1, 4): 2023, (1, 20): 2024}
    for i, mname in enumerate(["Jan", "Feb", "Mar"], start=4):
        stats[(2, i)] = mname
        stats[(2, i + 16)] = mname
    stats.update({(3, 1): "CC_1", (3, 2): "Ward One", (3, 3): "Visits", (3, 4): 10, (3, 6): 0, (3, 16): 10})
    stats.update({(3, 18): "CC_1", (3, 19): "Ward One", (3, 20): 11, (3, 22): 12})
    stats.update({(4, 1): "CC_1", (4, 2): "Ward One", (4, 3): "Exams", (4, 18): "CC_2", (4, 19): "Ward Two", (4, 20): 4})
    uos = {(1, 4): 2023, (2, 4): "Jan", (3, 1): "CC_1", (3, 2): "Ward One", (3, 3): "RVUs", (3, 4): 2.5,
           (1, 20): 2024, (2, 20): "Jan", (3, 18): "CC_1", (3, 19): "Ward One", (3, 20): 3.0, (3, 21): 40.0}
    data = {(1, 1): "FY Budget", (7, 1): "CC_1", (7, 2): "Ward One", (7, 3): 2.5, (7, 6): 4000.0, (7, 7): 120.9, (7, 9): 30.0,
            (8, 2): "Subtotal", (8, 3): 2.5, (9, 1): "CC_1", (9, 2): "Ward One", (9, 3): 1.0, (12, 1): "CC_9"}
    goal = {(2, 1): "ID", (2, 2): "Department", (2, 3): "GOAL", (3, 1): "CC_1", (3, 3): 1.25}
    prod = {(1, 6): "Updated through", (1, 7): dt.datetime(2024, 11, 30), (4, 1): "Dept ID", (4, 2): "Department",
            (4, 3): "2023 Employee ProdHrs YE", (4, 4): "2023 Contracted YE", (4, 5): "2023 TOTAL",
            (4, 6): "2024 Employee ProdHrs YE", (4, 7): "2024 Contracted YE", (4, 8): "2024 TOTAL",
            (5, 1): "CC_1", (5, 2): "Ward One", (5, 3): 100.0, (5, 5): 100.0, (5, 6): 90.0, (5, 7): 5.0, (5, 8): 95.0}
    book = {"STATS": stats, "UOS": uos, "Data": data, "Prod.MH UOS": goal, "ProdHrs": prod}
    cells = _cells(spark, {"support/s/Support Workbook.xlsx": book, "support/s/~$Support Workbook.xlsx": book})

    vols = sorted((r["kind"], r["dept_id"], str(r["month"]), r["volume"], r["unit"]) for r in EX.extract_volumes(cells).collect())
    assert vols == sorted([
        ("volume", "CC_1", "2023-01-01", 10.0, "Exams"), ("volume", "CC_1", "2023-03-01", 0.0, "Exams"),
        ("volume", "CC_1", "2024-01-01", 11.0, "Exams"), ("volume", "CC_1", "2024-03-01", 12.0, "Exams"),
        ("volume", "CC_2", "2024-01-01", 4.0, None),
        ("uos", "CC_1", "2023-01-01", 2.5, "RVUs"), ("uos", "CC_1", "2024-01-01", 3.0, "RVUs"), ("uos", "CC_1", "2024-02-01", 40.0, "RVUs"),
    ])
    budget = sorted(tuple(r)[1:] for r in EX.extract_budget(cells).collect())
    assert budget == [("CC_1", "Ward One", 1.0, 0.0, 0, 40.0, 1.25, 0.0), ("CC_1", "Ward One", 2.5, 4000.0, 120, 40.0, 1.25, 30.0)]
    contracted = sorted(tuple(r)[1:] for r in EX.extract_contracted(cells).collect())
    cut = dt.date(2024, 11, 30)
    assert contracted == [("CC_1", "Ward One", 2023, None, 100.0, cut), ("CC_1", "Ward One", 2024, 5.0, 95.0, cut)]
