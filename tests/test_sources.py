"""Workbook decoding, file discovery, source checks, period labels and sealed snapshots."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from finmart.plans import snapshots
from finmart.sources import files as FI
from finmart.sources.workbook import read_workbook_cells
from finmart.schemas import INPUT_SCHEMAS
from tests.xlsx import write_xlsx


def test_workbook_round_trip(spark, tmp_path):
    folder = tmp_path / "books"
    (folder / "payroll" / "site a").mkdir(parents=True)
    cut = dt.datetime(2024, 11, 30)
    write_xlsx(
        str(folder / "payroll" / "site a" / "PP#3 2024 Hours by Cost Center.xlsx"),
        {"Report": {(1, 1): "Title", (5, 1): "Department Number", (6, 3): 12.5, (7, 2): "Ward 1", (1, 7): cut}},
    )
    write_xlsx(str(folder / "payroll" / "site a" / "plus+sign.xlsx"), {"S": {(2, 2): 3}})
    got = read_workbook_cells(spark, str(folder)).collect()
    by = {(r["path"], r["sheet"], r["row"], r["col"]): r for r in got}
    p = "payroll/site a/PP#3 2024 Hours by Cost Center.xlsx"
    assert by[(p, "Report", 1, 1)]["text"] == "Title"
    assert by[(p, "Report", 5, 1)]["text"] == "Department Number"
    assert by[(p, "Report", 6, 3)]["num"] == 12.5
    assert by[(p, "Report", 7, 2)]["text"] == "Ward 1"
    assert by[(p, "Report", 1, 7)]["ts"] == cut
    assert by[("payroll/site a/plus+sign.xlsx", "S", 2, 2)]["num"] == 3
    # Empty strings are empty cells.
    assert not [k for k in by if k[2] == 1000]
    labels = FI.period_from_path(spark.createDataFrame([(k[0],) for k in by], "path string")).collect()
    assert [(r["pay_period"], r["year"], r["period_no"]) for r in labels] == [("2024-03", 2024, 3)]


def test_discover_skips_hidden_and_lock_files(spark):
    rows = [
        ("ledger/s/GL Detail 2024-01.xlsx", "Sheet1", 1, 1, "x", None, None, dt.datetime(2024, 2, 1)),
        ("ledger/s/~$GL Detail 2024-01.xlsx", "Sheet1", 1, 1, "x", None, None, dt.datetime(2024, 2, 1)),
        ("support/s/.Support Workbook.xlsx", "STATS", 1, 1, "x", None, None, dt.datetime(2024, 2, 1)),
        ("payroll/.hidden/PP#1 2024 a.xlsx", "Report", 1, 1, "x", None, None, dt.datetime(2024, 2, 1)),
    ]
    cells = spark.createDataFrame(rows, INPUT_SCHEMAS["sheet_cells"])
    kept = [r["path"] for r in FI.discover_files(FI.listing_from_cells(cells)).collect()]
    assert kept == ["ledger/s/GL Detail 2024-01.xlsx", "payroll/.hidden/PP#1 2024 a.xlsx"]
    kept = FI.discover_files(FI.listing_from_cells(cells), exclude=["ledger/s/GL Detail 2024-01.xlsx"]).count()
    assert kept == 1


def test_check_sources_lists_every_failure(spark):
    rows = [
        ("support/a/Support Workbook.xlsx", "STATS", 1, 1, "x", None, None, dt.datetime(2024, 1, 1)),
        ("ledger/a/GL Detail 2024-01.xlsx", "Sheet1", 1, 1, "x", None, None, dt.datetime(2024, 1, 1)),
        ("payroll/a/history/Hours History 2020.xlsx", "Sheet1", 1, 1, "x", None, None, dt.datetime(2024, 1, 1)),
        ("ledger/b/GL Detail 2024-01.xlsx", "Sheet1", 1, 1, "x", None, None, dt.datetime(2024, 1, 1)),
    ]
    cells = spark.createDataFrame(rows, INPUT_SCHEMAS["sheet_cells"])
    got = sorted(tuple(r) for r in FI.check_sources(cells).collect())
    assert got == [
        ("a", "payroll"), ("a", "support:Data"), ("a", "support:Prod.MH UOS"), ("a", "support:ProdHrs"),
        ("a", "support:UOS"), ("b", "payroll"), ("b", "support"),
    ]
