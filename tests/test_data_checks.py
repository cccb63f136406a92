"""Reports on lost, doubled and late data, on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from finmart.operators import extract as EX
from finmart.operators import quality as QU
from finmart.schemas import INPUT_SCHEMAS


def month(n):
    return dt.date(2023 + (n - 1) // 12, (n - 1) % 12 + 1, 1)


def ledger_row(n, actual, ytd, spend=None):
    return (month(n), "5000", "CC_1", None, spend, "", Decimal(actual), Decimal(0), Decimal(ytd), Decimal(0), "f", None)


def test_year_to_date_amounts_against_postings(spark):
    right = [ledger_row(1, 100, 100), ledger_row(2, 50, 150), ledger_row(13, 7, 7)]
    assert QU.ledger_ytd_check(spark.createDataFrame(right, INPUT_SCHEMAS["ledger_lines"])).count() == 0
    rows = [*right, right[0], ledger_row(2, 1, 2, ""), ledger_row(3, 1, 2, "")]
    got = {(r["month"], r["spend_category"]): (r["actual_ytd"], r["actual_posted"]) for r in QU.ledger_ytd_check(spark.createDataFrame(rows, INPUT_SCHEMAS["ledger_lines"])).collect()}
    assert got == {(month(2), None): (150, 250), (month(2), ""): (2, 1)}


def test_missing_months(spark):
    rng, rows, expected = random.Random(5), [("s", "CC_1", month(n)) for n in (1, 2, 5, 2)], [("CC_1", 3, 4, True), ("CC_1", 6, 6, False)]
    for i in range(2, 60):
        there = {n for n in range(1, 20) if rng.random() < 0.5}
        rows += [("s", f"CC_{i}", month(n)) for n in there]
        absent = [n for n in range(min(there, default=99), 7) if n not in there]
        for n in absent:
            if n - 1 not in absent:
                last = next(x for x in range(n, 99) if x + 1 not in absent)
                expected.append((f"CC_{i}", n, last, max(there) > last))
    df = spark.createDataFrame(rows, "source string, dept_id string, month date")
    got = [tuple(r)[1:] for r in QU.missing_months(df, month(6)).collect()]
    assert sorted(got) == sorted((d, month(a), month(b), b - a + 1, r) for d, a, b, r in expected)
    assert QU.missing_months(df, None).count() == 0


def test_blocks_without_an_end(spark):
    def sheet(path, *marks):
        return [(path, "s", row, col, text, num, None, None) for row, col, text, num in marks]

    rows = sheet("payroll/x/history/Hours History 2021.xlsx", (1, 1, "PAY PERIOD", None), (2, 1, None, 7.0), (9, 1, "PAY PERIOD", None), (10, 1, None, 12.0), (20, 2, "TOTAL", None), (25, 1, "PAY PERIOD", None))
    rows += sheet("payroll/x/history/old.xlsx", (1, 1, "PAY PERIOD", None), (2, 1, None, 7.0), (9, 1, "PAY PERIOD", None), (9, 2, "TOTAL", None))
    got = sorted((r["start_row"], r["pay_period"], r["next_start_row"], r["effect"]) for r in EX.unterminated_blocks(spark.createDataFrame(rows, INPUT_SCHEMAS["sheet_cells"])).collect())
    assert got == [(1, "2021-07", 9, "merged"), (9, None, None, "skipped"), (25, None, None, "skipped")]
