"""Column functions: month keys, year fractions, FTE-year hours, named periods, money text, categories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from finmart.functions import (
    format_finance,
    fte_year_hours,
    ledger_category,
    month_key,
    month_label,
    period_bounds,
    split_month_key,
    year_fraction,
)
from finmart.functions.dates import period_timestamps

D = dt.date


def one(spark, col, value=None, schema="x date"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_month_keys_and_labels(spark):
    df = spark.createDataFrame([(D(2023, 1, 1),), (D(2024, 12, 1),)], "m date")
    got = df.select(month_key("m"), month_label("m"), split_month_key(month_key("m")).alias("p")).collect()
    assert [tuple(r)[:2] for r in got] == [("2023-01", "Jan 2023"), ("2024-12", "Dec 2024")]
    assert (got[0]["p"]["year"], got[0]["p"]["month_num"]) == (2023, 1)
    bad = spark.createDataFrame([("2023-xx",), ("2023-13",)], "k string").select(split_month_key("k").alias("p")).collect()
    assert bad[0]["p"]["month_num"] is None and bad[1]["p"]["month_num"] == 13


@pytest.mark.parametrize("month, expect", [(D(2024, 2, 1), 60 / 366), (D(2023, 12, 1), 1.0), (D(2023, 6, 1), 181 / 365)])
def test_year_fraction(spark, month, expect):
    assert one(spark, year_fraction("x"), month) == pytest.approx(expect)


@pytest.mark.parametrize("year, hours", [(2024, 2080), (2023, 2088), (1900, 2088), (2000, 2080)])
def test_fte_year_hours_follow_the_source_systems_leap_rule(spark, year, hours):
    assert one(spark, fte_year_hours("x"), year, "x int") == hours


@pytest.mark.parametrize(
    "name, first, last",
    [
        ("12 Months", D(2023, 12, 1), D(2024, 12, 1)),
        ("compare", D(2022, 1, 1), D(2024, 12, 1)),
        ("Month to Date", D(2024, 12, 1), D(2024, 12, 1)),
        ("year to date", D(2024, 1, 1), D(2024, 12, 1)),
        ("Last Year", D(2023, 1, 1), D(2023, 12, 1)),
        ("6 months", D(2024, 6, 1), D(2024, 12, 1)),
        ("24 Months", D(2022, 12, 1), D(2024, 12, 1)),
        ("5 Years", D(2019, 12, 1), D(2024, 12, 1)),
        ("All", None, None),
        ("fortnight", None, None),
    ],
)
def test_period_bounds(spark, name, first, last):
    b = one(spark, period_bounds(name, D(2024, 12, 20)), None)
    assert (b["first_month"], b["last_month"]) == (first, last)


def test_period_timestamps(spark):
    b = one(spark, period_timestamps("month to date", D(2024, 12, 20)), None)
    assert b["start"] == dt.datetime(2024, 7, 1)
    assert b["end"] == dt.datetime(2024, 12, 31, 23, 59, 59, 999)
    assert one(spark, period_timestamps("6 months", D(2024, 12, 20)), None)["start"] is None


@pytest.mark.parametrize(
    "amount, text",
    [(Decimal("1234.50"), "$1,234"), (Decimal("-360.00"), "($360)"), (Decimal("-0.40"), "$0"), (Decimal("1235.50"), "$1,236"), (None, None)],
)
def test_format_finance(spark, amount, text):
    assert one(spark, format_finance("x"), amount, "x decimal(18,2)") == text


def test_ledger_category(spark):
    rows = [("", "Revenue"), (None, "Revenue"), (" ", "Revenue"), ("Spend", ""), ("", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string, r string").select(ledger_category("s", "r")).collect()]
    assert got == ["Revenue", None, " ", "Spend", None]
