"""Pay calendar, label lookup and proration against hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from finmart.config import Settings
from finmart.operators import paycal
from finmart.schemas import INPUT_SCHEMAS

D = dt.date


@pytest.mark.parametrize(
    "year, first_start, first_pay, n_labels",
    [
        (1995, D(1994, 12, 24), D(1995, 1, 13), 26),
        (2022, D(2021, 12, 18), D(2022, 1, 7), 27),
        (2023, D(2022, 12, 17), D(2023, 1, 6), 27),
        (2024, D(2023, 12, 16), D(2024, 1, 5), 27),
        (2027, D(2026, 12, 12), D(2027, 1, 1), 27),
        (2028, D(2027, 12, 25), D(2028, 1, 14), 26),
    ],
)
def test_pay_calendar_years(spark, year, first_start, first_pay, n_labels):
    cal = paycal.pay_calendar(spark.createDataFrame([(year,)], "year int")).collect()
    first = [r for r in cal if r["period_no"] == 1][0]
    assert first["start_date"] == first_start
    assert first["pay_date"] == first_pay
    assert len(cal) == n_labels
    assert all(r["end_date"] == r["start_date"] + dt.timedelta(days=13) for r in cal)
    assert all(r["end_date"].year <= year for r in cal)


def test_label_start_matches_calendar_and_rejects_outside_labels(spark):
    labels = ["2022-27", "2023-01", "2023-27", "2024-01", "2027-27", "2028-27", "2020-28", "2024-1", "abcd-01", "2024-00"]
    df = spark.createDataFrame([(x,) for x in labels], "pay_period string")
    got = {r["pay_period"]: r["s"] for r in df.select("pay_period", paycal.label_start().alias("s")).collect()}
    # The same fortnight is the last period of one year and the first of the next.
    assert got["2022-27"] == got["2023-01"] == D(2022, 12, 17)
    assert got["2023-27"] == got["2024-01"] == D(2023, 12, 16)
    assert got["2027-27"] is not None and got["2028-27"] is None
    for bad in ("2020-28", "2024-1", "abcd-01", "2024-00"):
        assert got[bad] is None
    years = spark.createDataFrame([(y,) for y in range(1990, 2040)], "year int")
    cal = paycal.pay_calendar(years)
    assert cal.where(~paycal.label_start().eqNullSafe(F.col("start_date"))).count() == 0


def _hours_rows(spark, rows):
    schema = INPUT_SCHEMAS["pay_period_hours"]
    return spark.createDataFrame(rows, schema)


def _row(label, start, dept="CC_1", total=1400.0, fte=17.5, src="f.xlsx"):
    return (label, start, dept, "Dept", total, 0.0, total, 0.0, total, fte, src)


def test_proration_hand_worked(spark):
    h = _hours_rows(
        spark,
        [_row("2023-02", D(2022, 12, 31)), _row("2023-03", D(2023, 1, 14)), _row("2023-04", None)],
    )
    out = {r["month"]: r for r in paycal.prorate_hours(h).collect()}
    assert out[D(2022, 12, 1)]["total_hrs"] == pytest.approx(100)
    assert out[D(2022, 12, 1)]["total_fte"] == pytest.approx(0.564516, abs=1e-6)
    assert out[D(2023, 1, 1)]["total_hrs"] == pytest.approx(3100)
    assert out[D(2023, 1, 1)]["total_fte"] == pytest.approx(17.5)
    assert out[D(2023, 2, 1)]["total_hrs"] == pytest.approx(1000)
    assert out[D(2023, 2, 1)]["total_fte"] == pytest.approx(6.25)


def test_proration_conserves_hours_and_keeps_repeats_and_adjustments(spark):
    rows = [
        _row("2024-05", D(2024, 2, 24), total=1000.0),
        _row("2024-05", D(2024, 2, 24), total=1000.0, src="copy.xlsx"),
        _row("2024-05", None, total=-50.0),
        _row("2024-28", None, total=999.0),
    ]
    h = _hours_rows(spark, rows)
    out = paycal.prorate_hours(h)
    total = out.agg(F.sum("total_hrs")).first()[0]
    assert total == pytest.approx(1950.0)
    unknown = paycal.unknown_pay_periods(h).collect()
    assert [(r["pay_period"], r["n_rows"], r["n_without_start"]) for r in unknown] == [("2024-28", 1, 1)]


def test_repeated_supply_under_two_labels(spark):
    h = _hours_rows(spark, [_row("2022-27", None, src="a.xlsx"), _row("2023-01", D(2022, 12, 17), src="b.xlsx")])
    rep = paycal.repeated_pay_period_supply(h).collect()
    assert len(rep) == 1
    assert rep[0]["labels"] == ["2022-27", "2023-01"] and rep[0]["n_files"] == 2 and rep[0]["n_rows"] == 2


def test_other_anchor_shifts_the_calendar(spark):
    s = Settings(pay_anchor=D(2022, 12, 24))
    got = spark.createDataFrame([("2023-01",)], "pay_period string").select(paycal.label_start("pay_period", s)).first()[0]
    assert got == D(2022, 12, 24)
