"""The worked group: statement totals, unmapped rows, rollups, KPIs and staffing by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finmart.plans import reporting
from tests import worked_example as W
from tests.tables import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")), **W.tables())


def _rows(df, **where):
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    return df.collect()


def test_kpis(spark, folder):
    s = W.SETTINGS
    den = _rows(reporting.kpi_denominator(spark, folder, s), group_id="G")[0]
    assert str(den["kpi_month"]) == "2023-06-01" and den["has_uos"] and den["kpi_volume"] == pytest.approx(120)
    ue = _rows(reporting.kpi_unit_economics(spark, folder, s), group_id="G")[0]
    assert ue["revenue_per_volume"] == pytest.approx(80)
    assert ue["target_revenue_per_volume"] == pytest.approx(84)
    assert ue["variance_revenue_per_volume"] == -4
    assert ue["expense_per_volume"] == pytest.approx(35)
    assert ue["target_expense_per_volume"] == pytest.approx(33)
    assert ue["variance_expense_per_volume"] == 6
    pr = _rows(reporting.kpi_productivity(spark, folder, s), group_id="G")[0]
    assert (pr["prod_hrs_ytd"], pr["total_hrs_ytd"]) == (pytest.approx(120), pytest.approx(140))
    assert pr["hours_per_volume"] == pytest.approx(1.0)
    assert pr["target_hours_per_volume"] == pytest.approx(0.9)
    assert pr["variance_hours_per_volume"] == pytest.approx(-0.1)
    assert pr["variance_hours_per_volume_pct"] == 11
    li = _rows(reporting.kpi_labor_impact(spark, folder, s), group_id="G")[0]
    assert li["hourly_rate"] == pytest.approx(30)
    assert li["fte_variance"] == pytest.approx(-0.006731, abs=1e-6)
    assert li["fte_variance_dollars"] == pytest.approx(-360)
    st = _rows(reporting.kpi_status(spark, folder, s), group_id="G", month="2023-06-01")[0]
    assert (st["revenue_band"], st["revenue_direction"]) == ("green", "down")
    assert (st["expense_band"], st["expense_direction"]) == ("yellow", "up")
    assert (st["hours_band"], st["hours_direction"]) == ("red", "up")
    assert st["dollars_text"] == "($360)"


def test_fte_and_contracted_hours(spark, folder):
    s = W.SETTINGS
    ytd = _rows(reporting.hours_ytd(spark, folder, s), group_id="G", month="2023-06-01")[0]
    assert ytd["total_fte"] == pytest.approx(0.123621, abs=1e-6)
    c = _rows(reporting.contracted_fte(spark, folder, s), group_id="G")[0]
    assert c["contracted_hours"] == pytest.approx(12)
    assert c["contracted_fte"] == pytest.approx(0.011590, abs=1e-6)
    assert c["prior_year_contracted_fte"] == pytest.approx(0.5)
    assert (c["contracted_hours_month"], c["prior_year_for_contracted_hours"]) == ("Jun 2023", "2022")


def test_staffing_impact_defaults(spark, folder):
    r = reporting.staffing_impact(spark, folder, W.SETTINGS).first()
    assert r["hours_needed"] == pytest.approx(62546.42, abs=0.01)
    assert r["standard_volume"] == pytest.approx(17531.25)
    assert r["volume_impact"] == pytest.approx(1031.25)
    assert r["salary_impact"] == pytest.approx(154169.60, abs=0.01)
    assert r["reimbursement"] == pytest.approx(193452.19, abs=0.01)
    assert r["net_impact"] == pytest.approx(39282.59, abs=0.01)
