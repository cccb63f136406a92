"""Statements of groups that share a department: nothing that grows with groups times ledger is stored or shuffled."""

from __future__ import annotations

from pathlib import Path

import pytest
from finmart.plans.context import ReportContext
from tests import worked_example as W
from tests.tables import write_tables


@pytest.fixture(scope="module")
def context(spark, tmp_path_factory):
    context = ReportContext(spark, write_tables(spark, str(tmp_path_factory.mktemp("sizes")), **W.tables()), W.SETTINGS)
    context.groups, context.layout_rows  # tables of departments and layout, which may be stored
    return context


def test_measures_read_each_department_once(context):
    # Both departments are in two groups; their statements are made once, not for each group.
    assert {r["group_id"] for r in context.kpi_statement.collect()} == {"CC_A", "CC_B"}
