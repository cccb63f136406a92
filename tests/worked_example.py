"""A hand-worked report group: two departments, one month of ledger, half a year of workload.

The numbers are made up for the tests; the expected statement, KPI and staffing values were
worked out by hand from the report definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from finmart.config import Settings

D = dt.date
TS = dt.datetime(2023, 7, 5, tzinfo=dt.timezone.utc)
JUNE = D(2023, 6, 1)

DEPARTMENTS = [("CC_A", "Alpha Ward"), ("CC_B", "Beta Clinic")]
GROUPS = [("G", "CC_A"), ("G", "CC_B"), ("ALL", "G"), ("ALL", "G")]


def _layout_row(pos, kind, path, label, account=None, category=None, sign=1, terms=None):
    return (pos, kind, path, label, account, category, sign, terms)


LAYOUT = [
    _layout_row(10, "section", ["Operating Revenues"], "Operating Revenues"),
    _layout_row(20, "category", ["Operating Revenues", "40000-Inpatient Revenue"], "Inpatient", "40000", "Inpatient Revenue", -1),
    _layout_row(30, "wildcard", ["Operating Revenues", "40300"], "40300", "40300", "*", -1),
    _layout_row(40, "section", ["Deductions"], "Deductions"),
    _layout_row(50, "account", ["Deductions", "49000"], "49000", "49000", None, 1),
    _layout_row(60, "total", ["Net Revenue"], "Net Revenue", terms=[("Operating Revenues", 1), ("Deductions", -1)]),
    _layout_row(70, "section", ["Expenses"], "Expenses"),
    _layout_row(75, "section", ["Expenses", "Salaries"], "Salaries"),
    _layout_row(80, "wildcard", ["Expenses", "Salaries", "50000"], "50000", "50000", "*", 1),
    _layout_row(90, "wildcard", ["Expenses", "Salaries", "60221"], "60221", "60221", "*", 1),
    _layout_row(95, "section", ["Expenses", "Supplies"], "Supplies"),
    _layout_row(100, "wildcard", ["Expenses", "Supplies", "60300"], "60300", "60300", "*", 1),
    _layout_row(110, "total", ["Total Operating Expenses"], "Total Operating Expenses", terms=[("Expenses", 1)]),
    _layout_row(
        120,
        "total",
        ["Operating Margin"],
        "Operating Margin",
        terms=[("Operating Revenues", 1), ("Deductions", -1), ("Expenses", -1)],
    ),
]


def _ledger(dept, acct, spend, revenue, actual, budget):
    a, b = Decimal(actual), Decimal(budget)
    return (JUNE, acct, dept, None, spend, revenue, a, b, a * 6, b * 6, "ledger/x/GL Detail 2023-06.xlsx", TS)


LEDGER = [
    _ledger("CC_A", "40000", "", "Inpatient Revenue", "-1000", "-900"),
    _ledger("CC_B", "40000", "", "Inpatient Revenue", "-500", "-500"),
    _ledger("CC_A", "40300", "", "", "-100", "0"),
    _ledger("CC_A", "49000", "", "Payer", "400", "350"),
    _ledger("CC_A", "50000", "Nursing", "", "600", "550"),
    _ledger("CC_B", "60221", "Agency", "", "100", "0"),
    _ledger("CC_B", "60300", None, "Other", "70", "70"),
    _ledger("CC_A", "99999", "Misc", "", "5", "5"),
]

UOS = [("CC_A", "Alpha Ward", D(2023, m, 1), 20.0, "RVUs") for m in range(1, 7)]
BUDGETS = [
    ("CC_A", "Alpha Ward", 1.0, 90.0, 0, 100.0, 0.5, 25.0),
    ("CC_B", "Beta Clinic", 1.0, 90.0, 0, 100.0, 0.5, 35.0),
]
# One fortnight inside March carries the year's employee hours: 108 productive, 128 in total. An
# empty fortnight in June keeps the selectable months running to June.
HOURS = [
    ("2023-06", D(2023, 3, 4), "CC_A", "Alpha Ward", 100.0, 8.0, 108.0, 20.0, 128.0, 1.6, "payroll/x/PP#6 2023 a.xlsx"),
    ("2023-13", D(2023, 6, 10), "CC_A", "Alpha Ward", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "payroll/x/PP#13 2023 a.xlsx"),
]
CONTRACTS = [("CC_A", "Alpha Ward", 2023, 12.0, 500.0), ("CC_A", "Alpha Ward", 2022, 1044.0, 900.0), ("CC_B", "Beta Clinic", 2023, None, 10.0)]

SETTINGS = Settings(
    as_of=D(2023, 7, 15),
    contracted_cutoff=D(2023, 6, 30),
    selected_month=JUNE,
    revenue_prefixes=("Operating Revenues",),
    salary_prefixes=("Expenses|Salaries",),
    expense_total_hier="Total Operating Expenses",
)


def tables() -> dict:
    return {
        "departments": DEPARTMENTS,
        "dept_groups": GROUPS,
        "stmt_layout": LAYOUT,
        "ledger_lines": LEDGER,
        "stat_uos": UOS,
        "dept_budgets": BUDGETS,
        "pay_period_hours": HOURS,
        "contract_hours": CONTRACTS,
        "fte_requests": [(1, "CC_A", 34.0, TS, None, None, None, None, None, None, None)],
    }
