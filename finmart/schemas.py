"""Declared schemas of the input tables and of the snapshot tables.

Every table is read under its declared schema so that scans never infer types and a type drift in
the files fails at read time rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)

AMOUNTS = ("actual", "budget", "actual_ytd", "budget_ytd")
HOUR_MEASURES = ("reg_hrs", "overtime_hrs", "prod_hrs", "nonprod_hrs", "total_hrs", "total_fte")


def _s(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, D, L, I, DT, TS, B = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampType(),
    T.BooleanType(),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "departments": _s(("dept_id", S, True), ("dept_name", S, True)),
    "dept_aliases": _s(("alias", S, True), ("dept_id", S, True)),
    "dept_groups": _s(("parent", S, True), ("child", S, True)),
    "stmt_layout": _s(
        ("pos", I, True),
        ("kind", S, True),
        ("path", T.ArrayType(S), True),
        ("label", S, True),
        ("account", S, True),
        ("category", S, True),
        ("sign", I, True),
        ("terms", T.ArrayType(_s(("prefix", S, True), ("sign", I, True))), True),
    ),
    "ledger_lines": _s(
        ("month", DT, True),
        ("ledger_acct", S, True),
        ("dept_id", S, True),
        ("dept_name", S, True),
        ("spend_category", S, True),
        ("revenue_category", S, True),
        ("actual", MONEY, True),
        ("budget", MONEY, True),
        ("actual_ytd", MONEY, True),
        ("budget_ytd", MONEY, True),
        ("source_file", S, True),
        ("loaded_at", TS, True),
    ),
    "pay_period_hours": _s(
        ("pay_period", S, True),
        ("start_date", DT, True),
        ("dept_id", S, True),
        ("dept_name", S, True),
        *[(m, D, True) for m in HOUR_MEASURES],
        ("source_file", S, True),
    ),
    "stat_volumes": _s(
        ("dept_id", S, True), ("dept_name", S, True), ("month", DT, True), ("volume", L, True), ("unit", S, True)
    ),
    "stat_uos": _s(
        ("dept_id", S, True), ("dept_name", S, True), ("month", DT, True), ("volume", D, True), ("unit", S, True)
    ),
    "dept_budgets": _s(
        ("dept_id", S, True),
        ("dept_name", S, True),
        ("budget_fte", D, True),
        ("budget_prod_hrs", D, True),
        ("budget_volume", L, True),
        ("budget_uos", D, True),
        ("budget_prod_hrs_per_uos", D, True),
        ("hourly_rate", D, True),
    ),
    "contract_hours": _s(
        ("dept_id", S, True), ("dept_name", S, True), ("year", I, True), ("hrs", D, True), ("ttl_dept_hrs", D, True)
    ),
    "fte_requests": _s(
        ("request_id", L, True),
        ("dept_id", S, True),
        ("fte_requested", D, True),
        ("requested_at", TS, True),
        ("std_fte_hours", D, True),
        ("std_salary_per_hour", D, True),
        ("percent_productive_hours", D, True),
        ("budget_volume", L, True),
        ("budget_fte", D, True),
        ("reimbursement_per_unit", D, True),
        ("reimbursement_share", D, True),
    ),
    "sheet_cells": _s(
        ("path", S, True),
        ("sheet", S, True),
        ("row", I, True),
        ("col", I, True),
        ("text", S, True),
        ("num", D, True),
        ("ts", TS, True),
        ("modified", TS, True),
    ),
}
# Cells of workbooks that arrive later: new versions of files, and late files.
INPUT_SCHEMAS["sheet_updates"] = INPUT_SCHEMAS["sheet_cells"]

# Snapshot tables written by the ingest and warehouse jobs, with their NOT NULL columns.
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "volumes": _s(
        ("dept_id", S, False), ("dept_name", S, True), ("month", DT, False), ("volume", D, False), ("unit", S, True)
    ),
    "uos": _s(
        ("dept_id", S, False), ("dept_name", S, True), ("month", DT, False), ("volume", D, False), ("unit", S, True)
    ),
    "budget": _s(
        ("dept_id", S, False),
        ("dept_name", S, True),
        ("budget_fte", D, False),
        ("budget_prod_hrs", D, False),
        ("budget_volume", L, False),
        ("budget_uos", D, False),
        ("budget_prod_hrs_per_uos", D, False),
        ("hourly_rate", D, False),
    ),
    "contracted_hours": _s(
        ("dept_id", S, False), ("dept_name", S, True), ("year", I, False), ("hrs", D, True), ("ttl_dept_hrs", D, False)
    ),
    "ledger": _s(
        ("month", DT, False),
        ("ledger_acct", S, False),
        ("dept_id", S, False),
        ("dept_name", S, True),
        ("spend_category", S, True),
        ("revenue_category", S, True),
        ("actual", MONEY, False),
        ("budget", MONEY, False),
        ("actual_ytd", MONEY, False),
        ("budget_ytd", MONEY, False),
    ),
    "hours_by_pay_period": _s(
        ("pay_period", S, False),
        ("start_date", DT, True),
        ("dept_id", S, False),
        ("dept_name", S, True),
        *[(m, D, False) for m in HOUR_MEASURES],
    ),
    "hours": _s(
        ("month", DT, False),
        ("dept_id", S, False),
        ("dept_name", S, True),
        *[(m, D, False) for m in HOUR_MEASURES],
    ),
    "meta": _s(("last_updated", TS, True), ("contracted_through", DT, True)),
    "sources_meta": _s(("filename", S, False), ("modified", TS, False)),
}

SNAPSHOT_TABLES = ("volumes", "uos", "budget", "contracted_hours", "ledger", "hours_by_pay_period", "hours")
