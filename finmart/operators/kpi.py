"""KPIs per report group at its KPI month, the scorecard and the staffing calculator.

KPIs follow each group's KPI month (the latest month with both workload and ledger data), not the
month a user selects. Inputs are one row per group, so the KPI formulas are plain column
arithmetic in double precision; decimals are cast first and ``trunc`` cuts toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.finance import format_finance


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _trunc_long(x: Column) -> Column:
    return x.cast("long")


def _per_group(kpi: DataFrame) -> DataFrame:
    """Groups with a KPI month."""
    return kpi.where(F.col("kpi_month").isNotNull()).select("group_id", "kpi_month")


def kpi_denominator(group_workload: DataFrame, kpi: DataFrame) -> DataFrame:
    """Year-to-date workload at the KPI month: UOS when the group has any UOS row, else volume.

    ``group_workload`` holds (group_id, kind, month, volume) sums; one row per group with a KPI month.
    """
    k = _per_group(kpi)
    has = group_workload.groupBy("group_id").agg((F.count_if(F.col("kind") == "uos") > 0).alias("has_uos"))
    j = group_workload.join(k, "group_id").join(has, "group_id")
    in_ytd = F.col("month").between(F.trunc("kpi_month", "year"), F.col("kpi_month"))
    chosen = F.col("kind") == F.when(F.col("has_uos"), F.lit("uos")).otherwise(F.lit("volume"))
    sums = j.groupBy("group_id").agg(F.sum(F.when(in_ytd & chosen, F.col("volume"))).alias("v"))
    out = k.join(has, "group_id", "left").join(sums, "group_id", "left")
    return out.select(
        "group_id",
        "kpi_month",
        F.coalesce(F.col("has_uos"), F.lit(False)).alias("has_uos"),
        F.coalesce(F.col("v"), F.lit(0.0)).alias("kpi_volume"),
    )


def ytd_hours_at_kpi(group_hours: DataFrame, kpi: DataFrame) -> DataFrame:
    """Employee productive and total hours from January of the KPI year through the KPI month."""
    k = _per_group(kpi)
    j = group_hours.join(k, "group_id").where(F.col("month").between(F.trunc("kpi_month", "year"), F.col("kpi_month")))
    sums = j.groupBy("group_id").agg(F.sum("prod_hrs").alias("emp_prod"), F.sum("total_hrs").alias("emp_total"))
    return k.join(sums, "group_id", "left").select(
        "group_id",
        F.coalesce(F.col("emp_prod"), F.lit(0.0)).alias("emp_prod_hrs_ytd"),
        F.coalesce(F.col("emp_total"), F.lit(0.0)).alias("emp_total_hrs_ytd"),
    )


def kpi_inputs(
    kpi: DataFrame,
    denominator: DataFrame,
    measures: DataFrame,
    phasing_kpi: DataFrame,
    rollup: DataFrame,
    contracted: DataFrame,
    hours_at_kpi: DataFrame,
) -> DataFrame:
    """One row per group with a KPI month holding every input of the KPI formulas."""
    k = kpi.where(F.col("kpi_month").isNotNull()).select("group_id", "kpi_month")
    out = (
        k.join(denominator.select("group_id", "has_uos", "kpi_volume"), "group_id", "left")
        .join(measures.drop("kpi_month"), "group_id", "left")
        .join(phasing_kpi, "group_id", "left")
        .join(rollup.select("group_id", "budget_prod_hrs_per_uos"), "group_id", "left")
        .join(contracted.select("group_id", "contracted_hours"), "group_id", "left")
        .join(hours_at_kpi, "group_id", "left")
    )
    z = F.lit(0.0)
    return out.select(
        "group_id",
        "kpi_month",
        F.coalesce(_d("kpi_volume"), z).alias("V"),
        F.coalesce(_d("rev_ytd"), z).alias("REV"),
        F.coalesce(_d("rev_budget_ytd"), z).alias("RB"),
        F.coalesce(_d("exp_ytd"), z).alias("EXP"),
        F.coalesce(_d("exp_budget_ytd"), z).alias("EB"),
        F.coalesce(_d("sal_ytd"), z).alias("SAL"),
        _d("kpi_budget_volume").alias("BV"),
        F.coalesce(_d("budget_prod_hrs_per_uos"), z).alias("T"),
        F.coalesce(_d("contracted_hours"), z).alias("C"),
        (F.coalesce(_d("emp_prod_hrs_ytd"), z) + F.coalesce(_d("contracted_hours"), z)).alias("HP"),
        (F.coalesce(_d("emp_total_hrs_ytd"), z) + F.coalesce(_d("contracted_hours"), z)).alias("HT"),
    )


def unit_economics_columns() -> list[Column]:
    v, rev, exp, rb, eb, bv = (F.col(c) for c in ("V", "REV", "EXP", "RB", "EB", "BV"))
    rpv = F.when(v > 0, rev / v).otherwise(F.lit(0.0))
    epv = F.when(v > 0, exp / v).otherwise(F.lit(0.0))
    ok = (bv != 0) & (rb != 0) & (eb != 0)
    t_r = rb / bv
    t_e = eb / bv
    return [
        rpv.alias("revenue_per_volume"),
        epv.alias("expense_per_volume"),
        F.when(ok, t_r).otherwise(F.lit(0.0)).alias("target_revenue_per_volume"),
        F.when(ok, _trunc_long((rpv / t_r - 1) * 100)).otherwise(F.lit(0).cast("long")).alias("variance_revenue_per_volume"),
        F.when(ok, t_e).otherwise(F.lit(0.0)).alias("target_expense_per_volume"),
        F.when(ok, _trunc_long((epv / t_e - 1) * 100)).otherwise(F.lit(0).cast("long")).alias("variance_expense_per_volume"),
    ]


def _hours_per_volume() -> Column:
    return F.when(F.col("V") > 0, F.col("HP") / F.col("V")).otherwise(F.lit(0.0))


def productivity_columns() -> list[Column]:
    t = F.col("T")
    hpv = _hours_per_volume()
    d = t - hpv
    return [
        F.col("HP").alias("prod_hrs_ytd"),
        F.col("HT").alias("total_hrs_ytd"),
        hpv.alias("hours_per_volume"),
        t.alias("target_hours_per_volume"),
        d.alias("variance_hours_per_volume"),
        F.when(t > 0, _trunc_long(-d / t * 100)).otherwise(F.lit(0).cast("long")).alias("variance_hours_per_volume_pct"),
    ]


def labor_impact_columns(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    hp, ht, v, sal = (F.col(c) for c in ("HP", "HT", "V", "SAL"))
    d = F.col("T") - _hours_per_volume()
    rate = sal / ht
    has_ht = ht != 0
    fte_var = F.when(hp != 0, d * v / (F.lit(settings.labor_fte_hours) * (hp / ht)))
    return [
        F.when(has_ht, rate).alias("hourly_rate"),
        F.when(has_ht, fte_var).otherwise(F.lit(0.0)).alias("fte_variance"),
        F.when(has_ht, d * v * rate).otherwise(F.lit(0.0)).alias("fte_variance_dollars"),
    ]


def band(v: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    a = F.abs(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(a >= settings.red_threshold, F.lit("red"))
        .when(a >= settings.yellow_threshold, F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def direction(v: Column) -> Column:
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v > 0, F.lit("up"))
        .when(v < 0, F.lit("down"))
        .otherwise(F.lit("none"))
    )


def kpi_status(scorecard: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bands, directions and no-data flags of every scorecard row."""
    rv, ev, hv = (F.col(c) for c in ("variance_revenue_per_volume", "variance_expense_per_volume", "variance_hours_per_volume_pct"))
    kpi_zero = None
    for c in ("revenue_per_volume", "target_revenue_per_volume", "expense_per_volume", "target_expense_per_volume", "hours_per_volume", "fte_variance"):
        cond = F.col(c) == 0
        kpi_zero = cond if kpi_zero is None else (kpi_zero & cond)
    vol_zero = None
    for c in ("month_volume", "month_budget_volume", "ytm_volume", "ytm_budget_volume"):
        cond = F.col(c) == 0
        vol_zero = cond if vol_zero is None else (vol_zero & cond)
    return scorecard.select(
        "group_id",
        "month",
        band(rv, settings).alias("revenue_band"),
        direction(rv).alias("revenue_direction"),
        band(ev, settings).alias("expense_band"),
        direction(ev).alias("expense_direction"),
        band(hv, settings).alias("hours_band"),
        direction(hv).alias("hours_direction"),
        kpi_zero.alias("kpi_no_data"),
        vol_zero.alias("volume_no_data"),
        format_finance(F.col("fte_variance_dollars")).alias("dollars_text"),
    )


def staffing_impact(requests: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours, workload, salary, reimbursement and net effect of each requested FTE level."""

    def p(name: str, default) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(float(default)))

    f = F.col("fte_requested").cast("double")
    std_hours = p("std_fte_hours", settings.std_fte_hours)
    salary = p("std_salary_per_hour", settings.std_salary_per_hour)
    productive = p("percent_productive_hours", settings.percent_productive_hours)
    budget_volume = p("budget_volume", settings.default_budget_volume)
    budget_fte = p("budget_fte", settings.default_budget_fte)
    per_unit = p("reimbursement_per_unit", settings.reimbursement_per_unit)
    share = p("reimbursement_share", settings.reimbursement_share)
    standard_volume = F.when(budget_fte != 0, budget_volume / budget_fte * f)
    volume_impact = standard_volume - budget_volume
    salary_impact = (f - budget_fte) * std_hours * salary
    reimbursement = volume_impact * per_unit * share
    return requests.select(
        "request_id",
        "dept_id",
        (f * std_hours * productive).alias("hours_needed"),
        standard_volume.alias("standard_volume"),
        volume_impact.alias("volume_impact"),
        salary_impact.alias("salary_impact"),
        reimbursement.alias("reimbursement"),
        (reimbursement - salary_impact).alias("net_impact"),
    )
