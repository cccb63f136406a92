"""Report jobs: workload, hours, budgets, calendar facts, KPIs and the scorecard."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.dates import period_bounds
from finmart.functions.finance import format_finance as money_text
from finmart.operators import kpi as KP
from finmart.operators import metrics as ME
from finmart.operators import months as MO
from finmart.operators import paycal
from finmart.operators import quality as QU
from finmart.operators import reports as RE
from finmart.operators import statement as ST
from finmart.plans.context import ReportContext
from finmart.session import fresh_dir
from finmart.sources import snapshot as SN
from finmart.schemas import MONEY_SUM


def _ctx(spark: SparkSession, data_dir: str, settings: Settings) -> ReportContext:
    return ReportContext(spark, data_dir, settings)


# Workload and hours histories.


def volume_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly workload (volume and UOS) per group with its unit, newest month first."""
    return _ctx(spark, data_dir, settings).volume_history.orderBy(F.desc("month"), "group_id", "kind")


def hours_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly hours and FTE per group, oldest month first."""
    ctx = _ctx(spark, data_dir, settings)
    return ME.hours_history(ctx.monthly_hours, ctx.groups).orderBy("month", "group_id")


def hours_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The six hour measures of every group in the selected month."""
    ctx = _ctx(spark, data_dir, settings)
    return ME.hours_for_month(ctx.monthly_hours, ctx.groups, settings.selected_month)


def hours_ytd(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Year-to-date hours per group at every selectable month."""
    ctx = _ctx(spark, data_dir, settings)
    return ME.hours_ytd(ctx.group_hours, ctx.bounds, settings)


def workload_periods(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Month, year-to-date and prior-year workload per group at every selectable month."""
    ctx = _ctx(spark, data_dir, settings)
    return ME.workload_periods(ctx.workload, ctx.groups, ctx.bounds)


def prorate_hours(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pay-period hours spread over calendar months, per cost center and month."""
    return _ctx(spark, data_dir, settings).monthly_hours


def pay_calendar(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Numbered pay periods of every year that occurs in a payroll label."""
    return paycal.calendar_for_labels(_ctx(spark, data_dir, settings).t.pay_period_hours, settings)


def unknown_pay_periods(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pay-period rows whose label is not in the pay calendar."""
    ctx = _ctx(spark, data_dir, settings)
    return paycal.unknown_pay_periods(ctx.t.pay_period_hours, settings)


def repeated_pay_period_supply(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fortnights supplied more than once for a cost center."""
    ctx = _ctx(spark, data_dir, settings)
    return paycal.repeated_pay_period_supply(ctx.t.pay_period_hours, settings)


def ledger_ytd_check(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ledger lines whose supplied year-to-date amounts disagree with the months posted so far."""
    return QU.ledger_ytd_check(_ctx(spark, data_dir, settings).t.ledger_lines)


def missing_months(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The months that each cost center failed to report, per source, up to the last month that reports cover."""
    ctx = _ctx(spark, data_dir, settings)
    sources = {"volumes": ctx.t.stat_volumes, "uos": ctx.t.stat_uos, "hours": ctx.monthly_hours, "ledger": ctx.t.ledger_lines}
    rows = [df.select(F.lit(name).alias("source"), "dept_id", "month") for name, df in sources.items()]
    return QU.missing_months(functools.reduce(DataFrame.unionByName, rows), ctx.bounds[1])


def attach_period_start(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each pay-period label's calendar start and the rows whose own start is missing or differs."""
    ctx = _ctx(spark, data_dir, settings)
    return paycal.attach_period_start(ctx.t.pay_period_hours, settings)


# Budgets, contracted hours and the KPI month.


def budget_rollup(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Summed budgets per group with the ratios recomputed."""
    return _ctx(spark, data_dir, settings).rollup


def budget_phasing(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The annual workload budget phased over every selectable month, per group."""
    return _ctx(spark, data_dir, settings).phasing


def contracted_fte(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Contracted hours and FTE for the current and the prior year, per group."""
    return _ctx(spark, data_dir, settings).contracted


def kpi_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each group's KPI month."""
    return _ctx(spark, data_dir, settings).kpi


# Calendar facts.


def month_bounds(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The selectable month range."""
    ctx = _ctx(spark, data_dir, settings)
    return MO.month_bounds(ctx.t.stat_volumes, ctx.monthly_hours, ctx.t.ledger_lines)


def month_spine(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every selectable month, newest first."""
    return _ctx(spark, data_dir, settings).spine.orderBy("rank")


def month_parts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Key, year, month number and label of every month in the ledger and workload tables."""
    t = _ctx(spark, data_dir, settings).t
    months = t.ledger_lines.select("month").unionByName(t.stat_volumes.select("month")).unionByName(
        t.stat_uos.select("month")
    )
    return MO.month_parts(months)


def year_fraction(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Last day and elapsed share of the year of every ledger month."""
    return MO.year_fractions(_ctx(spark, data_dir, settings).t.ledger_lines.select("month"))


def fte_year_hours(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours in one FTE-year for every year of the contracted-hours table."""
    return MO.fte_year_hours_table(_ctx(spark, data_dir, settings).t.contract_hours.select("year"), settings)


# Filters.


def filter_month_ytd(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ledger rows of the year to date at the selected month, flagging the month's own rows."""
    led = _ctx(spark, data_dir, settings).t.ledger_lines
    m = F.lit(settings.selected_month)
    return led.where(F.col("month").between(F.trunc(m, "year"), m)).withColumn("in_month", F.col("month") == m)


def in_period(month_col, name: str, as_of) -> "F.Column":
    """Whether a month lies in a named relative period; an unknown name or ``All`` keeps all."""
    b = period_bounds(name, as_of)
    return F.when(b["first_month"].isNull(), F.lit(True)).otherwise(
        month_col.between(b["first_month"], b["last_month"])
    )


def filter_period(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Workload rows inside the named relative period."""
    vol = _ctx(spark, data_dir, settings).t.stat_volumes
    return vol.where(in_period(F.col("month"), settings.period, settings.as_of))


# KPIs.


def kpi_denominator(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Year-to-date workload at each group's KPI month."""
    return _ctx(spark, data_dir, settings).denominator


def statement_measures(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Year-to-date revenue, expense and salary measures of each group's statement at its KPI month."""
    return _ctx(spark, data_dir, settings).measures


def kpi_unit_economics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Revenue and expense per unit of workload against budget targets."""
    return _ctx(spark, data_dir, settings).kpi_inputs.select("group_id", *KP.unit_economics_columns())


def kpi_productivity(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Productive hours per unit of workload, contractors included, against target."""
    return _ctx(spark, data_dir, settings).kpi_inputs.select("group_id", *KP.productivity_columns())


def kpi_labor_impact(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hourly rate, FTE variance and its dollar value of the productivity gap."""
    return _ctx(spark, data_dir, settings).kpi_inputs.select("group_id", *KP.labor_impact_columns(settings))


SCORECARD_COLUMNS = (
    "group_id", "month", "uos_unit", "volume_unit", "kpi_month_max", "month_in_prior_year", "month_volume",
    "ytm_volume", "month_budget_volume", "ytm_budget_volume", "month_uos", "ytm_uos", "prior_year_month_uos",
    "prior_year_ytm_uos", "budget_fte", "revenue_per_volume", "expense_per_volume", "target_revenue_per_volume",
    "variance_revenue_per_volume", "target_expense_per_volume", "variance_expense_per_volume", "hours_per_volume",
    "target_hours_per_volume", "variance_hours_per_volume", "variance_hours_per_volume_pct", "hourly_rate",
    "fte_variance", "fte_variance_dollars", "contracted_hours_month", "contracted_hours", "contracted_fte",
    "prior_year_for_contracted_hours", "prior_year_contracted_hours", "prior_year_contracted_fte",
)


def scorecard(ctx: ReportContext) -> DataFrame:
    """All report statistics of every group for every selectable month."""
    grid = ME.group_month_grid(ctx.groups.groups, ctx.bounds)
    wp = ME.workload_periods(ctx.workload, ctx.groups, ctx.bounds)
    ph = ctx.phasing.select("group_id", "month", "month_budget_volume", F.col("ytd_budget_volume").alias("ytm_budget_volume"))
    kpis = ctx.kpi_inputs.select(
        "group_id",
        *KP.unit_economics_columns(),
        *KP.productivity_columns()[2:],
        *KP.labor_impact_columns(ctx.settings),
    )
    out = (
        grid.join(wp.withColumn("has_workload", F.lit(True)), ["group_id", "month"], "left")
        .join(ph, ["group_id", "month"], "left")
        .join(ctx.rollup.select("group_id", "budget_fte"), "group_id", "left")
        .join(ctx.kpi.select("group_id", F.col("kpi_month").alias("kpi_month_max")), "group_id", "left")
        .join(kpis, "group_id", "left")
        .join(ctx.contracted, "group_id", "left")
    )
    zero = F.lit(0.0)
    filled = {
        "month_volume": F.coalesce("month_volume", zero),
        "ytm_volume": F.coalesce("ytd_volume", zero),
        "month_uos": F.coalesce("month_uos", zero),
        "ytm_uos": F.coalesce("ytd_uos", zero),
        "prior_year_month_uos": F.coalesce("prior_year_month_uos", zero),
        "prior_year_ytm_uos": F.coalesce("prior_year_ytd_uos", zero),
        # A group without workload in the month has no unit; one whose workload has no unit keeps its NULL.
        **{c: F.when(F.col("has_workload"), F.col(c)).otherwise("undefined") for c in ("uos_unit", "volume_unit")},
        "month_in_prior_year": F.add_months("month", -12),
    }
    return out.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in SCORECARD_COLUMNS])


def dept_scorecard(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All 32 report statistics of every group for every selectable month."""
    return scorecard(_ctx(spark, data_dir, settings))


def kpi_status(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """KPI bands, directions and no-data flags per group and selectable month."""
    return KP.kpi_status(scorecard(_ctx(spark, data_dir, settings)), settings)


def staffing_impact(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Effect of each requested staffing level."""
    return KP.staffing_impact(_ctx(spark, data_dir, settings).t.fte_requests, settings)


# Display tables.


def year_over_year(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each group's monthly workload keyed by calendar month and year."""
    return RE.year_over_year(_ctx(spark, data_dir, settings).volume_history)


def hours_mix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Productive and non-productive shares of each group's monthly hours."""
    ctx = _ctx(spark, data_dir, settings)
    return RE.hours_mix(ME.hours_history(ctx.monthly_hours, ctx.groups))


def hours_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Six labelled hour measures for every group and selectable month and its year to date."""
    ctx = _ctx(spark, data_dir, settings)
    month = ctx.group_hours.where(ME.in_spine(F.col("month"), ctx.bounds))
    return RE.hours_summary(month, ME.hours_ytd(ctx.group_hours, ctx.bounds, settings))


def contracted_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Contracted hours and FTE table per group."""
    return RE.contracted_summary(_ctx(spark, data_dir, settings).contracted)


def fte_trend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly FTE beside budgeted FTE over the named period, up to each group's KPI month."""
    ctx = _ctx(spark, data_dir, settings)
    history = ME.hours_history(ctx.monthly_hours, ctx.groups).where(
        in_period(F.col("month"), settings.period, settings.as_of)
    )
    return RE.fte_trend(history, ctx.rollup, ctx.kpi, None, None)


def format_finance(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each cost center's monthly actual amount as accounting text."""
    led = _ctx(spark, data_dir, settings).t.ledger_lines
    sums = led.groupBy("dept_id", "month").agg(F.sum("actual").cast(MONEY_SUM).alias("actual"))
    return sums.withColumn("formatted", money_text("actual"))


def group_month_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, group: str = "all", month: dt.date | None = None
) -> DataFrame:
    """The full report of one group for one month, one row per section, item and field.

    Histories have every month; the statement, the hours and the statistics are those of ``month`` (the
    settings' selected month if not given). Facts of other groups are dropped before anything is summed, and
    the statement reads only its month of the ledger.
    """
    month = month or settings.selected_month
    ctx = ReportContext(spark, data_dir, settings, group)
    at_month = F.col("month") == F.lit(month)
    by_month = F.date_format("month", "yyyy-MM")
    keys = ("group_id", "month")
    cells = ST.group_cells(ctx.t.ledger_lines.where(at_month), ctx.groups)
    history = ctx.volume_history
    sections = [
        RE.report_fields(history.where("kind = 'volume'"), "volumes", by_month, (*keys, "kind")),
        RE.report_fields(history.where("kind = 'uos'"), "uos", by_month, (*keys, "kind")),
        RE.report_fields(ME.hours_history(ctx.monthly_hours, ctx.groups), "hours", by_month, keys),
        RE.report_fields(ME.hours_for_month(ctx.monthly_hours, ctx.groups, month), "hours_month", None, keys),
        RE.report_fields(ME.hours_ytd(ctx.group_hours, ctx.bounds, settings).where(at_month), "hours_ytd", None, keys),
        RE.report_fields(
            ST.income_statement(cells, ctx.layout, ctx.layout_rows), "statement", F.col("line_no").cast("string"), (*keys, "line_no")
        ),
        RE.report_fields(scorecard(ctx).where(at_month), "stats", None, keys),
    ]
    return functools.reduce(DataFrame.unionByName, sections)


def department_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, report_root: str | None = None
) -> DataFrame:
    """Build and publish the full report of every group and month.

    Parts: the income statement with subtotals, workload and hours histories, the hours and
    contracted-hours tables, the scorecard and the KPI status. Each part is written under one new
    report version; the result lists the parts with their row counts.
    """
    ctx = _ctx(spark, data_dir, settings)
    root = report_root or fresh_dir(spark, "department-report")
    version = SN.new_version(spark, root)
    statement = ST.income_statement(ctx.cells, ctx.layout, ctx.layout_rows)
    history = ME.hours_history(ctx.monthly_hours, ctx.groups)
    month = ctx.group_hours.where(ME.in_spine(F.col("month"), ctx.bounds))
    parts = {
        "income_statement": statement,
        "statement_subtotals": ST.with_depth(ST.rolled_up_statement(ctx.cells, ctx.layout, ctx.layout_rows)),
        "volume_history": ctx.volume_history,
        "hours_history": history,
        "hours_mix": RE.hours_mix(history),
        "hours_summary": RE.hours_summary(month, ME.hours_ytd(ctx.group_hours, ctx.bounds, settings)),
        "contracted_summary": RE.contracted_summary(ctx.contracted),
        "year_over_year": RE.year_over_year(ctx.volume_history),
    }
    counts = {name: SN.write_table(df, SN.table_dir(root, version, name)) for name, df in parts.items()}
    counts["scorecard"] = SN.write_table(scorecard(ctx), SN.table_dir(root, version, "scorecard"))
    card = spark.read.parquet(SN.table_dir(root, version, "scorecard"))
    counts["kpi_status"] = SN.write_table(KP.kpi_status(card, settings), SN.table_dir(root, version, "kpi_status"))
    SN.write_manifest(spark, root, version, counts)
    return SN.manifest_counts(spark, root, version)
