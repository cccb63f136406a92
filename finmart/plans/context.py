"""Shared inputs of one report run: tables, the group index and derived monthly facts.

A ``ReportContext`` memoises what several reports of one run need (the flattened groups, the
monthly hours, the month spine), so a job that combines many reports builds each once and Spark
can reuse the same exchanges.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.operators import groups as G
from finmart.operators import kpi as KP
from finmart.operators import metrics as ME
from finmart.operators import months as MO
from finmart.operators import paycal
from finmart.operators import statement as ST
from finmart.schemas import MONEY_SUM
from finmart.session import shared_dir, stored
from finmart.sources.tables import Tables


def _shared(df: DataFrame) -> DataFrame:
    """Materialise a group-level aggregate that several reports of the run read.

    These tables have one row per group (or per group and month), far fewer rows than the facts
    they summarise. Checkpointing them once into the shared folder saves recomputing the fan-out
    and aggregation for every report that uses them, survives the loss of an executor, and turns
    them into plain scans so the large report plans built on top stay cheap to plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class ReportContext:
    """``source`` is a data folder or its tables. ``group`` limits every group-level table of the run to that one group."""

    def __init__(self, spark: SparkSession, source: str | Tables, settings: Settings = DEFAULT_SETTINGS, group: str | None = None):
        self.spark = spark
        self.group = group
        self.settings = settings
        self.t = Tables.of(spark, source)

    @functools.cached_property
    def groups(self) -> G.GroupIndex:
        index = G.flatten_groups(self.t.dept_groups)
        return index if self.group is None else G.only_group(index, self.group)

    @functools.cached_property
    def layout(self) -> DataFrame:
        return self.t.stmt_layout

    @functools.cached_property
    def layout_rows(self) -> list[ST.LayoutRow]:
        return ST.read_layout(self.layout)

    @functools.cached_property
    def monthly_hours(self) -> DataFrame:
        return paycal.prorate_hours(self.t.pay_period_hours, self.settings)

    @functools.cached_property
    def bounds(self) -> tuple:
        return MO.month_bounds_values(self.t.stat_volumes, self.monthly_hours, self.t.ledger_lines)

    @functools.cached_property
    def spine(self) -> DataFrame:
        lo, hi = self.bounds
        return MO.month_spine(self.spark, lo, hi)

    @functools.cached_property
    def cells(self) -> ST.GroupCells:
        return ST.group_cells(self.t.ledger_lines, self.groups)

    # Workload, budgets and KPI inputs shared by the scorecard family of reports.

    @functools.cached_property
    def workload(self) -> DataFrame:
        return ME.workload_rows(self.t.stat_volumes, self.t.stat_uos)

    @functools.cached_property
    def volume_history(self) -> DataFrame:
        return _shared(ME.volume_history(self.workload, self.groups))

    @functools.cached_property
    def group_workload(self) -> DataFrame:
        return self.volume_history.select("group_id", "kind", "month", "volume")

    @functools.cached_property
    def group_hours(self) -> DataFrame:
        return _shared(ME.group_monthly_hours(self.monthly_hours, self.groups))

    @functools.cached_property
    def kpi(self) -> DataFrame:
        return _shared(ME.kpi_months(self.workload, self.t.ledger_lines, self.groups, self.settings))

    @functools.cached_property
    def rollup(self) -> DataFrame:
        return _shared(ME.budget_rollup(self.t.dept_budgets, self.t.stat_uos, self.groups))

    @functools.cached_property
    def phasing(self) -> DataFrame:
        return ME.budget_phasing(self.rollup, self.kpi, self.bounds)

    @functools.cached_property
    def contracted(self) -> DataFrame:
        return ME.contracted_fte(self.t.contract_hours, self.groups, self.settings)

    @functools.cached_property
    def denominator(self) -> DataFrame:
        return KP.kpi_denominator(self.group_workload, self.kpi)

    @functools.cached_property
    def kpi_members(self) -> DataFrame:
        """The departments of each group with the group's KPI month."""
        k = self.kpi.where(F.col("kpi_month").isNotNull()).select("group_id", "kpi_month")
        return k.join(self.groups.member_pairs(), "group_id")

    @functools.cached_property
    def kpi_statement(self) -> DataFrame:
        """Income statement rows of each department, as a group of its own, at the KPI months of its groups."""
        wanted = self.kpi_members.select("dept_id", F.col("kpi_month").alias("month")).distinct()
        ledger = self.t.ledger_lines.join(F.broadcast(wanted), ["dept_id", "month"], "left_semi")
        members = stored(self.groups.members.select(F.col("dept_id").alias("group_id"), "dept_id").distinct(), "departments")
        own = G.GroupIndex(members.select("group_id"), members, self.groups.n_groups)
        return ST.income_statement(ST.group_cells(ledger, own), self.layout, self.layout_rows)

    @functools.cached_property
    def measures(self) -> DataFrame:
        """Statement measures of each group at its KPI month.

        They are sums, so each group adds up those of its departments. The lines of a department that many groups
        share are then read once, not once for each group.
        """
        m = ST.statement_measures(self.kpi_statement, self.settings).withColumnsRenamed({"group_id": "dept_id", "month": "kpi_month"})
        cols = ["rev_ytd", "rev_budget_ytd", "exp_ytd", "exp_budget_ytd", "sal_ytd"]
        sums = self.kpi_members.join(m, ["dept_id", "kpi_month"]).groupBy("group_id").agg(*[F.sum(c).cast(MONEY_SUM).alias(c) for c in cols])
        out = self.kpi.where(F.col("kpi_month").isNotNull()).select("group_id", "kpi_month").join(sums, "group_id", "left")
        zero = F.lit(0).cast(MONEY_SUM)
        return _shared(out.select("group_id", "kpi_month", *[F.coalesce(F.col(c), zero).alias(c) for c in cols]))

    @functools.cached_property
    def kpi_inputs(self) -> DataFrame:
        phasing_kpi = ME.kpi_budget_volume(self.rollup, self.kpi)
        return KP.kpi_inputs(
            self.kpi,
            self.denominator,
            self.measures,
            phasing_kpi,
            self.rollup,
            self.contracted,
            KP.ytd_hours_at_kpi(self.group_hours, self.kpi),
        )
