"""Extraction jobs: workbook cells to fact rows, plus file discovery and name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.operators import dimensions as DI
from finmart.operators import extract as EX
from finmart.operators import quality as QU
from finmart.sources import files as FI
from finmart.sources.tables import Tables


class WorkbookInputs:
    """The kept cells of one data folder split by feed, with the dimension tables."""

    def __init__(self, cells: DataFrame, aliases: DataFrame, departments: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.settings = settings
        self.all_cells = cells
        self.cells = FI.kept_cells(cells)
        self.aliases = aliases
        self.departments = departments

    @classmethod
    def from_frames(cls, cells: DataFrame, aliases: DataFrame, departments: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        return cls(cells, aliases, departments, settings)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS):
        t = Tables(spark, data_dir)
        return cls(t.sheet_cells, t.dept_aliases, t.departments, settings)

    @property
    def workload_cells(self) -> DataFrame:
        return self.cells.where(F.col("sheet").isin("STATS", "UOS"))

    @property
    def support_cells(self) -> DataFrame:
        return self.cells.where(F.col("path").startswith("support/"))

    @property
    def ledger_cells(self) -> DataFrame:
        return self.cells.where(F.col("path").startswith("ledger/"))

    @property
    def history_cells(self) -> DataFrame:
        return self.cells.where(F.col("path").startswith("payroll/") & F.col("path").contains("/history/"))

    @property
    def period_labels(self) -> DataFrame:
        payroll = self.cells.where(F.col("path").startswith("payroll/") & ~F.col("path").contains("/history/"))
        return FI.period_from_path(payroll.select("path"))

    @property
    def period_cells(self) -> DataFrame:
        return self.cells.where(F.col("path").startswith("payroll/") & ~F.col("path").contains("/history/"))

    def volumes(self) -> DataFrame:
        return EX.extract_volumes(self.workload_cells)

    def budget(self) -> DataFrame:
        return EX.extract_budget(self.support_cells)

    def contracted(self) -> DataFrame:
        return EX.extract_contracted(self.support_cells)

    def ledger(self) -> DataFrame:
        return EX.extract_ledger(self.ledger_cells, self.aliases, self.departments)

    def hours_history(self) -> DataFrame:
        return EX.extract_hours_history(self.history_cells, self.aliases, self.departments, self.settings)

    def hours(self) -> DataFrame:
        return EX.extract_hours(self.period_cells, self.period_labels, self.aliases, self.departments, self.settings)


def discover_files(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Workbook files to ingest, in path order."""
    return FI.discover_files(FI.listing_from_cells(Tables(spark, data_dir).sheet_cells), exclude)


def check_sources(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Required sources that are missing or empty, per site."""
    return FI.check_sources(Tables(spark, data_dir).sheet_cells)


def period_from_path(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pay-period label of every payroll file, from its name."""
    return FI.period_from_path(Tables(spark, data_dir).sheet_cells.select("path"))


def attach_units(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unit of every department of the workload sheets."""
    return EX.attach_units(WorkbookInputs.from_folder(spark, data_dir, settings).workload_cells)


def extract_volumes(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly workload rows from the side-by-side year blocks."""
    return WorkbookInputs.from_folder(spark, data_dir, settings).volumes()


def join_budget_inputs(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Budget rows joined to goals and prior-year UOS before zero-filling."""
    j = EX.join_budget_inputs(WorkbookInputs.from_folder(spark, data_dir, settings).support_cells)
    return j.select("path", "budget_row", "dept_id", "goal", "budget_uos")


def extract_budget(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Budget rows per department from the supporting workbooks."""
    return WorkbookInputs.from_folder(spark, data_dir, settings).budget()


def extract_contracted(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Contracted hours per department and year, with the cut-off date."""
    return WorkbookInputs.from_folder(spark, data_dir, settings).contracted()


def extract_ledger(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ledger rows from the monthly ledger workbooks."""
    return WorkbookInputs.from_folder(spark, data_dir, settings).ledger()


def extract_hours_history(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours rows from the yearly history workbooks."""
    return WorkbookInputs.from_folder(spark, data_dir, settings).hours_history()


def extract_hours(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours rows from the per-pay-period payroll workbooks."""
    return WorkbookInputs.from_folder(spark, data_dir, settings).hours()


def resolve_aliases(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Department id of every cost-center name found in the ledger workbooks."""
    t = Tables(spark, data_dir)
    names = (
        t.sheet_cells.where(F.col("path").startswith("ledger/") & (F.col("col") == 2) & F.col("text").isNotNull())
        .select(F.col("text").alias("name"))
        .distinct()
    )
    return DI.resolve_names(names, t.dept_aliases, "name").select("name", "dept_id")


def alias_conflicts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Alias spellings that map to more than one department id."""
    return DI.alias_conflicts(Tables(spark, data_dir).dept_aliases)


def unmatched_names(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per source file, the cost-center names no alias resolves."""
    w = WorkbookInputs.from_folder(spark, data_dir, settings)
    cand = (
        EX.ledger_candidates(w.ledger_cells).select("path", "name")
        .unionByName(EX.history_candidates(w.history_cells).select("path", "name"))
        .unionByName(EX.period_candidates(w.period_cells, w.period_labels).select("path", "name"))
    )
    return EX.unmatched_names(cand, w.aliases)


FACT_TABLES = ("ledger_lines", "pay_period_hours", "stat_volumes", "stat_uos", "dept_budgets", "contract_hours", "fte_requests")


def canonical_names(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Canonical and display name of every department id used in the fact tables."""
    t = Tables(spark, data_dir)
    ids = None
    for name in FACT_TABLES:
        part = getattr(t, name).select("dept_id")
        ids = part if ids is None else ids.unionByName(part)
    return DI.canonical_names(ids, t.departments)


def repeated_ledger_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Ledger keys supplied more than once, with the files involved."""
    return QU.repeated_ledger_rows(Tables(spark, data_dir).ledger_lines)
