"""Snapshot jobs: spreadsheet ingest, its revision with later workbooks, and warehouse refresh.

Each job writes every table of a new version under a snapshot root, then the manifest.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.operators import extract as EX
from finmart.operators import paycal
from finmart.operators import quality as QU
from finmart.plans import reporting
from finmart.plans.workbooks import WorkbookInputs
from finmart.schemas import AMOUNTS, INPUT_SCHEMAS, MONEY_SUM, SNAPSHOT_SCHEMAS, SNAPSHOT_TABLES
from finmart.session import fresh_dir, stored
from finmart.sources import files as FI
from finmart.sources import snapshot as SN
from finmart.sources.tables import Tables
from finmart.sources.workbook import read_workbook_cells


class SourcesIncomplete(RuntimeError):
    """Required workbooks or sheets are missing; nothing was published."""


# Columns that must be set in each snapshot table.
NOT_NULL: dict[str, list[str]] = {t: [f.name for f in SNAPSHOT_SCHEMAS[t].fields if not f.nullable] for t in SNAPSHOT_TABLES}


FILE_TABLES = tuple(t for t in SNAPSHOT_TABLES if t not in SN.WHOLE_TABLES)


def extracted_tables(w: WorkbookInputs) -> dict[str, DataFrame]:
    """The rows of the snapshot tables that workbooks hold, each with its ``source_file``, before any check."""
    vols = w.volumes()
    found = {
        "volumes": vols.where(F.col("kind") == "volume").drop("kind"),
        "uos": vols.where(F.col("kind") == "uos").drop("kind"),
        "budget": w.budget(),
        "contracted_hours": w.contracted().drop("cutoff_date"),
        "ledger": w.ledger(),
        "hours_by_pay_period": w.hours().unionByName(w.hours_history()),
    }
    return {name: df.withColumnRenamed("path", "source_file") for name, df in found.items()}


def publish_files(
    spark: SparkSession,
    cells: DataFrame,
    aliases: DataFrame,
    departments: DataFrame,
    snapshot_root: str,
    settings: Settings = DEFAULT_SETTINGS,
    base: SN.Snapshot | None = None,
    extra: dict | None = None,
) -> SN.Snapshot:
    """Publish the tables of whole workbooks as a new version, in place of the same files' rows in ``base`` and beside all others.

    What a workbook gives depends on its own cells and the names only, so files that stay are not read again. Rows
    that break a table's declared schema are held back. ``hours`` is the monthly proration of ``hours_by_pay_period``.
    A run that stops before the manifest is written has published nothing.
    """
    version = SN.new_version(spark, snapshot_root)
    w = WorkbookInputs.from_frames(cells, aliases, departments, settings)
    for name, df in extracted_tables(w).items():
        SN.write_checked(df, SN.table_dir(snapshot_root, version, name), SNAPSHOT_SCHEMAS[name])

    cutoffs = w.contracted().groupBy("path").agg(F.max("cutoff_date").alias("contracted_through"))
    arrived = FI.listing_from_cells(w.cells).join(cutoffs, "path", "left").withColumn("layer", F.lit(version)).withColumnRenamed("path", "filename")
    sources = arrived if base is None else base.sources.join(arrived, "filename", "left_anti").unionByName(arrived)
    SN.write_table(sources, SN.table_dir(snapshot_root, version, "sources_meta"))
    sources = spark.read.parquet(SN.table_dir(snapshot_root, version, "sources_meta"))
    layers = [r["layer"] for r in sources.select("layer").distinct().collect()]  # one for each version that still has a file
    made = SN.Snapshot(spark, snapshot_root, version, tuple(sorted({*layers, version})), {"layers": sorted({*layers, version}), **(extra or {})})

    hours = paycal.prorate_hours(made.table("hours_by_pay_period"), settings)
    SN.write_checked(hours, SN.table_dir(snapshot_root, version, "hours"), SNAPSHOT_SCHEMAS["hours"])
    meta = sources.agg(F.max("contracted_through").alias("contracted_through")).withColumn("last_updated", F.current_timestamp())
    SN.write_checked(meta, SN.table_dir(snapshot_root, version, "meta"), SNAPSHOT_SCHEMAS["meta"])
    SN.write_manifest(spark, snapshot_root, version, {t: made.table(t).count() for t in SNAPSHOT_TABLES}, made.extra)
    return made


def newer_files(cells: DataFrame, base: SN.Snapshot | None) -> DataFrame:
    """The cells of the newest version of each workbook, where ``base`` has no version of it or an older one."""
    kept = FI.kept_cells(cells)
    files = FI.listing_from_cells(kept)
    if base is not None:
        taken = base.sources.select(F.col("filename").alias("path"), F.col("modified").alias("taken"))
        files = files.join(taken, "path", "left").where("taken IS NULL OR modified > taken").drop("taken")
    return kept.join(files, ["path", "modified"], "left_semi")


def require_sources(cells: DataFrame) -> None:
    """Fail with ``SourcesIncomplete`` when a required source is missing or empty."""
    # At most eight failures per site, so the list is small enough to report in full.
    missing = FI.check_sources(cells).collect()
    if missing:
        listed = ", ".join(f"{r['site']}:{r['source']}" for r in missing)
        raise SourcesIncomplete(f"required sources are missing or empty: {listed}")


def ingest_cells(
    spark: SparkSession,
    cells: DataFrame,
    aliases: DataFrame,
    departments: DataFrame,
    snapshot_root: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract the seven snapshot tables from workbook cells and publish them as one version.

    Fails with ``SourcesIncomplete`` before writing anything when a required source is missing. The result
    has ``table_name, row_count`` from the published manifest.
    """
    require_sources(cells)
    made = publish_files(spark, cells, aliases, departments, snapshot_root, settings)
    return SN.manifest_counts(spark, snapshot_root, made.version)


def revise_cells(
    spark: SparkSession,
    cells: DataFrame,
    aliases: DataFrame,
    departments: DataFrame,
    snapshot_root: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> SN.Snapshot:
    """Bring the published snapshot up to date with ``cells``, the cells of all current workbooks.

    Only files that are new or newer than the snapshot's are extracted; without any, the snapshot stays as it is, so
    a second run changes nothing. Fails with ``SourcesIncomplete``, and leaves the snapshot alone, when a required source is
    missing. Changed aliases or department names need a full ingest.
    """
    require_sources(cells)
    base = SN.Snapshot.latest(spark, snapshot_root)
    changed = stored(newer_files(cells, base), "newer-workbooks")
    if base is not None and changed.isEmpty():
        return base
    return publish_files(spark, changed, aliases, departments, snapshot_root, settings, base)


def current_cells(cells: DataFrame, updates: DataFrame) -> DataFrame:
    """All cells of the current workbooks: each path's newest version in ``updates`` stands in for that path's cells."""
    newest = FI.listing_from_cells(updates)
    return cells.join(newest, "path", "left_anti").unionByName(updates.join(newest, ["path", "modified"], "left_semi"))


def restated_ledger(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Ledger figures that differ between two versions of the ledger, per month, cost center and account.

    ``old_`` and ``new_`` columns are null where that version has no row of the kind. A missing ``before`` is an empty ledger.
    """
    key = ["month", "dept_id", "ledger_acct"]
    sides = {"old": after.where("false") if before is None else before, "new": after}
    parts = [df.select(*key, F.lit(side).alias("side"), *AMOUNTS) for side, df in sides.items()]
    sums = parts[0].unionByName(parts[1]).groupBy(*key).agg(
        *[F.sum(F.when(F.col("side") == side, F.col(a))).cast(MONEY_SUM).alias(f"{side}_{a}") for side in sides for a in AMOUNTS]
    )
    differs = functools.reduce(Column.__or__, [~F.col(f"old_{a}").eqNullSafe(F.col(f"new_{a}")) for a in AMOUNTS])
    change = F.coalesce("new_actual", F.lit(0)) - F.coalesce("old_actual", F.lit(0))
    return sums.where(differs).withColumn("actual_change", change.cast(MONEY_SUM))


def snapshot_revision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, snapshot_root: str | None = None
) -> DataFrame:
    """Take corrected and late workbooks into the published snapshot, and list every ledger figure that this restates."""
    t = Tables(spark, data_dir)
    root = snapshot_root or fresh_dir(spark, "ingest-snapshot")
    names = (t.dept_aliases, t.departments)
    before = SN.Snapshot.latest(spark, root)
    if before is None and FI.check_sources(t.sheet_cells).isEmpty():
        before = publish_files(spark, t.sheet_cells, *names, root, settings)
    try:
        after = revise_cells(spark, current_cells(t.sheet_cells, t.sheet_updates), *names, root, settings)
    except SourcesIncomplete:
        ledger = spark.createDataFrame([], SNAPSHOT_SCHEMAS["ledger"])
        return restated_ledger(ledger, ledger)
    return restated_ledger(before and before.table("ledger"), after.table("ledger"))


def quarantine_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Which workbooks hold rows that an ingest holds back, and the columns that are missing or of the wrong type there.

    It needs no published snapshot, so it also tells what to mend when sources are missing.
    """
    parts = []
    for name, df in extracted_tables(WorkbookInputs.from_folder(spark, data_dir, settings)).items():
        held = SN.checked(df, SNAPSHOT_SCHEMAS[name]).select("source_file", "dept_id", F.explode("broken").alias("column_name"))
        parts.append(held.withColumn("table_name", F.lit(name)))
    found = functools.reduce(DataFrame.unionByName, parts).groupBy(F.col("source_file").alias("path"), "table_name", "column_name")
    return found.agg(F.count("*").alias("n_rows"), F.array_sort(F.collect_set("dept_id")).alias("dept_ids"))


def unterminated_blocks(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pay-period blocks without an end marker in the current history workbooks."""
    t = Tables(spark, data_dir)
    return EX.unterminated_blocks(WorkbookInputs.from_frames(current_cells(t.sheet_cells, t.sheet_updates), t.dept_aliases, t.departments, settings).history_cells)


class SnapshotTables(Tables):
    """The tables that reports read, with the facts from one published snapshot and the rest from a data folder.

    Every report job takes it in place of a data folder. All reports of one object read the same version.
    """

    def __init__(self, snapshot: SN.Snapshot, data_dir: str):
        super().__init__(snapshot.spark, data_dir)
        self.snapshot = snapshot

    def __getattr__(self, name: str) -> DataFrame:
        target = next((t for t, stored_name in WAREHOUSE_TABLES.items() if stored_name == name), None)
        if target is None:
            return super().__getattr__(name)
        rows = self.snapshot.table(target)
        return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in INPUT_SCHEMAS[name].fields])


def workbooks_to_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, snapshot_root: str | None = None
) -> DataFrame:
    """Every group's scorecard from source workbooks: publish their snapshot, then report from it.

    Without a required source nothing is published and the scorecard has no rows.
    """
    t = Tables(spark, data_dir)
    root = snapshot_root or fresh_dir(spark, "ingest-snapshot")
    try:
        require_sources(t.sheet_cells)
    except SourcesIncomplete:
        return reporting.dept_scorecard(spark, t, settings).where("false")
    made = publish_files(spark, t.sheet_cells, t.dept_aliases, t.departments, root, settings)
    return reporting.dept_scorecard(spark, SnapshotTables(made, data_dir), settings)


def spreadsheet_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS, snapshot_root: str | None = None
) -> DataFrame:
    """Ingest every workbook of the folder's cell table into a newly published snapshot."""
    t = Tables(spark, data_dir)
    root = snapshot_root or fresh_dir(spark, "ingest-snapshot")
    return ingest_cells(spark, t.sheet_cells, t.dept_aliases, t.departments, root, settings)


def ingest_workbook_folder(
    spark: SparkSession, folder: str, dims_dir: str, snapshot_root: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode the ``.xlsx`` workbooks under ``folder`` and ingest them; dimensions from ``dims_dir``."""
    t = Tables(spark, dims_dir)
    cells = read_workbook_cells(spark, folder)
    return ingest_cells(spark, cells, t.dept_aliases, t.departments, snapshot_root, settings)


def publish_ledger_months(existing: DataFrame, incoming: DataFrame, root: str) -> DataFrame:
    """Merge newly loaded ledger rows into the ledger, publish the result as a new version under ``root`` and read it from there.

    The months that ``incoming`` supplies for a cost center replace its earlier rows for them, so a batch can come twice.
    """
    spark = existing.sparkSession
    version = SN.new_version(spark, root)
    count = SN.write_table(QU.merge_ledger_months(existing, incoming), SN.table_dir(root, version, "ledger_lines"))
    SN.write_manifest(spark, root, version, {"ledger_lines": count})
    return SN.read_table(spark, root, "ledger_lines", version)


# Warehouse refresh: stored fact tables to a snapshot under the snapshot table names.

WAREHOUSE_TABLES = {
    "ledger": "ledger_lines",
    "hours_by_pay_period": "pay_period_hours",
    "volumes": "stat_volumes",
    "uos": "stat_uos",
    "budget": "dept_budgets",
    "contracted_hours": "contract_hours",
}


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    snapshot_root: str | None = None,
    key: str | None = None,
) -> DataFrame:
    """Copy the stored fact tables into a new snapshot version, with ``hours`` prorated.

    Each table is read under its declared schema and the job fails on a NULL in a NOT NULL column.
    ``meta`` and a one-value JSON file carry the contracted cut-off. With a sealing key (anything
    but absent or ``none``) the stored rows are sealed.
    """
    t = Tables(spark, data_dir)
    root = snapshot_root or fresh_dir(spark, "warehouse-snapshot")
    seal_key = SN.sealing_key(key)
    version = SN.new_version(spark, root)
    counts: dict[str, int] = {}
    for target, source in WAREHOUSE_TABLES.items():
        df = getattr(t, source)
        guarded = SN.not_null_guard(df, [c for c in NOT_NULL[target] if c in df.columns], target)
        counts[target] = SN.write_table(guarded, SN.table_dir(root, version, target), seal_key)
    hours = paycal.prorate_hours(t.pay_period_hours, settings)
    counts["hours"] = SN.write_table(hours, SN.table_dir(root, version, "hours"), seal_key)
    cutoff = settings.contracted_cutoff
    meta = spark.range(1).select(
        F.current_timestamp().alias("last_updated"), F.lit(cutoff).alias("contracted_through")
    )
    SN.write_table(meta, SN.table_dir(root, version, "meta"), seal_key)
    cutoff_text = meta.select(F.col("contracted_through").cast("string").alias("contracted_through"))
    cutoff_text.coalesce(1).write.json(SN.table_dir(root, version, "contracted_through_json"))
    SN.write_manifest(spark, root, version, counts, {"sealed": seal_key is not None})
    return SN.manifest_counts(spark, root, version)


def read_warehouse_table(spark: SparkSession, root: str, table: str, key: str | None = None) -> DataFrame:
    """A table of the newest published warehouse snapshot, unsealed with ``key`` when sealed."""
    seal_key = SN.sealing_key(key)
    if table in ("hours", "meta"):
        schema = SNAPSHOT_SCHEMAS[table]
    else:
        schema = INPUT_SCHEMAS[WAREHOUSE_TABLES[table]]
    return SN.read_table(spark, root, table, key=seal_key, schema=schema if seal_key else None)
