"""Workbook file listing: which files to ingest, and which required sources are missing.

A listing is a DataFrame of ``(path, modified)``. It comes from the cell table of already decoded
workbooks (``listing_from_cells``) or from the file system through Spark's ``binaryFile`` source
(``listing_from_folder``); both feed the same filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUPPORT_WORKBOOK = "Support Workbook.xlsx"
SUPPORT_SHEETS = ("STATS", "UOS", "Data", "Prod.MH UOS", "ProdHrs")


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def listing_from_cells(cells: DataFrame) -> DataFrame:
    """One row per distinct path of the cell table with its modification time."""
    return cells.groupBy("path").agg(F.max("modified").alias("modified"))


def listing_from_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Files under ``folder`` (recursively) as ``(path, modified)``, paths relative to the folder.

    Only file metadata is selected, so Spark does not read file contents for the listing.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", F.col("modificationTime").alias("modified"))
    )
    rel = F.regexp_replace(F.expr("url_decode(path)"), r"^.*?" + _regex_escape(root.split("://")[-1]) + "/", "")
    return files.select(rel.alias("path"), "modified")


def _regex_escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)


def discover_files(listing: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Files to ingest, in path order: hidden (``.``) and lock (``~``) files and excluded paths are skipped.

    Only the base name is checked for the ``.`` and ``~`` prefixes; folder names are not.
    """
    name = base_name(F.col("path"))
    keep = ~(name.startswith(".") | name.startswith("~"))
    if exclude:
        keep = keep & ~F.col("path").isin(list(exclude))
    return (
        listing.where(keep)
        .select(
            "path",
            name.alias("file_name"),
            F.split(F.col("path"), "/").getItem(0).alias("folder"),
            "modified",
        )
        .orderBy("path")
    )


def kept_cells(cells: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Cells of files that ``discover_files`` keeps."""
    name = base_name(F.col("path"))
    keep = ~(name.startswith(".") | name.startswith("~"))
    if exclude:
        keep = keep & ~F.col("path").isin(list(exclude))
    return cells.where(keep)


def check_sources(cells: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Every required source that is missing or empty, per site; no rows means complete.

    Sites are the second path segments. Per site the supporting workbook must exist and each of
    its sheets must hold cells, and there must be ledger files and payroll files outside the
    history folder.
    """
    parts = F.split(F.col("path"), "/")
    sites = cells.select(F.get(parts, 1).alias("site")).where(F.col("site").isNotNull()).distinct()
    kept = kept_cells(cells, exclude).select(
        "path", "sheet", F.get(parts, 0).alias("top"), F.get(parts, 1).alias("site"), base_name(F.col("path")).alias("name")
    )
    is_support = (F.col("top") == "support") & (F.col("path") == F.concat(F.lit("support/"), F.col("site"), F.lit("/" + SUPPORT_WORKBOOK)))
    flags = kept.groupBy("site").agg(
        F.max(is_support).alias("has_support"),
        *[F.max(is_support & (F.col("sheet") == s)).alias(f"sheet_{i}") for i, s in enumerate(SUPPORT_SHEETS)],
        F.max(F.col("top") == "ledger").alias("has_ledger"),
        F.max((F.col("top") == "payroll") & ~F.col("path").contains("/history/")).alias("has_payroll"),
    )
    s = sites.join(flags, "site", "left")

    def has(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    checks = [F.struct(F.lit("support").alias("source"), (~has("has_support")).alias("failed"))]
    for i, sheet in enumerate(SUPPORT_SHEETS):
        checks.append(
            F.struct(F.lit(f"support:{sheet}").alias("source"), (has("has_support") & ~has(f"sheet_{i}")).alias("failed"))
        )
    checks.append(F.struct(F.lit("ledger").alias("source"), (~has("has_ledger")).alias("failed")))
    checks.append(F.struct(F.lit("payroll").alias("source"), (~has("has_payroll")).alias("failed")))
    out = s.select("site", F.explode(F.array(*checks)).alias("c"))
    return out.where(F.col("c.failed")).select("site", F.col("c.source").alias("source"))


def period_from_path(paths: DataFrame) -> DataFrame:
    """Pay-period label of each payroll file named ``PP#<n> <year> ...`` (any case)."""
    pattern = r"(?i)PP#([0-9]+) ([0-9]+) "
    n = F.regexp_extract("path", pattern, 1)
    y = F.regexp_extract("path", pattern, 2)
    label = F.concat(y, F.lit("-"), F.when(F.length(n) < 2, F.lpad(n, 2, "0")).otherwise(n))
    return (
        paths.select("path")
        .distinct()
        .where(F.col("path").rlike(pattern))
        .select("path", label.alias("pay_period"), y.cast("int").alias("year"), n.cast("int").alias("period_no"))
    )
