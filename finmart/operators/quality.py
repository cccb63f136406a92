"""Data-quality reports: repeated ledger keys, year-to-date amounts that don't add up, months without data; and ledger month merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.schemas import AMOUNTS, MONEY_SUM

LEDGER_KEY = ("month", "dept_id", "ledger_acct", "spend_category", "revenue_category")


def repeated_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger keys held by two or more rows, with exact-copy counts and the files involved.

    Grouping treats NULLs as equal, as the natural key requires. Exact copies are counted by first
    grouping on the whole row, so no row is compared with another one by one.
    """
    full = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        full.groupBy(*LEDGER_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_exact"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
            F.sum(F.col("actual") * F.col("copies")).cast(MONEY_SUM).alias("actual"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def merge_ledger_months(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace each cost center's re-supplied months with the incoming rows.

    The result holds every incoming row and every existing row whose (dept_id, month) has no
    incoming row. Applying the same batch again gives the same result.
    """
    supplied = incoming.select("dept_id", "month").distinct()
    kept = existing.join(supplied, ["dept_id", "month"], "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def ledger_ytd_check(ledger: DataFrame) -> DataFrame:
    """Ledger lines and months whose supplied year-to-date amounts differ from what has been posted since January.

    Rows are summed per line and month first, so the running sums see at most twelve rows a year.
    """
    monthly = ledger.groupBy(*LEDGER_KEY).agg(*[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
    line = [c for c in LEDGER_KEY if c != "month"]
    so_far = Window.partitionBy(*line, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    posted = {f"{a}_posted": F.sum(a).over(so_far).cast(MONEY_SUM) for a in ("actual", "budget")}
    found = monthly.withColumns(posted).where("actual_ytd <> actual_posted OR budget_ytd <> budget_posted")
    return found.select("month", *line, "actual_ytd", "actual_posted", "budget_ytd", "budget_posted")


def missing_months(reported: DataFrame, last_month: dt.date | None) -> DataFrame:
    """Runs of months up to ``last_month`` that a cost center, once it had reported to a source, did not report.

    ``reported`` has ``source, dept_id, month``, a month as often as it likes. ``resumed`` says whether a later month
    came, even one after ``last_month``.
    """
    following = F.lead("month").over(Window.partitionBy("source", "dept_id").orderBy("month"))
    runs = reported.distinct().withColumn("next", following)
    until = F.least(F.add_months("next", -1), F.lit(last_month).cast("date"))  # least skips a null
    runs = runs.select("source", "dept_id", F.add_months("month", 1).alias("first_missing"), until.alias("last_missing"), F.col("next").isNotNull().alias("resumed"))
    runs = runs.where(F.lit(last_month is not None) & (F.col("first_missing") <= F.col("last_missing")))
    n = F.months_between("last_missing", "first_missing").cast("int") + 1
    return runs.select("source", "dept_id", "first_missing", "last_missing", n.alias("n_months"), "resumed")
