"""Pay calendar and the conversion of biweekly payroll hours into calendar months.

Pay periods are 14-day Saturday-to-Friday spans on a grid through a fixed anchor date. Period 1 of
year Y is the first one paid in Y (pay date = start + 20 days), and numbering continues while the
period ends in Y or earlier, so the fortnight labelled ``Y-27`` can also be ``Y+1-01``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.dates import days_in_month
from finmart.schemas import HOUR_MEASURES

HOURS = HOUR_MEASURES[:5]


def _first_period_start(year: Column, settings: Settings) -> Column:
    anchor = F.lit(settings.pay_anchor)
    n = settings.pay_period_days
    first_paid_after = F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), settings.pay_date_offset)
    steps = F.ceil(F.datediff(first_paid_after, anchor) / F.lit(float(n)))
    return F.date_add(anchor, (steps * n).cast("int"))


def pay_calendar(years: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Numbered pay periods of every year in ``years`` (column ``year``).

    Columns: pay_period (``YYYY-NN``), year, period_no, start_date, end_date, pay_date and
    is_primary, true when the period is paid in the label's year. The fortnight that ends a year's
    numbering is also period 1 of the next year; only one of its two labels is primary, and date
    lookups should use that one.
    """
    n = settings.pay_period_days
    y = years.select(F.col("year").cast("int").alias("year")).where(F.col("year").isNotNull()).distinct()
    y = y.withColumn("first_start", _first_period_start(F.col("year"), settings))
    last_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    count = F.floor((F.datediff(last_end, F.col("first_start")) - (n - 1)) / F.lit(float(n))) + 1
    cal = y.select(
        "year", "first_start", F.explode(F.sequence(F.lit(1), count.cast("int"))).alias("period_no")
    )
    start = F.date_add(F.col("first_start"), ((F.col("period_no") - 1) * n).cast("int"))
    return cal.select(
        F.concat_ws("-", F.col("year").cast("string"), F.lpad(F.col("period_no").cast("string"), 2, "0")).alias(
            "pay_period"
        ),
        "year",
        F.col("period_no").cast("int").alias("period_no"),
        start.alias("start_date"),
        F.date_add(start, n - 1).alias("end_date"),
        F.date_add(start, settings.pay_date_offset).alias("pay_date"),
        (F.year(F.date_add(start, settings.pay_date_offset)) == F.col("year")).alias("is_primary"),
    )


def label_year(label: Column | str = "pay_period") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.substring(c, 1, 4).try_cast("int")


def calendar_for_labels(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The pay calendar extended to every year that occurs in a ``pay_period`` label of ``hours``."""
    years = hours.select(label_year().alias("year")).distinct()
    return pay_calendar(years, settings)


def label_start(label: Column | str = "pay_period", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Calendar start of a ``YYYY-NN`` label, or NULL when the label is not in the pay calendar.

    The calendar of every year has a closed form, so looking a label up needs no calendar table:
    period ``NN`` of year ``Y`` exists when ``1 <= NN <= `` the number of periods of ``Y``.
    """
    c = F.col(label) if isinstance(label, str) else label
    n_days = settings.pay_period_days
    well_formed = c.rlike(r"^[0-9]{4}-[0-9]{2}$")
    year = F.when(well_formed, F.substring(c, 1, 4).cast("int"))
    year = F.when(year >= 1, year)
    num = F.when(well_formed, F.substring(c, 6, 2).cast("int"))
    first = _first_period_start(year, settings)
    count = F.floor((F.datediff(F.make_date(year, F.lit(12), F.lit(31)), first) - (n_days - 1)) / F.lit(float(n_days))) + 1
    start = F.date_add(first, ((num - 1) * n_days).cast("int"))
    return F.when(year.isNotNull() & num.between(F.lit(1), count), start)


def _with_calendar_start(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return hours.withColumn("calendar_start", label_start("pay_period", settings))


def prorate_hours(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours and FTE per (dept_id, month), each pay period spread over the months it touches.

    A period starts on its ``start_date``, else on its label's calendar start; rows with neither are
    left out (see ``unknown_pay_periods``). With ``d`` the period's days in a month, the five hour
    measures add ``value * d / 14`` and FTE adds ``total_fte * d / days_in_month``. Every row counts,
    repeats and negative adjustments included, so hours are conserved per department.
    """
    h = _with_calendar_start(hours, settings)
    start = F.coalesce(F.col("start_date"), F.col("calendar_start"))
    h = h.select("dept_id", "dept_name", *HOUR_MEASURES, start.alias("p_start")).where(F.col("p_start").isNotNull())
    h = h.withColumn("p_end", F.date_add("p_start", 13))
    h = h.withColumn(
        "month",
        F.explode(
            F.sequence(F.trunc("p_start", "month"), F.trunc("p_end", "month"), F.expr("INTERVAL 1 MONTH"))
        ),
    )
    days = F.datediff(F.least(F.col("p_end"), F.last_day("month")), F.greatest(F.col("p_start"), F.col("month"))) + 1
    h = h.withColumn("d", days.cast("double"))
    agg = h.groupBy("dept_id", "month").agg(
        F.max("dept_name").alias("dept_name"),
        *[F.sum(F.col(m) * F.col("d")).alias(f"_{m}") for m in HOURS],
        F.sum(F.col("total_fte") * F.col("d")).alias("_total_fte"),
    )
    return agg.select(
        "dept_id",
        "month",
        "dept_name",
        *[(F.col(f"_{m}") / F.lit(14.0)).alias(m) for m in HOURS],
        (F.col("_total_fte") / days_in_month("month").cast("double")).alias("total_fte"),
    )


def unknown_pay_periods(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows whose label is not in the calendar, per (pay_period, dept_id)."""
    unknown = hours.where(label_start("pay_period", settings).isNull())
    return unknown.groupBy("pay_period", "dept_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("start_date").isNull()).alias("n_without_start"),
        F.sum("total_hrs").alias("total_hrs"),
    )


def repeated_pay_period_supply(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fortnights supplied two or more times for a cost center, under one label or several."""
    h = _with_calendar_start(hours, settings)
    h = h.withColumn("period_start", F.coalesce("start_date", "calendar_start")).where(
        F.col("period_start").isNotNull()
    )
    return (
        h.groupBy("dept_id", "period_start")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("pay_period")).alias("labels"),
            F.count_distinct("source_file").alias("n_files"),
            F.sum("total_hrs").alias("total_hrs"),
        )
        .where(F.col("n_rows") >= 2)
    )


def attach_period_start(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each label's calendar start, with counts of rows whose own start is missing or different."""
    h = _with_calendar_start(hours, settings)
    differs = F.col("start_date").isNotNull() & (
        F.col("calendar_start").isNull() | (F.col("start_date") != F.col("calendar_start"))
    )
    return h.groupBy("pay_period", "calendar_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("start_date").isNull()).alias("n_start_null"),
        F.count_if(differs).alias("n_start_differs"),
    )


def with_period_start(hours: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Fill ``start_date`` from the calendar, keeping a row's own start where it has one."""
    h = _with_calendar_start(hours, settings)
    return h.withColumn("start_date", F.coalesce("start_date", "calendar_start")).drop("calendar_start")
