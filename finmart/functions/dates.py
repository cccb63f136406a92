"""Month keys, year fractions, FTE-year hours and named relative periods as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(month: Column | str) -> Column:
    """``YYYY-MM`` text key of a month date."""
    return F.date_format(_c(month), "yyyy-MM")


def month_label(month: Column | str) -> Column:
    """Display label such as ``Jan 2023``."""
    return F.date_format(_c(month), "MMM yyyy")


def split_month_key(key: Column | str) -> Column:
    """``YYYY-MM`` text to ``struct(year, month_num)``; a malformed part gives NULL."""
    parts = F.split(_c(key), "-")
    return F.struct(
        F.get(parts, 0).try_cast("int").alias("year"),
        F.get(parts, 1).try_cast("int").alias("month_num"),
    )


def is_leap_year(year: Column | str) -> Column:
    y = _c(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def fte_year_hours(year: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Hours in one FTE-year. Leap years get ``fte_hours_leap_year`` (2080 by default)."""
    return (
        F.when(is_leap_year(year), F.lit(settings.fte_hours_leap_year))
        .otherwise(F.lit(settings.fte_hours_common_year))
        .cast("int")
    )


def year_fraction(month: Column | str) -> Column:
    """Share of the year elapsed at the last day of ``month`` (leap-aware); December gives 1."""
    m = _c(month)
    days_in_year = F.dayofyear(F.make_date(F.year(m), F.lit(12), F.lit(31)))
    return F.dayofyear(F.last_day(m)).cast("double") / days_in_year.cast("double")


def days_in_month(month: Column | str) -> Column:
    return F.dayofmonth(F.last_day(_c(month)))


def period_bounds(name: Column | str, as_of: Column | dt.date) -> Column:
    """Named relative period to ``struct(first_month, last_month)``; both NULL for an unknown name.

    Names match without regard to case. Periods end at the month of ``as_of`` except
    ``last year``, which is January to December of the previous year.
    """
    n = F.lower(_c(name) if not isinstance(name, str) else F.lit(name))
    a = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    cur = F.trunc(a, "month")
    jan = F.trunc(a, "year")
    first = (
        F.when(n == "compare", F.add_months(jan, -24))
        .when(n == "month to date", cur)
        .when(n == "year to date", jan)
        .when(n == "last year", F.add_months(jan, -12))
        .when(n == "6 months", F.add_months(cur, -6))
        .when(n == "12 months", F.add_months(cur, -12))
        .when(n == "24 months", F.add_months(cur, -24))
        .when(n == "5 years", F.add_months(cur, -60))
    )
    last = F.when(n == "last year", F.add_months(jan, -1)).when(first.isNotNull(), cur)
    return F.struct(first.alias("first_month"), last.alias("last_month"))


def period_timestamps(name: Column | str, as_of: Column | dt.date) -> Column:
    """Named relative period to ``struct(start, end)`` timestamps.

    The end is the last microsecond-rounded instant of the period's last day (23:59:59.000999 in the
    source system). ``month to date`` starts five months back, as the source system does; names it
    does not support give NULL.
    """
    n = F.lower(_c(name) if not isinstance(name, str) else F.lit(name))
    a = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    cur = F.trunc(a, "month")
    jan = F.trunc(a, "year")
    start = (
        F.when(n == "month to date", F.add_months(cur, -5))
        .when(n == "year to date", jan)
        .when(n == "last year", F.add_months(jan, -12))
        .when(n == "12 months", F.add_months(cur, -12))
        .when(n == "24 months", F.add_months(cur, -24))
        .when(n == "5 years", F.add_months(cur, -60))
    )
    last_day = F.when(n == "last year", F.date_add(jan, -1)).when(start.isNotNull(), F.last_day(cur))
    end = F.when(
        n == "last year", F.to_timestamp(last_day)
    ).otherwise(F.to_timestamp(last_day) + F.expr("INTERVAL '23:59:59.000999' HOUR TO SECOND"))
    return F.struct(F.to_timestamp(start).alias("start"), F.when(start.isNotNull(), end).alias("end"))
