"""Selectable month range, month spine and per-month calendar facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.dates import fte_year_hours, month_key, month_label, year_fraction


def month_bounds(volumes: DataFrame, monthly_hours: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: the earliest first month and the earliest last month of the three sources.

    A source without rows contributes NULLs, which ``min`` skips; all empty gives NULL bounds.
    """
    per_source = [
        df.agg(F.min("month").alias("lo"), F.max("month").alias("hi")) for df in (volumes, monthly_hours, ledger)
    ]
    u = per_source[0].unionByName(per_source[1]).unionByName(per_source[2])
    return u.agg(F.min("lo").alias("min_month"), F.min("hi").alias("max_month"))


def month_bounds_values(volumes: DataFrame, monthly_hours: DataFrame, ledger: DataFrame) -> tuple:
    """The bounds as Python dates (one aggregated row), for building the month spine."""
    row = month_bounds(volumes, monthly_hours, ledger).first()
    return row["min_month"], row["max_month"]


def month_spine(spark: SparkSession, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Every month from ``lo`` to ``hi`` inclusive: month, month_key and rank (1 = newest)."""
    base = spark.range(1)
    if lo is None or hi is None or lo > hi:
        months = base.select(F.lit(None).cast("date").alias("month")).where(F.lit(False))
    else:
        months = base.select(
            F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("month")
        )
    rank = (F.months_between(F.lit(hi), F.col("month")).cast("int") + 1) if hi is not None else F.lit(None)
    return months.select("month", month_key("month").alias("month_key"), rank.cast("int").alias("rank"))


def month_parts(months: DataFrame) -> DataFrame:
    """Text key, year, month number and display label of each distinct month."""
    m = months.select("month").where(F.col("month").isNotNull()).distinct()
    return m.select(
        "month",
        month_key("month").alias("month_key"),
        F.year("month").cast("int").alias("year"),
        F.month("month").cast("int").alias("month_num"),
        month_label("month").alias("label"),
    )


def year_fractions(months: DataFrame) -> DataFrame:
    m = months.select("month").where(F.col("month").isNotNull()).distinct()
    return m.select("month", F.last_day("month").alias("last_day"), year_fraction("month").alias("year_fraction"))


def fte_year_hours_table(years: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    y = years.select(F.col("year").cast("int").alias("year")).where(F.col("year").isNotNull()).distinct()
    return y.select("year", fte_year_hours("year", settings).alias("fte_hours"))
