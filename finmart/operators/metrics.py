"""Group-level workload, hours, budget and contracted-hours aggregations.

All aggregations run per report group: facts are fanned out to the groups holding their
department (a broadcast join to the member table) and summed with ``group_id`` as a key. Measures
that cannot be summed (FTE from hours, hours per UOS, hourly rate) are recomputed for each group.
Month-indexed views ("at every selectable month") are built by exploding each data month forward
over the months it feeds (at most the rest of its year, or the next year for prior-year figures)
and keeping the months inside the spine bounds, so no window runs over a whole group's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.dates import fte_year_hours, month_label, year_fraction
from finmart.operators.groups import GroupIndex, fan_out
from finmart.schemas import HOUR_MEASURES

def _unit_pick(*order: str) -> Column:
    """The ``unit`` of the smallest (order..., unit) among rows whose unit is set; NULL if none."""
    key = F.struct(*[F.col(c) for c in order], F.col("unit"))
    return F.min(F.when(F.col("unit").isNotNull(), key))["unit"]


def workload_rows(volumes: DataFrame, uos: DataFrame) -> DataFrame:
    """Both workload tables as one: kind, dept_id, month, volume (double), unit."""
    cols = ["dept_id", "month", F.col("volume").cast("double").alias("volume"), "unit"]
    return volumes.select(F.lit("volume").alias("kind"), *cols).unionByName(
        uos.select(F.lit("uos").alias("kind"), *cols)
    )


def volume_history(workload: DataFrame, index: GroupIndex) -> DataFrame:
    """Monthly workload per (group_id, kind, month) with the unit of the lowest member id."""
    g = fan_out(workload, index)
    return g.groupBy("group_id", "kind", "month").agg(
        F.sum("volume").alias("volume"), _unit_pick("dept_id").alias("unit")
    )


def group_units(workload: DataFrame, index: GroupIndex) -> DataFrame:
    """Per group: the unit of each kind, taken in the group's earliest month of that kind.

    In that month the non-NULL unit of the lowest dept_id wins (ties to the smallest unit); NULL if
    all units there are NULL; ``undefined`` when the group has no rows of that kind.
    """
    g = fan_out(workload, index)
    key = F.struct(F.col("month"), F.col("unit").isNull().alias("no_unit"), F.col("dept_id"), F.col("unit"))
    per = g.groupBy("group_id").agg(
        F.min(F.when(F.col("kind") == "volume", key))["unit"].alias("volume_unit"),
        F.count_if(F.col("kind") == "volume").alias("n_volume"),
        F.min(F.when(F.col("kind") == "uos", key))["unit"].alias("uos_unit"),
        F.count_if(F.col("kind") == "uos").alias("n_uos"),
    )
    return per.select(
        "group_id",
        F.when(F.col("n_volume") > 0, F.col("volume_unit")).otherwise(F.lit("undefined")).alias("volume_unit"),
        F.when(F.col("n_uos") > 0, F.col("uos_unit")).otherwise(F.lit("undefined")).alias("uos_unit"),
    )


def hours_history(monthly_hours: DataFrame, index: GroupIndex) -> DataFrame:
    """Monthly productive, non-productive and total hours and FTE per group (FTE summed)."""
    g = fan_out(monthly_hours, index)
    return g.groupBy("group_id", "month").agg(
        *[F.sum(m).alias(m) for m in ("prod_hrs", "nonprod_hrs", "total_hrs", "total_fte")]
    )


def group_monthly_hours(monthly_hours: DataFrame, index: GroupIndex) -> DataFrame:
    """All six hour measures per (group_id, month)."""
    g = fan_out(monthly_hours, index)
    return g.groupBy("group_id", "month").agg(*[F.sum(m).alias(m) for m in HOUR_MEASURES])


def hours_for_month(monthly_hours: DataFrame, index: GroupIndex, month) -> DataFrame:
    """The six hour measures of every group with member hours in ``month``."""
    one = monthly_hours.where(F.col("month") == F.lit(month))
    g = fan_out(one, index)
    return g.groupBy("group_id").agg(*[F.sum(m).alias(m) for m in HOUR_MEASURES])


def _rest_of_year(month: Column) -> Column:
    """Months from ``month`` through December of its year."""
    return F.sequence(month, F.make_date(F.year(month), F.lit(12), F.lit(1)), F.expr("INTERVAL 1 MONTH"))


def hours_ytd(group_hours: DataFrame, bounds: tuple, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Year-to-date hours per group at every spine month that has data earlier in its year.

    FTE is the summed FTE in January and ``total_hrs / (FTE-year hours * year fraction)`` later.
    """
    fed = group_hours.select(
        "group_id", F.explode(_rest_of_year(F.col("month"))).alias("at"), *HOUR_MEASURES
    )
    ytd = fed.where(in_spine(F.col("at"), bounds)).groupBy("group_id", "at").agg(
        *[F.sum(m).alias(m) for m in HOUR_MEASURES]
    )
    fte = F.when(F.month("at") == 1, F.col("total_fte")).otherwise(
        F.col("total_hrs") / (fte_year_hours(F.year("at"), settings).cast("double") * year_fraction("at"))
    )
    return ytd.select(
        "group_id", F.col("at").alias("month"), *HOUR_MEASURES[:5], fte.alias("total_fte")
    )


def spine_months(bounds: tuple) -> Column:
    """The months of the spine from ``bounds = (min_month, max_month)`` as an array expression."""
    lo, hi = bounds
    if lo is None or hi is None or lo > hi:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))


def in_spine(col: Column, bounds: tuple) -> Column:
    lo, hi = bounds
    if lo is None or hi is None or lo > hi:
        return F.lit(False)
    return col.between(F.lit(lo), F.lit(hi))


def group_month_grid(groups: DataFrame, bounds: tuple) -> DataFrame:
    """Every (group_id, month) pair of ``groups`` and the month spine.

    The spine spans the reporting months (it does not grow with the data), so it is generated on
    every group row from the two bounds; there is no join.
    """
    return groups.select("group_id", F.explode(spine_months(bounds)).alias("month"))


def workload_periods(workload: DataFrame, index: GroupIndex, bounds: tuple) -> DataFrame:
    """Month and year-to-date volume and UOS, prior-year UOS and units per group and spine month.

    One row per group having any workload row and per spine month; empty sums are 0.
    """
    g = fan_out(workload, index).groupBy("group_id", "kind", "month").agg(F.sum("volume").alias("v"))
    next_year = F.add_months(F.col("month"), 12)
    contrib = g.select(
        "group_id",
        "kind",
        "v",
        F.explode(
            F.concat(
                F.transform(_rest_of_year(F.col("month")), lambda m: F.struct(m.alias("at"), F.lit(0).alias("lag"))),
                F.when(
                    F.col("kind") == "uos",
                    F.transform(
                        _rest_of_year(next_year),
                        lambda m: F.struct(m.alias("at"), F.lit(12).alias("lag")),
                    ),
                ).otherwise(F.array().cast("array<struct<at:date,lag:int>>")),
            )
        ).alias("c"),
        F.col("month").alias("src"),
    )
    contrib = contrib.select("group_id", "kind", "v", "src", F.col("c.at").alias("at"), F.col("c.lag").alias("lag"))
    contrib = contrib.where(in_spine(F.col("at"), bounds))

    def s(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("v"))), F.lit(0.0))

    same = F.col("src") == F.col("at")
    prior_same = F.add_months(F.col("src"), 12) == F.col("at")
    sums = contrib.groupBy("group_id", "at").agg(
        s((F.col("kind") == "volume") & (F.col("lag") == 0) & same).alias("month_volume"),
        s((F.col("kind") == "volume") & (F.col("lag") == 0)).alias("ytd_volume"),
        s((F.col("kind") == "uos") & (F.col("lag") == 0) & same).alias("month_uos"),
        s((F.col("kind") == "uos") & (F.col("lag") == 0)).alias("ytd_uos"),
        s((F.col("kind") == "uos") & (F.col("lag") == 12) & prior_same).alias("prior_year_month_uos"),
        s((F.col("kind") == "uos") & (F.col("lag") == 12)).alias("prior_year_ytd_uos"),
    ).withColumnRenamed("at", "month")
    units = group_units(workload, index)
    grid = group_month_grid(units.select("group_id"), bounds)
    out = grid.join(sums, ["group_id", "month"], "left").join(units, "group_id")
    measures = ["month_volume", "ytd_volume", "month_uos", "ytd_uos", "prior_year_month_uos", "prior_year_ytd_uos"]
    return out.select(
        "group_id", "month", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures], "volume_unit", "uos_unit"
    )


def budget_rollup(budgets: DataFrame, uos: DataFrame, index: GroupIndex) -> DataFrame:
    """Summed department budgets per group, with the non-additive ratios recomputed."""
    n_members = index.members.groupBy("group_id").agg(F.count_distinct("dept_id").alias("n_members"))
    b = fan_out(
        budgets.select(
            "dept_id", "budget_fte", "budget_prod_hrs", "budget_volume", "budget_uos", "budget_prod_hrs_per_uos", "hourly_rate"
        ),
        index,
    ).groupBy("group_id").agg(
        F.sum("budget_fte").alias("budget_fte"),
        F.sum("budget_prod_hrs").alias("budget_prod_hrs"),
        F.sum("budget_volume").alias("budget_volume"),
        F.sum("budget_uos").alias("budget_uos"),
        F.sum("budget_prod_hrs_per_uos").alias("sum_goal"),
        F.sum("hourly_rate").alias("sum_rate"),
    )
    has_uos = fan_out(uos.select("dept_id").distinct(), index).select("group_id").distinct().withColumn(
        "has_uos", F.lit(True)
    )
    out = (
        index.groups.join(n_members, "group_id", "left")
        .join(b, "group_id", "left")
        .join(has_uos, "group_id", "left")
    )
    n = F.coalesce(F.col("n_members"), F.lit(0)).cast("long")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    bvol = F.coalesce(F.col("budget_volume"), F.lit(0)).cast("long")
    hu = F.coalesce(F.col("has_uos"), F.lit(False))
    multi_goal = (
        F.when(z("budget_uos") > 0, z("budget_prod_hrs") / z("budget_uos"))
        .when(~hu & (bvol > 0), z("budget_prod_hrs") / bvol.cast("double"))
        .otherwise(F.lit(0.0))
    )
    return out.select(
        "group_id",
        n.alias("n_members"),
        z("budget_fte").alias("budget_fte"),
        z("budget_prod_hrs").alias("budget_prod_hrs"),
        bvol.alias("budget_volume"),
        z("budget_uos").alias("budget_uos"),
        hu.alias("has_uos"),
        F.when(n == 1, z("sum_rate")).otherwise(F.try_divide(z("sum_rate"), n.cast("double"))).alias("hourly_rate"),
        F.when(n == 1, z("sum_goal")).otherwise(multi_goal).alias("budget_prod_hrs_per_uos"),
    )


def kpi_months(workload: DataFrame, ledger: DataFrame, index: GroupIndex, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each group's KPI month: the earlier of its last workload month and its last ledger month.

    The workload source is UOS when the group has any UOS row, else volume. No ledger rows gives
    NULL; ledger rows but no workload rows give the month of ``as_of``.
    """
    w = fan_out(workload.select("kind", "dept_id", "month"), index).groupBy("group_id").agg(
        F.max(F.when(F.col("kind") == "uos", F.col("month"))).alias("w_uos"),
        F.max(F.when(F.col("kind") == "volume", F.col("month"))).alias("w_vol"),
    )
    led = ledger.select("dept_id", "month").groupBy("dept_id").agg(F.max("month").alias("month"))
    l_ = fan_out(led, index).groupBy("group_id").agg(F.max("month").alias("l_month"))
    out = index.groups.join(w, "group_id", "left").join(l_, "group_id", "left")
    wm = F.coalesce(F.col("w_uos"), F.col("w_vol"))
    kpi = (
        F.when(F.col("l_month").isNull(), F.lit(None).cast("date"))
        .when(wm.isNull(), F.lit(settings.as_of_month))
        .otherwise(F.least(wm, F.col("l_month")))
    )
    return out.select(
        "group_id",
        kpi.alias("kpi_month"),
        F.year(kpi).cast("int").alias("kpi_year"),
        F.month(kpi).cast("int").alias("kpi_month_num"),
    )


def _kpi_budget_volume() -> Column:
    kpi_base = F.when(F.col("has_uos"), F.col("budget_uos")).otherwise(F.col("budget_volume").cast("double"))
    return F.when(F.col("kpi_month").isNotNull(), kpi_base * F.col("kpi_month_num") / 12.0)


def kpi_budget_volume(rollup: DataFrame, kpi: DataFrame) -> DataFrame:
    """The workload budget phased to each group's KPI month (UOS budget when the group has UOS)."""
    return rollup.join(kpi, "group_id", "left").select("group_id", _kpi_budget_volume().alias("kpi_budget_volume"))


def budget_phasing(rollup: DataFrame, kpi: DataFrame, bounds: tuple) -> DataFrame:
    """The annual volume budget spread evenly over months, per group and spine month."""
    base = rollup.join(kpi, "group_id", "left")
    grid = base.select("*", F.explode(spine_months(bounds)).alias("month"))
    bv = F.col("budget_volume").cast("double")
    return grid.select(
        "group_id",
        "month",
        (bv / 12.0).alias("month_budget_volume"),
        (bv * F.month("month") / 12.0).alias("ytd_budget_volume"),
        _kpi_budget_volume().alias("kpi_budget_volume"),
    )


def contracted_fte(contract: DataFrame, index: GroupIndex, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Contracted hours and FTE for the current (``as_of``) and the prior year, per group."""
    year = settings.current_year
    cutoff = settings.contracted_cutoff.replace(day=1)
    c = fan_out(contract.select("dept_id", "year", "hrs").where(F.col("year").isin(year, year - 1)), index)
    sums = c.groupBy("group_id").agg(
        F.coalesce(F.sum(F.when(F.col("year") == year, F.col("hrs"))), F.lit(0.0)).alias("contracted_hours"),
        F.coalesce(F.sum(F.when(F.col("year") == year - 1, F.col("hrs"))), F.lit(0.0)).alias("prior_year_contracted_hours"),
    )
    out = index.groups.join(sums, "group_id", "left")
    cur = F.coalesce(F.col("contracted_hours"), F.lit(0.0))
    pri = F.coalesce(F.col("prior_year_contracted_hours"), F.lit(0.0))
    cur_fte_hours = fte_year_hours(F.lit(year), settings).cast("double")
    pri_fte_hours = fte_year_hours(F.lit(year - 1), settings).cast("double")
    return out.select(
        "group_id",
        cur.alias("contracted_hours"),
        (cur / (cur_fte_hours * year_fraction(F.lit(cutoff)))).alias("contracted_fte"),
        pri.alias("prior_year_contracted_hours"),
        (pri / pri_fte_hours).alias("prior_year_contracted_fte"),
        month_label(F.lit(cutoff)).alias("contracted_hours_month"),
        F.lit(str(year - 1)).alias("prior_year_for_contracted_hours"),
    )
