"""Monthly hours and FTE per cost center, kept current while pay-period rows stream in.

Each arriving row is spread over the months its fortnight touches (a stateless step: the pay
calendar has a closed form, so no lookup table is joined), and the weighted sums are kept per
(dept_id, month) in the state store. The published table is the same as the batch proration over
all rows received, repeats and adjustment rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.functions.dates import days_in_month
from finmart.operators.paycal import HOURS, label_start
from finmart.schemas import HOUR_MEASURES
from finmart.streaming.sinks import write_epoch


def month_contributions(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per row and touched month: the row's measures weighted by the days it spends there."""
    start = F.coalesce(F.col("start_date"), label_start("pay_period", settings))
    h = rows.select("dept_id", "dept_name", *HOUR_MEASURES, start.alias("p_start")).where(F.col("p_start").isNotNull())
    h = h.withColumn("p_end", F.date_add("p_start", settings.pay_period_days - 1))
    h = h.withColumn(
        "month", F.explode(F.sequence(F.trunc("p_start", "month"), F.trunc("p_end", "month"), F.expr("INTERVAL 1 MONTH")))
    )
    d = (F.datediff(F.least("p_end", F.last_day("month")), F.greatest("p_start", "month")) + 1).cast("double")
    return h.select("dept_id", "month", "dept_name", *[(F.col(m) * d).alias(m) for m in HOUR_MEASURES])


def monthly_hours_state(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Streaming aggregate of the weighted sums, finished into hours and FTE per (dept_id, month)."""
    c = month_contributions(rows, settings)
    agg = c.groupBy("dept_id", "month").agg(
        F.max("dept_name").alias("dept_name"), *[F.sum(m).alias(m) for m in HOUR_MEASURES]
    )
    return agg.select(
        "dept_id",
        "month",
        "dept_name",
        *[(F.col(m) / F.lit(float(settings.pay_period_days))).alias(m) for m in HOURS],
        (F.col("total_fte") / days_in_month("month").cast("double")).alias("total_fte"),
    )


def start_monthly_hours(
    rows: DataFrame, output_root: str, checkpoint: str, settings: Settings = DEFAULT_SETTINGS, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; every micro-batch publishes the full current table as a new epoch."""
    w = (
        monthly_hours_state(rows, settings)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch(output_root))
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
