"""Workbook ingest as files arrive, keeping the snapshot tables current.

The stream delivers the cells of whole files. Each micro-batch publishes a new version of the snapshot, with the
arriving files' rows in place of those files' earlier ones. A version's manifest is written last and says
which batch it came from. So a batch that was stopped before that has changed nothing and is done again, and one that
was stopped after it is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finmart.config import DEFAULT_SETTINGS, Settings
from finmart.plans.snapshots import newer_files, publish_files
from finmart.schemas import SNAPSHOT_TABLES
from finmart.session import stored
from finmart.sources import snapshot as SN
from finmart.streaming.sinks import published


def ingest_batch_writer(aliases: DataFrame, departments: DataFrame, root: str, settings: Settings = DEFAULT_SETTINGS):
    """``foreachBatch`` function publishing the arriving files' rows."""

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if published(spark, root)["batch"] >= epoch:
            return
        base = SN.Snapshot.latest(spark, root)
        arrived = stored(newer_files(batch, base), "arrived-workbooks")
        if not arrived.isEmpty():
            publish_files(spark, arrived, aliases, departments, root, settings, base, {"batch": epoch})

    return run


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, row_count)`` of the seven published tables; all 0 before the first file."""
    version = SN.latest_version(spark, root)
    if version is not None:
        return SN.manifest_counts(spark, root, version)
    return spark.createDataFrame([(t,) for t in SNAPSHOT_TABLES], "table_name string").withColumn("row_count", F.lit(0).cast("long"))


def start_workbook_ingest(
    cell_files: DataFrame,
    aliases: DataFrame,
    departments: DataFrame,
    root: str,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over a stream of workbook cells (whole files per source file)."""
    w = cell_files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        ingest_batch_writer(aliases, departments, root, settings)
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
