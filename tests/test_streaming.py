"""Streams give the batch results after all input has arrived, across a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from finmart.plans.snapshots import ingest_cells
from finmart.schemas import INPUT_SCHEMAS, SNAPSHOT_TABLES
from finmart.sources.tables import Tables
from finmart.streaming import workbooks as SW


def _feed_in_two_runs(spark, df, order, src, schema, start):
    """Write rows before the median of ``order``, run; write the rest, run again from the checkpoint."""
    mid = df.agg(F.percentile_approx(order, 0.5)).first()[0]
    df.where(order < mid).write.parquet(f"{src}/a")
    start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")).awaitTermination()
    df.where(order >= mid).write.parquet(f"{src}/b")
    start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")).awaitTermination()


def test_workbook_stream_equals_batch_ingest(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    base = str(tmp_path)
    cells = t.sheet_cells

    def start(stream):
        return SW.start_workbook_ingest(stream, t.dept_aliases, t.departments, f"{base}/out", f"{base}/ck")

    paths = [r["path"] for r in cells.select("path").distinct().collect()]
    first = paths[: len(paths) // 2]
    cells.where(F.col("path").isin(first)).repartition("path").write.parquet(f"{base}/src/a")
    start(spark.readStream.schema(INPUT_SCHEMAS["sheet_cells"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/src/*")).awaitTermination()
    cells.where(~F.col("path").isin(first)).repartition("path").write.parquet(f"{base}/src/b")
    start(spark.readStream.schema(INPUT_SCHEMAS["sheet_cells"]).option("maxFilesPerTrigger", 1).parquet(f"{base}/src/*")).awaitTermination()
    streamed = {r["table_name"]: r["row_count"] for r in SW.table_counts(spark, f"{base}/out").collect()}
    batch = {r["table_name"]: r["row_count"] for r in ingest_cells(spark, cells, t.dept_aliases, t.departments, f"{base}/batch").collect()}
    assert set(streamed) == set(SNAPSHOT_TABLES)
    assert streamed == batch
