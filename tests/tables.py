"""Write small hand-made input tables into a folder laid out like a data folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from finmart.schemas import INPUT_SCHEMAS


def write_tables(spark: SparkSession, folder: str, **rows) -> str:
    """Every input table under ``folder``; tables not given are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
