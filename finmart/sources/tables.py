"""Read the input tables of a data folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finmart.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` (a folder holding ``<name>.parquet``)."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, path).ledger_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    @classmethod
    def of(cls, spark: SparkSession, source: str | Tables) -> Tables:
        """The tables of a data folder; tables that are given as such stay as they are."""
        return source if isinstance(source, Tables) else cls(spark, source)
