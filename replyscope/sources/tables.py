"""Landed Parquet tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replyscope.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A pattern that matches the table alone. File streams take a single file only as a pattern."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read one landed table with the schema its files carry.

    The files' own schema is kept so that schema checks can see a missing
    or retyped column (a declared schema would read a missing column as
    nulls).  ``declared=True`` applies the declared schema instead, as
    streaming sources require.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if declared and schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).score_log``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
