"""Read stored tables with their fixed schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skywave import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_time_series(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a date-partitioned time-series table written by ``plans.storage``."""
    schema = schemas.with_at_date(schemas.TABLES[name])
    return spark.read.schema(schema).parquet(path)
