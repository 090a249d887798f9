"""Date-partitioned time-series tables and their compaction.

Every series is stored as Parquet partitioned by ``at_date`` (the UTC date of
``at_time``), so a time-range read names both an ``at_date`` and an ``at_time``
bound: the first prunes folders, the second reaches the Parquet reader.

Compaction rewrites date partitions grouped by the segment key and newest first within each
key, zstd-compressed.  Tables that get deliveries and are compacted again and again belong
in a ``plans.store``, which uses the same files.  Only one writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skywave import schemas
from skywave.functions.clock import at_date, ts_lit, utc
from skywave.operators.quality import guard_envelope

# Rows per output file; keeps files large enough to scan well and small enough to split.
MAX_RECORDS_PER_FILE = 5_000_000


def with_partition_date(df: DataFrame) -> DataFrame:
    return df if "at_date" in df.columns else df.withColumn("at_date", at_date(F.col("at_time")))


def write_time_series(df: DataFrame, path: str, mode: str = "append",
                      extra_partitions: list[str] | None = None, cluster: bool = True) -> None:
    """Append (or overwrite) rows into ``path`` partitioned by ``at_date``.

    With ``cluster`` the rows are range-partitioned on (at_date, at_time) first:
    each task then writes a contiguous run of dates, so a date becomes a few
    large time-ordered files instead of one small file per task, and a hot date
    is still split across tasks by the sampled range bounds.  Rows with a NULL
    envelope column fail the write before anything commits.
    """
    out = guard_envelope(with_partition_date(df))
    if cluster:
        # An explicit count keeps small inputs spread: most of the time goes into opening files.
        out = out.repartitionByRange(write_tasks(out), "at_date", "at_time", "seq")
    parts = ["at_date"] + (extra_partitions or [])
    overwrite = "dynamic" if extra_partitions else "static"
    (out.write.mode(mode).option("partitionOverwriteMode", overwrite)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .option("compression", "zstd")
     .partitionBy(*parts).parquet(path))


@contextmanager
def compact_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write times as Parquet's own 8-byte timestamps: they take less time and space than Spark's
    usual 12-byte ones, and filters on them skip parts of a file."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_tasks(df: DataFrame) -> int:
    """Tasks that write a partitioned table."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_series(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored series with its fixed schema plus ``at_date``."""
    schema = schemas.with_at_date(schemas.TABLES[name])
    return spark.read.schema(schema).parquet(path)


def time_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """``start <= at_time < end``; on partitioned data the matching ``at_date``
    bounds prune folders as well."""
    if start is not None:
        df = df.where(F.col("at_time") >= ts_lit(start))
        if "at_date" in df.columns:
            df = df.where(F.col("at_date") >= F.lit(utc(start).date()))
    if end is not None:
        df = df.where(F.col("at_time") < ts_lit(end))
        if "at_date" in df.columns:
            df = df.where(F.col("at_date") <= F.lit((utc(end) - dt.timedelta(microseconds=1)).date()))
    return df


def read_time_range(spark: SparkSession, path: str, name: str, start=None, end=None) -> DataFrame:
    """Rows of a stored series with ``start <= at_time < end``, reading only the
    overlapping dates."""
    return time_range(read_series(spark, path, name), start, end)


def partition_counts(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows per stored ``at_date``."""
    return read_series(spark, path, name).groupBy("at_date").agg(F.count(F.lit(1)).alias("n"))


def time_partitioned_write(spark: SparkSession, df: DataFrame, path: str, name: str) -> DataFrame:
    """Write a series partitioned by UTC date and report rows stored per date."""
    cols = [f.name for f in schemas.TABLES[name].fields]
    write_time_series(df.select(*cols), path)
    return partition_counts(spark, path, name)


def segment_layout(df: DataFrame, segment_key: str) -> DataFrame:
    """Range-partition by (date, segment) and sort newest first within each segment.

    Range partitioning on the pair splits a hot date across tasks by segment;
    a single hot segment is split by the sampler's bounds on ``at_time`` and ``seq``.
    """
    newest_first = [F.col("at_time").desc()] if "at_time" in df.columns else []
    order = [F.col("at_date"), F.col(segment_key).asc_nulls_last(), *newest_first,
             *(F.col(c) for c in df.columns if c == "seq")]
    return df.repartitionByRange(write_tasks(df), *order).sortWithinPartitions(*order)


def write_folder(df: DataFrame, path: str) -> None:
    """Write rows as they are laid out, replacing exactly the dates that they have."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("at_date").parquet(path))


def compact_segments(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rewrite every date of a stored series in segment order and return the table.

    The rows are written once, straight over their own partitions: Spark keeps the new
    files aside until all are complete and only then replaces the old ones.
    """
    _, segment_key = schemas.TIME_SERIES[name]
    write_folder(segment_layout(read_series(spark, path, name), segment_key), path)
    return read_series(spark, path, name)


def last_aged_date(as_of, age: dt.timedelta) -> dt.date:
    """The newest date whose end (next midnight) is at or before ``as_of - age``."""
    return (utc(as_of) - age - dt.timedelta(days=1)).date()


def reset_table(spark: SparkSession, name: str, schema: StructType,
                dependents: list[str] | None = None) -> DataFrame:
    """Drop a table (and the listed dependents) if present and recreate it empty.

    Tables are managed by the catalog, so dropping one drops its rows too.  Dependents
    are dropped first, as a cascading drop would.
    """
    for dep in dependents or []:
        spark.sql(f"DROP VIEW IF EXISTS {dep}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([], schema).write.saveAsTable(name)
    return spark.table(name)
