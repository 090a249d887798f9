"""Hourly satellite range rollups and the closest satellite of each hour.

Plan shape: the ``m_name = 'Range'`` filter reaches the Parquet scan, the text
is typed by built-in expressions, and ``min`` aggregates partially on the map
side, so a hot satellite never concentrates raw rows in one task.  The
closest-per-hour step ranks the (hour, satellite) minima within each hour:
one more shuffle over already-aggregated rows (bounded by satellites per hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywave.functions.clock import hour_start
from skywave.functions.numbers import parse_range_km


def parse_range_readings(metrics: DataFrame, metric: str = "Range") -> DataFrame:
    """Each ``metric`` row with its numeric distance, or flagged invalid."""
    rng = parse_range_km(F.col("m_value"))
    return metrics.where(F.col("m_name") == metric).select(
        "at_time", "seq", "m_sat_name", "m_value", rng.alias("range_km"),
        rng.isNotNull().alias("valid"))


def valid_ranges(metrics: DataFrame) -> DataFrame:
    """(at_time, m_sat_name, range_km) of the valid Range readings."""
    return (metrics.where((F.col("m_name") == "Range") & F.col("m_value").isNotNull())
            .select("at_time", "m_sat_name", parse_range_km(F.col("m_value")).alias("range_km"))
            .where(F.col("range_km").isNotNull()))


def min_range_per_hour(metrics: DataFrame) -> DataFrame:
    """Smallest valid Range per satellite and UTC hour (empty hours give no row)."""
    return (valid_ranges(metrics)
            .groupBy(hour_start(F.col("at_time")).alias("time_bucket_1h"),
                     F.col("m_sat_name").alias("sat_name"))
            .agg(F.min("range_km").alias("min_range")))


def hourly_overall_min(metrics: DataFrame) -> DataFrame:
    """Smallest valid Range across all satellites per UTC hour."""
    return (valid_ranges(metrics)
            .groupBy(hour_start(F.col("at_time")).alias("time_bucket_1h"))
            .agg(F.min("range_km").alias("c_range")))


def closest_from_rollup(rollup: DataFrame) -> DataFrame:
    """Keep every satellite whose hourly minimum equals the hour's smallest (ties kept).

    Expressed as ``rank() == 1`` per hour rather than a self-join: the window
    runs over the small rollup and plans as a group limit.
    """
    w = Window.partitionBy("time_bucket_1h").orderBy(F.col("min_range").asc())
    return (rollup.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def closest_satellite_per_hour(metrics: DataFrame) -> DataFrame:
    """For each UTC hour the satellite(s) that came nearest, newest hour first."""
    return (closest_from_rollup(min_range_per_hour(metrics))
            .orderBy(F.col("time_bucket_1h").desc(), F.col("sat_name").asc_nulls_last()))


def ordered_report(rollup: DataFrame) -> DataFrame:
    """The rollup as users read it, numbered: newest hour first, then satellite."""
    from skywave.functions.clock import day_start
    from skywave.operators.ordering import number_rows
    return number_rows(rollup, [F.col("time_bucket_1h").desc(), F.col("sat_name").asc_nulls_last()],
                       bucket=day_start(F.col("time_bucket_1h")), bucket_desc=True,
                       position="pos", start=1).select(
        "pos", "time_bucket_1h", "sat_name", "min_range")
