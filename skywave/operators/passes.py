"""Pass prediction timeline: clock texts as durations, weekday numbers and the
previous row's weekday within each poll snapshot.

A snapshot is (satellite, UTC minute on a 12-hour clock); it holds the lines of
one poll (two polls 12 hours apart share it), so its distinct rows are bounded
by reply size.  Identical rows are collapsed to one counted row before the
window, so a run of copies, however long, never sits in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywave.functions.clock import (clock_text_to_interval, minute_12h_text, weekday_number,
                                     weekday_of_time)
from skywave.operators.ordering import expand_counts

PASS_COLUMNS = ["client_addr", "server_addr", "at_time", "seq", "p_sat_name", "p_day",
                "p_rise_time", "p_rise_az", "p_set_time", "p_set_az", "p_up_duration"]


TIE_BREAK = ["p_day", "client_addr", "server_addr", "p_rise_time", "p_rise_az", "p_set_time",
             "p_set_az", "p_up_duration"]


def weekday_numbers(passes: DataFrame) -> DataFrame:
    """One row per distinct p_day (NULL included) with its number and row count."""
    return (passes.groupBy("p_day").agg(F.count(F.lit(1)).alias("n"))
            .select("p_day", weekday_number(F.col("p_day")).alias("dow"), "n"))


def clock_intervals(passes: DataFrame) -> DataFrame:
    """Rise and set clock texts as day-to-second intervals."""
    return passes.select("at_time", "seq", "p_sat_name", "p_rise_time", "p_set_time",
                         clock_text_to_interval(F.col("p_rise_time")).alias("c_rise_time"),
                         clock_text_to_interval(F.col("p_set_time")).alias("c_set_time"))


def filter_pass_snapshot(passes: DataFrame, sat_name: str, minute: str) -> DataFrame:
    """Rows of one satellite poll identified by its 'yyyy-MM-dd hh:mm' (12-hour) minute."""
    return (passes.where((F.col("p_sat_name") == sat_name)
                         & (minute_12h_text(F.col("at_time")) == minute))
            .select(*PASS_COLUMNS).orderBy("at_time", "seq"))


def _with_previous_weekday(passes: DataFrame) -> DataFrame:
    """Rows with ``dow_p_day``, ``lag_dow_p_day`` and ``_copy`` (0-based index among
    identical rows).

    The order (at_time, seq, then every other field) leaves only identical rows
    tied, so of a run of copies the first takes the previous distinct row's
    weekday and every later copy its own (its previous row is an identical copy).
    """
    dow = weekday_number(F.col("p_day"))
    snapshot = minute_12h_text(F.col("at_time"))
    counted = passes.groupBy(*passes.columns).agg(F.count(F.lit(1)).alias("_n"))
    # Rows tied on (at_time, seq) are ordered by their other fields, so the result
    # does not depend on the order in which a shuffle delivers them.
    w = Window.partitionBy("p_sat_name", "_snapshot").orderBy("at_time", "seq", *TIE_BREAK)
    distinct = (counted.withColumn("dow_p_day", dow).withColumn("_snapshot", snapshot)
                .withColumn("_lag", F.coalesce(F.lag("dow_p_day").over(w), F.col("dow_p_day")))
                .drop("_snapshot"))
    copies = expand_counts(distinct, "_n", "_copy")
    lag = F.when(F.col("_copy") == 0, F.col("_lag")).otherwise(F.col("dow_p_day"))
    return copies.withColumn("lag_dow_p_day", lag.cast("int")).drop("_lag", "_n")


def previous_pass_weekday(passes: DataFrame) -> DataFrame:
    """Each row with its weekday number and the previous row's within its snapshot."""
    return _with_previous_weekday(passes).select(
        "at_time", "seq", "p_sat_name", "p_day", "dow_p_day", "lag_dow_p_day")


def pass_timeline(passes: DataFrame, sat_name: str | None = None,
                  minute: str | None = None) -> DataFrame:
    """Durations, weekday numbers and previous weekday for every snapshot (or one)."""
    df = passes
    if sat_name is not None:
        df = df.where(F.col("p_sat_name") == sat_name)
    if minute is not None:
        df = df.where(minute_12h_text(F.col("at_time")) == minute)
    df = _with_previous_weekday(df.select(*PASS_COLUMNS))
    return df.select(
        "lag_dow_p_day",
        clock_text_to_interval(F.col("p_rise_time")).alias("c_rise_time"),
        clock_text_to_interval(F.col("p_set_time")).alias("c_set_time"),
        weekday_of_time(F.col("at_time")).alias("dow_at_time"),
        "dow_p_day",
        F.lit(0).alias("dow_mod"),
        *PASS_COLUMNS, "_copy").orderBy("at_time", "seq", *TIE_BREAK, "_copy").drop("_copy")
