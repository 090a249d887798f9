"""Satellite passes in absolute time, and how near the satellite came in each.

A pass prediction names a weekday and two clock times.  The rise is on the first such
weekday from the poll's own UTC date on, the set is the first one after the rise, so a
pass lasts less than a day and both ends fall on whole minutes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywave.functions.clock import (MICROS_PER_DAY, MICROS_PER_HOUR, clock_of_day, unix_day,
                                     weekday_number, weekday_of_time)
from skywave.operators.ranges import valid_ranges

MICROS_PER_MINUTE = 60_000_000


def predicted_passes(passes: DataFrame) -> DataFrame:
    """(sat_name, rise_at, set_at) of every row with a satellite, a weekday and two usable
    clock texts; repeated rows stay."""
    day, rise, fall = weekday_number(F.col("p_day")), clock_of_day(F.col("p_rise_time")), clock_of_day(F.col("p_set_time"))
    rise_day = unix_day(F.col("at_time")) + F.pmod(day - weekday_of_time(F.col("at_time")), F.lit(7))
    rise_at = rise_day.cast("long") * MICROS_PER_DAY + rise
    return (passes.where(F.col("p_sat_name").isNotNull() & (day >= 0) & rise.isNotNull() & fall.isNotNull())
            .select(F.col("p_sat_name").alias("sat_name"), F.timestamp_micros(rise_at).alias("rise_at"),
                    F.timestamp_micros(rise_at + F.pmod(fall - rise, F.lit(MICROS_PER_DAY))).alias("set_at")))


def pass_calendar(passes: DataFrame) -> DataFrame:
    """Passes of each satellite, with predictions that overlap or touch merged into one.

    Predictions that share a rise always overlap, so they are combined before the window.
    It then sorts at most one row for each minute of the covered time, however many
    predictions a satellite has.
    """
    rises = predicted_passes(passes).groupBy("sat_name", "rise_at").agg(
        F.max("set_at").alias("set_at"), F.count(F.lit(1)).alias("predictions"))
    in_order = Window.partitionBy("sat_name").orderBy("rise_at")
    latest_set = F.max("set_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("rise_at") > latest_set, F.lit(True)).cast("int")
    return (rises.withColumn("starts", starts).withColumn("pass", F.sum("starts").over(in_order))
            .groupBy("sat_name", "pass")
            .agg(F.min("rise_at").alias("rise_at"), F.max("set_at").alias("set_at"),
                 F.sum("predictions").alias("predictions"))
            .drop("pass"))


def one_antenna_schedule(passes: DataFrame) -> DataFrame:
    """The most whole passes that one antenna can follow, each rising after the last one set.

    Always taking the pass that sets first leaves the most time for others.  Of passes that set
    in the same minute only the one that rises last can be of use, then the first by name; so
    the ordered walk, which can't be split, sees at most one row for each minute of the time
    covered, whatever the number of satellites and predictions.
    """
    best = F.max(F.struct("rise_at", F.col("sat_name"))).alias("latest")
    calendar = pass_calendar(passes)
    rises = calendar.groupBy("set_at", "rise_at").agg(F.min("sat_name").alias("sat_name"))
    minutes = rises.groupBy("set_at").agg(best).select("latest.rise_at", "set_at", "latest.sat_name")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free = None
        for batch in batches:
            taken = []
            for place, (rise, fall) in enumerate(zip(batch["rise_at"].cast(pa.int64()).to_pylist(),
                                                     batch["set_at"].cast(pa.int64()).to_pylist())):
                if free is None or rise > free:
                    taken.append(place)
                    free = fall
            yield batch.take(pa.array(taken, pa.int64()))

    return minutes.repartition(1).sortWithinPartitions("set_at").mapInArrow(follow, minutes.schema)


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR)


def closest_range_per_pass(passes: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count of range readings, smallest range and its earliest time in each predicted pass.

    Passes begin and end on whole minutes, so readings strictly inside one minute are in the
    same passes.  They are combined first, those exactly on the minute apart: a satellite
    brings at most 120 rows an hour to the join, which is by satellite and hour.
    """
    micros = F.unix_micros(F.col("at_time"))
    past = F.pmod(micros, F.lit(MICROS_PER_MINUTE))
    moment = micros - past + F.when(past > 0, F.lit(MICROS_PER_MINUTE // 2)).otherwise(0)
    readings = (valid_ranges(metrics).where(F.col("m_sat_name").isNotNull())
                .groupBy("m_sat_name", F.timestamp_micros(moment).alias("moment"))
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("range_km", "at_time")).alias("closest"))
                .withColumn("reading_hour", _hour(F.col("moment"))))
    hours = F.sequence(_hour(F.col("rise_at")), _hour(F.col("set_at")))
    up = predicted_passes(passes).distinct().withColumn("hour", F.explode(hours))
    during = ((F.col("sat_name") == F.col("m_sat_name")) & (F.col("hour") == F.col("reading_hour"))
              & F.col("moment").between(F.col("rise_at"), F.col("set_at")))
    return (up.join(readings, during, "left").groupBy("sat_name", "rise_at", "set_at")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), F.min("closest").alias("closest"))
            .select("sat_name", "rise_at", "set_at", "readings", F.col("closest.range_km").alias("min_range"),
                    F.col("closest.at_time").alias("closest_at")))
