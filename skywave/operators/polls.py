"""Polls and collectors: the lines of one satellite poll as one wide row, and the daily
health of each collector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywave.functions.clock import at_date, bucket_start
from skywave.functions.numbers import parse_range_km

# Output column of each metric name.
METRIC_COLUMNS = {
    "alt": "Alt", "az": "Az", "range": "Range", "rate": "Rate",
    "doppler_144mhz": "144MHzDoppler", "doppler_440mhz": "440MHzDoppler",
    "doppler_1_3ghz": "1.3GHzDoppler", "doppler_10ghz": "10GHzDoppler",
    "next_rise_in": "NextRiseIn", "next_set_in": "NextSetIn",
}

# Output column that counts the rows of each series.
SERIES_COLUMNS = {
    "satellite_metrics": "satellite_rows", "satellite_pass_predictions": "pass_rows",
    "dx_metrics": "city_rows", "livespots": "spot_rows", "ontheair": "ontheair_rows",
}


def satellite_poll_snapshots(metrics: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """One row per poll with its metrics side by side.

    A poll ends where a collector stores nothing of a satellite for ``pause_seconds``.  Rows
    in one slice of that length can't be that far apart, so each slice is combined first,
    on the map side; the window that finds the pauses sees one row per slice.  Of several
    values of a metric the latest counts, then the highest seq, then the greatest text.
    """
    keys = ["client_addr", "server_addr", "m_sat_name"]
    pause = pause_seconds * 1_000_000
    value = F.struct("at_time", "seq", "m_value")
    slices = metrics.groupBy(*keys, bucket_start(F.col("at_time"), pause).alias("slice")).agg(
        F.min("at_time").alias("first_at"), F.max("at_time").alias("last_at"), F.count(F.lit(1)).alias("n"),
        *(F.max(F.when((F.col("m_name") == name) & F.col("m_value").isNotNull(), value)).alias(column)
          for column, name in METRIC_COLUMNS.items()))
    in_order = Window.partitionBy(*keys).orderBy("slice")
    silence = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    polls = (slices.withColumn("starts", F.coalesce(silence >= pause, F.lit(True)).cast("int"))
             .withColumn("poll", F.sum("starts").over(in_order))
             .groupBy(*keys, "poll")
             .agg(F.min("first_at").alias("poll_at"), F.sum("n").alias("n"),
                  *(F.max(column)["m_value"].alias(column) for column in METRIC_COLUMNS)))
    columns = list(METRIC_COLUMNS)
    after_range = columns.index("range") + 1
    return polls.select("client_addr", "server_addr", F.col("m_sat_name").alias("sat_name"), "poll_at", "n",
                        *columns[:after_range], parse_range_km(F.col("range")).alias("range_km"),
                        *columns[after_range:])


def collector_daily_health(series: dict[str, DataFrame], slice_seconds: int = 300) -> DataFrame:
    """Rows of each series, first and last row and longest silence per UTC date and collector.

    Rows of one instant are counted first.  Silences are measured inside short slices, then
    between neighbouring slices, so a busy collector's day is spread over many tasks.
    ``slice_seconds`` must divide a day.
    """
    def total(column: str) -> Column:
        return F.sum(column).alias(column)

    counts = list(SERIES_COLUMNS.values())
    rows = None
    for name, column in SERIES_COLUMNS.items():
        own = series[name].select("client_addr", "at_time", F.lit(column).alias("series"))
        rows = own if rows is None else rows.union(own)
    moments = rows.groupBy("client_addr", "at_time").agg(
        *(F.count_if(F.col("series") == column).alias(column) for column in counts))

    moments = moments.withColumn("slice", bucket_start(F.col("at_time"), slice_seconds * 1_000_000))
    inside = Window.partitionBy("client_addr", "slice").orderBy("at_time")
    micros = F.unix_micros(F.col("at_time"))
    slices = (moments.withColumn("silence", micros - F.lag(micros).over(inside))
              .groupBy("client_addr", "slice")
              .agg(*map(total, counts), F.min("at_time").alias("first_at"), F.max("at_time").alias("last_at"),
                   F.max("silence").alias("silence"))
              .withColumn("at_date", at_date(F.col("slice"))))
    between = Window.partitionBy("at_date", "client_addr").orderBy("slice")
    before = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(between))
    longest = F.max(F.greatest("silence", "before"))
    return (slices.withColumn("before", before).groupBy("at_date", "client_addr")
            .agg(*map(total, counts), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                 F.floor(F.coalesce(longest, F.lit(0)) / 1_000_000).alias("longest_silence_s")))
