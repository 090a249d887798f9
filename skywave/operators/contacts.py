"""What spots say about contacts: the activation behind a spot, and pairs of stations that
heard each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywave.functions.clock import hour_start

SECOND, HOUR = 1_000_000, 3_600  # microseconds, seconds


def spot_activations(spots: DataFrame, onair: DataFrame,
                     max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Every spot with the transmitting station's latest on-the-air report before it was
    heard, at most ``max_age`` old.

    The reports that matter are found once for each station and second with a spot, and then
    joined to the spots: the last one before that second, and those within it.  Seconds are put in
    order per station and hour, at most 3,600 rows; so that no order spans more than an hour, the
    last report of an hour is repeated at the start of the following ones until the next hour with
    a report.  Spots are spread by station and second, so neither a busy station nor spots
    without a call fill one task.
    """
    age = max_age // dt.timedelta(microseconds=1)
    micros = F.unix_micros(F.col("at_time"))
    second, hour = F.floor(F.col("time") / SECOND), F.floor(F.col("second") / HOUR)
    reports = (onair.where(F.col("call").isNotNull()).groupBy(F.col("call").alias("txcall"), "at_time")
               .agg(F.max("ext").alias("ext")).withColumn("time", micros)
               .groupBy("txcall", second.alias("second"))
               .agg(F.array_sort(F.collect_list(F.struct("time", F.col("at_time").alias("report_at"), "ext"))).alias("within"))
               .withColumns({"hour": hour, "last": F.element_at("within", -1)}))
    of_hour = reports.groupBy("txcall", "hour").agg(F.max_by("last", "second").alias("last"))
    next_hour = F.lead("hour").over(Window.partitionBy("txcall").orderBy("hour"))
    until = F.least(next_hour, F.floor((F.col("last.time") + age) / (SECOND * HOUR)))
    carried = (of_hour.withColumn("until", until).where("until > hour")
               .select("txcall", "last", F.explode(F.sequence(F.col("hour") + 1, F.col("until"))).alias("hour")))

    heard = (spots.withColumn("time", micros - F.coalesce("age_s", F.lit(0)).cast("long") * SECOND)
             .select("at_time", "seq", "txcall", "rxcall", "hz", "time", second.alias("second")))
    seconds = heard.where("txcall is not null").select("txcall", "second").distinct().withColumns(
        {"hour": hour, "heard": F.lit(True)})
    # What an hour takes over from earlier ones stands before its first second.
    events = seconds.unionByName(reports, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    merged = events.groupBy("txcall", "hour", "second").agg(
        F.max("heard").alias("heard"), F.first("within", ignorenulls=True).alias("within"), F.max("last").alias("last"))
    earlier = Window.partitionBy("txcall", "hour").orderBy(F.col("second").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    known = (merged.withColumn("before", F.last("last", ignorenulls=True).over(earlier)).where("heard")
             .select("txcall", "second", "within", "before"))

    so_far = F.filter("within", lambda r: r["time"] <= F.col("time"))
    report = F.coalesce(F.try_element_at(so_far, F.lit(-1)), F.col("before"))
    found = heard.join(known, ["txcall", "second"], "left").withColumn("report", report)
    fresh = F.col("time") - F.col("report.time") <= age
    return found.select("at_time", "seq", "txcall", "rxcall", "hz", F.timestamp_micros("time").alias("heard_at"),
                        F.when(fresh, F.col("report.report_at")).alias("report_at"),
                        F.when(fresh, F.col("report.ext")).alias("ext"))


def reciprocal_paths(spots: DataFrame) -> DataFrame:
    """Pairs of stations that heard each other in the same UTC hour and megahertz.

    Both directions are counted in one grouping by the unordered pair, so no join is needed
    and counts combine on the map side.
    """
    a, b = F.least("txcall", "rxcall"), F.greatest("txcall", "rxcall")
    a_hears, b_hears = F.col("rxcall") == F.col("station_a"), F.col("rxcall") == F.col("station_b")
    return (spots.where(F.col("hz").isNotNull() & (F.col("txcall") != F.col("rxcall")))
            .select(hour_start(F.col("at_time")).alias("time_bucket_1h"), F.floor(F.col("hz") / 1_000_000).alias("mhz"),
                    a.alias("station_a"), b.alias("station_b"), "rxcall", "snr")
            .groupBy("time_bucket_1h", "mhz", "station_a", "station_b")
            .agg(F.count_if(a_hears).alias("a_heard_b"), F.count_if(b_hears).alias("b_heard_a"),
                 F.max(F.when(a_hears, F.col("snr"))).alias("a_best_snr"),
                 F.max(F.when(b_hears, F.col("snr"))).alias("b_best_snr"))
            .where("a_heard_b > 0 and b_heard_a > 0"))
