"""Stations over time: operating sessions, how many were active in a month, and how far apart they
are in the network of who heard whom.  Calls are compared exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywave.functions.clock import MICROS_PER_DAY, at_date, hour_start
from skywave.session import fresh_subdir


def heard_micros():
    """When a spot was heard: its storage time less its age."""
    return F.unix_micros("at_time") - F.coalesce("age_s", F.lit(0)).cast("long") * 1_000_000


def station_sessions(spots: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Runs of each station's spots with at most ``gap`` between successive ones.

    Spots within one slot of that length always belong together, so only slots, of which a station
    has as many as its time has, are put in order.  Spots are combined per slot, receiver and
    megahertz before they meet their session.
    """
    width = gap // dt.timedelta(microseconds=1)
    heard = (spots.where(F.col("txcall").isNotNull())
             .select("txcall", "rxcall", F.floor(F.col("hz") / 1_000_000).alias("mhz"), heard_micros().alias("time"))
             .groupBy("txcall", F.floor(F.col("time") / width).alias("slot"), "rxcall", "mhz")
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("txcall").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > width, F.lit(True)).cast("int")
    slots = (heard.groupBy("txcall", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .withColumn("starts", starts).select("txcall", "slot", F.sum("starts").over(in_order).alias("session")))
    return (heard.join(slots, ["txcall", "slot"]).groupBy("txcall", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("spots"),
                 F.countDistinct("rxcall").alias("receivers"), F.countDistinct("mhz").alias("frequencies"))
            .select(F.col("txcall").alias("station"), F.timestamp_micros("first").alias("started_at"),
                    F.timestamp_micros("last").alias("ended_at"), "spots", "receivers", "frequencies"))


#: Registers of a sketch, as a power of two: standard error 0.8 %, at most 16 kB.
SKETCH_BITS = 14


def store_hourly_stations(spots: DataFrame, path: str) -> None:
    """Store a sketch of the transmitting and the receiving stations of each UTC hour and mode.
    The months given replace those stored."""
    hourly = spots.groupBy(hour_start(F.col("at_time")).alias("time_bucket_1h"), "s_mode").agg(
        F.hll_sketch_agg("txcall", SKETCH_BITS).alias("transmitters"),
        F.hll_sketch_agg("rxcall", SKETCH_BITS).alias("receivers"), F.count(F.lit(1)).alias("spots"))
    (hourly.withColumn("month", F.trunc(at_date(F.col("time_bucket_1h")), "month")).repartition("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def stations_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct stations of each month and mode from the stored hours alone."""
    hours = spark.read.schema("s_mode string, transmitters binary, receivers binary, spots long, month date").parquet(path)
    months = hours.groupBy("month", "s_mode").agg(
        F.hll_union_agg("transmitters").alias("transmitters"), F.hll_union_agg("receivers").alias("receivers"),
        F.sum("spots").alias("spots"))
    return months.select(
        F.timestamp_micros(F.unix_date("month").cast("long") * MICROS_PER_DAY).alias("month_start"), "s_mode",
        *(F.hll_sketch_estimate(c).alias(c) for c in ("transmitters", "receivers")),
        F.hll_sketch_estimate(F.hll_union("transmitters", "receivers")).alias("stations"), "spots")


def busiest_station(spots: DataFrame) -> str | None:
    """The transmitting station with the most spots; of several the first by name."""
    row = spots.where(F.col("txcall").isNotNull()).groupBy("txcall").count().orderBy(F.desc("count"), "txcall").first()
    return row and row["txcall"]


def station_hops(spots: DataFrame, start: str | None, workdir: str) -> DataFrame:
    """Fewest links from ``start`` to each station that a chain of spots joins to it.

    Every step follows the links of the stations found last and stores those that are new, under
    ``workdir``, so a step never repeats the ones before it.
    """
    spark = spots.sparkSession
    root = fresh_subdir(workdir, "station-hops")
    links = spots.select("txcall", "rxcall").where("txcall is not null and rxcall is not null").distinct()
    links.union(links.select("rxcall", "txcall")).distinct().write.parquet(f"{root}/links")
    links = spark.read.schema("txcall string, rxcall string").parquet(f"{root}/links")

    found = "station string, hops long"
    heard = spots.where((F.col("txcall") == start) | (F.col("rxcall") == start)).limit(1).count() if start is not None else 0
    spark.createDataFrame([(start, 0)] if heard else [], found).write.parquet(f"{root}/found/step=0")
    step = 0
    while True:
        known = spark.read.schema(found).parquet(f"{root}/found")
        last = known.where(F.col("hops") == step).select(F.col("station").alias("txcall"))
        new = links.join(last, "txcall", "left_semi").select(F.col("rxcall").alias("station")).distinct()
        new = new.join(known, "station", "left_anti")
        step += 1
        path = f"{root}/found/step={step}"
        new.select("station", F.lit(step).cast("long").alias("hops")).write.parquet(path)
        if spark.read.schema(found).parquet(path).isEmpty():
            return spark.read.schema(found).parquet(f"{root}/found").select("station", "hops")
