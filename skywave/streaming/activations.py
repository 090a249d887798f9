"""On-the-air reports and spots consumed as streams, to find the reports that nobody confirmed.

A report is confirmed by a spot of its station heard from the report's time to ``wait`` later.
Time is cut into slots of that length.  A spot in the report's own slot confirms it if it was heard
at or after the report, one in the next slot if at most ``wait`` after it; so the first and last time
heard in each slot are all that has to be kept of the spots, and they merge in any order.

Each micro-batch writes its own folder, which a replay replaces, and the checkpoints record which
files were read.  A restart resumes there, and rows may arrive in any order, however late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywave.operators.stations import heard_micros
from skywave.session import list_committed
from skywave.streaming.rollups import read_stream

KEPT = ["client_addr", "at_time", "seq", "call", "khz", "mode", "ext"]
REPORT = "client_addr string, at_time timestamp, seq long, call string, khz float, mode string, ext string"
HEARD = "station string, slot long, first long, last long, newest long"


def _micros(wait: dt.timedelta) -> int:
    return wait // dt.timedelta(microseconds=1)


def heard_slots(spots: DataFrame, wait: dt.timedelta) -> DataFrame:
    """First and last time that each station was heard in each slot, and the newest storage time."""
    return (spots.select(F.col("txcall").alias("station"), "at_time", heard_micros().alias("time"))
            .groupBy("station", F.floor(F.col("time") / _micros(wait)).alias("slot"))
            .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max(F.unix_micros("at_time")).alias("newest")))


def run_stream(spark: SparkSession, name: str, source: str, root: str, wait: dt.timedelta, available_now: bool = True):
    """Start (or resume) the stream of ``ontheair`` or ``livespots``; returns the query handle."""
    def store(batch: DataFrame, batch_id: int) -> None:
        kept = heard_slots(batch, wait) if name == "livespots" else batch.select(*KEPT)
        kept.write.mode("overwrite").parquet(f"{root}/{name}/micro_batch={batch_id}")

    writer = (read_stream(spark, source, name).writeStream.foreachBatch(store)
              .option("checkpointLocation", f"{root}/checkpoints/{name}"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    if not list_committed(spark, f"{root}/{name}", "micro_batch="):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}").drop("micro_batch")


def unheard(spark: SparkSession, root: str, wait: dt.timedelta) -> DataFrame:
    """Reports without a confirming spot.  Those whose wait isn't over when the newest spot was
    stored are undecided and left out; a report without a call is never confirmed."""
    width, time = _micros(wait), F.unix_micros("at_time")
    heard = _stored(spark, root, "livespots", HEARD)
    newest = heard.agg(F.max("newest")).first()[0]
    slots = heard.groupBy("station", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    reports = (_stored(spark, root, "ontheair", REPORT).where(time + width <= (newest if newest is not None else F.lit(None)))
               .withColumn("slot", F.floor(time / width)))
    same = slots.select(F.col("station").alias("call"), "slot", "last")
    following = slots.select(F.col("station").alias("call"), (F.col("slot") - 1).alias("slot"), "first")
    confirmed = F.coalesce(F.col("last") >= time, F.lit(False)) | F.coalesce(F.col("first") <= time + width, F.lit(False))
    return (reports.join(same, ["call", "slot"], "left").join(following, ["call", "slot"], "left")
            .where(~confirmed).select(*KEPT))
