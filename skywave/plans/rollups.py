"""Stored rollups and their upkeep: refresh of a trailing window, backfill,
late-row status and reads with a live tail.

A rollup store holds its buckets partitioned by month; even an hourly rollup has only some
ten thousand rows a month.  A refresh writes only the months of its window: recomputed buckets
replace the stored ones, other buckets of these months are carried over, and buckets that lost
all their rows disappear.  Spark replaces the months when all new files are complete.

Three small logs lie beside the buckets.  ``refreshed`` records up to where the store has been
filled without a gap; live reads start there.  ``touched`` records which buckets got rows
with each delivery, and ``recomputed`` which of them were computed since, so that late rows cost
only the buckets that they fall into (``refresh_touched``).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from skywave import schemas
from skywave.functions.clock import at_date, bucket_start, ceil_to, floor_to, months_before, ts_lit, utc
from skywave.operators.ranges import min_range_per_hour
from skywave.operators.temperature import daily_stats, fahrenheit_readings
from skywave.plans.storage import time_range
from skywave.session import list_committed, list_subfolders

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class Rollup:
    """How one rollup is computed: its bucket width, bucket column, the (column, name) of the
    readings that it takes, builder and, where it doesn't cover all history, the oldest time it
    looks back to."""

    def __init__(self, name, width, bucket_col, source, schema, build, oldest=None):
        self.name, self.width, self.bucket_col, self.source, self.schema, self.build, self.oldest = (
            name, width, bucket_col, source, schema, build, oldest)

    def touched_by(self, rows: DataFrame) -> DataFrame:
        """``rows`` that belong to this rollup, valid or not, with their ``bucket_start``."""
        column, name = self.source
        width = self.width // dt.timedelta(microseconds=1)
        return rows.where(F.col(column) == name).withColumn("bucket_start", bucket_start(F.col("at_time"), width))


def _build_min_range(raw: DataFrame, as_of) -> DataFrame:
    return min_range_per_hour(raw)


def _build_daily(raw: DataFrame, as_of, months: int = 7) -> DataFrame:
    return daily_stats(fahrenheit_readings(raw, as_of, months))


def _oldest_reading(as_of, months: int = 7) -> dt.datetime:
    return months_before(as_of, months)


MIN_RANGE = Rollup("satellite_min_range_per_hour", HOUR, "time_bucket_1h", ("m_name", "Range"),
                   schemas.MIN_RANGE_ROLLUP, _build_min_range)
DAILY_TEMPERATURE = Rollup("dx_metrics_city_avg_temp_f_per_day", DAY, "time_bucket_1d", ("d_name", "DX_WxTemp"),
                           schemas.DAILY_TEMPERATURE_ROLLUP, _build_daily, _oldest_reading)


def refresh_window(as_of, width: dt.timedelta, start_offset: dt.timedelta | None,
                   end_offset: dt.timedelta) -> tuple[dt.datetime | None, dt.datetime]:
    """Buckets wholly inside [as_of - start_offset, as_of - end_offset): the start is
    rounded up and the end down to bucket edges.  No start offset means all history."""
    end = floor_to(utc(as_of) - end_offset, width)
    start = None if start_offset is None else ceil_to(utc(as_of) - start_offset, width)
    return start, end


def _read_months(spark: SparkSession, path: str, rollup: Rollup) -> DataFrame:
    """Stored rows with ``bucket_month``, among them one empty row for each written month."""
    schema = StructType(rollup.schema.fields + [StructField("bucket_month", DateType())])
    if not list_subfolders(spark, f"{path}/buckets", "bucket_month="):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/buckets")


def read_rollup(spark: SparkSession, path: str, rollup: Rollup) -> DataFrame:
    """The stored buckets (none when there is no store yet)."""
    return _read_months(spark, path, rollup).where(F.col(rollup.bucket_col).isNotNull()).drop("bucket_month")


def refreshed_to(spark: SparkSession, path: str) -> dt.datetime | None:
    """The time up to which the store has been filled without a gap."""
    if not list_committed(spark, f"{path}/refreshed", "run="):
        return None
    micros = spark.read.schema("edge long, run long").parquet(f"{path}/refreshed").agg(F.max("edge")).first()[0]
    return _instant(micros)


def _instant(micros: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=micros)


def _in_buckets(col, start, end):
    cond = col < ts_lit(end)
    if start is not None:
        cond = cond & (col >= ts_lit(start))
    return cond


def recompute(raw: DataFrame, rollup: Rollup, start, end, as_of, **params) -> DataFrame:
    """Rollup rows for buckets in [start, end) from all current raw rows in that range."""
    rows = time_range(raw, start, end)
    return rollup.build(rows, as_of, **params).where(
        _in_buckets(F.col(rollup.bucket_col), start, end))


def refresh(spark: SparkSession, raw: DataFrame, path: str, rollup: Rollup, as_of,
            start_offset: dt.timedelta | None = dt.timedelta(days=7),
            end_offset: dt.timedelta = DAY, **params) -> DataFrame:
    """Recompute the window's buckets and keep every other stored bucket.  Returns the
    window's rows as stored."""
    start, end = refresh_window(as_of, rollup.width, start_offset, end_offset)
    return _store_window(spark, raw, path, rollup, start, end, as_of, **params)


def backfill(spark: SparkSession, raw: DataFrame, path: str, rollup: Rollup, as_of,
             end_offset: dt.timedelta = DAY, **params) -> DataFrame:
    """Fill every bucket before ``as_of - end_offset`` (rounded down) that the rollup
    looks back to; older stored buckets stay.  Returns the buckets filled."""
    _, end = refresh_window(as_of, rollup.width, None, end_offset)
    start = None if rollup.oldest is None else floor_to(rollup.oldest(utc(as_of), **params), rollup.width)
    return _store_window(spark, raw, path, rollup, start, end, as_of, **params)


def log_arrivals(rows: DataFrame, path: str, rollup: Rollup) -> None:
    """Note the buckets that newly delivered ``rows`` fall into."""
    buckets = rollup.touched_by(rows).select(F.unix_micros("bucket_start").alias("bucket")).distinct()
    buckets.coalesce(1).write.parquet(f"{path}/touched/run={time.time_ns()}")


def _read_log(spark: SparkSession, path: str, log: str, start, end) -> DataFrame:
    """(bucket, run): the newest run in which each bucket of [start, end) was logged."""
    schema = "bucket long, run long"
    if not list_committed(spark, f"{path}/{log}", "run="):
        return spark.createDataFrame([], schema)
    inside = _in_buckets(F.timestamp_micros("bucket"), start, end)
    return (spark.read.schema(schema).parquet(f"{path}/{log}").where(inside)
            .groupBy("bucket").agg(F.max("run").alias("run")))


def due_buckets(spark: SparkSession, path: str, start, end) -> list[int]:
    """Buckets of [start, end), in microseconds, with rows that came after they were last
    computed.  There are at most as many as the window has buckets."""
    touched = _read_log(spark, path, "touched", start, end)
    done = _read_log(spark, path, "recomputed", start, end).withColumnRenamed("run", "done")
    late = touched.join(done, "bucket", "left").where("done is null or done < run")
    return sorted(r.bucket for r in late.select("bucket").collect())


def refresh_touched(spark: SparkSession, raw: DataFrame, path: str, rollup: Rollup, as_of,
                    start_offset: dt.timedelta = dt.timedelta(days=7), end_offset: dt.timedelta = DAY,
                    **params) -> list[int]:
    """Recompute those buckets of the window that got rows since they were last computed, as
    ``log_arrivals`` noted; the result equals a full refresh.  Returns them, in microseconds.

    Buckets younger than the window stay noted until a later refresh reaches them.
    """
    start, end = refresh_window(as_of, rollup.width, start_offset, end_offset)
    due = due_buckets(spark, path, start, end)
    if due:
        _store_window(spark, raw, path, rollup, start, end, as_of, due, **params)
    return due


def _store_window(spark: SparkSession, raw: DataFrame, path: str, rollup: Rollup, start, end,
                  as_of, due: list[int] | None = None, **params) -> DataFrame:
    """Compute the buckets of [start, end), or only the ``due`` ones, and store them."""
    run = time.time_ns()
    bucket = F.col(rollup.bucket_col)
    window = _in_buckets(bucket, start, end)
    if due is not None:
        width = rollup.width // dt.timedelta(microseconds=1)
        window = window & F.unix_micros(bucket).isin(due)
        raw = time_range(raw, _instant(due[0]), _instant(due[-1] + width))
        raw = raw.where(F.unix_micros(bucket_start(F.col("at_time"), width)).isin(due))
    month = F.trunc(at_date(bucket), "month").alias("bucket_month")
    fresh = recompute(raw, rollup, start, end, as_of, **params).select(*rollup.schema.names, month)
    stored = _read_months(spark, path, rollup)
    months = F.col("bucket_month") <= F.lit((end - dt.timedelta(microseconds=1)).date())
    if start is not None:
        months = months & (F.col("bucket_month") >= F.lit(start.date().replace(day=1)))
    stored = stored.where(months)
    kept = stored.where(~window)
    # One empty row for each month makes sure that a month left without buckets is replaced too.
    written = stored.select("bucket_month").union(fresh.select("bucket_month")).distinct()
    empty = written.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in rollup.schema.fields), "bucket_month")
    (kept.unionByName(fresh).unionByName(empty).repartition("bucket_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket_month").parquet(f"{path}/buckets"))

    logged = _read_log(spark, path, "touched", start, end).select("bucket")
    (logged if due is None else logged.where(F.col("bucket").isin(due))).coalesce(1).write.parquet(
        f"{path}/recomputed/run={run}")
    edge = refreshed_to(spark, path)
    if due is None and (start is None or edge is None or start <= edge):
        micros = (end - EPOCH) // dt.timedelta(microseconds=1)
        (spark.range(1).select(F.lit(micros).cast("long").alias("edge")).coalesce(1)
         .write.parquet(f"{path}/refreshed/run={run}"))
    return read_rollup(spark, path, rollup).where(window)


def late_row_status(metrics: DataFrame, dx: DataFrame, as_of,
                    start_offset: dt.timedelta = dt.timedelta(days=7),
                    end_offset: dt.timedelta = DAY) -> DataFrame:
    """Buckets touched by the rows, each 'due', 'expired' or 'pending' for the
    next refresh at ``as_of``, with its row count."""
    def classify(df, rollup):
        start, end = refresh_window(as_of, rollup.width, start_offset, end_offset)
        b = F.col("bucket_start")
        status = (F.when(b < ts_lit(start), "expired").when(b >= ts_lit(end), "pending")
                  .otherwise("due"))
        return (rollup.touched_by(df).groupBy("bucket_start").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(rollup_name(rollup)).alias("rollup"), "bucket_start",
                        status.alias("status"), "n"))
    return classify(metrics, MIN_RANGE).unionByName(classify(dx, DAILY_TEMPERATURE))


def rollup_name(rollup: Rollup) -> str:
    return "hourly" if rollup is MIN_RANGE else "daily"


def read_with_tail(spark: SparkSession, raw: DataFrame, path: str, include_tail: bool = False) -> DataFrame:
    """Stored hourly buckets, plus (optionally) a live aggregate of the rows from the
    time on up to which the store was filled."""
    edge = refreshed_to(spark, path)
    stored = read_rollup(spark, path, MIN_RANGE)
    if edge is not None:
        stored = stored.where(F.col("time_bucket_1h") < ts_lit(edge))
    if not include_tail:
        return stored
    return stored.unionByName(min_range_per_hour(time_range(raw, edge, None)))
