"""Rollups kept current from a table read as a stream.

* Hourly minimum range: a watermarked tumbling-window aggregate in update
  mode.  Each micro-batch's changed rows are written to a change log keyed by
  batch id (a replayed batch overwrites its own partition), and the rollup is
  the newest change per (bucket, satellite).
* Daily temperature: the time-weighted mean needs readings in order, which a
  streaming aggregate cannot keep without holding every point in state.  Each
  micro-batch instead appends its readings to a date-partitioned store and
  recomputes only the (day, city) buckets it touched from that store, with
  the same skew-splitting batch operator.  The change log works as above.

Progress lives in the checkpoint folder; restarting with it resumes where the
last committed batch ended and gives the same final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skywave import schemas
from skywave.functions.clock import at_date
from skywave.operators.ranges import closest_from_rollup, valid_ranges
from skywave.operators.temperature import daily_stats, fahrenheit_readings
from skywave.plans.storage import read_series, write_time_series
from skywave.session import list_committed, list_subfolders

DEFAULT_LATENESS = "7 days"


def stream_path(folder: str, name: str) -> str:
    """Stream path of a landed table, whether it is one file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, path: str, name: str,
                max_files: int | None = None) -> DataFrame:
    """Table ``name`` read as a stream with its fixed schema.

    ``path`` is the table's folder or a pattern such as ``stream_path`` returns; every
    file in it belongs to the table, whatever its name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _write_changes(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_subfolders(spark, path, "batch_id="))


def _folded_upto(spark: SparkSession, path: str) -> int | None:
    done = sorted(int(n.split("=", 1)[1]) for n in list_committed(spark, f"{path}/_folded", "upto="))
    return done[-1] if done else None


def _collapse(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def read_changes(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Collapse a change log to the newest row per key.

    Reads the newest folded snapshot (if any) and only the batches after it.
    """
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    values = [f.name for f in schema.fields if f.name not in keys]
    ids = _batch_ids(spark, path)
    upto = _folded_upto(spark, path)
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(schema).parquet(f"{path}/_folded/upto={upto}")
                     .withColumn("batch_id", F.lit(upto).cast("long")))
    later = [i for i in ids if upto is None or i > upto]
    if later:
        parts.append(spark.read.schema(full).parquet(path)
                     .where(F.col("batch_id") > F.lit(-1 if upto is None else upto)))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _collapse(log, keys, values)


def fold_changes(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> int | None:
    """Write the collapsed log up to the newest batch as a snapshot ``_folded/upto=<id>``.

    Later reads start from it, so their cost no longer grows with the number of
    micro-batches.  Nothing is deleted; old batch folders stay until an
    operator removes them.  Returns the batch id folded up to.
    """
    ids = _batch_ids(spark, path)
    if not ids or ids[-1] == _folded_upto(spark, path):
        return _folded_upto(spark, path)
    upto = ids[-1]
    # Only batches up to ``upto`` may enter the snapshot.
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    prev = _folded_upto(spark, path)
    parts = []
    if prev is not None:
        parts.append(spark.read.schema(schema).parquet(f"{path}/_folded/upto={prev}")
                     .withColumn("batch_id", F.lit(prev).cast("long")))
    parts.append(spark.read.schema(full).parquet(path).where(
        (F.col("batch_id") > F.lit(-1 if prev is None else prev)) & (F.col("batch_id") <= upto)))
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [f.name for f in schema.fields if f.name not in keys]
    _collapse(log, keys, values).write.mode("errorifexists").parquet(f"{path}/_folded/upto={upto}")
    return upto


def min_range_stream(metrics_stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming hourly minimum valid Range per satellite."""
    return (valid_ranges(metrics_stream)
            .withWatermark("at_time", lateness)
            .groupBy(F.window("at_time", "1 hour").alias("w"), F.col("m_sat_name").alias("sat_name"))
            .agg(F.min("range_km").alias("min_range"))
            .select(F.col("w.start").alias("time_bucket_1h"), "sat_name", "min_range"))


def run_min_range_stream(spark: SparkSession, source: str, rollup_path: str, checkpoint: str,
                         lateness: str = DEFAULT_LATENESS, available_now: bool = True):
    """Start (or resume) the hourly minimum-range stream; returns the query handle."""
    stream = min_range_stream(read_stream(spark, source, "satellite_metrics"), lateness)
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: _write_changes(df, rollup_path, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def fold_min_range_rollup(spark: SparkSession, rollup_path: str) -> int | None:
    return fold_changes(spark, rollup_path, schemas.MIN_RANGE_ROLLUP, ["time_bucket_1h", "sat_name"])


def fold_daily_temperature_rollup(spark: SparkSession, rollup_path: str) -> int | None:
    return fold_changes(spark, rollup_path, schemas.DAILY_TEMPERATURE_ROLLUP,
                        ["time_bucket_1d", "d_city"])


def read_min_range_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    return read_changes(spark, rollup_path, schemas.MIN_RANGE_ROLLUP, ["time_bucket_1h", "sat_name"])


def read_closest_from_stream(spark: SparkSession, rollup_path: str) -> DataFrame:
    """Closest satellite per hour (ties kept) over the stream-kept rollup."""
    return closest_from_rollup(read_min_range_rollup(spark, rollup_path))


def _daily_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                 rollup_path: str, as_of, months: int) -> None:
    """Store a micro-batch of city readings, then recompute the buckets it touched."""
    write_time_series(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), store,
                      mode="overwrite", extra_partitions=["batch_id"])
    touched = (fahrenheit_readings(batch, as_of, months)
               .select("time_bucket_1d", "d_city").distinct())
    stored = read_series(spark, store, "dx_metrics")
    days = touched.select(at_date(F.col("time_bucket_1d")).alias("at_date")).distinct()
    # Semi-join on the partition column lets dynamic partition pruning skip other dates.
    rows = stored.join(days, "at_date", "left_semi")
    readings = fahrenheit_readings(rows, as_of, months)
    # NULL-safe match: readings without a city form their own group.
    cond = ((readings["time_bucket_1d"] == touched["time_bucket_1d"])
            & readings["d_city"].eqNullSafe(touched["d_city"]))
    _write_changes(daily_stats(readings.join(touched, cond, "left_semi")), rollup_path, batch_id)


def run_daily_temperature_stream(spark: SparkSession, source: str, store: str, rollup_path: str,
                                 checkpoint: str, as_of, months: int = 7,
                                 available_now: bool = True):
    """Start (or resume) the daily temperature stream; returns the query handle."""
    stream = read_stream(spark, source, "dx_metrics")
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: _daily_batch(spark, df, bid, store, rollup_path,
                                                         as_of, months)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_temperature_rollup(spark: SparkSession, rollup_path: str) -> DataFrame:
    return read_changes(spark, rollup_path, schemas.DAILY_TEMPERATURE_ROLLUP,
                        ["time_bucket_1d", "d_city"])
