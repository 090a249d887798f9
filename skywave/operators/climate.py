"""City temperatures beyond the single day: months built from stored daily summaries, readings
that stray from those around them, and the daily cycle."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywave.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR
from skywave.functions.numbers import round_half_away_div
from skywave.operators.temperature import fahrenheit_readings, tenths, time_weight_parts

SUMMARY = """time_bucket_1d timestamp, d_city string, n long, s long, lo long, hi long, area long, ft long, lt long,
             fv long, lv long, month date"""


def store_daily_summaries(dx: DataFrame, path: str) -> None:
    """Store one summary for each city and day: counts, extremes, the area under the line through
    the day's readings, and its first and last point.  The dates given replace those stored."""
    parts = time_weight_parts(fahrenheit_readings(dx, None, None))
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("time_bucket_1d") / MICROS_PER_DAY).cast("int")), "month")
    (parts.withColumn("month", month).repartition("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def monthly_city_temperature(spark: SparkSession, path: str) -> DataFrame:
    """Monthly statistics of each city from its stored daily summaries.

    The month's area is that of its days and of the lines between them, so the time-weighted
    mean equals the one taken from all readings.  A window holds at most 31 summaries.
    """
    days = spark.read.schema(SUMMARY).parquet(path)
    in_order = Window.partitionBy("month", "d_city").orderBy("time_bucket_1d")
    between = (F.lag("lv").over(in_order) + F.col("fv")) * (F.col("ft") - F.lag("lt").over(in_order))
    months = days.withColumn("between", F.coalesce(between, F.lit(0))).groupBy("month", "d_city").agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("count_m"), F.sum(F.col("area") + F.col("between")).alias("area"),
        (F.max("lt") - F.min("ft")).alias("span"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return months.select(
        F.timestamp_micros(F.unix_date("month").cast("long") * MICROS_PER_DAY).alias("month_start"), "d_city", "days", "count_m",
        tenths(round_half_away_div(F.col("area"), F.col("span") * 2)).alias("twa_temp"),
        tenths(F.col("lo")).alias("low_temp_f"), tenths(F.col("hi")).alias("high_temp_f"))


def middle_two(counts: np.ndarray) -> int:
    """Sum of the middle two places (twice the middle one) of a sorted list given as the number
    of entries at each place."""
    running = np.cumsum(counts)
    total = int(running[-1])
    return int(np.searchsorted(running, (total - 1) // 2, "right") + np.searchsorted(running, total // 2, "right"))


def moving_medians(times: np.ndarray, values: np.ndarray, numbers: np.ndarray, own: np.ndarray,
                   reach: int) -> Iterator[tuple[int, int, int, int]]:
    """(time, neighbours, median, spread) for each of the ``own`` times, from the readings up to
    ``reach`` around it.

    ``times`` are sorted.  Neighbours are kept as a count for each value while both ends of the
    reach move on, so the work for a time follows the range of the values, not their number.
    The median comes in half units of the values, the spread in quarters.
    """
    base, size = values.min(), int(values.max() - values.min()) + 1
    counts = np.zeros(size, np.int64)
    starts, ends = np.searchsorted(times, own - reach, "left"), np.searchsorted(times, own + reach, "right")
    first = last = 0
    for time, start, end in zip(own.tolist(), starts.tolist(), ends.tolist()):
        np.add.at(counts, values[last:end] - base, numbers[last:end])
        np.subtract.at(counts, values[first:start] - base, numbers[first:start])
        first, last = start, end
        median = middle_two(counts)
        away = np.abs(2 * np.arange(size) - median)
        spread = middle_two(np.bincount(away, counts).astype(np.int64))
        yield time, int(counts.sum()), median + 2 * int(base), spread


def stray_temperature_readings(dx: DataFrame, reach_days: int = 3, least: int = 5, times: int = 5) -> DataFrame:
    """Each Fahrenheit reading with the median and spread of the city's readings up to
    ``reach_days`` around it; it strays if there are at least ``least`` of them and it lies more
    than ``times`` the spread from their median.

    Equal readings of one instant are counted first.  A city's time is cut into pieces of
    ``reach_days``, each worked on with its surroundings by one task.
    """
    reach = reach_days * MICROS_PER_DAY
    readings = fahrenheit_readings(dx, None, None).withColumn("time", F.unix_micros("at_time"))
    points = readings.groupBy("d_city", "time", "v10").agg(F.count(F.lit(1)).alias("n"))
    piece = F.floor(F.col("time") / reach)
    around = points.withColumn("own", piece).withColumn("piece", F.explode(F.sequence(piece - 1, piece + 1)))
    result = pa.schema([("d_city", pa.string()), ("time", pa.int64()), ("neighbours", pa.int64()), ("median", pa.int64()),
                        ("spread", pa.int64())])

    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("time")
        at, own = (table[c].to_numpy() for c in ("time", "own"))
        mine = np.unique(at[own == table["piece"][0].as_py()])
        rows = list(moving_medians(at, table["v10"].to_numpy(), table["n"].to_numpy(), mine, reach)) if len(mine) else []
        columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
        return pa.Table.from_arrays([pa.array([table["d_city"][0].as_py()] * len(rows), pa.string()), *columns], schema=result)

    medians = around.groupBy("d_city", "piece").applyInArrow(judge, "d_city string, time long, neighbours long, median long, spread long")
    medians = medians.withColumnsRenamed({"d_city": "_city", "time": "_time"})
    away = F.abs(2 * F.col("v10") - F.col("median"))
    same = readings["d_city"].eqNullSafe(medians["_city"]) & (readings["time"] == medians["_time"])
    return readings.join(medians, same).select(
        "at_time", "seq", "d_city", tenths(F.col("v10")).alias("temp_f"), "neighbours",
        (F.col("median").cast("decimal(12,0)") / 20).cast("decimal(6,2)").alias("median_f"),
        (F.col("spread").cast("decimal(12,0)") / 40).cast("decimal(7,3)").alias("spread_f"),
        ((F.col("neighbours") >= least) & (2 * away > times * F.col("spread"))).alias("stray"))


def daily_temperature_cycle(dx: DataFrame, least_hours: int = 6) -> DataFrame:
    """The wave of one day's length that fits all readings of a city best, by least squares.

    The fit needs only sums over the readings, which combine before they are shuffled.
    Cities with readings in fewer than ``least_hours`` hours of the day are left out.
    """
    micros = F.pmod(F.unix_micros("at_time"), F.lit(MICROS_PER_DAY))
    angle = micros * (2 * math.pi / MICROS_PER_DAY)
    points = fahrenheit_readings(dx, None, None).select(
        "d_city", F.call_function("shiftleft", F.lit(1), F.floor(micros / MICROS_PER_HOUR).cast("int")).alias("hour"),
        (F.col("v10") / 10).alias("y"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    products = {a + b: F.sum(F.col(a) * F.col(b)) for a, b in ("cc", "ss", "cs", "cy", "sy")}
    sums = points.groupBy("d_city").agg(
        F.count(F.lit(1)).alias("readings"), F.bit_or("hour").alias("hours"),
        *(F.avg(x).alias(x) for x in "csy"), *(total.alias(name) for name, total in products.items()))
    sums = sums.where(F.bit_count("hours") >= least_hours)

    def about_means(name: str):
        return F.col(name) - F.col("readings") * F.col(name[0]) * F.col(name[1])

    cc, ss, cs, cy, sy = map(about_means, products)
    scale = cc * ss - cs * cs
    fitted = sums.select("*", ((cy * ss - sy * cs) / scale).alias("a"), ((sy * cc - cy * cs) / scale).alias("b"))
    swing, hour = F.hypot("a", "b"), F.pmod(F.atan2("b", "a") * (12 / math.pi), F.lit(24.0))
    return fitted.select("d_city", "readings", (F.col("y") - F.col("a") * F.col("c") - F.col("b") * F.col("s")).alias("mean_f"),
                         swing.alias("swing_f"), F.when(swing >= 0.001, F.when(hour < 24, hour).otherwise(0.0)).alias("peak_hour"))
