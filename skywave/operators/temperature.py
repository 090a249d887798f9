"""Daily city temperature statistics, including the time-weighted mean.

The time-weighted mean is the area under straight lines between consecutive
readings (in ``(at_time, seq)`` order) divided by the first-to-last span.  The
area is additive over consecutive runs of readings, so it is computed in two
steps that split hot groups:

1. readings are cut into short time slices per (day, city); a window sorts
   each slice and sums its inner trapezoids, keeping the slice's first and last
   point (a hot city-day is spread over many tasks);
2. the slice summaries (few per group) are ordered per (day, city) and the
   trapezoid between neighbouring slices is added.

Arithmetic is exact: values are integer tenths and times integer microseconds,
so area2 fits 64 bits for a day and rounding is done once, half away from zero.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywave.functions.clock import MICROS_PER_HOUR, day_start, months_before, ts_lit, utc
from skywave.functions.numbers import TEMPERATURE_TYPE, parse_temperature_f, round_half_away_div

DEFAULT_SLICE_SECONDS = 300


def parse_temperature_readings(dx: DataFrame, key: str = "DX_WxTemp") -> DataFrame:
    """Each ``key`` reading with ``is_fahrenheit`` and its value to one decimal."""
    value = F.col("d_value")
    return dx.where(F.col("d_name") == key).select(
        "at_time", "seq", "d_city", "d_value",
        F.coalesce(value.endswith(" F"), F.lit(False)).alias("is_fahrenheit"),
        parse_temperature_f(value).alias("temp_f"))


def fahrenheit_readings(dx: DataFrame, as_of=None, months: int | None = 7,
                        key: str = "DX_WxTemp") -> DataFrame:
    """(day, d_city, at_time, seq, v10) for usable Fahrenheit readings.

    ``v10`` is the value in integer tenths.  With ``as_of``, only rows at or
    after ``as_of`` minus ``months`` calendar months are kept (no upper bound).
    """
    df = dx.where((F.col("d_name") == key) & F.col("d_value").endswith(" F"))
    if as_of is not None and months is not None:
        df = df.where(F.col("at_time") >= ts_lit(months_before(utc(as_of), months)))
    temp = parse_temperature_f(F.col("d_value"))
    return (df.select(day_start(F.col("at_time")).alias("time_bucket_1d"), "d_city", "at_time",
                      "seq", (temp * 10).cast("long").alias("v10"))
            .where(F.col("v10").isNotNull()))


def _slice_summaries(readings: DataFrame, slice_seconds: int) -> DataFrame:
    """Step 1: per (day, city, slice) counts, sums, extremes, inner area and end points."""
    t = F.unix_micros(F.col("at_time"))
    df = readings.withColumn("_t", t).withColumn(
        "_slice", F.call_function("div", F.col("_t"), F.lit(slice_seconds * 1_000_000)))
    keys = ["time_bucket_1d", "d_city", "_slice"]
    # Identical readings are counted first (map-side combined): copies share one
    # instant, so they add no area, and a run of them never fills one window.
    df = df.groupBy(*keys, "_t", "seq", "v10").agg(F.count(F.lit(1)).alias("_c"))
    # v10 last in the order makes non-identical readings at the same (at_time, seq) deterministic.
    w = Window.partitionBy(*keys).orderBy("_t", "seq", "v10")
    prev_t, prev_v = F.lag("_t").over(w), F.lag("v10").over(w)
    df = df.select(*keys, "_t", "v10", "_c",
                   ((prev_v + F.col("v10")) * (F.col("_t") - prev_t)).alias("_area"),
                   prev_t.isNull().alias("_is_first"),
                   F.lead("_t").over(w).isNull().alias("_is_last"))
    return df.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.sum(F.col("v10") * F.col("_c")).alias("s"),
        F.min("v10").alias("lo"),
        F.max("v10").alias("hi"),
        F.coalesce(F.sum("_area"), F.lit(0)).alias("area"),
        F.min("_t").alias("ft"),
        F.max(F.when(F.col("_is_first"), F.col("v10"))).alias("fv"),
        F.max("_t").alias("lt"),
        F.max(F.when(F.col("_is_last"), F.col("v10"))).alias("lv"))


def time_weight_parts(readings: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Per (day, city): n, s, lo, hi (tenths), area (tenths x micros), ft, lt (micros), fv, lv."""
    slices = _slice_summaries(readings, slice_seconds)
    w = Window.partitionBy("time_bucket_1d", "d_city").orderBy("_slice")
    prev_lt, prev_lv = F.lag("lt").over(w), F.lag("lv").over(w)
    joined = slices.select(
        "*", ((prev_lv + F.col("fv")) * (F.col("ft") - prev_lt)).alias("_edge"),
        prev_lt.isNull().alias("_first_slice"), F.lead("lt").over(w).isNull().alias("_last_slice"))
    return joined.groupBy("time_bucket_1d", "d_city").agg(
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        (F.sum("area") + F.coalesce(F.sum("_edge"), F.lit(0))).alias("area"),
        F.min("ft").alias("ft"),
        F.max("lt").alias("lt"),
        F.max(F.when(F.col("_first_slice"), F.col("fv"))).alias("fv"),
        F.max(F.when(F.col("_last_slice"), F.col("lv"))).alias("lv"))


def tenths(c: Column) -> Column:
    """Integer tenths as decimal(4,1)."""
    return (c.cast("decimal(20,0)") / F.lit(10)).cast(TEMPERATURE_TYPE)


def daily_stats(readings: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """The nine-column daily statistics from prepared readings (unordered)."""
    p = time_weight_parts(readings, slice_seconds)
    span = F.col("lt") - F.col("ft")
    return p.select(
        "time_bucket_1d", "d_city",
        F.col("n").cast("long").alias("count_d"),
        tenths(round_half_away_div(F.col("s"), F.col("n"))).alias("avg_temp_f"),
        tenths(round_half_away_div(F.col("area"), span * 2)).alias("twa_temp"),
        tenths(F.col("lo")).alias("low_temp_f"),
        tenths(F.col("hi")).alias("high_temp_f"),
        tenths(F.col("fv")).alias("first_temp_f"),
        tenths(F.col("lv")).alias("last_temp_f"))


def daily_city_temperature(dx: DataFrame, as_of, months: int = 7,
                           slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Daily Fahrenheit statistics per city from ``as_of - months`` on, newest day first."""
    return (daily_stats(fahrenheit_readings(dx, as_of, months), slice_seconds)
            .orderBy(F.col("time_bucket_1d").desc(), F.col("d_city").asc_nulls_last()))


def time_weight_summary(dx: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """The two-step summary (first/last time, area2, span) and the mean read from it."""
    p = time_weight_parts(fahrenheit_readings(dx, None, None), slice_seconds)
    span = F.col("lt") - F.col("ft")
    return p.select(
        "time_bucket_1d", "d_city",
        F.timestamp_micros(F.col("ft")).alias("first_time"),
        F.timestamp_micros(F.col("lt")).alias("last_time"),
        (F.col("area").cast("decimal(38,0)") * F.lit(0.0000001).cast("decimal(7,7)"))
        .cast("decimal(38,6)").alias("area2"),
        (span.cast("decimal(18,0)") * F.lit(0.000001).cast("decimal(6,6)"))
        .cast("decimal(18,6)").alias("span_s"),
        tenths(round_half_away_div(F.col("area"), span * 2)).alias("twa_temp"))


def approx_median_temperature(dx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per (day, city) with rank error about 1/accuracy.

    ``percentile_approx`` keeps a mergeable sketch, so it aggregates partially
    on the map side and a hot city never ships its raw readings to one task.
    """
    r = fahrenheit_readings(dx, None, None)
    return r.groupBy("time_bucket_1d", "d_city").agg(
        F.count(F.lit(1)).alias("n"),
        tenths(F.percentile_approx("v10", 0.5, accuracy)).alias("median_f"))


def city_temperature_hourly(dx: DataFrame) -> DataFrame:
    """Mean Fahrenheit temperature of every hour from a city's first reading to its last.

    An hour without readings lies on the straight line between its neighbours that have
    some.  The window sees one row per city and hour, and each row brings forth the empty
    hours up to the next.
    """
    hour = F.floor(F.unix_micros(F.col("at_time")) / MICROS_PER_HOUR)
    hours = (fahrenheit_readings(dx, None, None).groupBy("d_city", hour.alias("hour"))
             .agg(F.count(F.lit(1)).alias("n"), (F.sum("v10") / F.count(F.lit(1)) / 10).alias("mean")))
    in_order = Window.partitionBy("d_city").orderBy("hour")
    gap = F.coalesce(F.lead("hour").over(in_order) - F.col("hour"), F.lit(1))
    rise = F.coalesce(F.lead("mean").over(in_order) - F.col("mean"), F.lit(0.0))
    return (hours.select("*", gap.alias("gap"), rise.alias("rise"))
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
            .select(F.timestamp_micros((F.col("hour") + F.col("step")) * MICROS_PER_HOUR).alias("time_bucket_1h"),
                    "d_city", F.when(F.col("step") == 0, F.col("n")).otherwise(0).alias("readings"),
                    (F.col("mean") + F.col("rise") * F.col("step") / F.col("gap")).alias("temp_f")))


def readings_since(dx: DataFrame, as_of, months: int = 7) -> DataFrame:
    """Every row at or after ``as_of`` minus ``months`` calendar months, no upper bound."""
    return dx.where(F.col("at_time") >= ts_lit(months_before(utc(as_of), months)))


def first_last_per_day(dx: DataFrame) -> DataFrame:
    """First and last text value per (UTC day, city, name) by (at_time, seq)."""
    order = F.struct("at_time", "seq")
    return (dx.where(F.col("d_value").isNotNull())
            .groupBy(day_start(F.col("at_time")).alias("day_start"), "d_city", "d_name")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min_by("d_value", order).alias("first_value"),
                 F.max_by("d_value", order).alias("last_value")))


__all__ = ["parse_temperature_readings", "fahrenheit_readings", "daily_stats",
           "daily_city_temperature", "time_weight_summary", "approx_median_temperature",
           "city_temperature_hourly", "readings_since", "first_last_per_day"]
