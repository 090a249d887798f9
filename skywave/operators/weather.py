"""Daily city weather statistics beyond temperature: pressure, humidity, wind.

The city poll stores each weather reading as text under its own key
(``DX_WxPressure`` as ``'1009.6 hPa'``, ``DX_WxHumidity`` as ``'65'`` once the
percent sign is gone, ``DX_WxWindSpd`` as ``'2.3 m/s'``).  A reading counts only
when it carries its unit and the rest is a plain non-negative number; humidity
must also lie within 0..100.  Everything else is NULL and left out.

All statistics are decomposable (count, min, max, exact decimal sum), so one
grouped aggregation combines on the map side and a city holding a large share
of the readings never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from skywave.functions.clock import day_start

READING_TYPE = DecimalType(8, 2)

# Weather keys summarised here: short name, stored key, unit suffix of the value text.
WEATHER_KEYS = [
    ("pressure_hpa", "DX_WxPressure", " hPa"),
    ("humidity_pct", "DX_WxHumidity", ""),
    ("wind_mps", "DX_WxWindSpd", " m/s"),
]


def parse_reading(value: Column, unit: str) -> Column:
    """The number in a weather text made of digits and dots followed by exactly
    ``unit``, or NULL when the text has any other shape."""
    pattern = r"^([0-9.]+)" + unit.replace(".", r"\.").replace("/", r"\/") + r"\z"
    bare = F.regexp_extract(value, pattern, 1)
    return F.when(value.rlike(pattern), bare.try_cast(READING_TYPE))


def weather_readings(dx: DataFrame) -> DataFrame:
    """(time_bucket_1d, d_city, metric, v) for every usable reading of the three keys."""
    keys = [k for _, k, _ in WEATHER_KEYS]
    value, name = F.col("d_value"), F.col("d_name")
    metric = F.lit(None).cast("string")
    parsed = F.lit(None).cast(READING_TYPE)
    for short, key, unit in reversed(WEATHER_KEYS):
        metric = F.when(name == key, F.lit(short)).otherwise(metric)
        v = parse_reading(value, unit)
        if short == "humidity_pct":
            v = F.when(v <= 100, v)
        parsed = F.when(name == key, v).otherwise(parsed)
    return (dx.where(name.isin(keys))
            .select(day_start(F.col("at_time")).alias("time_bucket_1d"), "d_city",
                    metric.alias("metric"), parsed.alias("v"))
            .where(F.col("v").isNotNull()))


def city_weather_daily(dx: DataFrame) -> DataFrame:
    """Per (UTC day, city): for pressure, humidity and wind speed the number of
    usable readings, low, high and mean (rounded half up to two decimals).

    A statistic is NULL when the day has no usable reading of that key; a
    (day, city) appears when at least one of the three has one.
    """
    r = weather_readings(dx)
    aggs = []
    for short, _, _ in WEATHER_KEYS:
        v = F.when(F.col("metric") == short, F.col("v"))
        aggs += [F.count(v).alias(f"{short}_n"), F.min(v).alias(f"{short}_low"),
                 F.max(v).alias(f"{short}_high"), F.sum(v).alias(f"_{short}_sum")]
    daily = r.groupBy("time_bucket_1d", "d_city").agg(*aggs)
    cols = ["time_bucket_1d", "d_city"]
    for short, _, _ in WEATHER_KEYS:
        n, s = F.col(f"{short}_n"), F.col(f"_{short}_sum")
        mean = F.when(n > 0, F.round(s / n, 2).cast(READING_TYPE))
        cols += [n, F.col(f"{short}_low"), F.col(f"{short}_high"), mean.alias(f"{short}_mean")]
    return daily.select(*cols)
