"""Spot and on-the-air activity summaries.

Both aggregate with partial (map-side) aggregation: exact counts, sketches for
distinct stations and the median SNR, and Spark's split distinct aggregation
for exact distinct calls, so a hot transmitter or mode does not concentrate
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywave.functions.clock import day_start, hour_start

# Amateur radio bands by name with their frequency edges in kHz (ITU/IARU allocations,
# widest regional edges).
BANDS = [
    ("160m", 1800, 2000), ("80m", 3500, 4000), ("60m", 5250, 5450), ("40m", 7000, 7300),
    ("30m", 10100, 10150), ("20m", 14000, 14350), ("17m", 18068, 18168), ("15m", 21000, 21450),
    ("12m", 24890, 24990), ("10m", 28000, 29700), ("6m", 50000, 54000), ("4m", 70000, 70500),
    ("2m", 144000, 148000), ("1.25m", 222000, 225000), ("70cm", 420000, 450000),
    ("33cm", 902000, 928000), ("23cm", 1240000, 1300000), ("13cm", 2300000, 2450000),
    ("9cm", 3300000, 3500000), ("6cm", 5650000, 5925000), ("3cm", 10000000, 10500000),
]


def band_of(hz: Column) -> Column:
    """Band name of a frequency in Hz; 'other' outside every band, NULL for NULL."""
    expr = F.lit("other")
    for name, lo, hi in reversed(BANDS):
        expr = F.when((hz >= lo * 1000) & (hz <= hi * 1000), F.lit(name)).otherwise(expr)
    return F.when(hz.isNotNull(), expr)


def spot_band_activity_per_hour(spots: DataFrame, rsd: float = 0.02,
                                accuracy: int = 1000) -> DataFrame:
    """Spots per (UTC hour, band, mode): count, estimated distinct transmitters and
    receivers, and an approximate median SNR."""
    return (spots.groupBy(hour_start(F.col("at_time")).alias("time_bucket_1h"),
                          band_of(F.col("hz")).alias("band"), "s_mode")
            .agg(F.count(F.lit(1)).alias("spots"),
                 F.approx_count_distinct("txcall", rsd).alias("transmitters"),
                 F.approx_count_distinct("rxcall", rsd).alias("receivers"),
                 F.percentile_approx("snr", 0.5, accuracy).alias("median_snr")))


def ontheair_activations_per_day(onair: DataFrame) -> DataFrame:
    """On-the-air reports per (UTC day, mode): reports, distinct calls and
    distinct bands reported (from ``khz``)."""
    band = band_of((F.col("khz").cast("double") * 1000).cast("long"))
    return (onair.groupBy(day_start(F.col("at_time")).alias("time_bucket_1d"), "mode")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.countDistinct("call").alias("calls"),
                 F.countDistinct(band).alias("bands")))


EARTH_RADIUS_KM = 6371.0088  # mean Earth radius


def locator_center(grid: Column) -> tuple[Column, Column]:
    """(lat, lon) in degrees of the centre of a 4-character Maidenhead square.

    Field letters A..R step 20 degrees of longitude and 10 of latitude; square
    digits step 2 and 1.  Anything that is not a valid locator gives NULL.
    """
    g = F.upper(grid)
    ok = g.rlike(r"^[A-R]{2}[0-9]{2}\z")
    lon = ((F.ascii(F.substring(g, 1, 1)) - 65) * 20 - 180
           + F.substring(g, 3, 1).cast("int") * 2 + 1)
    lat = ((F.ascii(F.substring(g, 2, 1)) - 65) * 10 - 90
           + F.substring(g, 4, 1).cast("int") + 0.5)
    return F.when(ok, lat.cast("double")), F.when(ok, lon.cast("double"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(h)
    # Clamp rounding just above 1; unlike least(), a NULL input stays NULL.
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def spot_path_distance(spots: DataFrame) -> DataFrame:
    """Per (UTC hour, band): spots with both locators, the longest transmitter to
    receiver path between square centres, and the spot that made it."""
    tlat, tlon = locator_center(F.col("txgrid"))
    rlat, rlon = locator_center(F.col("rxgrid"))
    paths = (spots.select(hour_start(F.col("at_time")).alias("time_bucket_1h"),
                          band_of(F.col("hz")).alias("band"), "txcall", "rxcall", "seq",
                          great_circle_km(tlat, tlon, rlat, rlon).alias("km"))
             .where(F.col("km").isNotNull()))
    best = F.struct(F.col("km"), F.coalesce("txcall", F.lit("")).alias("tx"),
                    F.coalesce("rxcall", F.lit("")).alias("rx"))
    return (paths.groupBy("time_bucket_1h", "band")
            .agg(F.count(F.lit(1)).alias("paths"), F.max(best).alias("_b"))
            .select("time_bucket_1h", "band", "paths",
                    F.round(F.col("_b.km"), 3).alias("longest_km"),
                    F.col("_b.tx").alias("longest_txcall"), F.col("_b.rx").alias("longest_rxcall")))
