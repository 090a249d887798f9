"""Fixed schemas of the stored tables.  Reads always pass one of these."""

from pyspark.sql.types import (DateType, DecimalType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

ENVELOPE = [
    StructField("client_addr", StringType()),
    StructField("server_addr", StringType()),
    StructField("at_time", TimestampType()),
    StructField("seq", LongType()),
]


def _text(*names):
    return [StructField(n, StringType()) for n in names]


SATELLITE_METRICS = StructType(ENVELOPE + _text("m_sat_name", "m_name", "m_value"))

SATELLITE_PASS_PREDICTIONS = StructType(ENVELOPE + _text(
    "p_sat_name", "p_day", "p_rise_time", "p_rise_az", "p_set_time", "p_set_az",
    "p_up_duration"))

DX_METRICS = StructType(ENVELOPE + _text("d_city", "d_name", "d_value"))

LIVESPOTS = StructType(ENVELOPE + [
    StructField("age_s", IntegerType()),
    StructField("txcall", StringType()),
    StructField("txgrid", StringType()),
    StructField("rxcall", StringType()),
    StructField("rxgrid", StringType()),
    StructField("s_mode", StringType()),
    StructField("lat", DecimalType(18, 6)),
    StructField("lng", DecimalType(18, 6)),
    StructField("hz", LongType()),
    StructField("snr", IntegerType()),
])

ONTHEAIR = StructType(ENVELOPE + [
    StructField("khz", FloatType()),
    StructField("call", StringType()),
    StructField("utc", StringType()),
    StructField("mode", StringType()),
    StructField("grid", StringType()),
    StructField("lat", DecimalType(18, 6)),
    StructField("lng", DecimalType(18, 6)),
    StructField("dedist", StringType()),
    StructField("debearing", StringType()),
    StructField("ext", StringType()),
])

CAPTURES = StructType([
    StructField("capture_id", LongType()),
    StructField("kind", StringType()),
    StructField("subject", StringType()),
    StructField("at_time", TimestampType()),
    StructField("client_addr", StringType()),
    StructField("server_addr", StringType()),
    StructField("body", StringType()),
])

RAW_CITIES = StructType(_text("city", "lat_1", "lat_2", "lon_1", "lon_2", "time"))

SAT_EXCLUSIONS = StructType(_text("sat_name"))

MIN_RANGE_ROLLUP = StructType([
    StructField("time_bucket_1h", TimestampType()),
    StructField("sat_name", StringType()),
    StructField("min_range", DecimalType(18, 6)),
])

DAILY_TEMPERATURE_ROLLUP = StructType([
    StructField("time_bucket_1d", TimestampType()),
    StructField("d_city", StringType()),
    StructField("count_d", LongType()),
    StructField("avg_temp_f", DecimalType(4, 1)),
    StructField("twa_temp", DecimalType(4, 1)),
    StructField("low_temp_f", DecimalType(4, 1)),
    StructField("high_temp_f", DecimalType(4, 1)),
    StructField("first_temp_f", DecimalType(4, 1)),
    StructField("last_temp_f", DecimalType(4, 1)),
])

AT_DATE = StructField("at_date", DateType())

# The five time series with their segment keys (the column compaction groups by).
TIME_SERIES = {
    "satellite_metrics": (SATELLITE_METRICS, "m_sat_name"),
    "satellite_pass_predictions": (SATELLITE_PASS_PREDICTIONS, "p_sat_name"),
    "dx_metrics": (DX_METRICS, "d_city"),
    "livespots": (LIVESPOTS, "txcall"),
    "ontheair": (ONTHEAIR, "call"),
}

TABLES = {name: schema for name, (schema, _) in TIME_SERIES.items()}
TABLES.update({
    "captures": CAPTURES,
    "world_city_raw": RAW_CITIES,
    "na_city_raw": RAW_CITIES,
    "sat_exclusions": SAT_EXCLUSIONS,
})


def with_at_date(schema: StructType) -> StructType:
    """The stored form of a time series: its columns plus the partition date."""
    return StructType(list(schema.fields) + [AT_DATE])
