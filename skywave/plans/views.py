"""Named views and SQL functions for SQL users."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywave.functions.clock import WEEKDAYS

CLOSEST_VIEW = "v_satellite_min_range_per_hour"
CITY_VIEW = "v_major_cities_lat_long"


def register_views(spark: SparkSession, closest: DataFrame, cities: DataFrame) -> list[str]:
    """Publish the closest-satellite and city-coordinate queries as temp views."""
    closest.createOrReplaceTempView(CLOSEST_VIEW)
    cities.createOrReplaceTempView(CITY_VIEW)
    return [CLOSEST_VIEW, CITY_VIEW]


def register_functions(spark: SparkSession, client_addr: str | None = None,
                       server_addr: str | None = None) -> None:
    """SQL functions for SQL users.

    * ``str_day_dow(text)``: 0..6 for Sun..Sat (case-sensitive), else -1.
    * ``ins_sat_metric(sat, name, value)``, ``ins_dx_metric(city, name, value)`` and
      ``ins_sat_pass_prediction(sat, day, rise_time, rise_az, set_time, set_az,
      up_duration)``: table functions returning the row as it is stored: both
      addresses (by default the Spark driver's host), the time of the statement,
      and each field trimmed of spaces.  They write nothing; use them in
      ``INSERT INTO ... SELECT * FROM ins_...(...)`` or over a table with LATERAL.
    """
    cases = " ".join(f"WHEN '{d}' THEN {i}" for i, d in enumerate(WEEKDAYS))
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION str_day_dow(d STRING) RETURNS INT "
              f"RETURN CASE d {cases} ELSE -1 END")
    host = spark.conf.get("spark.driver.host", "localhost")
    addresses = ["'" + (a or host).replace("\\", "\\\\").replace("'", "\\'") + "'"
                 for a in (client_addr, server_addr)]
    for fname, cols in ROW_FUNCTIONS.items():
        args = ", ".join(f"a_{c} STRING" for c in cols)
        outs = ", ".join(["client_addr STRING", "server_addr STRING", "at_time TIMESTAMP",
                          *(f"{c} STRING" for c in cols)])
        body = ", ".join([*addresses, "current_timestamp()", *(f"trim(a_{c})" for c in cols)])
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}({args}) RETURNS TABLE ({outs}) "
                  f"RETURN SELECT {body}")


def insert_readings(spark: SparkSession, series: dict[str, DataFrame]) -> DataFrame:
    """Insert the texts of every row of three series into new tables, through the row
    functions, in SQL; return what the tables hold.

    Columns: table_name, the envelope as stamped by the insert, and the stored texts.
    """
    register_functions(spark)
    stored = None
    for function, name in ROW_TABLES.items():
        cols, source, table = ROW_FUNCTIONS[function], f"from_{name}", f"{name}_{uuid.uuid4().hex[:12]}"
        series[name].createOrReplaceTempView(source)
        texts = ", ".join(f"{c} STRING" for c in cols)
        spark.sql(f"CREATE TABLE {table} (client_addr STRING, server_addr STRING, at_time TIMESTAMP, {texts}) USING parquet")
        spark.sql(f"INSERT INTO {table} SELECT f.* FROM {source} s, "
                  f"LATERAL {function}({', '.join(f's.{c}' for c in cols)}) f")
        rows = spark.table(table).select(F.lit(name).alias("table_name"), "client_addr", "server_addr", "at_time",
                                         F.array(*cols).alias("fields"))
        stored = rows if stored is None else stored.union(rows)
    return stored


# Insert-style table functions and the tables that their rows are for.
ROW_TABLES = {
    "ins_sat_metric": "satellite_metrics",
    "ins_sat_pass_prediction": "satellite_pass_predictions",
    "ins_dx_metric": "dx_metrics",
}

# Insert-style table functions and the text fields they return.
ROW_FUNCTIONS = {
    "ins_sat_metric": ["m_sat_name", "m_name", "m_value"],
    "ins_dx_metric": ["d_city", "d_name", "d_value"],
    "ins_sat_pass_prediction": ["p_sat_name", "p_day", "p_rise_time", "p_rise_az", "p_set_time",
                                "p_set_az", "p_up_duration"],
}
