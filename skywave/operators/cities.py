"""City list jobs: load the raw city tables, sign their coordinates, union them,
export the list as tab-separated text and read it back.

Coordinates stay text in whole degrees (``-0`` is kept).  The city tables are
small fixed-size dimensions; everything here is narrow except the optional
final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skywave.functions.text import squeeze_blanks

RAW_COLUMNS = ["city", "lat_1", "lat_2", "lon_1", "lon_2", "time"]
CITY_LIST = StructType([StructField(c, StringType()) for c in ("city", "lat", "lon")])


def load_raw_cities(world: DataFrame, na: DataFrame) -> DataFrame:
    """Both raw city tables as text, labelled 'world' or 'na', nothing trimmed."""
    return (world.select(F.lit("world").alias("source"), *RAW_COLUMNS)
            .unionByName(na.select(F.lit("na").alias("source"), *RAW_COLUMNS)))


def read_raw_city_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-kept tab-separated city file with a header, all columns as text."""
    schema = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("quote", "\u0000")
            .csv(path))


def _signed(flag, degrees):
    """'-' || degrees when the hemisphere test holds; NULL degrees stay NULL."""
    return F.concat(F.when(flag, F.lit("-")).otherwise(F.lit("")), degrees)


def sign_world_coordinates(world: DataFrame) -> DataFrame:
    """Negative latitude for 'S', negative longitude for 'W' (NULL letters add no sign)."""
    return world.select(
        "city",
        _signed(F.coalesce(F.col("lat_2").contains("S"), F.lit(False)), F.col("lat_1")).alias("lat"),
        _signed(F.coalesce(F.col("lon_2").contains("W"), F.lit(False)), F.col("lon_1")).alias("lon"))


def sign_na_coordinates(na: DataFrame) -> DataFrame:
    """Latitude as is; longitude always west."""
    return na.select("city", F.col("lat_1").alias("lat"),
                     F.concat(F.lit("-"), F.col("lon_1")).alias("lon"))


def city_union(world: DataFrame, na: DataFrame) -> DataFrame:
    """All cities with signed coordinate text, duplicates kept (UNION ALL)."""
    return sign_na_coordinates(na).unionByName(sign_world_coordinates(world))


def city_coordinates(world: DataFrame, na: DataFrame, seed: str | None = None) -> DataFrame:
    """The signed union ordered by a random key 0..9999 that is then hidden."""
    from skywave.operators.ordering import random_bucket
    u = city_union(world, na)
    return u.withColumn("_ord", random_bucket(seed, u.columns)).orderBy("_ord").drop("_ord")


def export_city_list(cities: DataFrame, path: str) -> None:
    """Write (city, lat, lon) as one UTF-8 tab-separated file with a header line.

    Blanks inside and at the ends are kept, commas and parentheses are not
    quoted (quoting is off), NULL is an empty field.  The list holds known cities, so
    one task writes it.
    """
    (cities.select("city", "lat", "lon").coalesce(1).write.mode("errorifexists")
     .option("sep", "\t").option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quote", "").option("escapeQuotes", False)
     .option("nullValue", "").option("emptyValue", "")
     .csv(path))


def scan_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated city list back.

    Each file's first line is skipped whatever it holds; fields are split at
    tabs only (commas belong to the name); runs of spaces and tabs are squeezed
    to one space and trimmed; an empty field becomes NULL.
    """
    raw = (spark.read.schema(CITY_LIST)
           .option("sep", "\t").option("header", True).option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("quote", "").option("nullValue", None).option("emptyValue", "")
           .option("enforceSchema", True)
           .csv(path))

    def field(name):
        v = squeeze_blanks(F.col(name))
        return F.when(v == "", F.lit(None)).otherwise(v).alias(name)
    return raw.select(field("city"), field("lat"), field("lon"))
