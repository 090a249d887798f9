"""Envelope and capture checks, insert-style trimming, and simple selections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywave.functions.clock import hour_start, ts_lit
from skywave.functions.text import trim_spaces

ENVELOPE_FIELDS = ["client_addr", "server_addr", "at_time"]
KNOWN_KINDS = ["catalog", "satellite", "dx", "livespots"]


class NullEnvelopeError(ValueError):
    """Raised when rows would be stored without a full envelope."""


def stamp_envelope(df: DataFrame, default_client: str, default_server: str, load_time) -> DataFrame:
    """Fill NULL addresses and times with defaults; present values (even '') stay.

    A NULL default would leave the envelope incomplete, so it is refused
    before any row is produced.
    """
    if default_client is None or default_server is None or load_time is None:
        raise NullEnvelopeError("envelope defaults must not be null")
    return df.withColumns({
        "client_addr": F.coalesce(F.col("client_addr"), F.lit(default_client)),
        "server_addr": F.coalesce(F.col("server_addr"), F.lit(default_server)),
        "at_time": F.coalesce(F.col("at_time"), ts_lit(load_time)),
    })


def null_envelope(df: DataFrame):
    """Condition: any envelope column is NULL."""
    cond = F.lit(False)
    for c in ENVELOPE_FIELDS:
        cond = cond | F.col(c).isNull()
    return cond


def guard_envelope(df: DataFrame) -> DataFrame:
    """Fail the job (inside the tasks, before any row is committed) on a NULL envelope."""
    return df.withColumn(
        "client_addr",
        F.when(null_envelope(df), F.raise_error(F.lit("row with a null envelope column")))
        .otherwise(F.col("client_addr")))


def envelope_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: all rows ``n`` and rows with a NULL envelope column ``bad``."""
    parts = [df.agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(null_envelope(df), 1)).alias("bad"))
             .select(F.lit(name).alias("table_name"), "n", "bad")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """For each column of each table: rows ``n``, ``nulls``, texts of length zero ``empties`` and
    ``different`` values, compared exactly.

    Equal values are counted before they are shuffled, so a value that fills a column costs
    one row a task.
    """
    found = []
    for name, df in tables.items():
        values = df.select([F.col(c).cast("string").alias(c) for c in df.columns]).unpivot([], df.columns, "column_name", "value")
        counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("copies"))
        every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        audit = counted.groupBy("column_name").agg(
            F.sum("copies").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("copies"))).alias("nulls"),
            F.sum(F.when(F.col("value") == "", F.col("copies"))).alias("empties"), F.count("value").alias("different"))
        found.append(every.join(audit, "column_name", "left").na.fill(0).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def quarantine_reason(captures: DataFrame):
    subject = trim_spaces(F.col("subject"))
    return (F.when(F.col("body").isNull(), "null_body")
            .when(~F.coalesce(F.col("kind").isin(KNOWN_KINDS), F.lit(False)), "unknown_kind")
            .when(F.col("kind").isin("satellite", "dx")
                  & (subject.isNull() | (subject == "")), "no_subject"))


def quarantine_captures(captures: DataFrame) -> DataFrame:
    """Captures no parser can use, with the reason."""
    return (captures.select("capture_id", "kind", quarantine_reason(captures).alias("reason"))
            .where(F.col("reason").isNotNull()))


def trim_text_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows as the insert functions store them: the given text fields trimmed of spaces."""
    return df.withColumns({c: trim_spaces(F.col(c)) for c in columns})


def select_rows(df: DataFrame, equals: dict[str, str | None], start=None, end=None) -> DataFrame:
    """Rows whose columns equal the given values (None skips a test), with
    ``start <= at_time < end`` when given.  Simple predicates reach the scan."""
    for c, v in equals.items():
        if v is not None:
            df = df.where(F.col(c) == v)
    if start is not None:
        df = df.where(F.col("at_time") >= ts_lit(start))
    if end is not None:
        df = df.where(F.col("at_time") < ts_lit(end))
    return df


def approx_distinct_spotters_per_hour(spots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct receivers and exact spot count per (UTC hour, mode).

    HyperLogLog++ sketches merge map-side, so a hot hour or mode costs no more
    than its sketch.
    """
    return (spots.groupBy(hour_start(F.col("at_time")).alias("time_bucket_1h"), "s_mode")
            .agg(F.approx_count_distinct("rxcall", rsd).alias("receivers"),
                 F.count(F.lit(1)).alias("spots")))
