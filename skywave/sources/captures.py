"""Landed appliance replies (``captures``) as ordered lines.

A capture holds a whole reply.  Its body is split at LF; one CR right before
an LF (or at the very end) goes with it; when the body ends with LF the empty
piece after it is no line.  ``seq`` is the zero-based line position.  Splitting
is a narrow per-row step (``posexplode``), so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLS = ["at_time", "client_addr", "server_addr"]


def capture_lines(captures: DataFrame, kinds: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per line of each non-null body, with ``seq`` and ``line``.

    ``kinds`` restricts to those capture kinds (pushed to the scan);
    ``keep`` names the capture columns carried along (default: all but body).
    """
    df = captures.where(F.col("body").isNotNull())
    if kinds is not None:
        df = df.where(F.col("kind").isin(kinds))
    keep = keep if keep is not None else [c for c in captures.columns if c != "body"]
    pieces = F.split(F.col("body"), "\n", -1)
    exploded = df.select(*keep, F.col("body").endswith("\n").alias("_ends_lf"),
                         F.size(pieces).alias("_n"),
                         F.posexplode(pieces).alias("seq", "_piece"))
    line = F.regexp_replace(F.col("_piece"), r"\r\z", "")
    return (exploded
            .where(~(F.col("_ends_lf") & (F.col("seq") == F.col("_n") - 1)))
            .select(*keep, F.col("seq").cast("long").alias("seq"), line.alias("line")))


def scan_capture_lines(captures: DataFrame) -> DataFrame:
    """Every line of every landed reply with its position and the capture's envelope."""
    return capture_lines(captures, keep=["capture_id", "kind", "subject"] + ENVELOPE_COLS).select(
        "capture_id", "seq", "kind", "subject", "at_time", "client_addr", "server_addr", "line")


def starts_with_any(line: Column, prefixes: list[str]) -> Column:
    """Case-sensitive prefix test against a fixed list of literal prefixes."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | line.startswith(p)
    return cond
