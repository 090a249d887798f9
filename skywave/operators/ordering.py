"""Global ordering, numbering and seeded shuffles without a single-partition window.

``number_rows`` numbers rows in a total order in distributed steps.  The
caller supplies a coarse ``bucket`` whose order agrees with the full order (a
day for time-ordered reports, an md5 prefix for shuffles).  Identical rows
are first counted by a map-side combined aggregation, so a row repeated a
third of the input never travels as raw rows or lands in one window task.
The counts per bucket (one row per bucket, a bounded table) become running
offsets; each distinct row's first position is its bucket's offset plus the
copies ordered before it inside the bucket; each run of copies is then
expanded back in chunks spread over tasks.  Every step is deterministic, so
re-running a lost task gives the same numbers, and no step gathers all rows
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Identical rows that one task expands at a time.
CHUNK_ROWS = 1 << 20


def number_rows(df: DataFrame, order: list[Column], bucket: Column, bucket_desc: bool = False,
                position: str = "position", start: int = 0,
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``position`` numbering rows in ``order`` from ``start``; ties in any order.

    ``bucket`` must be monotone in ``order`` (descending if ``bucket_desc``).
    """
    cols = df.columns
    counted = (df.withColumn("_bucket", bucket).groupBy("_bucket", *cols)
               .agg(F.count(F.lit(1)).alias("_n")))
    border = F.col("_bucket").desc() if bucket_desc else F.col("_bucket").asc()
    earlier = Window.unboundedPreceding, -1
    offsets = (counted.groupBy("_bucket").agg(F.sum("_n").alias("_cnt"))
               .select("_bucket", F.coalesce(
                   F.sum("_cnt").over(Window.orderBy(border).rowsBetween(*earlier)),
                   F.lit(0)).alias("_off")))
    before = F.sum("_n").over(Window.partitionBy("_bucket").orderBy(*order).rowsBetween(*earlier))
    runs = (counted.withColumn("_before", F.coalesce(before, F.lit(0)))
            .join(offsets, "_bucket")
            .select(*cols, "_n", (F.col("_off") + F.col("_before") + start).alias("_first")))
    copies = expand_counts(runs, "_n", "_i", chunk_rows)
    return copies.select(*cols, (F.col("_first") + F.col("_i")).cast("long").alias(position))


def expand_counts(df: DataFrame, count: str, index: str,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count`` times, tagged ``index`` 0..count-1.

    Every run is first cut into chunks of ``chunk_rows``, the chunks are spread over
    tasks by row and chunk number, and each expands there, so a run that holds a large
    share of the rows is shared by many tasks.
    """
    start = F.lit(0).cast("long")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.col("_c") * chunk_rows
    return (df.withColumn("_c", F.explode(F.sequence(start, F.floor((F.col(count) - 1) / chunk_rows))))
            .repartition(parts, "_c", *df.columns)
            .withColumn(index, F.explode(F.sequence(first, F.least(F.col(count), first + chunk_rows) - 1)))
            .drop("_c"))


def seeded_key(seed: str, cols: list[str]) -> Column:
    """A reproducible random sort key: md5 of the seed and the row's values.

    Any engine with md5 can reproduce the order; it ignores partitioning and
    input order.  NULL fields are encoded distinctly from empty text.
    """
    parts = [F.lit(seed)] + [F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("~")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def md5_bucket(key: Column, hex_digits: int = 3) -> Column:
    """Order-preserving coarse bucket of an md5 hex key (4096 buckets by default)."""
    return F.substring(key, 1, hex_digits)


def shuffle_rows(df: DataFrame, seed: str, cols: list[str] | None = None,
                 position: str = "position") -> DataFrame:
    """Seeded random permutation with a 0-based ``position``."""
    cols = cols or df.columns
    keyed = df.withColumn("_key", seeded_key(seed, cols))
    return number_rows(keyed, [F.col("_key")], md5_bucket(F.col("_key")),
                       position=position).select(position, *df.columns)


def random_bucket(seed: str | None, cols: list[str], buckets: int = 10000) -> Column:
    """Random integer in 0..buckets-1.  Seeded: a hash of the seed and row values;
    unseeded: ``rand()``."""
    if seed is None:
        return F.floor(F.rand() * buckets).cast("int")
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def sort_by_random_key(df: DataFrame, seed: str | None = None, column: str = "ord") -> DataFrame:
    """Tag each row with a random bucket 0..9999 and order by it."""
    return df.select(random_bucket(seed, df.columns).alias(column), *df.columns).orderBy(column)
