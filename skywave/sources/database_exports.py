"""Read a database's CSV exports, of any size and with line breaks inside their texts.

An export is a header, then one record a row: fields between commas, nothing for null and two
double quotes for an empty text; texts with commas, quotes or line breaks are quoted, with
inner quotes doubled.

A file with line breaks inside quotes can't be cut into records without knowing whether a place
lies inside quotes, so Spark's own reader takes each such file in one task.  Here a file is cut
into blocks and lines first.  A line with an odd number of quotes opens or closes a quoted text
that goes on over its end; counting these lines per block, then within each block, tells
for every line of a file where its record begins.  No task holds more than a block, and only records
that take several lines are shuffled.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: A database text can't hold the character zero, so it tells null from the empty text.
FORMAT = {"escape": '"', "nullValue": "\x00", "emptyValue": "", "lineSep": "\n", "multiLine": "true"}


@F.pandas_udf(LongType())
def odd_before(lines: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """How many ``odd`` lines stand before each line in its block; a task reads its blocks one by one, in order."""
    last, seen = None, 0
    for block, odd in lines:
        before = odd.groupby(block).cumsum() - odd + (block == last) * seen
        yield before
        if len(block):
            last, seen = block.iloc[-1], before.iloc[-1] + odd.iloc[-1]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, complete) for every record of the CSV files under ``path``, headers included.

    In a file that ends inside quotes, as one cut short does, the lines from the last opening
    quote on are returned one by one and aren't ``complete``.  Compressed files are one block each.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).cast("long").alias("odd"))
    file = Window.partitionBy("file")
    until_now = (Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "block").agg(F.sum("odd").alias("n"))
              .select("file", "block", F.sum("n").over(file).alias("turns_in_file"),
                      F.coalesce(F.sum("n").over(file.orderBy("block").rowsBetween(*until_now)), F.lit(0)).alias("before")))
    in_block = odd_before.asNondeterministic()(F.xxhash64("file", "block"), "odd")
    # There is one row a block, so the lines can stay where they were read.
    placed = (lines.withColumn("in_block", in_block).join(F.broadcast(blocks), ["file", "block"])
              .withColumn("turns", F.col("before") + F.col("in_block")))

    partial = (F.col("odd") == 1) | (F.col("turns") % 2 == 1)
    unclosed = (F.col("turns_in_file") % 2 == 1) & (F.col("turns") >= F.col("turns_in_file") - 1)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda x: x["value"]), "\n")
    joined = (placed.where(partial & ~unclosed).groupBy("file", F.floor(F.col("turns") / 2)).agg(text.alias("value"))
              .select("value", F.lit(True).alias("complete")))
    single = placed.where(~partial | unclosed).select("value", (~partial).alias("complete"))
    # Some servers end records with a carriage return as well; one that belongs to a text is quoted.
    return single.unionByName(joined).select(F.regexp_replace("value", r"\r\z", "").alias("record"), "complete")


def read_export(spark: SparkSession, path: str, schema: StructType, required: list[str]) -> DataFrame:
    """The rows of an export with the types of ``schema``, and ``misfit``: null, or the text of a
    record that doesn't fit the types, lacks a ``required`` column or isn't complete.

    The header names the columns, in any order; all files under ``path`` must have the same one.
    """
    first = spark.read.text(path, lineSep="\n").first()
    header = first[0].removesuffix("\r") if first else ",".join(schema.names)
    names = [name.strip('"') for name in header.split(",")]
    if sorted(names) != sorted(schema.names):
        raise ValueError(f"the export at {path} has the columns {names}, not {schema.names}")
    typed = StructType([*(schema[name] for name in names), StructField("misfit", StringType())])
    parsed = F.from_csv("record", typed.simpleString(), FORMAT | {"columnNameOfCorruptRecord": "misfit"})
    fits = F.col("complete") & F.col("row.misfit").isNull()
    for name in required:
        fits = fits & F.col(f"row.{name}").isNotNull()
    return (csv_records(spark, path).where(F.col("record") != header).withColumn("row", parsed)
            .select(*[f"row.{name}" for name in schema.names], F.when(~fits, F.col("record")).alias("misfit")))
