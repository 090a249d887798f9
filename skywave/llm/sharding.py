"""Contiguous shards of nearly equal byte size.

Documents are laid out in id order over range partitions.  Each partition reports its
total; the running sum of those totals (one row per partition) gives every partition
its global start, and a running sum inside the partition gives every document its
global byte position.  The line of bytes is then cut at equal targets.  No task sees
more than one partition, and a shard's size differs from the target by at most one
document at either end.

Size is the text's UTF-8 length plus ``overhead`` (1 for a line end); a null text has
length 0 and the checksum of an empty one.  Rows that repeat an id lie side by side,
and rows without an id come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skywave.llm.common import id_and_text, read_corpus, stage


def balanced_shards(docs: DataFrame, shards: int, overhead: int = 1) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each document, slot counting from 0
    in each shard."""
    text = F.coalesce("text", F.lit(""))
    sized = id_and_text(docs).select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    laid = stage(sized.repartitionByRange("doc_id", "text_crc32").sortWithinPartitions("doc_id", "text_crc32")
                 .withColumn("part", F.spark_partition_id())
                 .withColumn("row", F.monotonically_increasing_id()), "sized")

    totals = laid.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    starts = totals.select(
        "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_size").over(everything).alias("total"))

    inside = Window.partitionBy("part").orderBy("row")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("size_before") + F.col("end") - F.col("size") / 2
    placed = (laid.withColumn("end", F.sum("size").over(running))
              .withColumn("place", F.row_number().over(inside) - 1)
              .join(starts, "part")
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
              .withColumn("place", F.col("rows_before") + F.col("place")))
    placed = stage(placed.select("doc_id", "size", "text_crc32", "shard", "place"), "placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The collection in eight shards of nearly equal bytes."""
    return (balanced_shards(read_corpus(spark, folder, "documents"), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
