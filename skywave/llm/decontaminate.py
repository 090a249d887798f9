"""Find benchmark items inside documents.

An item counts as leaked when a document holds at least ``containment`` (0.8) of its
distinct five-word shingles.  Similarity of whole texts can't find a short item in a
long document, so the search is for containment, and in two steps:

1.  Items are partitioned by size (powers of two of their shingle count).  Each
    partition has a MinHash sketch length: the item's k smallest shingle hashes.  A
    document that holds 80 % of n shingles misses at most ``floor(0.2 n)`` of them, so
    with k one above that for the largest n of the partition, it must hold at least
    one sketch hash.  The search therefore loses no item at any document length.
2.  Each (document, item) candidate is verified by counting the item's shingles in the
    document exactly, on the shingle texts.

Words are runs of letters and digits, lower-cased.  A text of fewer than five words has
one shingle, its whole word sequence; a text without words has none and matches nothing.
Items without an id or text are left out.  Equal items with different ids each match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.column import Column

from skywave.llm.common import id_and_text, read_corpus, row_key, select_rows, stage

SHINGLE_WORDS = 5


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Word shingles of a text in order, repeats included; null without words."""
    def join(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " ")))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The outer transform splits the text once; used directly, it would be split for each shingle.
    return F.transform(F.array(words), join)[0]


def item_shingles(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, item_key, n_item, shingle, sketched) for every distinct shingle of
    every item."""
    each = (items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
            .withColumn("list", F.array_distinct(shingles(F.col("text"))))
            .select("item_id", F.xxhash64("text").alias("item_key"), F.size("list").alias("n_item"),
                    F.explode("list").alias("shingle")))
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("n_item"))) + 1) - 1  # of the item's size partition
    sketch = F.floor(largest * (1 - containment) + 1e-9) + 1
    order = Window.partitionBy("item_id", "item_key").orderBy(F.xxhash64("shingle"), "shingle")
    return each.withColumn("sketched", F.row_number().over(order) <= sketch)


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """(doc_id, text_key, item_id, n_shared, n_item, containment) for each leak."""
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    known = stage(item_shingles(items, containment), "item-shingles")
    # Written on its own, so that the planner knows its size and can choose the join by it.
    sketch = stage(known.where("sketched").select(F.xxhash64("shingle").alias("hash")).distinct(), "item-sketch")

    texts = id_and_text(docs).select("doc_id", row_key().alias("text_key"), "text")
    hashes = F.transform(shingles(F.col("text")), lambda s: F.xxhash64(s))
    suspects = (texts.select("doc_id", "text_key", F.explode(hashes).alias("hash"))
                .join(sketch, "hash", "left_semi").select("doc_id", "text_key").distinct())
    suspects = stage(suspects, "leak-suspects")
    held = (select_rows(texts, suspects).dropDuplicates(["doc_id", "text_key"])
            .select("doc_id", "text_key", F.explode(F.array_distinct(shingles(F.col("text")))).alias("shingle")))
    shared = (held.join(known, "shingle")
              .groupBy("doc_id", "text_key", "item_id", "item_key", "n_item").agg(F.count("*").alias("n_shared")))
    return (shared.where(F.col("n_shared") >= F.col("n_item") * containment - 1e-9)
            .select("doc_id", "text_key", "item_id", "n_shared", "n_item",
                    (F.col("n_shared") / F.col("n_item")).alias("containment")))


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = stage(find_leaks(docs, items).select("doc_id", "text_key").distinct(), "leaks")
    return select_rows(docs, leaks, "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document of the collection."""
    return find_leaks(read_corpus(spark, folder, "documents"),
                      read_corpus(spark, folder, "benchmark")).drop("text_key")
