"""What each text filter removes, in every order that the filters could run in.

A filter late in a chain only sees what earlier ones left, so its own count says little
about its worth.  This audit counts, for every order and step, what goes there, what would
have gone anyway, and which good or toxic documents are lost.

Each document is reduced to the set of filters that it fails.  A part of the collection
then has at most 32 different sets, whatever its size; each set is folded over the list
of all orders, which gives one weighted row per order and step, and these rows are summed
place by place.

A null text counts as empty, and a null source as the empty one.  Repeated rows each count.
A row without an id is never a copy.  Labels that repeat an id count once, as 1 where any
says 1.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.column import Column

from skywave.llm.common import read_corpus, stage

#: A: short; B: repetitive; C: capitals; D: symbols; E: copy of an earlier document.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def failed_by_text(text: Column) -> Column:
    """The filters A to D that a text fails, as bits."""
    pieces = F.array(F.split(text, r"[\x20\x09-\x0D]+"))
    # The lambda gives the list of pieces a name, so that it is made once.
    words = F.transform(pieces, lambda p: F.struct(F.size(F.array_remove(p, "")).cast("long").alias("all"),
                                                   F.size(F.array_distinct(F.array_remove(p, ""))).alias("distinct")))[0]
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")

    def failed(count: Column, distinct: Column) -> Column:
        fails = {"A": count < 200, "B": distinct * 100 < count * 50,
                 "C": capitals * 100 > F.char_length(text) * 2, "D": text.rlike(r"[#$%&*|]")}
        return sum((F.when(failed, bit(name)).otherwise(0) for name, failed in fails.items()), F.lit(0))

    return F.transform(F.array(words), lambda w: failed(w["all"], w["distinct"]))[0]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, docs, good, toxic): documents of each source by the filters they fail.

    Copies are found from digests: the smallest id of each text passes filter E.  No text
    is shuffled, and equal texts are combined before they meet.
    """
    plain = docs.select(F.col("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = stage(plain.select("doc_id", "part", F.sha2("text", 256).alias("digest"),
                              failed_by_text(F.col("text")).alias("failed")), "filter-failures")

    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
            .withColumn("failed", F.col("failed") + F.when(copy, bit("E")).otherwise(0))
            .groupBy("part", "failed")
            .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def steps(cell: Column, order: Column) -> Column:
    """Fold one set of failed filters over one order: an array with a row of counts for
    each step."""
    none = F.lit(0).cast("long")
    row = "struct<filter:int," + ",".join(f"{c}:bigint" for c in COUNTS) + ">"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{row}>").alias("rows"))

    def step(done: Column, own: Column) -> Column:
        fails = cell["failed"].bitwiseAND(own) != 0
        here = fails & ~done["gone"]
        counts = (F.when(~fails & ~done["gone"], cell["docs"]), F.when(here, cell["docs"]),
                  F.when(fails & done["gone"], cell["docs"]), F.when(cell["failed"] == own, cell["docs"]),
                  F.when(here, cell["good"]), F.when(here, cell["toxic"]))
        counted = F.struct(own.alias("filter"), *(c.otherwise(none).alias(n) for n, c in zip(COUNTS, counts)))
        return F.struct((fails | done["gone"]).alias("gone"), F.concat(done["rows"], F.array(counted)).alias("rows"))

    return F.aggregate(order, start, step, lambda done: done["rows"])


def audit_orders(cells: DataFrame) -> DataFrame:
    """One row for each part, order and step from ``failure_counts``."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    masks = F.array(*(F.array(*(F.lit(bit(name)) for name in order)) for order in orders))
    rows = F.flatten(F.transform(masks, lambda order: steps(F.col("cell"), order)))
    # A part has at most one cell for each set of filters, so its cells can meet before they are folded.
    folded = (cells.repartition("part").select("part", F.struct("failed", "docs", "good", "toxic").alias("cell"))
              .select("part", F.posexplode(rows).alias("at", "row")))
    merged = folded.groupBy("part", "at", "row.filter").agg(*(F.sum(f"row.{n}").alias(n) for n in COUNTS))
    order = F.get(F.array(*map(F.lit, orders)), F.floor(F.col("at") / len(FILTERS)).cast("int"))
    return merged.select("part", order.alias("filter_order"), (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"),
                         *COUNTS, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the whole collection, by source."""
    return audit_orders(failure_counts(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")))
