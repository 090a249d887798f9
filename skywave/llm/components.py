"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skywave.llm.common import stage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): the smallest node it can reach.

    Two steps alternate until nothing changes: each node passes the smallest neighbour
    it knows to its larger neighbours, then to its smaller ones.  Paths shorten quickly,
    so long chains take few passes.  Every pass is a grouped minimum and a join, written
    to the shared folder; no node's neighbours are ever gathered in one place.
    """
    links = stage(both_ways(links.where("a <> b")).where("a > b").distinct(), "links")
    before = None
    while True:
        ways = both_ways(links)
        least = ways.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = stage(large.where("a <> b"), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", "least")).where("a <> b").distinct()
        links = stage(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node").union(
                links.select("b", "b").distinct())
        before = now


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select("b", "a"))
