"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits: one is set where more than half of the hashes of the text's word
shingles have it set.  Fingerprints link at ``radius`` or fewer differing bits.

Candidates come from 2^(radius+1) - 1 tables.  Each bit gets a nonzero code of radius+1 binary
digits, each table such a number, and a table compares the bits whose code shares an odd number
of digits with its own.  The codes of ``radius`` differing bits can't span the whole space, so
some table ignores all of them: every pair within the radius meets in a table, by construction.

Within a bucket no pairs are listed.  For radius 2, two fingerprints are within it exactly
when they share a hub, which is a fingerprint at most one bit from both.  Each member of
a bucket with company names the hubs that differ in a bit the table ignores, and members of
a hub, at most 65, link to the smallest.  Groups of equal fingerprints are one member.

Words are runs of anything but ASCII white space, A-Z lower-cased.  A text with fewer words
than a shingle has one shingle, its whole sequence; one without words, or a null text, has
fingerprint zero, which links like any other.  Rows without an id take part, but don't name a
group unless it has no other.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from skywave.llm.common import id_and_text, one_row_each, read_corpus, row_key, stage
from skywave.llm.components import smallest_reachable

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCK = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest as xxh64

    words = WORDS.findall((text or "").encode("utf-8", "replace").translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]].tolist()
    stops = (ends - 1).tolist()[min(size, len(words)) - 1:]
    hashes = np.fromiter((xxh64(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = sum(np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for at in range(0, len(hashes), BLOCK))
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, print) of each document."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return id_and_text(docs).select("doc_id", row_key().alias("text_key"), simhash("text").alias("print"))


def covering_masks(radius: int) -> list[int]:
    """The bits that each table compares, as signed integers."""
    digits = (1 << radius + 1) - 1
    masks = []
    for table in range(1, digits + 1):
        bits = sum(1 << bit for bit in range(64) if (table & (bit % digits + 1)).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join the distinct values of column ``print`` wherever two
    differ in at most two bits."""
    masks = F.array(*(F.lit(m) for m in covering_masks(RADIUS)))
    cells = prints.select("print", F.posexplode(masks).alias("table", "mask")).withColumn(
        "cell", F.col("print").bitwiseAND(F.col("mask")))
    company = (cells.groupBy("table", "cell").agg(F.min("print").alias("low"), F.max("print").alias("high"))
               .where("low <> high").select("table", "cell"))
    met = cells.join(company, ["table", "cell"]).select("print", "mask")
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)))
    ignored = F.filter(flips, lambda f: f.bitwiseAND(F.col("mask")) == 0)
    hubs = met.select("print", F.explode(ignored).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("hub"))
    members = hubs.groupBy("hub").agg(F.collect_set("print").alias("members")).where("size(members) > 1")
    return (members.select(F.array_min("members").alias("b"), F.explode("members").alias("a"))
            .where("a <> b").select("a", "b").distinct())


def near_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, print, root, component_id): the group of near-duplicates of each
    document.  ``root`` is its smallest fingerprint, and ``component_id`` the smallest id that
    links of at most two bits reach; only the root tells groups without ids apart."""
    marked = stage(fingerprints(docs, size), "fingerprints")
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    distinct = stage(distinct, "distinct-fingerprints")
    roots = smallest_reachable(near_links(distinct)).select(F.col("node").alias("print"), "root")
    placed = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    placed = stage(placed, "placed-fingerprints")
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stage(placed.join(names, "root").select("print", "root", "component_id"), "named-fingerprints")
    return marked.join(groups, "print").select("doc_id", "text_key", "print", "root", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns: that of smallest id, rows without
    an id last, and of smallest text hash among those."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    return one_row_each(docs, near_groups(docs).groupBy("root").agg(first).select("first.doc_id", "first.text_key"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the collection."""
    return near_groups(read_corpus(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
