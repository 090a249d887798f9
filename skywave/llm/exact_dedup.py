"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and sorted by
the text's SHA-256.  A new batch is reduced to one row per digest, the digests that
the index already holds are taken out by a sort-merge anti-join that reads the index
in its bucket order, and the rest is appended.  Index size follows the number of
distinct texts, and a batch never rewrites what is stored.

Texts are equal when they match after deleting ASCII white space; a null text counts
as empty.  Of equal texts in one batch the row with the most code points in its
original text stays, then the smallest id, rows without an id last.  Where the index
held the text before the batch, no row of the batch stays.

A batch may be named.  If it is then repeated after a failure, the texts that it brought to the
index before still count as its own, and the same rows stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from skywave.llm.common import id_and_text, one_row_each, read_corpus, row_key, stage
from skywave.session import fresh_subdir, list_subfolders, shared_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGEST = "text_sha256"


ENTRY = f"{DIGEST} string, keep_id bigint, group_size bigint, batch string"
ROWS_PER_BUCKET = 4_000_000


class DigestIndex:
    """A digest index stored under folder ``path``.

    Its number of buckets is fixed and stored when it is made, by ``expected`` distinct texts;
    later it is read from there.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str, expected: int = 0):
        self.spark, self.path = spark, f"{path}/digests"
        if not list_subfolders(spark, path, "buckets"):
            made = max(16, -(-expected // ROWS_PER_BUCKET))
            spark.createDataFrame([(made,)], "buckets int").coalesce(1).write.parquet(f"{path}/buckets")
        self.buckets = spark.read.schema("buckets int").parquet(f"{path}/buckets").first()["buckets"]

    def entries(self) -> DataFrame:
        """All entries, read without their buckets, so that a digest shared by very many rows can be split."""
        if not list_subfolders(self.spark, self.path.rpartition("/")[0], "digests"):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(self.path)

    def append_unseen(self, groups: DataFrame, batch: str) -> None:
        """Append the ``groups`` (one row per digest) that the index doesn't hold.

        The catalog knows the index by a name of its own while it is written, which tells Spark
        about its buckets; dropping that name leaves the files alone.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(f"""create table {table} ({ENTRY}) using parquet location '{self.path}'
                           clustered by ({DIGEST}) sorted by ({DIGEST}) into {self.buckets} buckets""")
        try:
            held = self.spark.table(table).select(DIGEST)
            unseen = groups.join(held.hint("merge"), DIGEST, "left_anti")
            (unseen.select(DIGEST, "keep_id", "group_size", F.lit(batch).alias("batch"))
             .repartition(self.buckets, DIGEST).sortWithinPartitions(DIGEST).write.insertInto(table))
        finally:
            self.spark.sql(f"drop table {table}")


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, row, text_key, n_chars, text_sha256) of each document."""
    text = F.coalesce("text", F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    return id_and_text(docs).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), row_key().alias("text_key"),
        F.char_length(text).cast("long").alias("n_chars"), F.sha2(bare, 256).alias(DIGEST))


def add_batch(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Add ``docs`` to ``index``; return each document with its group and fate.

    Columns: doc_id, keep_id (the id that stands for the text), group_size (rows of the
    batch that first brought the text), kept, text_sha256, text_key.
    """
    batch = batch or uuid.uuid4().hex
    rows = stage(digests(docs), "digests")
    rank = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    first = F.min(F.struct(rank.alias("rank"), F.col("doc_id"), F.col("row")))
    groups = stage(rows.groupBy(DIGEST).agg(first.alias("first"), F.count("*").alias("group_size"))
                   .select(DIGEST, F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"),
                           "group_size"), "digest-groups")
    index.append_unseen(groups, batch)
    stays = F.when(F.col("batch") == batch, F.col("keep_row")).alias("keep_row")
    fates = index.entries().join(groups.select(DIGEST, "keep_row"), DIGEST).select(DIGEST, "keep_id", "group_size", stays)
    kept = F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False))
    return rows.join(fates, DIGEST).select("doc_id", "keep_id", "group_size", kept.alias("kept"), DIGEST, "text_key")


def new_index(spark: SparkSession, expected: int = 0) -> DigestIndex:
    """An empty index in the shared working folder."""
    return DigestIndex(spark, fresh_subdir(shared_dir(spark), "digest-index"), expected)


def drop_exact_copies(docs: DataFrame, index: DigestIndex | None = None, batch: str | None = None) -> DataFrame:
    """The documents that stay, with all their columns."""
    marked = add_batch(docs, index or new_index(docs.sparkSession, docs.count()), batch)
    return one_row_each(docs, marked.where("kept"))


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the collection with the copy that stays for it."""
    docs = read_corpus(spark, folder, "documents")
    marked = add_batch(docs, new_index(spark, docs.count()))
    return marked.select("doc_id", "keep_id", "group_size", "kept", DIGEST)
