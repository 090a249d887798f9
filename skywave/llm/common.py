"""Shared helpers: document columns, staged tables and labelled training samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.column import Column

from skywave.session import fresh_subdir, shared_dir

SAMPLE_PARTS = 256


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table ``<folder>/<name>.parquet`` of the text collection."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, so that no other column's name can clash."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared working folder and read
    it back: later steps neither recompute it nor depend on the executors that did."""
    spark = df.sparkSession
    path = fresh_subdir(shared_dir(spark), label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(id_column: str | Column, folds: int, fold: int) -> Column:
    """True for ids whose crc32 (of the id as text) leaves ``fold`` modulo ``folds``;
    false for a null id."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(label, text) of at most ``per_class`` documents of each class.

    ``labels`` holds (doc_id, label).  Ids are chosen by their hash from the narrow
    label table, so the sample is the same on every run, and only the chosen ids'
    texts are read.  A class is first cut down in ``SAMPLE_PARTS`` parts, so the last sort
    gets at most that many times ``per_class`` ids.  Rows without an id, label or text are
    left out.
    """
    def first(ids: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy("label", *keys).orderBy("hash", "doc_id")
        return ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class)

    ids = (labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
           .withColumn("hash", F.xxhash64("doc_id")).withColumn("part", F.pmod("hash", F.lit(SAMPLE_PARTS))))
    chosen = first(first(ids, "part")).select("doc_id", "label")
    return id_and_text(docs).where("text is not null").join(F.broadcast(chosen), "doc_id").select("label", "text")


def mix_shift(labels: DataFrame, per_class: int) -> float:
    """What to add to the log-odds of class 1 of a model fitted on ``labelled_sample``.

    The sample takes a smaller share of a large class than of a small one; this gives the
    model the mix of classes that all ``labels`` (doc_id, label 0 or 1) have.  It is zero
    where the sample took every label.
    """
    ids = labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    thinned = {bool(r["label"]): max(r["count"] / per_class, 1) for r in ids.groupBy("label").count().collect()}
    return math.log(thinned.get(True, 1) / thinned.get(False, 1))


def row_key(text_col: str = "text") -> Column:
    """Cheap hash of a text (null counts as empty); with the id it names a row even
    where ids are null or repeated."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def select_rows(docs: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs``, all columns kept, that ``wanted`` (doc_id, text_key) names;
    ``how="left_anti"`` gives the others."""
    named = wanted.select(F.col("doc_id").alias("_wanted_id"), F.col("text_key").alias("_wanted_key"))
    match = docs["doc_id"].eqNullSafe(named["_wanted_id"]) & (row_key() == named["_wanted_key"])
    return docs.join(named, match, how)


def one_row_each(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``select_rows``, with rows that repeat both id and text reduced to one."""
    kept = select_rows(docs, wanted).withColumn("_text_key", row_key())
    return kept.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
