"""Clean and pack a text collection in five stages.

Toxic documents go first, then exact and near copies, then documents that hold benchmark
items; what is left is packed into training sequences.  Each stage reads what the one before
it wrote, so a broken run can go on from the last finished stage.

    import corpus_pipeline
    packed = corpus_pipeline.run(spark, "/data/collection")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skywave.llm.common import read_corpus, stage
from skywave.llm.decontaminate import drop_leaked
from skywave.llm.exact_dedup import drop_exact_copies
from skywave.llm.packing import pack
from skywave.llm.simhash import drop_near_copies
from skywave.llm.tokens import tokenizer_path
from skywave.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return drop_toxic(docs, read_corpus(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' pieces with their token ids and places in sequences."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``; return the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
