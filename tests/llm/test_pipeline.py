"""The corpus pipeline, stage by stage.  All texts here are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns of the collection with the names of scores, which must come through unharmed.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, quality double"
WORDS = [a + b for a in ("ri", "sto", "clou", "let", "gar", "win", "yel", "mar", "sil", "qui") for b in ("ver", "ne", "der", "ter", "dow", "low")]


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture
def folder(spark, workdir):
    item = prose(900, 30)
    texts = {n: prose(n) for n in range(40)} | {n: prose(n) + " you are vile scum" for n in range(100, 140)}
    texts |= {50: prose(1), 51: prose(2).replace(" ", "\n"), 52: prose(3, 4000) + " end", 53: prose(3, 4000) + " fin",
              60: prose(60) + " " + item + " " + prose(61), 70: None, 71: "", 72: " \t"}
    rows = [(n, text, None, "x", None, f"own {n}", n / 10) for n, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    labels = [(n, 1, int(n >= 100)) for n in texts if n < 30 or n >= 110]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir


def test_each_stage_takes_out_its_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(stage(spark, docs, folder), "pipeline-test")
        assert kept.dtypes == docs.dtypes, name
        assert all(r.toxicity == f"own {r.doc_id}" and r.quality == r.doc_id / 10 for r in kept.collect()), name
        ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in (docs, kept)]
        gone.append(ids[0] - ids[1])
        docs = kept
    toxic, exact, near, leaked = gone
    assert toxic == set(range(100, 140))
    assert exact == {50, 51, 70, 71}  # of the blank texts the longest stays
    assert len(near & {52, 53}) == 1 and len(near) == 1
    assert leaked == {60}
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_an_empty_collection_gives_no_sequences(spark, folder, workdir):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(stage(spark, docs, folder), "pipeline-test")
    assert docs.count() == 0
