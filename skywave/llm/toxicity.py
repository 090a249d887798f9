"""Toxicity by a factorization machine over hashed terms.

A document's terms are its lower-cased words and, of longer words, the first four to six
letters, so that inflected forms share their stem's term.  Terms are hashed to ``BUCKETS`` places; the
places that tell the classes apart best are the model's inputs.  Beside a weight for each
input the machine learns a short vector, and the products of these vectors weigh pairs: an
insult beside the mention of a group can count for more than the two alone.

The model is fitted on at most ``per_class`` labelled documents of each class, its bias is
set for the mix of classes among all labels, and it has a fixed size; scoring runs over whole texts in parallel.  A null or empty text gets the score
of a document without terms.  Without labels of both classes every score is that of the
only class, or 0 without labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.column import Column

from skywave.llm.common import id_and_text, in_fold, labelled_sample, mix_shift, read_corpus

BUCKETS = 1 << 22
WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def places(word: str) -> list[int]:
    """Hashed places of a word's terms: the word, and the stems that it extends."""
    terms = [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)]
    return [zlib.crc32(term.encode()) % BUCKETS for term in terms]


@dataclass
class FactorizationMachine:
    places: np.ndarray   # sorted hashed terms that are inputs
    bias: float
    weights: np.ndarray  # one for each input
    factors: np.ndarray  # inputs x factors

    def scorer(self, remembered: int = 200_000) -> Callable[[str | None], float]:
        """A function from a text to its chance of being toxic, which remembers the inputs
        of the last ``remembered`` words."""
        row = {int(place): i for i, place in enumerate(self.places)}

        @lru_cache(remembered)
        def inputs(word: str) -> tuple[int, ...]:
            return tuple(row[p] for p in places(word) if p in row)

        def score(text: str | None) -> float:
            rows = list(set(chain.from_iterable(map(inputs, words(text)))))
            vectors = self.factors[rows]
            pairs = 0.5 * (vectors.sum(0) ** 2 - (vectors ** 2).sum(0)).sum()
            return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[rows].sum() + pairs, -30, 30))))

        return score


def telling_places(documents: list[np.ndarray], toxic: np.ndarray, inputs: int, least_documents: int) -> np.ndarray:
    """The ``inputs`` hashed terms with the highest chi-square against the label."""
    def counts(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([documents[i] for i in np.flatnonzero(chosen)]), minlength=BUCKETS)

    with_toxic, with_clean = counts(toxic), counts(~toxic)
    there = np.flatnonzero(with_toxic + with_clean >= least_documents)
    a, b = with_toxic[there].astype(float), with_clean[there].astype(float)
    c, d = toxic.sum() - a, (~toxic).sum() - b
    chi = (a * d - b * c) ** 2 / np.maximum((a + b) * (c + d), 1)
    return np.sort(there[np.argsort(-chi, kind="stable")[:inputs]])


def fit(documents: list[np.ndarray], labels: np.ndarray, inputs: int = 1024, factors: int = 4,
        least_documents: int = 3, rounds: int = 200, rate: float = 0.05, decay: float = 1e-3) -> FactorizationMachine:
    """Fit by full-batch Adam with decoupled weight decay."""
    toxic = np.asarray(labels, bool)
    if toxic.all() or not toxic.any():
        bias = 30.0 if toxic.any() else -30.0
        return FactorizationMachine(np.empty(0, np.int64), bias, np.empty(0), np.empty((0, factors)))
    chosen = telling_places(documents, toxic, inputs, least_documents)
    x = np.stack([np.isin(chosen, d, assume_unique=True) for d in documents]).astype(np.float32)
    w = np.zeros(len(chosen) + 1, np.float32)
    v = np.random.default_rng(7).normal(0, 0.01, (len(chosen), factors)).astype(np.float32)
    moments = [np.zeros_like(p) for p in (w, w, v, v)]
    for step in range(1, rounds + 1):
        sums = x @ v
        margin = w[0] + x @ w[1:] + 0.5 * ((sums ** 2).sum(1) - x @ (v ** 2).sum(1))
        error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(toxic)).astype(np.float32)
        slope = x.T @ error
        for k, (p, g) in enumerate(((w, np.r_[error.sum(), slope]), (v, x.T @ (error[:, None] * sums) - v * slope[:, None]))):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (g - first)
            second += 0.001 * (g ** 2 - second)
            kept = p[0] if k == 0 else None
            p *= 1 - rate * decay
            if kept is not None:
                p[0] = kept  # the bias doesn't decay
            p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(chosen, float(w[0]), w[1:], v)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> FactorizationMachine:
    """Fit on at most ``per_class`` documents of each class; ``labels`` is (doc_id, label).
    Terms are hashed on the executors, and only those of the sample come back."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique([p for word in words(t) for p in places(word)]).astype(np.int32) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "terms": found})

    sample = labelled_sample(docs, labels, per_class).mapInPandas(hashed, "label int, terms array<int>").toPandas()
    model = fit([np.asarray(t, np.int32) for t in sample["terms"]], sample["label"].to_numpy(bool))
    model.bias += mix_shift(labels, per_class)
    return model


def toxicity_of(text: Column, model: FactorizationMachine) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score_one = model.scorer()
        for texts in batches:
            yield pd.Series([score_one(t) for t in texts], dtype="float64")

    return chance(text)


def score(docs: DataFrame, model: FactorizationMachine, name: str = "toxicity") -> DataFrame:
    """``docs`` with their toxicity in column ``name``."""
    return docs.withColumn(name, toxicity_of(docs["text"], model))


def training_labels(labels: DataFrame) -> DataFrame:
    """Toxicity labels outside the fold that is held out for measuring."""
    return labels.where(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("toxic").cast("int").alias("label"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, with their own columns."""
    model = train(docs, training_labels(labels))
    return docs.where(toxicity_of(docs["text"], model) < least)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the collection."""
    docs = id_and_text(read_corpus(spark, folder, "documents"))
    model = train(docs, training_labels(read_corpus(spark, folder, "labels")))
    return score(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
