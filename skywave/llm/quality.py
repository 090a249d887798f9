"""Text quality by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.  In each chunk
every learned filter slides over the bytes, and its highest response stays.  The means of
these responses over all chunks, and their maxima, are combined into one probability, so the
start, middle and end of a document all count.

The network is fitted on at most ``per_class`` labelled documents of each class; fitting and
scoring use every chunk of a text.  Its bias is set for the mix of classes among all labels.  A null text counts
as empty and scores like one chunk of padding.  Without labels of both classes every score is
that of the only class, or 0 without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from skywave.llm.common import id_and_text, in_fold, labelled_sample, mix_shift, read_corpus

CHUNK, OVERLAP = 256, 32      # bytes
WIDTH, STRIDE = 8, 4          # of a filter
BLOCK = 256                   # chunks convolved at a time


def chunks(text: str | None) -> np.ndarray:
    """Overlapping chunks of a text's bytes as rows; the last is padded with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros((count - 1) * step + CHUNK, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    embedding: np.ndarray  # 256 x dimensions
    filters: np.ndarray    # WIDTH * dimensions x filters
    offset: np.ndarray     # of each filter
    head: np.ndarray       # weights of means and maxima, then the bias

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Embedded filter windows: chunks x places x (WIDTH * dimensions)."""
        size = self.embedding.shape[1]
        flat = self.embedding[rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, WIDTH * size, axis=1)[:, ::STRIDE * size]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each chunk, before its offset."""
        seen = self.windows(rows)
        return (seen.reshape(-1, seen.shape[-1]) @ self.filters).reshape(len(rows), seen.shape[1], -1)

    def highest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter in each chunk, and its place."""
        values, places = [], []
        for at in range(0, len(rows), BLOCK):
            found = self.responses(rows[at:at + BLOCK])
            places.append(found.argmax(1))
            values.append(np.take_along_axis(found, places[-1][:, None], 1)[:, 0])
        return np.concatenate(values), np.concatenate(places)

    def score(self, text: str | None) -> float:
        """Chance that a text is of good quality."""
        rows, total, most = chunks(text), 0.0, 0.0
        for at in range(0, len(rows), BLOCK):
            highest = np.maximum(self.responses(rows[at:at + BLOCK]).max(1) + self.offset, 0)
            total, most = total + highest.sum(0), np.maximum(most, highest.max(0))
        return float(chance(np.r_[total / len(rows), most, 1] @ self.head))


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, dimensions: int = 6, filters: int = 24, steps: int = 500,
        batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fit by Adam on mini-batches of documents, given as their chunks.  Only the place of each highest response
    passes an error back to its filter and bytes."""
    random = np.random.default_rng(11)
    good = np.asarray(labels, bool)
    net = ByteNetwork(random.normal(0, 0.5, (256, dimensions)).astype(np.float32),
                      random.normal(0, 0.2, (WIDTH * dimensions, filters)).astype(np.float32),
                      np.zeros(filters, np.float32), np.zeros(2 * filters + 1, np.float32))
    if good.all() or not good.any():
        net.head[-1] = 30.0 if len(good) and good.all() else -30.0
        return net
    parts = (net.embedding, net.filters, net.offset, net.head)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    order = np.concatenate([random.permutation(len(rows)) for _ in range(-(-steps * batch // len(rows)))])
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch:step * batch]
        data = np.concatenate([rows[i] for i in chosen])
        counts = np.array([len(rows[i]) for i in chosen])
        starts, of = np.r_[0, counts.cumsum()[:-1]], np.repeat(np.arange(len(chosen)), counts)
        highest, place = net.highest(data)
        highest = np.maximum(highest + net.offset, 0)
        most = np.maximum.reduceat(highest, starts)
        inputs = np.c_[np.add.reduceat(highest, starts) / counts[:, None], most, np.ones(len(chosen))].astype(np.float32)
        error = ((chance(inputs @ net.head) - good[chosen]) / len(chosen)).astype(np.float32)
        # Back through the maxima: each filter learns from one window a chunk.
        back = error[of, None] * (net.head[:filters] / counts[of, None]
                                  + net.head[filters:-1] * (highest == most[of]))
        back = np.where(highest > 0, back, 0).astype(np.float32)
        to_filters, to_bytes = np.zeros_like(net.filters), np.zeros_like(net.embedding)
        for at in range(0, len(data), BLOCK):
            part, slope = data[at:at + BLOCK], back[at:at + BLOCK]
            bytes_at = place[at:at + BLOCK, :, None] * STRIDE + np.arange(WIDTH)  # chunks x filters x WIDTH
            read = part[np.arange(len(part))[:, None, None], bytes_at]
            seen = net.embedding[read].reshape(len(part), filters, -1)
            to_filters += np.einsum("cf,cfw->wf", slope, seen)
            errors = (slope[..., None] * net.filters.T).reshape(-1, dimensions)
            for k in range(dimensions):
                to_bytes[:, k] += np.bincount(read.ravel(), errors[:, k], 256)
        for p, g, (first, second) in zip(parts, (to_bytes, to_filters, back.sum(0), inputs.T @ error), moments):
            first += 0.1 * (g - first)
            second += 0.001 * (g ** 2 - second)
            p -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return net


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ByteNetwork:
    """Fit on at most ``per_class`` documents of each class; ``labels`` is (doc_id, label).
    Only the chunks of the sampled texts come to the driver."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"label": part["label"], "data": [chunks(t).tobytes() for t in part["text"]]})

    sample = labelled_sample(docs, labels, per_class).mapInPandas(cut, "label int, data binary").toPandas()
    model = fit([np.frombuffer(d, np.uint8).reshape(-1, CHUNK) for d in sample["data"]], sample["label"].to_numpy(bool))
    model.head[-1] += mix_shift(labels, per_class)
    return model


def score(docs: DataFrame, model: ByteNetwork, name: str = "quality") -> DataFrame:
    """``docs`` with their quality, from 0 to 1, in column ``name``."""
    @F.pandas_udf("double")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, good(docs["text"]))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the collection."""
    docs = id_and_text(read_corpus(spark, folder, "documents"))
    labels = read_corpus(spark, folder, "labels").where(~in_fold("doc_id", 5, 0))
    model = train(docs, labels.select("doc_id", F.col("quality").cast("int").alias("label")))
    return score(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))
