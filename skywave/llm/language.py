"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over character n-grams.  The models
share sorted arrays of n-gram hashes, one for each order, with a column of log
probabilities for each language; a text looks its characters up by binary search and goes
to a shorter n-gram only where the longer one is unknown.  The language with the lowest
cross-entropy per character wins.  ``accepted`` is false where even that entropy is above
what nearly all training texts of the language reach: the text is likely in none of them.

Texts are lower-cased, and every run of other characters than letters counts as one blank.
A null text or one without letters is ``und`` with score 0, as is every text when nothing
could be learned.  The models are fitted on at most ``per_language`` documents of each
language; scoring covers whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from skywave.llm.common import id_and_text, in_fold, labelled_sample, read_corpus

ORDER = 4
UNKNOWN = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)
BLANK = 32
IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
PIECE = 1 << 18  # characters looked up at a time


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, blanks around it, other runs as one blank;
    empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = IS_LETTER[codes]
    if not is_letter.any():
        return np.empty(0, np.uint64)
    codes = np.concatenate([[BLANK], np.where(is_letter, codes, BLANK), [BLANK]]).astype(np.uint64)
    return codes[np.r_[True, (codes[1:] != BLANK) | (codes[:-1] != BLANK)]]


def hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the n-gram that starts at each place."""
    size = len(codes) - order + 1
    out = np.zeros(max(size, 0), np.uint64)
    for k in range(order if size > 0 else 0):
        out = (out ^ codes[k:k + size]) * MIX
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageModels:
    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)     # by order from 1: sorted hashes
    log_chance: list[np.ndarray] = field(default_factory=list)  # n-grams x languages
    contexts: list[np.ndarray] = field(default_factory=list)  # sorted hashes of histories
    log_backoff: list[np.ndarray] = field(default_factory=list)
    log_unseen: float = 0.0
    limits: np.ndarray = field(default_factory=lambda: np.empty(0))

    def entropy(self, codes: np.ndarray) -> np.ndarray:
        """Mean negative log chance of a character under each language, in nats.  The
        first blank only serves as context."""
        total = np.zeros(len(self.languages))
        for at in range(1, len(codes), PIECE):
            total -= self.log_sum(codes, at, min(at + PIECE, len(codes)))
        return total / max(len(codes) - 1, 1)

    def log_sum(self, codes: np.ndarray, start: int, end: int) -> np.ndarray:
        """Sum of log chances of the characters from ``start`` to ``end``."""
        total = np.zeros(len(self.languages))
        left = np.arange(start, end)
        for order in range(len(self.grams), 0, -1):
            ready = left >= order - 1
            first = max(start - order + 1, 0)
            known = hashes(codes[first:end], order)
            wanted = known[left[ready] - order + 1 - first]
            at, found = look_up(self.grams[order - 1], wanted)
            total += self.log_chance[order - 1][at[found]].sum(0, dtype=np.float64)
            if order > 1:
                missing = left[ready][~found]
                before = hashes(codes[first:end], order - 1)[missing - order + 1 - first]
                at, there = look_up(self.contexts[order - 2], before)
                total += self.log_backoff[order - 2][at[there]].sum(0, dtype=np.float64)
                left = np.concatenate([left[~ready], missing])
            else:
                total += self.log_unseen * (~found).sum()
        return total

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of the evidence, and whether the text looks like it."""
        codes = letters(text)
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0, False
        entropy = self.entropy(codes)
        best = int(entropy.argmin())
        share = 1 / np.exp(-(entropy - entropy[best]) * min(len(codes), 50)).sum()
        return self.languages[best], float(share), bool(entropy[best] <= self.limits[best])


def look_up(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted hashes in a sorted table, and which are there."""
    if not len(table):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def fit(texts: dict[str, list[str]], order: int = ORDER, discount: float = 0.75) -> LanguageModels:
    """Interpolated Kneser-Ney models: the highest order counts occurrences, lower orders
    count distinct characters before the n-gram."""
    coded = {name: [c for c in map(letters, texts[name]) if len(c)] for name in sorted(texts)}
    coded = {name: own for name, own in coded.items() if own}
    models = LanguageModels(list(coded))
    if not coded:
        return models
    symbols = len(np.unique(np.concatenate([np.unique(c) for own in coded.values() for c in own]))) + 1
    models.log_unseen = -np.log(symbols)
    lower = None
    for n in range(1, order + 1):
        tables = []
        for own in coded.values():
            # One row per distinct (n+1)-gram for lower orders: each counts once.
            longer = n if n == order else n + 1
            whole = np.concatenate([hashes(c, longer) for c in own])
            gram = np.concatenate([hashes(c[longer - n:], n) for c in own])
            history = np.concatenate([hashes(c[longer - n:], n - 1)[:max(len(c) - longer + 1, 0)] for c in own])
            shorter = np.concatenate([hashes(c[longer - n + 1:], n - 1)[:max(len(c) - longer + 1, 0)] for c in own])
            if n < order:
                once = np.unique(whole, return_index=True)[1]
                gram, history, shorter = gram[once], history[once], shorter[once]
            found, first, count = np.unique(gram, return_index=True, return_counts=True)
            context, of = np.unique(history[first], return_inverse=True)
            total = np.bincount(of, count, len(context))
            backoff = discount * np.bincount(of, minlength=len(context)) / total
            tables.append((found, count, history[first], shorter[first], context, total, backoff))
        grams, place = np.unique(np.concatenate([t[0] for t in tables]), return_index=True)
        history = np.concatenate([t[2] for t in tables])[place]
        shorter = np.concatenate([t[3] for t in tables])[place]
        contexts = np.unique(np.concatenate([t[4] for t in tables]))
        chances, backoffs = np.empty((len(grams), len(tables))), np.ones((len(contexts), len(tables)))
        for k, (found, count, _, _, context, total, backoff) in enumerate(tables):
            backoffs[look_up(contexts, context)[0], k] = backoff
            if lower is None:
                base = np.full(len(grams), 1 / symbols)
            else:
                at, there = look_up(lower[0], shorter)
                base = np.where(there, lower[1][at, k], 1 / symbols)
            own, there = look_up(found, grams)
            of, seen = look_up(context, history)
            direct = np.where(there, (count[own] - discount) / total[of], 0)
            chances[:, k] = direct + np.where(seen, backoff[of], 1) * base
        lower = (grams, chances)
        models.grams.append(grams)
        models.log_chance.append(np.log(chances).astype(np.float32))
        if n > 1:
            models.contexts.append(contexts)
            models.log_backoff.append(np.log(backoffs).astype(np.float32))
    own_entropy = [[models.entropy(c)[k] for c in own] for k, own in enumerate(coded.values())]
    models.limits = np.array([np.quantile(e, 0.99) * 1.1 for e in own_entropy])
    return models


def train(docs: DataFrame, per_language: int = 400) -> LanguageModels:
    """Fit on at most ``per_language`` documents (doc_id, text, lang) of each language."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, per_language).toPandas()
    return fit({str(name): list(own) for name, own in sample.groupby("label")["text"]})


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, language, score, accepted) of each document."""
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([models.predict(t) for t in batch["text"]], columns=["language", "score", "accepted"])
            yield found.assign(doc_id=batch["doc_id"].array)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInPandas(predict, f"doc_id {kind}, language string, score double, accepted boolean")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the collection."""
    docs = read_corpus(spark, folder, "documents")
    models = train(docs.where(~in_fold("doc_id", 4, 2)))
    return identify(docs, models).select(
        "doc_id", in_fold("doc_id", 4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")
