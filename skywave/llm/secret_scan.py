"""Find secrets: known forms by pattern, unknown ones by how random they look.

Known forms (``BASE``) are assignments to a password-like name, access key ids and long
hexadecimal strings.  Further spans come from two character Markov chains, one trained
on random strings and one on ordinary identifiers: a long token outside the known spans
is a secret when the mean log-likelihood ratio of its character pairs is high enough.

Offsets are in code points, ends exclusive.  A null text counts as empty and has no
spans.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.column import Column

from skywave.llm.common import id_and_text, read_corpus, stage

#: kind, pattern (its value in group 1), least length of the value.
BASE = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
RANDOM = "random"
TOKEN = r"([A-Za-z0-9+/_=-]{20,})"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Mean log-likelihood ratio per character pair (in nats) from which a token is a secret.
LEAST_RATIO = 0.5

SPAN = "struct<start:bigint,place:int,end:bigint,kind:string,value:string>"


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], first: int) -> Column:
    """Running sums, or the like, of an array of longs: each value merged with all before it.

    A fold copies its result at each step.  The array is therefore cut into about as many blocks
    as each has values, which keeps long arrays affordable.
    """
    start = F.lit(first).cast("bigint")

    def scan(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<bigint>"), lambda done, x: F.concat(done, F.array(
            merge(F.coalesce(F.try_element_at(done, F.lit(-1)), start), x))))

    def cut(v: Column, width: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / width).cast("int")),
                           lambda b: F.slice(v, b * width + 1, width))

    def joined(parts: Column) -> Column:
        ends = F.concat(F.array(start), scan(F.transform(parts, lambda p: F.element_at(p, -1))))
        return F.flatten(F.zip_with(parts, F.slice(ends, F.lit(1), F.size(parts)),
                                    lambda own, before: F.transform(own, lambda x: merge(before, x))))

    def whole(v: Column) -> Column:
        blocks = named(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda width: cut(v, width))
        return F.when(F.size(v) == 0, v).otherwise(named(F.transform(blocks, scan), joined))

    return named(values, whole)


def pattern_spans(text: Column, kind: str, place: int, pattern: str, least: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` whose value has ``least``
    characters.  Each match is read with the gap before it, from the end of the last
    one on, so running sums of lengths give the offsets."""
    stepwise = F.lit(rf"(?s)\G(.*?)({pattern})")
    found = F.arrays_zip(*(F.regexp_extract_all(text, stepwise, F.lit(g)).alias(n)
                           for g, n in ((1, "gap"), (2, "hit"), (3, "value"))))

    def span(m: Column, end: Column) -> Column:
        return F.struct((end - F.char_length(m["hit"])).alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(kind).alias("kind"), m["value"].alias("value"))

    def spans(matches: Column) -> Column:
        lengths = F.transform(matches, lambda m: (F.char_length(m["gap"]) + F.char_length(m["hit"])).cast("bigint"))
        return F.filter(F.zip_with(matches, running(lengths, lambda a, b: a + b, 0), span),
                        lambda s: F.char_length(s["value"]) >= least)

    return F.when(text.rlike(pattern), named(found, spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def free_tokens(tokens: Column, base: Column) -> Column:
    """The tokens that touch no base span.

    In the order of starts, a token touches one before it that ends behind the token's start, or
    one after it that starts before the token's end.
    """
    def free(spans: Column) -> Column:
        own = len(BASE)
        ends = F.transform(spans, lambda s: F.when(s["place"] < own, s["end"]).otherwise(0))
        starts = F.transform(F.reverse(spans), lambda s: -F.when(s["place"] < own, s["start"]).otherwise(1 << 40))
        larger = lambda a, b: F.greatest(a, b)
        around = F.arrays_zip(spans.alias("span"), running(ends, larger, 0).alias("end"),
                              F.reverse(running(starts, larger, -(1 << 40))).alias("start"))
        kept = F.filter(around, lambda a: (a["span"]["place"] == own) & (a["end"] <= a["span"]["start"])
                        & (-a["start"] >= a["span"]["end"]))
        return F.transform(kept, lambda a: a["span"])

    return F.when((F.size(tokens) == 0) | (F.size(base) == 0), tokens).otherwise(
        named(F.array_sort(F.concat(base, tokens)), free))


def base_and_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, base, tokens): the known spans, and long tokens that touch none."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(pattern_spans(text, kind, place, pattern, least)
                      for place, (kind, pattern, least) in enumerate(BASE)))
    tokens = pattern_spans(text, RANDOM, len(BASE), TOKEN, 20)
    found = F.struct(F.array_sort(base).alias("base"), tokens.alias("tokens"))
    both = named(found, lambda f: F.struct(f["base"].alias("base"), free_tokens(f["tokens"], f["base"]).alias("tokens")))
    return id_and_text(docs).select("doc_id", both.alias("found")).select("doc_id", "found.*")


def training_tokens(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(token, random): values of the known spans as random strings, and the words of all
    documents as ordinary identifiers.  Both grow with the collection, so their balance,
    which decides on pairs that neither has, doesn't depend on its size."""
    values = found.select(F.explode("base.value").alias("token"), F.lit(True).alias("random"))
    words = F.regexp_extract_all("text", F.lit(r"([A-Za-z][A-Za-z_-]{5,})"), F.lit(1))
    return values.union(docs.select(F.explode(words).alias("token"), F.lit(False).alias("random")))


def pair_codes(token: Column) -> Column:
    """Codes of the adjacent character pairs of a token; characters outside the
    alphabet share one place."""
    places = F.transform(F.split(token, ""), lambda c: F.call_function("locate", c, F.lit(ALPHABET)))

    def pairs(p: Column) -> Column:
        rest = F.greatest(F.size(p) - 1, F.lit(0))
        return F.zip_with(F.slice(p, F.lit(1), rest), F.slice(p, F.lit(2), rest), lambda a, b: a * (len(ALPHABET) + 1) + b)

    return named(places, pairs)


def pair_ratios(samples: DataFrame) -> list[float]:
    """For each character pair, the log-likelihood ratio of its second character after
    its first, random strings over ordinary identifiers, with half a count added.

    Equal tokens are counted before they are cut into pairs.  The table that comes to the
    driver has one row per label and pair: at most twice the square of the alphabet.
    Without samples of both kinds every ratio is zero.
    """
    size = len(ALPHABET) + 1
    counts = {True: [0.0] * size * size, False: [0.0] * size * size}
    tokens = samples.where("char_length(token) > 1").groupBy("random", "token").count()
    pairs = tokens.select("random", "count", F.explode(pair_codes(F.col("token"))).alias("pair"))
    for row in pairs.groupBy("random", "pair").agg(F.sum("count").alias("count")).collect():
        counts[row["random"]][row["pair"]] = float(row["count"])
    if not any(counts[True]) or not any(counts[False]):
        return [0.0] * size * size

    def log_chance(table: list[float], pair: int) -> float:
        first = pair // size * size
        return math.log((table[pair] + 0.5) / (sum(table[first:first + size]) + 0.5 * size))

    return [log_chance(counts[True], pair) - log_chance(counts[False], pair) for pair in range(size * size)]


def scan(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """(doc_id, base, spans): known spans and all spans, each by start, then kind.

    ``samples`` (token, random) trains the chains; left out, they are drawn from ``docs``.
    """
    found = stage(base_and_tokens(docs), "secret-spans")
    ratios = F.array(*(F.lit(x) for x in pair_ratios(samples or training_tokens(docs, found))))

    def mean_ratio(token: Column) -> Column:
        total = F.aggregate(pair_codes(token), F.lit(0.0), lambda s, pair: s + F.get(ratios, pair))
        return total / (F.char_length(token) - 1)

    more = F.filter("tokens", lambda t: mean_ratio(t["value"]) >= least_ratio)
    return found.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def written(spans: str) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document of the collection."""
    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(read_corpus(spark, folder, "documents")).select(
        "doc_id", *(number(kind) for kind, _, _ in BASE), F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"))
