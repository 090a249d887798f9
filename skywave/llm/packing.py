"""Pack tokenised documents into as few fixed-size training sequences as possible.

Documents longer than a sequence are cut into full pieces; everything else stays whole.  The
plan is made from how many pieces there are of each length, at most ``capacity`` numbers,
so its size and time don't grow with the data:

1.  Of pieces above a third of the capacity at most two fit in a sequence.  The largest
    takes the largest partner that fits, for as many sequences as there are of both.
2.  Shorter pieces follow by length, longest first, each into the fullest sequence that still
    has room.

Every piece is numbered among those of its length, and the plan turns (length, number) into a
sequence and an offset.

Each document ends with the id ``end``; a null text counts as empty, so it is one piece of that
id.  Rows that repeat an id are packed like any others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skywave.llm.common import id_and_text, read_corpus, stage
from skywave.llm.tokens import tokenizer_path, word_encoder

CAPACITY = 2048


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    Each row places ``number`` pieces of ``length``, from the ``first``-th on: ``each`` to a
    sequence, from ``sequence`` and ``offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: Counter[int] = Counter()
    rows: list[tuple[int, ...]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
    free: list[int] = []                         # sorted keys of room
    opened = 0

    def place(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        rows.append((length, placed[length], number, each, sequence, offset))
        placed[length] += number
        left[length] -= number

    def keep(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in room:
                room[gap] = []
                insort(free, gap)
            room[gap].append((sequence, number))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        at = bisect_left(large, capacity - length + 1) - 1
        partner = large[at] if at >= 0 else 0
        if partner == length and left[length] == 1:
            partner = large[at - 1] if at > 0 else 0
        if partner == length:
            number = left[length] // 2
            place(length, 2 * number, 2, opened, 0)
        else:
            number = min(left[length], left[partner]) if partner else left[length]
            place(length, number, 1, opened, 0)
            if partner:
                place(partner, number, 1, opened, length)
        keep(capacity - length - partner, opened, number)
        opened += number
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(free, length)
            if at == len(free):
                keep(capacity, opened, -(-left[length] // (capacity // length)))
                opened += -(-left[length] // (capacity // length))
                continue
            gap = free[at]
            sequence, number = room[gap].pop()
            if not room[gap]:
                del room[gap], free[at]
            each = gap // length
            full = min(number, left[length] // each)
            if full:
                place(length, full * each, each, sequence, capacity - gap)
                keep(gap - each * length, sequence, full)
            rest = left[length] if full < number else 0
            if rest:
                place(length, rest, rest, sequence + full, capacity - gap)
                keep(gap - rest * length, sequence + full, 1)
            keep(gap, sequence + full + bool(rest), number - full - bool(rest))
    return pd.DataFrame(rows, columns=["length", "first", "number", "each", "sequence", "offset"], dtype="int64")


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """Pieces of each document with their ids, numbered within each task and length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = word_encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        tail = np.array([end], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few, rows = batch.slice(at, 256), []
                for doc_id, packed in zip(few["doc_id"], encoder.encode(few["text"].to_pylist())):
                    ids = np.frombuffer(packed + tail, encoder.dtype)
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity].astype("<u4").tobytes()
                        length = len(own) // 4
                        rows.append((doc_id.as_py(), piece, start, length, zlib.crc32(own), part, seen[length], own))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

    kind = docs.schema["doc_id"].dataType.simpleString()
    doc_field = pa.field("doc_id", {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
    fields = pa.schema([doc_field, ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("number", pa.int64()), ("ids", pa.binary())])
    return id_and_text(docs).mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                             "part int, number long, ids binary")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Every piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset, and its ids as little-endian 32-bit integers."""
    pieces = stage(tokenised_pieces(docs, tokenizer, capacity, end), "pieces")
    counts = stage(pieces.groupBy("length", "part").agg(F.count("*").alias("count")), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    table = plan(by_length, capacity).sort_values(["length", "first"])
    length, first, _, each, sequence, offset = (table[c].to_numpy() for c in table.columns)
    key = (length << 48) + first

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (lengths.to_numpy() << 48) + numbers.to_numpy(), side="right") - 1
        within = numbers.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + within // each[at],
                             "offset": offset[at] + within % each[at] * length[at]})

    return (pieces.join(starts, ["length", "part"])
            .withColumn("place", place("length", F.col("number") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", "ids"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, length, ids): the packed sequences, each at most one capacity long."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document of the collection in 2048-token sequences."""
    return pack(read_corpus(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json")).drop("ids")
