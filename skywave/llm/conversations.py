"""Repair conversations: the cheapest edits that make user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn (told by the first letter of the role).  Turns can be kept, given
another role, deleted or inserted:

======  ======================================================================  ====
letter  edit                                                                    cost
======  ======================================================================  ====
K       keep                                                                       0
R       change the role to user or assistant                                       2
D       delete; the only edit for a turn that is blank or a copy                   3
I       insert an empty user or assistant turn                                     2
======  ======================================================================  ====

A turn that ends in the middle of a sentence costs 1 more unless it is deleted.  Of equally
cheap edits those whose letters come first in the alphabet are taken.

The edits come from a dynamic program that runs backward over the turns.  It stores its cost
vectors only at checkpoints, about the square root of the turns apart, and recomputes the
vectors between two checkpoints while it walks forward and picks the edits.  A conversation
of any length is split into blocks that separate tasks work on: the costs of crossing each
block give the vectors at its ends, and the blocks' walks are then joined.

Turns without a number come first; turns of one number follow their role, then their text's
first 64 characters, then its digest.  A null role or text counts as one blank.  Repeated
rows are copies.  A null conversation id is a conversation too.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.column import Column

from skywave.llm.common import stage

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BITS = 16  # a block has at most 65,536 turns
COSTS = "array<array<double>>"
WALKS = "array<struct<edits:array<struct<letters:string,made:string>>,state:int>>"

#: What the repaired turns so far end in.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where an inserted turn or a changed role leads, and the first letter of that role.
NEXT = (USER, USER, ASSISTANT, USER)
MADE = "uuau"
#: Where a kept turn leads, by the first letter of its role.
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserted roles that finish a conversation, and their costs.
FINISH = ("", "ua", "a", "")
END = tuple(2.0 * len(roles) for roles in FINISH)

Costs = tuple[float, ...]


def edits(turn: str, state: int) -> Iterator[tuple[str, float, int]]:
    """(letter, cost, next state) of the edits that use up a turn, in alphabetic order.

    A turn is the first letter of its role, in upper case if it is cut off, or ``-`` if it
    has to go.
    """
    yield "D", 3, state
    if turn != "-":
        cut = turn.isupper()
        after = KEEP.get(turn.lower(), {}).get(state)
        if after is not None:
            yield "K", cut, after
        yield "R", 2 + cut, NEXT[state]


@lru_cache(1 << 16)
def before(turn: str, after: Costs) -> Costs:
    """Least costs to the end from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in edits(turn, state)) for state in range(4)]
    for _ in range(2):  # more than two inserts in a row never pay
        costs = [min(cost, 2 + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def level(costs: Costs) -> tuple[Costs, float]:
    """The costs less their least, and that least: few different vectors then occur."""
    least = min(costs)
    return tuple(cost - least for cost in costs), least


def backward(turns: str, after: Costs) -> Costs:
    """Least costs from each state before ``turns``, given those behind them."""
    total = 0.0
    for turn in reversed(turns):
        after, least = level(before(turn, after))
        total += least
    return tuple(cost + total for cost in after)


@lru_cache(1 << 16)
def choose(turn: str, after: Costs, state: int) -> tuple[str, str, int]:
    """The first cheapest edits in the alphabet up to and with the one that uses up ``turn``, the
    roles that they make (``.`` for none) and the state that they lead to."""
    costs, letters, made = before(turn, after), "", ""
    while True:
        tight = {letter: to for letter, cost, to in edits(turn, state) if cost + after[to] == costs[state]}
        if "D" in tight or 2 + costs[NEXT[state]] != costs[state]:
            letter = min(tight)
            return letters + letter, made + (MADE[state] if letter == "R" else "."), tight[letter]
        letters, made, state = letters + "I", made + MADE[state], NEXT[state]


def walk(turns: str, after: Costs, state: int) -> tuple[list[tuple[str, str]], int]:
    """The cheapest edits of each turn from ``state`` on, and the last state."""
    size = math.isqrt(len(turns)) + 1
    blocks = [turns[at:at + size] for at in range(0, len(turns), size)]
    marks = [level(after)[0]]
    for block in reversed(blocks[1:]):
        marks.append(level(backward(block, marks[-1]))[0])
    chosen = []
    for block in blocks:
        vectors = [marks.pop()]
        for turn in reversed(block[1:]):
            vectors.append(level(before(turn, vectors[-1]))[0])
        for turn in block:
            letters, made, state = choose(turn, vectors.pop(), state)
            chosen.append((letters, made))
    return chosen, state


def crossing_costs(turns: str) -> list[Costs]:
    """Least cost of crossing a block, by the state behind it and the state before."""
    return [backward(turns, tuple(0.0 if to == state else math.inf for to in range(4))) for state in range(4)]


def costs_behind(crossings: list[list[Costs]]) -> list[Costs]:
    """Costs to the end of a conversation behind each of its blocks."""
    behind = [END]
    for crossing in reversed(crossings[1:]):
        after = behind[-1]
        behind.append(tuple(min(crossing[to][state] + after[to] for to in range(4)) for state in range(4)))
    return behind[::-1]


def walks(turns: str, after: Costs, first: bool, last: bool) -> list[tuple[list[tuple[str, str]], int] | None]:
    """The walk through a block from each state.  The first block begins at the start; the
    last one ends with the inserts that finish the conversation."""
    found = []
    for state in range(1 if first else 4):
        chosen, state = walk(turns, tuple(after), state)
        if last:
            letters, made = chosen[-1]
            chosen[-1] = letters + "I" * len(FINISH[state]), made + FINISH[state]
        found.append((chosen, state))
    return found


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, row, place, initial, fault) of each turn: its place in the order of all, and
    whether it is blank, duplicate, truncated or none of these."""
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    narrow = turns.select("conv_id", "turn", "role", "row", F.substring("text", 1, 64).alias("head"),
                          F.sha2("text", 256).alias("digest"), F.right(text, F.lit(1)).alias("end"))
    order = ["conv_id", "turn", "role", "head", "digest", "row"]
    placed = stage(narrow.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()).drop("head"), "turn-order")
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    fault = (F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return (placed.join(first.select("place", F.lit(True).alias("first")), "place", "left")
            .select("conv_id", "row", "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")))


def plan_edits(turns: DataFrame) -> DataFrame:
    """(row, place, fault, letters, made): the edits of each of the ``ordered_turns``.

    ``letters`` holds inserts before the turn, the turn's own edit and, behind the last turn,
    further inserts; ``made`` has the first letter of the role that each of them makes.
    """
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(~F.col("initial").isin(*KEEP), F.when(F.col("fault").isNull(), "o").otherwise("O"))
            .when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial")))
    held = F.array_sort(F.collect_list(F.struct("place", "row", "fault", kind.alias("kind"))))
    blocks = stage(turns.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(held.alias("turns"))
                   .withColumn("kinds", F.array_join("turns.kind", "")), "turn-blocks")

    def chained(parts: DataFrame, *columns: str) -> DataFrame:
        """The blocks of each conversation in order, one entry for up to 65,536 turns."""
        return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", *columns))).alias("own"))

    def to_blocks(parts: DataFrame, chain: DataFrame) -> DataFrame:
        """Join (block, ...) entries of the column ``own`` back to their blocks."""
        own = chain.select(F.posexplode("own").alias("at", "entry"), F.size("own").alias("count"))
        return parts.join(own.select("at", "count", "entry.*"), "block")

    crossed = blocks.select("conv_id", F.struct("conv_id", "block").alias("block"), F.udf(crossing_costs, COSTS, useArrow=True)("kinds").alias("costs"))
    behind = chained(crossed, "costs").withColumn("own", F.arrays_zip(
        F.col("own.block").alias("block"), F.udf(costs_behind, COSTS, useArrow=True)("own.costs").alias("behind")))
    named = blocks.withColumn("block", F.struct("conv_id", "block"))
    walked = stage(to_blocks(named, behind).select("conv_id", "block", "turns", F.udf(walks, WALKS, useArrow=True)(
        "kinds", "behind", F.col("at") == 0, F.col("at") == F.col("count") - 1).alias("walks")), "turn-edits")

    start = F.struct(F.lit(START).alias("state"), F.array().cast("array<int>").alias("states"))
    states = F.aggregate("own", start, lambda done, b: F.struct(
        F.get(b["ends"], done["state"]).alias("state"), F.concat(done["states"], F.array(done["state"])).alias("states")),
        lambda done: done["states"])
    began = chained(walked.withColumn("ends", F.col("walks.state")), "ends").withColumn(
        "own", F.arrays_zip(F.col("own.block").alias("block"), states.alias("state")))
    edits = F.arrays_zip("turns", F.get("walks", F.col("state"))["edits"].alias("edits"))
    return (to_blocks(walked, began).select(F.explode(edits).alias("turn"))
            .select("turn.turns.row", "turn.turns.place", "turn.turns.fault", "turn.edits.*"))


def repair(turns: DataFrame) -> DataFrame:
    """The ``turns`` (conv_id, turn, role, text) with their edits and what becomes of them.

    Adds place (order within the conversation), fault, letters and repaired: the turns (role,
    text) that stand in the turn's place afterwards, none if it is deleted.
    """
    blank = F.lit(" ")
    kept = stage(turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"),
                              F.monotonically_increasing_id().alias("row")), "turns")

    def edited(letter: Column, made: Column) -> Column:
        role = F.when(letter == "K", F.col("role")).when(made == "u", "user").otherwise("assistant")
        return F.when(letter != "D", F.struct(role.alias("role"), F.when(letter == "I", "").otherwise(F.col("text")).alias("text")))

    repaired = F.filter(F.zip_with(F.split("letters", ""), F.split("made", ""), edited), lambda t: t.isNotNull())
    return (kept.join(plan_edits(ordered_turns(kept)), "row")
            .select("conv_id", "turn", "role", "text", "place", "fault", "letters", repaired.alias("repaired")))


SUMMARY = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
             audit string, repaired_sha256 string"""


class Summary:
    """Counts, edits and running digest of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.numbers, self.first, self.last = conv_id, 0, None, None
        self.faults, self.initial, self.illegal, self.cut = dict.fromkeys(("blank", "duplicate", "truncated"), 0), None, 0, 0
        self.audit, self.digest, self.begun = [], hashlib.sha256(), False

    def add(self, turn: int | None, initial: str, fault: str | None, letters: str, lines: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.faults[fault] += 1
            self.cut += fault == "truncated" and "D" not in letters
        self.audit.append(letters)
        if lines is not None:
            self.digest.update(("\n" * self.begun + lines).encode())
            self.begun = True

    def row(self) -> tuple:
        audit = "".join(self.audit)
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        cost = 3 * audit.count("D") + 2 * (audit.count("I") + audit.count("R")) + self.cut
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit, self.digest.hexdigest()


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: missing turn numbers, faults, wrong
    neighbours, the cost and letters of its edits, and a digest of the repaired turns.

    The digest of a conversation can only be taken in order, so its turns stream through
    one task, which holds a batch of them at a time.
    """
    schema = repaired.sparkSession.createDataFrame([], SUMMARY).schema
    names, integers = schema.names, len(schema.names) - 2
    wanted = pa.schema([(n, pa.int64() if at < integers else pa.string()) for at, n in enumerate(names)])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if own is None or conv_id != own.conv_id:
                    if own:
                        done.append(own.row())
                    own = Summary(conv_id)
                own.add(*turn)
            yield table(done)
        if own:
            yield table([own.row()])

    lines = F.when(F.size("repaired") > 0, F.array_join(
        F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"))
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "letters", lines.alias("lines"))
            .mapInArrow(read, schema))
