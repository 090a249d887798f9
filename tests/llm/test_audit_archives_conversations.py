"""The filter audit, page archives and conversation repair against plain Python.

All texts, pages and chat turns here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import defaultdict
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from skywave.llm import archives, conversations, filter_audit
from skywave.session import fresh_subdir, shared_dir

LONG = " ".join(f"word{i}" for i in range(220))


# --- filter audit -----------------------------------------------------------------

DOCS = [(1, LONG, "a"), (2, LONG, "b"), (3, LONG + " cost: $5", "a"), (4, "short", "a"), (5, "short", None),
        (6, None, ""), (7, "", "b"), (8, "same word " * 150, "b"), (9, LONG.upper(), "b"), (10, "\t\x0bAB \x0c\r\n#", "a"),
        (None, LONG, "a"), (2, LONG, "b"), (11, " ".join("xy" for _ in range(300)), "a")]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 0, 1), (8, None, 1), (8, 1, None), (99, 1, 1), (None, 1, 1)]


def plain_failures(rows):
    ids = defaultdict(list)
    for i, t, _ in rows:
        if i is not None:
            ids[t or ""].append(i)
    for i, t, source in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), "D": bool(re.search(r"[#$%&*|]", t)),
                 "E": i is not None and min(ids[t]) < i}
        yield i, source or "", {name for name, failed in fails.items() if failed}


def test_audit_counts_every_order_and_step(spark):
    schema = "doc_id long, text string, source string, failed string, digest string"
    docs = spark.createDataFrame([(*row, "x", "x") for row in DOCS], schema)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    expected = defaultdict(int)
    for i, part, failed in plain_failures(DOCS):
        good = any(i == x and q == 1 for x, q, _ in LABELS if x is not None)
        toxic = any(i == x and t == 1 for x, _, t in LABELS if x is not None)
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                fails, here = name in failed, name in failed and not gone
                key = part, "".join(order), step
                for n, value in enumerate((not fails and not gone, here, fails and gone, failed == {name}, here and good,
                                           here and toxic)):
                    expected[(*key, n)] += value
                expected[part, name] += here
                gone |= fails
    got = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).collect()
    assert len(got) == 600 * 2 + 600  # sources a, b and none
    for r in got:
        for n, column in enumerate(filter_audit.COUNTS):
            assert r[column] == expected[r.part, r.filter_order, r.step, n], (r, column)
        assert r.shapley == expected[r.part, r.filter_order[r.step - 1]]


def test_audit_of_nothing_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).count() == 0


# --- archives ---------------------------------------------------------------------

PAGE = "<p>" + "page text with ümlauts " * 60
PAGES = [(1, "http://a.example/", PAGE), (2, "http://a.example/2", PAGE), (9, None, PAGE), (3, "http://b.example/x y\r\n", "small"),
         (4, "u", "small"), (5, "u", None), (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 200), (None, "u", PAGE),
         (8, "u", "z" * 1000), (10, "u", "z" * 1000), (11, "u", "y" * 999), (12, "u", "y" * 999), (10, "u", "z" * 1000)]


@pytest.mark.parametrize("chunk", [7, 1000, 1 << 18])
def test_archives_give_back_every_payload(spark, chunk):
    pages = spark.createDataFrame([(*p, "x", 0) for p in PAGES], "page_id long, url string, html string, data string, chunk int")
    folder = fresh_subdir(shared_dir(spark), "test-archives")
    files = archives.write_archives(archives.record_chunks(pages, "2024-01-01T00:00:00Z", chunk=chunk), folder)
    rows = archives.read_archives(files, folder, chunk).collect()
    largest = {}
    for i, _, html in PAGES:
        if len((html or "").encode()) >= 1000:
            largest[html] = max(largest.get(html, -1), i or -1)
    expected = []
    for i, _, html in PAGES:
        payload = (html or "").encode()
        revisit = html in largest and largest[html] != i
        expected.append((f"urn:page:{'none' if i is None else i}", "revisit" if revisit else "response", len(payload),
                         hashlib.sha1(payload).hexdigest(), f"urn:page:{largest[html]}" if revisit else ""))
    ends = [r for r in rows if r.last]
    assert sorted(expected) == sorted((r.record_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to or "") for r in ends)
    assert all(r.intact for r in ends)
    payloads = {f"urn:page:{i}": (html or "").encode() for i, _, html in PAGES}
    parts = defaultdict(dict)
    for r in rows:
        if r.record_type == "response":
            parts[r.record_id][r.chunk] = bytes(r.data)
            assert len(r.data) <= chunk
            so_far = payloads[r.record_id][:r.payload_bytes]
            assert r.payload_digest == hashlib.sha1(so_far).hexdigest()
    assert all(b"".join(held[n] for n in sorted(held)) == payloads[name] for name, held in parts.items())


def test_archives_are_warc_records_in_gzip_members(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    folder = fresh_subdir(shared_dir(spark), "test-archives")
    files = archives.write_archives(archives.record_chunks(pages, "2024-01-01T00:00:00Z"), folder).collect()
    seen = 0
    for file in files:
        with gzip.open(os.path.join(folder, file.file)) as source:
            data = source.read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\nWARC-Type: re")
            size = int(re.search(rb"\r\nContent-Length: ([0-9]+)$", head)[1])
            assert rest[size:size + 4] == b"\r\n\r\n"
            data, seen = rest[size + 4:], seen + 1
    assert seen == len(PAGES)


def test_a_changed_payload_is_told(spark):
    pages = spark.createDataFrame([(1, "u", "first text")], "page_id long, url string, html string")
    chunks = archives.record_chunks(pages, "2024-01-01T00:00:00Z").withColumn("data", F.lit(b"other text"))
    folder = fresh_subdir(shared_dir(spark), "test-archives")
    assert [r.intact for r in archives.read_archives(archives.write_archives(chunks, folder), folder).collect()] == [False]


def test_no_pages_no_archives(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = fresh_subdir(shared_dir(spark), "test-archives")
    files = archives.write_archives(archives.record_chunks(pages, "2024-01-01T00:00:00Z"), folder)
    assert archives.read_archives(files, folder).collect() == []


# --- conversations ----------------------------------------------------------------

def plain_repair(turns):
    """(summary, repaired lines) by keeping the best edits for each state from the front."""
    order = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    rows = [(n, r or " ", " " if t is None else t) for n, r, t in order]
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, "", ())}  # role initials' last letter -> cost, letters, lines

    def legal(last, letter):
        return last + letter in ("s", "u", "su", "ua", "au")

    def put(table, last, entry):
        table[last] = min(table.get(last, entry), entry)

    def with_inserts(table):
        for _ in range(4):
            for last, (cost, letters, lines) in list(table.items()):
                for role in ("user", "assistant"):
                    if legal(last, role[0]):
                        put(table, role[0], (cost + 2, letters + "I", (*lines, role + ":")))
        return table

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, letters, lines) in with_inserts(best).items():
            put(after, last, (cost + 3, letters + "D", lines))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                if legal(last, role[0]):
                    put(after, role[0], (cost + cut, letters + "K", (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if legal(last, new[0]):
                        put(after, new[0], (cost + 2 + cut, letters + "R", (*lines, f"{new}:{text}")))
        best = after
    cost, letters, lines = min(entry for last, entry in with_inserts(best).items() if last in ("", "a"))
    numbers = {n for n, _, _ in rows if n is not None}
    initials = [r[0] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    pick = random.Random(7)
    roles, ends = ["user", "assistant", "system", "tool", None, "unknown"], [".", "?", "!", "", " \n", "…"]
    for conv in range(150):
        yield conv, [(pick.choice([n, n, n, None, n + 1]), pick.choice(roles[:pick.choice([2, 3, 6])]), pick.choice(
            [None, "", " \t", *(f"text {pick.randrange(6)}{e}" for e in ends)])) for n in range(pick.randrange(1, 14))]
    yield 1000, [(n, pick.choice(roles[:3]), f"turn {n % 300}" + pick.choice([".", ""])) for n in range(700)]
    yield None, [(1, "user", "Hi."), (2, "assistant", "Yes.")]


@pytest.mark.parametrize("block_bits", [1, 16])
def test_repairs_equal_plain_search(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    given = dict(made_up_conversations())
    turns = spark.createDataFrame([(conv, *t, "x") for conv, own in given.items() for t in own],
                                  "conv_id long, turn long, role string, text string, row string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.summarise(conversations.repair(turns)).collect()}
    assert got.keys() == given.keys()
    for conv, own in given.items():
        assert got[conv] == plain_repair(own), (conv, own)


def test_repaired_turns_take_turns(spark):
    rows = [(1, n, role, "Fine.") for n, role in enumerate(["assistant", "user", "user", "system"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = [t.role for r in conversations.repair(turns).orderBy("place").collect() for t in r.repaired]
    assert repaired == ["user", "assistant"] * (len(repaired) // 2)


def test_short_walks_cost_the_least():
    for size in range(1, 5):
        for turns in map("".join, product("suaSUA-o", repeat=size)):
            chosen, state = conversations.walk(turns, conversations.END, conversations.START)
            letters = "".join(own for own, _ in chosen) + "I" * len(conversations.FINISH[state])
            kept = sum(t.isupper() and "D" not in own for t, (own, _) in zip(turns, chosen))
            cost = 3 * letters.count("D") + 2 * (letters.count("I") + letters.count("R")) + kept
            assert cost == conversations.backward(turns, conversations.END)[conversations.START]


def test_no_turns_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.summarise(conversations.repair(turns)).collect() == []
