"""Operators on text collections against brute force, round trips and held-out rows.

All texts, insults and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skywave.llm import (decontaminate, exact_dedup, language, packing, quality, secret_scan, sharding, simhash,
                         token_files, toxicity)
from skywave.llm.common import labelled_sample
from skywave.llm.components import smallest_reachable
from skywave.llm.tokens import WordEncoder, tokenizer_path

#: Column names that operators use inside; they must not clash with the input's.
SCHEMA = "doc_id long, text string, lang string, shard string, score string, part string, row string, hash string"
WORDS = "river stone cloud letter garden window yellow seven market silver quiet paper".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing"]) for _ in range(words))


BASE = sentence(1, 60)
TEXTS = [(1, BASE), (2, BASE.replace(" ", "\n\t", 5)), (3, BASE), (4, None), (5, ""), (6, "  \t"), (7, "One"),
         (8, sentence(2, 5000)), (9, sentence(3, 80)), (10, "ÄÖ émile 漢字 😀 " + sentence(4, 30)), (11, sentence(5, 80)),
         (11, sentence(5, 80)), (None, "row without an id"), (12, "... 123 !!")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", "x", "x", "x", "x") for i, t in TEXTS], SCHEMA)


def test_exact_copies_keep_the_longest_text_then_the_smallest_id(spark, docs):
    got = exact_dedup.add_batch(docs, exact_dedup.new_index(spark)).collect()
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i or 0))
    assert len(got) == len(TEXTS) and sum(r.kept for r in got) == len(groups)
    for bare, members in groups.items():
        own = [r for r in got if r.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()]
        assert {r.keep_id for r in own} == {None if min(members)[1] else min(members)[2]}
        assert len(own) == len(members) == own[0].group_size


def test_a_second_batch_only_adds_unseen_texts(spark, docs):
    index = exact_dedup.new_index(spark)
    first = exact_dedup.add_batch(docs, index).where("kept").count()
    assert exact_dedup.add_batch(docs, index).where("kept").count() == 0
    more = docs.limit(1).withColumn("text", F.lit("a text nobody has seen"))
    assert exact_dedup.add_batch(more.union(docs), index).where("kept").count() == 1
    assert index.entries().count() == first + 1
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_a_reopened_index_keeps_its_buckets(spark, docs):
    index = exact_dedup.new_index(spark, expected=80_000_000)
    assert index.buckets == 20
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert exact_dedup.add_batch(many, index).where("kept").count() == 2000
    again = exact_dedup.DigestIndex(spark, index.path.removesuffix("/digests"))
    assert again.buckets == 20 and exact_dedup.add_batch(many, again).where("kept").count() == 0
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("digest_index")]


def test_a_repeated_batch_keeps_the_same_rows(spark, docs):
    index = exact_dedup.new_index(spark)
    exact_dedup.add_batch(docs.limit(3), index, "monday").collect()
    first = sorted(map(str, exact_dedup.add_batch(docs, index, "tuesday").collect()))
    again = sorted(map(str, exact_dedup.add_batch(docs.repartition(3), index, "tuesday").collect()))
    assert first == again and any("kept=True" in row for row in again)


def test_shards_are_contiguous_and_balanced(spark, docs):
    many = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 37).cast("int")).alias("text"))
    got = sorted(sharding.balanced_shards(many, 8).collect())
    assert [r.size for r in got] == [1 + 2 * (i % 37) for i in range(500)]
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 73
    assert all(own == list(range(len(own))) for own in slots.values())
    assert sharding.balanced_shards(docs, 3).count() == len(TEXTS)


def test_leaks_equal_a_search_of_every_document(spark, docs):
    long_text = TEXTS[7][1].split()
    items = [(1, " ".join(long_text[300:340])), (2, " ".join(long_text[900:930]).upper()), (3, sentence(99, 40)),
             (4, "One"), (5, None), (6, ""), (7, " ".join(long_text[50:80] + ["other"] * 5)), (None, "One")]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = {(d, i) for d, t in TEXTS for i, q in items if i and shingles(q)
            and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want >= {(8, 1), (8, 2), (7, 4)}


def test_secret_spans_equal_pattern_search(spark):
    key = "".join(random.Random(5).choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=40))
    texts = ["x passwd='abcdef12' y token: \"zz\" secret=token=abcdef", "😀 API_KEY = " + "a1" * 14 + " AKIA" + "B7" * 9,
             "password: token: abcdefgh", "a" * 23 + " " + "f" * 24, None, "", f"see {key} here", "https_internationalization_words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = [("".join(random.Random(i).choices(key, k=30)), True) for i in range(300)] + \
        [(w, False) for i in range(100) for w in sentence(i, 20).split() + ["https_internal_name"]]
    got = {r.doc_id: r for r in secret_scan.scan(docs, spark.createDataFrame(samples, "token string, random boolean")).collect()}
    plain = ((secret_scan.BASE[0][1], 6), ("(AKIA[A-Z0-9]+)", 20), ("([0-9a-f]+)", 24))
    for i, text in enumerate(texts):
        want = [(m.start(), place, m.end()) for place, (pattern, least) in enumerate(plain)
                for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        assert [(s.start, s.place, s.end) for s in got[i].base] == sorted(want)
    assert [s.value for s in got[6].spans] == [key] and not got[7].spans


def test_long_texts_are_scanned_whole(spark):
    pick = random.Random(2)
    made_up = ["".join(pick.choices("abcdef0123456789XYZ", k=pick.choice([8, 24, 30]))) for _ in range(20_000)]
    text = " ".join(("token=" if pick.random() < 0.3 else "") + value for value in made_up)
    got = secret_scan.base_and_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    base = [m.span() for m in re.finditer(secret_scan.BASE[0][1], text) if len(m[1]) >= 6]
    base += [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert sorted((s.start, s.end) for s in got.base) == sorted(base)
    taken = np.zeros(len(text), bool)
    for start, end in base:
        taken[start:end] = True
    free = [m.span() for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", text) if not taken[m.start():m.end()].any()]
    assert [(s.start, s.end) for s in got.tokens] == free and len(free) > 5000


def test_unknown_secrets_are_found_at_any_collection_size(spark):
    pick = random.Random(8)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(pick.choices(capitals + "0123456789", k=32)) for _ in range(100)]
    texts = [re.sub(r"\b[a-z]", lambda _: pick.choice(capitals), sentence(i, 20)) + f" see {keys[i % 100]}" * (i < 100)
             + f" token={pick.getrandbits(160):040x}" * (i % 20 == 0) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for copies in (1, 100):
        many = docs.crossJoin(spark.range(copies)).selectExpr("doc_id + 1000 * id as doc_id", "text")
        found = secret_scan.scan(many).where("doc_id < 100").select(F.explode("spans.value")).collect()
        assert len({r[0] for r in found} & set(keys)) >= 95


def test_fingerprint_groups_reach_every_link(spark):
    pick = random.Random(3)
    prints = [0, 3, 12, 15 << 60, -1, -1 ^ 5] + [pick.getrandbits(64) - (1 << 63) for _ in range(40)]
    for _ in range(150):  # chains of near neighbours
        prints.append(prints[pick.randrange(len(prints))] ^ (1 << pick.randrange(62)) ^ (1 << pick.randrange(62)))
    prints = sorted({p - (1 << 64) if p >> 63 == 1 else p for p in prints})
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    got = {r.node: r.root for r in smallest_reachable(simhash.near_links(table)).collect()}
    assert {p: got.get(p, p) for p in prints} == {p: find(p) for p in prints}


def test_near_copies_share_the_smallest_id(docs):
    groups = {r.doc_id: r for r in simhash.near_groups(docs).distinct().collect()}
    assert {groups[i].component_id for i in (1, 2, 3)} == {1}
    assert {groups[i].component_id for i in (4, 5, 6)} == {4} and groups[5].print == 0
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 7, 8, 9, 10, 11, 12, None])


def test_one_near_copy_stays_whatever_the_ids(spark):
    other = sentence(40, 80)
    rows = [(None, BASE), (None, BASE.upper()), (None, BASE.replace(" ", "  ")), (7, other), (7, other.upper()), (9, other)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 7]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_the_tokenizer(name):
    pick = random.Random(1)
    texts = ["".join(pick.choice(" ab\n\t.'s1é ") for _ in range(pick.randint(0, 16))) for _ in range(3000)]
    letters = "aZéİΣσ각가ﬁßे\u0301'.,!-_1²½ \n"  # letters that change their number, join or carry marks
    texts += ["".join(pick.choice(letters) for _ in range(pick.randint(0, 20))) for _ in range(5000)]
    texts += ["a<|endoftext|>b", "<|endoftext|>", "\x00 a\x1c b", BASE, ""]
    encoder = WordEncoder(tokenizer_path(name), remembered=50)
    want = [np.array(e.ids, encoder.dtype).tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.encode(texts)) == want


def test_plan_places_every_piece_without_gaps():
    pick = random.Random(2)
    for capacity, lengths in ((10, [pick.randint(1, 10) for _ in range(400)]), (7, [3] * 9 + [7]), (2048, [1] * 5000), (9, [])):
        counts, seen, sequences = Counter(lengths), Counter(), defaultdict(list)
        for r in packing.plan(dict(counts), capacity).itertuples():
            assert r.first == seen[r.length]
            seen[r.length] += r.number
            for i in range(r.number):
                sequences[r.sequence + i // r.each].append((r.offset + i % r.each * r.length, r.length))
        assert seen == counts
        for places in sequences.values():
            ends = [0] + [at + length for at, length in sorted(places)]
            assert ends[:-1] == [at for at, _ in sorted(places)] and ends[-1] <= capacity
        assert len(sequences) <= -(-sum(lengths) // capacity) * 1.1 + 1


def test_packed_sequences_hold_the_documents_ids(docs):
    path = tokenizer_path("word_bpe_49k.json")
    packed = packing.pack(docs, path, capacity=64)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    found = defaultdict(list)
    for r in packed.orderBy("piece").collect():
        part = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(part.tobytes()) == r.ids_crc32
        found[r.doc_id].extend(part.tolist())
    tokenizer = WordEncoder(path).tokenizer
    for i, text in TEXTS:
        if i != 11:  # its row is there twice
            assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_token_files_give_back_every_document(spark, docs, workdir):
    path, length = tokenizer_path("byte_bpe_50k.json"), 64
    files = token_files.write_files(docs, workdir, path, end=2, length=length)
    got = sorted(token_files.read_documents(files, workdir).collect(), key=lambda r: r.start)
    tokenizer, at = WordEncoder(path).tokenizer, 0
    for r, (i, text) in zip(got, sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    with pa.memory_map(os.path.join(workdir.removeprefix("file:"), files.first().file)) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
        assert batch["ids"].flatten().to_numpy(zero_copy_only=True).reshape(-1, length).shape[0] == batch.num_rows


def test_languages_are_told_apart(spark):
    own = {"aa": "bakoru tamo senira", "bb": "plist grendor whask"}
    rows = [(i, " ".join(random.Random(i).choices(own[lang].split(), k=30)), lang)
            for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    models = language.train(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    odd = [(900, None, None), (901, "12 !?", None), (902, "", None), (903, "жук " * 40, None)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows[80:] + odd, "doc_id long, text string, lang string"), models).collect()}
    assert all(got[i].language == lang for i, _, lang in rows[80:])
    assert all(got[i].language == "und" and got[i].score == 0 for i in (900, 901, 902)) and not got[903].accepted
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.predict("any text") == ("und", 0.0, False)


def test_chances_after_a_context_sum_to_one():
    models = language.fit({"aa": ["abab abba baab"] * 3}, order=2)
    blank, letters = language.BLANK, np.array([32, 97, 98], np.uint64)
    for before in (97, 98, blank):
        known = [models.log_sum(np.array([before, c], np.uint64), 1, 2)[0] for c in letters]
        unseen = models.log_sum(np.array([before, 120], np.uint64), 1, 2)[0]
        assert sum(np.exp(known)) + np.exp(unseen) == pytest.approx(1, abs=0.2)


def labelled(spark, mark):
    rows = [(i, (mark(i) if i % 3 == 0 else sentence(i, 40 + i % 50)), int(i % 3 == 0)) for i in range(240)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_samples_take_the_smallest_hashes_of_each_class(spark):
    table = spark.range(3000).selectExpr("id as doc_id", "'a text' as text", "cast(id % 3 = 0 as int) as label")
    hashed = table.select("label", F.xxhash64("doc_id").alias("hash"), "doc_id").collect()
    want = {r.doc_id for y in (0, 1) for r in sorted((r for r in hashed if r.label == y), key=lambda r: r.hash)[:40]}
    named = table.withColumn("text", F.col("doc_id").cast("string"))
    got = labelled_sample(named, table.union(table).select("doc_id", "label"), 40).collect()
    assert len(got) == 80 and {int(r.text) for r in got} == want


def test_toxicity_is_learned_and_whole_texts_count(spark, docs):
    rows, table = labelled(spark, lambda i: sentence(i, 40 + i % 50) + " you grobnik" + ["", "s", "en"][i % 3])
    model = toxicity.train(table.where("doc_id < 180"), table.select("doc_id", "label"))
    score = model.scorer()
    assert np.mean([(score(t) >= 0.5) == bool(y) for _, t, y in rows[180:]]) > 0.95
    assert score(sentence(7, 4000) + " you grobniks") > 0.5 > score(sentence(7, 4000))
    assert toxicity.score(docs, model).where("toxicity between 0 and 1").count() == len(TEXTS)
    untrained = toxicity.train(docs, table.select("doc_id", "label").limit(0)).scorer()
    assert untrained("anything") < 0.01


@pytest.mark.parametrize("operator", [toxicity, quality])
def test_scores_expect_the_mix_of_all_labels(spark, operator):
    rows = [(i, sentence(i % 50, 30), int(i % 10 == 0)) for i in range(2000)]  # texts that say nothing of their label
    rows = [(i, rows[i // 10 % 50][1], y) for i, _, y in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = operator.score(table, operator.train(table, table.select("doc_id", "label"), per_class=100))
    mean = scores.agg(F.avg({toxicity: "toxicity", quality: "quality"}[operator])).first()[0]
    assert 0.05 < mean < 0.2


def test_quality_is_learned(spark, docs):
    rows, table = labelled(spark, lambda i: re.sub(" ", "$$$ ", sentence(i, 50)).upper())
    model = quality.train(table.where("doc_id < 180"), table.select("doc_id", "label"))
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for _, t, y in rows[180:]]) > 0.95
    assert quality.score(docs, model).where("quality between 0 and 1").count() == len(TEXTS)


def test_quality_learns_faults_anywhere_in_a_text(spark):
    texts = [sentence(i, 500)[:2600] for i in range(240)]
    rows = [(i, t[:500] + ("$#QX" * 30 if i % 2 else t[500:620]) + t[620:], i % 2) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(table.where("doc_id < 180"), table.select("doc_id", "label"))
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for _, t, y in rows[180:]]) > 0.95


def test_chunks_cover_every_byte():
    for size in (0, 1, 255, 256, 257, 480, 481, 5000):
        data = bytes(random.Random(size).choices(range(97, 123), k=size))
        rows = quality.chunks(data.decode())
        step = quality.CHUNK - quality.OVERLAP
        joined = b"".join(r[:step].tobytes() for r in rows[:-1]) + rows[-1].tobytes()
        assert joined.rstrip(b"\0") == data


def test_empty_tables_give_empty_results(spark, docs, workdir):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, BASE)], "item_id long, text string")
    assert exact_dedup.drop_exact_copies(none).count() == 0
    assert sharding.balanced_shards(none, 8).count() == 0
    assert decontaminate.find_leaks(none, items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0
    assert secret_scan.scan(none).count() == simhash.near_groups(none).count() == 0
    assert packing.pack(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    files = token_files.write_files(none, workdir, tokenizer_path("byte_bpe_50k.json"), end=2)
    assert token_files.read_documents(files, workdir).count() == 0
