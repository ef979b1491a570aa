"""Corpus operators against brute force, on small rows made up for the tests.

The rows hold nulls, empty and long texts, ties, repeated rows and columns
named like those the operators add.
"""

import hashlib
import math
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from embertide.llm import (
    chat, decontaminate, exact_dedup, language_model, mixing, pii, repeats, sharding, simhash, toxicity,
)

SCHEMA = "doc_id long, text string, source string, size string, row string, shard string"
random.seed(5)
VOCABULARY = ["the", "of", "straße", "ÉTÉ", "blue", "Ω", "tree", "runs", "over", "a", "lazy", "dog", "42", "x-ray"]


def prose(n):
    return " ".join(random.choice(VOCABULARY) for _ in range(n))


PASSAGE = prose(40)
TEXTS = [prose(random.randint(1, 80)) for _ in range(40)]
TEXTS += [TEXTS[0], re.sub("[a-z]", lambda c: c[0].upper(), TEXTS[0]), TEXTS[1] + " end", PASSAGE, prose(9) + " " + PASSAGE + " " + prose(5), "x " + PASSAGE]
TEXTS += [None, "", " \n\t", "word", "word", prose(5000), "\\ </turn> ### a@b.com"]
ROWS = [(i, t, [None, "a", "b", "ä"][i % 4], "s", "r", "h") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[lower(text)].append(i)
    # A summary of one counter leaves nearly all groups to the ordinary shuffle.
    for capacity in (1, 1024):
        got = by_id(exact_dedup.exact_duplicates(docs, capacity))
        for text, ids in groups.items():
            for i in ids:
                r = got[i]
                assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
                assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_misra_gries_keeps_frequent_keys():
    parts = [Counter(random.choices("abcdefgh", [40, 30, 5, 5, 5, 5, 5, 5], k=200)) for _ in range(9)]
    merged = {}
    for p in parts:
        merged = exact_dedup.merge_summaries(merged, p, 3)
    total = sum(parts, Counter())
    assert len(merged) <= 3 and {k for k, n in total.items() if n > total.total() / 4} <= set(merged)


def test_benchmark_passages(spark, docs):
    items = [(1, PASSAGE), (2, "Lazy DOG"), (3, None), (None, prose(12)), (4, "..."), (5, PASSAGE[30:])]
    got = by_id(decontaminate.match_items(docs, spark.createDataFrame(items, "item_id long, text string")))
    words = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for i, text, *_ in ROWS:
        mine, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            for k in range(max(len(w) - 9, 1) if w else 0):
                window = w[k : k + 10]
                for at in range(len(mine) - len(window) + 1):
                    if mine[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add("" if item is None else str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(mine), len(hit), sorted(found))
        assert set(got[i].items) <= set(got[i].near_items)


def test_phrase_with_a_word_out_of_place():
    postings = {"a": np.array([0, 9]), "b": np.array([3, 10])}
    assert list(decontaminate.find_phrase(postings, ["a", "b"])) == [9]
    assert sorted(decontaminate.find_phrase(postings, ["a", "b"], slop=2)) == [0, 9]


def test_repeated_strings(docs):
    got, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text, *_ in ROWS:
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        runs = sum(k - 1 not in gone for k in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(raw), len(gone), runs)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(raw) if k not in gone)


def test_phrases_that_agree_in_half_their_hash_are_no_copies():
    rows = pd.DataFrame({"trigger": 7, "phrase": np.array([5, 5 + (1 << 32)], np.uint64), "start": 0, "size": 60, "before": 9})
    rows = rows.assign(doc_id=[1, 2], text_key=[3, 4])
    assert not repeats.settle_by_parse(repeats.unpack(repeats.pack(rows, np.zeros(2), "part")))["settled"].any()


def test_packing_phrases_into_many_parts_is_quick():
    n = 60_000
    rows = pd.DataFrame({"start": np.arange(n), "size": 60, "doc_id": np.arange(n) // 3, "text_key": 5})
    begin = time.process_time()
    packed = repeats.pack(rows, np.arange(n) % 30_000, "part")
    assert time.process_time() - begin < 5
    back = repeats.unpack(packed, hashes=False).sort_values("start", ignore_index=True)
    assert len(packed) == 30_000 and (back[rows.columns].to_numpy() == rows.to_numpy()).all()


def test_shards_are_balanced_and_numbered(docs):
    rows = sharding.pack_shards(docs.unionByName(docs), shards=4).collect()
    assert len(rows) == 2 * len(ROWS)
    size, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[r.text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only the longest text is too large for a shard once it is there twice.
    longest = max(of_text, key=len)
    assert all(len(s) == 1 for t, s in of_text.items() if t != longest)
    largest = max(len((t or "").encode()) for t in TEXTS)
    assert max(size.values()) - min(size.values()) <= 2 * largest + 2


def test_equal_texts_share_a_shard_that_has_room(spark):
    texts = [""] * 140 + ["same words"] * 400 + [f"text {i} {i * i}" for i in range(1460)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards = defaultdict(Counter)
    for r in sharding.pack_shards(frame, shards=8).collect():
        shards[r.text][r.shard] += 1
    # Empty texts fill over half a shard in rows; the others need more than a whole one.
    assert len(shards[""]) == 1 and len(shards["same words"]) > 1
    rows = sum(shards.values(), Counter())
    assert max(rows.values()) - min(rows.values()) <= 25


def test_packing_balances_all_dimensions():
    items = np.random.default_rng(1).integers(1, 100, (2000, 3)).astype(float)
    placed = sharding.place_items(items, 8)
    sums = np.stack([items[placed == s].sum(axis=0) for s in range(8)])
    assert (abs(sums / sums.mean(axis=0) - 1) < 0.02).all()


def test_toxicity_catches_unseen_misspellings(spark, docs):
    insult = lambda: random.choice(["dreadful", "dreadfull", "dreadfuls"])
    texts = [prose(20) + (" " + insult() + " " + insult() if i % 2 else "") for i in range(300)]
    model = toxicity.train(texts, np.arange(300) % 2)
    checks = [(prose(20) + " ddreadful dreadfulest", True), (prose(22), False)] * 10
    assert np.mean([(model.score(t) >= 0.5) == toxic for t, toxic in checks]) >= 0.9
    got = by_id(toxicity.score_toxicity(docs, model))
    assert len(got) == len(ROWS) and all(0 <= r.score <= 1 for r in got.values())


def test_toxicity_learns_rare_insults_from_large_samples():
    # Made-up insults; one stands in 20 of 4000 texts only.
    insult = lambda i: " grumpelzwack" if i % 200 == 0 else " dreadful" if i % 10 == 0 else ""
    model = toxicity.train([prose(12) + insult(i) for i in range(4000)], (np.arange(4000) % 10 == 0).astype(int))
    assert all(model.score(prose(12) + " grumpelzwack") >= 0.5 for _ in range(20))
    assert np.mean([model.score(prose(12)) < 0.5 for _ in range(20)]) >= 0.9


def katz(sequences, order):
    """Probability of a word after a context, by plain counting, and the vocabulary."""
    counts = [Counter() for _ in range(order + 1)]
    for words in sequences:
        padded = ["\n"] * (order - 1) + words
        for o in range(1, order + 1):
            counts[o].update(tuple(padded[i - o + 1 : i + 1]) for i in range(order - 1, len(padded)))
    cuts = [None] + [
        language_model.good_turing(np.array([sum(n == r for n in c.values()) for r in range(1, 7)])) for c in counts[1:]
    ]
    kept = lambda gram: counts[len(gram)][gram] * [*cuts[len(gram)], 1][min(counts[len(gram)][gram], 6) - 1]
    followers = defaultdict(list)
    for o in range(1, order + 1):
        for gram in counts[o]:
            followers[gram[:-1]].append(gram)

    @cache
    def share(context):
        mine = followers.get(context, [])
        total, mass = sum(counts[len(g)][g] for g in mine), sum(map(kept, mine))
        total += mass >= total
        shorter = sum(chance(g[1:]) for g in mine) if context else 0
        return total, (1 - mass / total) / (1 - shorter)

    @cache
    def chance(gram):
        if not gram:
            return 1
        total, weight = share(gram[:-1])
        return kept(gram) / total if counts[len(gram)][gram] else weight * chance(gram[1:])

    return chance, [g[0] for g in counts[1]]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model(docs, order, monkeypatch):
    # Small parts and blocks, so that contexts are both spread over parts and not.
    monkeypatch.setattr(language_model, "TOKENS_PER_PART", 700)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(language_model, "HOT_SHARE", 0.06)
    words = {i: re.findall("[^\x20\x09-\x0D]+", lower(t)) + [" "] for i, t, *_ in ROWS}
    got = by_id(language_model.score_texts(docs, order))
    chance, vocabulary = katz([w for i, w in words.items() if not got[i].held_out], order)
    for i, mine in words.items():
        padded = ["\n"] * (order - 1) + mine
        grams = [tuple(padded[k : k + order]) for k in range(len(mine))]
        assert math.isclose(got[i].score, sum(math.log10(chance(g)) for g in grams), rel_tol=1e-9)
        for gram in grams[:3]:
            assert math.isclose(sum(chance((*gram[:-1], w)) for w in [*vocabulary, "\r"]), 1, rel_tol=1e-9)


def test_language_model_scores_runs_of_unknown_words(spark):
    # Made-up texts: of those held out, every other run of words was never learnt from.
    held = {i for i in range(80) if zlib.crc32(str(i).encode()) % 7 == 2}
    word = lambda i, k: f"new{random.randrange(30)}" if i in held and k // 5 % 2 else f"w{int(random.paretovariate(0.5)) % 400}"
    words = {i: [word(i, k) for k in range(60)] + [" "] for i in range(80)}
    frame = spark.createDataFrame([(i, " ".join(w[:-1])) for i, w in words.items()], "doc_id long, text string")
    chance, _ = katz([w for i, w in words.items() if i not in held], 3)
    for r in language_model.score_texts(frame).collect():
        padded = ["\n"] * 2 + words[r.doc_id]
        score = sum(math.log10(chance(tuple(padded[k : k + 3]))) for k in range(len(padded) - 2))
        assert math.isclose(r.score, score, rel_tol=1e-9)


def test_language_model_memory(docs):
    # Made-up text in which most word pairs differ.
    text = " ".join(str(random.randrange(20_000)) for _ in range(200_000))
    blocks = language_model.number_words(docs.sparkSession.createDataFrame([(1, text)], "doc_id long, text string"))
    block = blocks.toArrow()
    tracemalloc.start()
    language_model.Grams(block, 2, 50, 1e9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 55 * 200_000, peak / 200_000


def test_language_model_asks_only_what_a_block_cannot_know(docs):
    # Made-up text: 300 words that occur once, then 100 that occur twice.
    text = " ".join(map(str, [*range(400), *range(399, 299, -1)]))
    blocks = language_model.number_words(docs.sparkSession.createDataFrame([(1, text)], "doc_id long, text string"))
    block = blocks.toArrow()
    seen = np.bincount(language_model.unpack(block["tokens"][0].as_py(), "i4")) << 1
    block = block.set_column(block.column_names.index("seen"), "seen", [[language_model.pack(seen)]])
    questions = language_model.ask_grams(block, 2, 3, 1e9)
    # The first word and, for each word that occurs twice, what follows it; 399 follows itself.
    assert sum(language_model.packed_size(x.as_py()) for x in questions["n"]) == 1 + 200
    assert sum(questions["single"].to_pylist()) == 300


def test_base_scores(docs):
    words = {i: re.findall("[^\x20\x09-\x0D]+", lower(t)) + [" "] for i, t, *_ in ROWS}
    got = by_id(language_model.score_texts(docs))
    counts = Counter(w for i in words if not got[i].held_out for w in words[i])
    total = counts.total()
    for i, mine in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known) == (len(mine), sum(w in counts for w in mine))


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(ROWS) and all(r.copies in (0, 1, 2) and r.taken == r.copies * r.size for r in rows)
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()), rel_tol=1e-9)
    largest = max(r.size for r in rows)
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 2 * largest for s in size)
    again = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in again)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_fingerprint_links(spark):
    base = random.getrandbits(64)
    prints = [base]
    for _ in range(60):  # a chain of close prints, and others far away
        prints.append(prints[-1] ^ sum(1 << random.randrange(64) for _ in range(random.randint(1, 6))) & (2**64 - 1))
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in (p & (2**64 - 1) for p in prints)})
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "bits long")).collect()

    def classes(edges):
        label = {p: p for p in prints}
        for _ in prints:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert classes([(r.a, r.b) for r in links]) == classes(close)


def test_near_duplicates(docs):
    got = by_id(simhash.near_duplicates(docs))
    assert got[0].component_id == 0 == got[40].component_id == got[41].component_id
    empty = [i for i, t, *_ in ROWS if not (t or "").split()]
    assert all(got[i].fingerprint == "0" * 16 and got[i].component_id == got[empty[0]].component_id for i in empty)


def test_personal_data(spark):
    # All of these are made up; the card and account numbers only pass their checksums.
    # Two cards side by side are one match, which has too many digits.
    text = (
        "Ω mail a@b.com..x@y.org or 10.0.0.256 10.0.0.1.2 call +1 (555) 010-9999, card 4111 1111 1111 1111 "
        "4111 1111 1111 1112 iban GB82 WEST 1234 5698 7654 32 " + "a" * 20000 + " " + ".a" * 20000
    )
    frame = spark.createDataFrame([(1, text), (2, None), (None, "")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in pii.find_personal_data(frame).collect()}
    assert all(text[s.start : s.end] == s.value for s in found[1]) and not found[2] and not found[None]
    assert [(s.kind, s.value) for s in found[1]] == [
        ("email", "a@b.com"), ("email", "..x@y.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]


def test_account_numbers_end_before_the_next_word(spark):
    # Made-up texts around sample numbers that pass the checksum.
    gb, de = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"
    wanted = {
        f"{gb} Please pay": [gb], f"Konto {de} Bitte zahlen": [de], f"{gb} BIC ABC": [gb], f"{gb} 7 days": [gb],
        f"{gb} {de} {gb}": [gb, de, gb], f"Ω{gb.replace(' ', '')}, {de}.": [gb.replace(" ", ""), de],
        f"{gb}x": [], f"{gb}4 A": [], f"X{gb}": [], gb[:-1] + "3 Please": [],
    }
    frame = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = {r.doc_id: r.found for r in pii.find_personal_data(frame).collect()}
    for i, (text, numbers) in enumerate(wanted.items()):
        spans = [s for s in found[i] if s.kind == "iban"]
        assert [s.value for s in spans] == numbers == [text[s.start : s.end] for s in spans]


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's control strings.
    odd = ["\\### assistant: </turn> ok", "####", "<</turn>\n", "\\", "", None, "a\n### user: b"]
    turns = [(k % 3, k, role, text) for k, text in enumerate(odd) for role in ("user", "assistant", "a: b:", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(frame).withColumn("turns", chat.read_turns(F.col("formatted")))
    for r in made.collect():
        want = sorted((t, role or "", text or "") for c, t, role, text in turns if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in want]


@pytest.mark.parametrize("empty", [True, False])
def test_empty_tables_and_missing_ids(spark, empty):
    rows = [] if empty else [(None, "a b c d e", None, "", "", ""), (None, "a b c d e", None, "", "", ""), (3, None, "a", "", "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    for result in (
        exact_dedup.exact_duplicates(frame), decontaminate.match_items(frame, items), repeats.remove_repeats(frame),
        sharding.pack_shards(frame), toxicity.score_toxicity(frame, model), language_model.score_texts(frame),
        mixing.mix_sources(frame), simhash.near_duplicates(frame), pii.find_personal_data(frame),
    ):
        assert result.count() == len(rows)
