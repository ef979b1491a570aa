"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from embertide.llm import search as engine
from embertide.llm.search import ImpactList, best_documents, search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def rank_all(docs, queries, top):
    terms = {i: Counter(t.translate(LOWER) for t in TERM.findall(text or "")) for i, text in docs}
    n, total = sum(1 for t in terms.values() if t), sum(t.total() for t in terms.values())
    df = Counter(word for t in terms.values() for word in t)
    out = set()
    for item, text in queries:
        scores = []
        for i, found in terms.items():
            m = 50 + 50 * found.total() * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * found[w] // (1000 * found[w] + 20 * m))
                for w in {t.translate(LOWER) for t in TERM.findall(text or "")} if w in found
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])}
    return out


@pytest.mark.parametrize("top", [3, 50])
def test_the_best_documents_of_all(spark, monkeypatch, top):
    monkeypatch.setattr(engine, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(engine, "CHUNK_BYTES", 500)
    monkeypatch.setattr(engine, "QUERIES_PER_PASS", 4)
    rng = random.Random(top)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x1", "中文"]
    text = lambda n: " -".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.choice([1, 5, 20, 20, 90]))) for i in range(400)]
    # Copies tie, and the smaller id comes first.
    docs += [(i, docs[i - 400][1].upper()) for i in range(400, 440)] + [(500, None), (501, ""), (502, "!?"), (503, text(9000))]
    queries = [(i, text(rng.randint(1, 12))) for i in range(8)] + [(90, None), (91, "nowhere"), (92, "W0 w0"), (None, "w3")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs] + [(None, "w1 w2", "x")], "doc_id long, text string, rank string")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    got = [tuple(r) for r in search(frame.repartition(3), asked, top).collect()]
    assert len(got) == len(set(got)) and set(got) == rank_all(docs, queries, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(spark.createDataFrame([(1, "a b")], docs.schema), items.where("item_id = 0")).count() == 0


def test_a_search_stops_before_the_end_of_its_lists():
    count = 100_000
    lists = []
    for seed in (1, 2):
        impacts = np.random.default_rng(seed).integers(1, 1000, count)
        impacts[:10] = 5000
        lists.append(ImpactList(np.arange(count), impacts, np.argsort(-impacts, kind="stable"), 3))
    found, scores = best_documents(lists, count, 10)
    assert len(found) < 1000 and set(found[np.argsort(-scores)[:10]]) == set(range(10))
