"""Periodic runs against trying every period at every word."""

import hashlib
import random

import pytest

from embertide.llm import periodic
from embertide.llm.periodic import collapse, find_runs, periodic_runs, run_digests


def all_runs(words, min_exponent, min_length):
    found = {}
    for p in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - at
            if length >= max(min_length, min_exponent * p):
                found.setdefault((at, length), p)
            at = end + 1
    return sorted((start, length, p) for (start, length), p in found.items())


@pytest.mark.parametrize("exponent, piece", [(2, 1 << 20), (2, 7), (3, 1), (4, 64)])
def test_runs_match_trying_everything(monkeypatch, exponent, piece):
    monkeypatch.setattr(periodic, "PIECE", piece)
    rng = random.Random(exponent * piece)
    for trial in range(150):
        letters = [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]
        words = []
        while len(words) < rng.choice([0, 1, 5, 40, 150]):
            part = rng.choices(letters, k=rng.choice([1, 2, 3, 9, 17]))
            words += part * rng.choice([1, 1, 2, 5]) + part[: rng.randrange(len(part) + 1)]
        want = all_runs(words, exponent, 6)
        assert [tuple(run) for run in find_runs(words, exponent, 6).tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_collapse_keeps_one_period():
    words = b"x a b a b a b a b a y".split()
    runs = find_runs(words)
    assert runs.tolist() == [[1, 9, 2]] and collapse(words, runs) == b"x a b y".split()


def test_a_long_text_of_one_word():
    assert find_runs([b"na"] * 300_000).tolist() == [[0, 300_000, 1]]
    assert len(find_runs([str(i).encode() for i in range(300_000)])) == 0


def test_digests(spark):
    texts = {
        1: "a a a a a a  b c b c b c b c b", 2: None, 3: "", 4: "no runs\there", 5: "A a A a A a A a ü ü ü ü ü ü ü ü",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, "x " * 6, 0)], "doc_id long, text string, runs int")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in run_digests(periodic_runs(docs)).collect()}
    assert got == {
        1: (2, 0, 6, 1, 6000, sha("0,6,1\n6,9,2\n"), sha("a b c")),
        2: (0, None, None, None, None, sha(""), sha("")),
        3: (0, None, None, None, None, sha(""), sha("")),
        4: (0, None, None, None, None, sha(""), sha("no runs here")),
        5: (2, 8, 8, 1, 8000, sha("0,8,2\n8,8,1\n"), sha("A a ü")),
        None: (1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("x")),
    }
    assert run_digests(periodic_runs(docs.where("doc_id = 0"))).count() == 0
