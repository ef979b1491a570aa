"""The line field against adding up all labelings, and its scores on unseen texts."""

import itertools
import random
import zlib

import numpy as np
import pytest

from embertide.llm import line_quality
from embertide.llm.line_quality import LEVELS, TRAITS, LineField, _with_neighbours, describe_lines, fit, score_quality


def test_chances_match_all_labelings():
    rng = np.random.default_rng(4)
    texts = [b"one", b"Two.\n\n3 | 4 %% %%\nlast last", b"", b"a\nb\nc"]
    lines = describe_lines(texts)
    model = LineField(rng.normal(size=3 * TRAITS * LEVELS), rng.normal(size=(2, 2)), 0.3)
    active = _with_neighbours(lines)
    chances, steps = model.chances(lines, active)
    pull = model.weights[active].sum(axis=1) + model.bias
    want_steps = np.zeros((2, 2))
    for start, count in zip(lines.starts, lines.counts):
        labelings = list(itertools.product((0, 1), repeat=count))
        weight = np.exp([
            sum(pull[start + i] for i in range(count) if y[i]) + sum(model.steps[a, b] for a, b in zip(y, y[1:]))
            for y in labelings
        ])
        weight /= weight.sum()
        for y, w in zip(labelings, weight):
            for a, b in zip(y, y[1:]):
                want_steps[a, b] += w
        assert np.allclose(chances[start : start + count, 1], np.array(labelings).T @ weight)
    assert np.allclose(chances.sum(axis=1), 1) and np.allclose(steps, want_steps)


def test_lines_are_described_one_by_one():
    # The traits of a line do not depend on the texts around it.
    texts = [b"A good line, as such.\nNo No No", b"", b"x %% | %%\r\n\n\xc3\x9cber 12", b"\n", b"end"]
    together = describe_lines(texts)
    alone = [describe_lines([line]).traits[0] for text in texts for line in text.split(b"\n")]
    assert np.array_equal(together.traits, alone)
    assert together.counts.tolist() == [2, 1, 3, 2, 1] and together.lengths[:3].tolist() == [21, 8, 0]


@pytest.fixture(scope="module")
def marked():
    """Made-up texts of ordinary sentences, a third of them with menus in between."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(4, 15))).capitalize() + "."
    menu = lambda: " | ".join(word() for _ in range(rng.randint(8, 30)))
    rows = []
    for i in range(400):
        good = int(i % 3 > 0)
        parts = [sentence() for _ in range(rng.randint(1, 6))] + [menu() for _ in range(0 if good else rng.randint(2, 5))]
        rng.shuffle(parts)
        rows.append((i, "\n".join(parts), good))
    return rows


def is_held_out(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


def test_unseen_texts_are_told_apart(spark, marked, monkeypatch):
    monkeypatch.setattr(line_quality, "CHUNK_BYTES", 5000)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in marked], "doc_id long, text string, quality string")
    # Wrong labels of held-out texts must change nothing.
    labels = [(i, good if not is_held_out(i) else 1 - good) for i, _, good in marked] + [(None, 0), (5, None), (999, 1)]
    model = fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (None, "a | b", ""), (-4, "z\n" * 3000, "")], docs.schema)
    got = {r.doc_id: r for r in score_quality(docs.unionByName(odd), model).collect()}
    assert len(got) == 404 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(r.held_out == (i is not None and is_held_out(i)) for i, r in got.items())
    unseen = [(good, got[i].predicted) for i, _, good in marked if is_held_out(i)]
    assert len(unseen) > 100 and sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    assert got[-1].score == got[-2].score
    assert score_quality(docs.where("doc_id < 0"), model).count() == 0


def test_labels_of_one_kind_give_their_share(spark, marked):
    docs = spark.createDataFrame([(i, text) for i, text, _ in marked[:20]], "doc_id long, text string")
    for labels in ([], [(i, 1) for i in range(20)]):
        model = fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = {r.score for r in score_quality(docs, model).collect()}
        assert len(scores) == 1 and (scores == {0.5} if not labels else min(scores) > 0.8)
