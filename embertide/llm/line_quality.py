"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What a line and its two neighbours look like speaks for
one or the other, and so does the state of the line before. The forward-backward
algorithm turns this into each line's chance to be bad. Averaged by the length of
the lines, these chances give the quality of the document.

Labels tell documents apart, not lines. So at first all lines of a bad document
count as bad; then those that look like lines of good documents change sides, and
the field is trained again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.session import prepare, read_table

# The model learns from this many labelled texts at most, none of more lines than this.
SAMPLE_ROWS = 8000
SAMPLE_LINES = 1000
HELD_OUT_OF, HELD_OUT = 3, 1

ROUNDS = 2
STEPS = 80
RATE = 0.1
PULL_TO_ZERO = 1e-4
# Texts are looked at together until they have this many bytes.
CHUNK_BYTES = 1 << 20

# Kinds of bytes: white space, digits, capitals, other letters (all beyond ASCII
# included), closing punctuation and other signs.
SPACE, DIGIT, CAPITAL, LETTER, CLOSING, SIGN = range(6)
KIND = np.array(
    [
        LETTER if c >= 128 or chr(c).islower() else CAPITAL if chr(c).isupper() else DIGIT if chr(c).isdigit()
        else SPACE if chr(c).isspace() else CLOSING if chr(c) in ".!?:;" else SIGN
        for c in range(256)
    ],
    np.uint8,
)
SHARES = [0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7]
WORD_LENGTHS = [1, 2, 3, 4, 6, 9, 15]
LINE_LENGTHS = [0, 10, 30, 80, 200, 600, 2000]
TRAITS = 11
# Each trait has eight levels; the last value stands for a neighbour that isn't there.
LEVELS = 9


@dataclass
class Lines:
    """Lines of several texts: their traits and lengths, and how many each text has."""

    traits: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts


def describe_lines(texts: list[bytes]) -> Lines:
    """Traits of all lines. An empty text is one empty line."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind, ends = KIND[raw], np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths, n = ends - starts, len(ends)
    # The line feed itself belongs to its line, so that none is empty here.
    count = lambda wanted: np.add.reduceat(wanted.astype(np.int32), starts)
    share = lambda part, whole: np.searchsorted(SHARES, part / np.maximum(whole, 1))

    filled = kind != SPACE
    before, after = np.append(False, filled[:-1]), np.append(filled[1:], False)
    first, last = np.flatnonzero(filled & ~before), np.flatnonzero(filled & ~after)
    line = np.searchsorted(ends, first)
    per_line = lambda wanted: np.bincount(line, wanted, n)
    spelled = np.concatenate([[0], np.cumsum((kind > SPACE) & (kind < CLOSING), dtype=np.int32)])
    signs = kind >= CLOSING
    # A word's code adds up its bytes, each weighed by its place.
    size = last - first + 1
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    weighed = (raw[filled].astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
    code = np.add.reduceat(weighed, np.cumsum(size) - size) if len(size) else weighed
    again = np.append(False, (code[1:] == code[:-1]) & (line[1:] == line[:-1]))[: len(first)]

    words, letters = per_line(np.ones(len(first))), count((kind == CAPITAL) | (kind == LETTER))
    traits = [
        np.searchsorted(LINE_LENGTHS, lengths),
        share(count(kind == CAPITAL), letters),
        share(count(kind == DIGIT), lengths),
        share(count(signs), lengths),
        share(count(kind == SPACE) - 1, lengths),
        share(per_line(spelled[last + 1] == spelled[first]), words),
        share(per_line(signs[last] & signs[last - 1] & (last > first)), words),
        share(per_line(again), words),
        np.searchsorted(WORD_LENGTHS, per_line(size) / np.maximum(words, 1)),
        kind[starts],
        kind[np.maximum(ends - 1, starts)],
    ]
    counts = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
    return Lines(np.stack(traits, axis=1).astype(np.uint8), lengths, counts)


def _with_neighbours(lines: Lines) -> np.ndarray:
    """For each line the numbers of what holds for it and for its neighbours."""
    n = len(lines.traits)
    edge = np.full((1, TRAITS), LEVELS - 1, np.uint8)
    before, after = np.concatenate([edge, lines.traits[:-1]]), np.concatenate([lines.traits[1:], edge])
    before[lines.starts], after[lines.starts + lines.counts - 1] = edge, edge
    every = np.concatenate([before, lines.traits, after], axis=1).astype(np.int64)
    return every + np.arange(3 * TRAITS) * LEVELS if n else every


@dataclass
class LineField:
    """The trained field, and how a document's share of bad text gives its score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(3 * TRAITS * LEVELS))
    # From a good or bad line (row) to a good or bad one (column).
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    bias: float = 0.0
    score: tuple[float, float] = (0.0, 0.0)

    def chances(self, lines: Lines, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chances to be good and bad, and the expected number of each step."""
        pull = np.zeros((len(active), 2))
        pull[:, 1] = self.weights[active].sum(axis=1) + self.bias
        forward, backward = pull.copy(), np.zeros_like(pull)
        longest_first = np.argsort(-lines.counts, kind="stable")
        starts, counts = lines.starts[longest_first], lines.counts[longest_first]
        # The n-th lines of all texts are dealt with together.
        left = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), "right")
        for nth in range(1, counts[0]):
            at = starts[: left[nth]] + nth
            came = forward[at - 1, :, None] + self.steps
            forward[at] += np.logaddexp(came[:, 0], came[:, 1])
        for nth in range(counts[0] - 2, -1, -1):
            at = starts[: left[nth + 1]] + nth
            goes = self.steps + (pull[at + 1] + backward[at + 1])[:, None]
            backward[at] = np.logaddexp(goes[..., 0], goes[..., 1])
        both = forward + backward
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(active), bool)
        inner[lines.starts] = False
        at = np.flatnonzero(inner)
        pairs = forward[at - 1, :, None] + self.steps + (pull[at] + backward[at])[:, None] - total[at, None, None]
        return np.exp(both - total[:, None]), np.exp(pairs).sum(axis=0)

    def bad_share(self, lines: Lines) -> np.ndarray:
        """The share of each text that is bad, by the length of its lines."""
        chances, _ = self.chances(lines, _with_neighbours(lines))
        weight = lines.lengths + 1.0
        return np.add.reduceat(chances[:, 1] * weight, lines.starts) / np.add.reduceat(weight, lines.starts)

    def quality(self, lines: Lines) -> np.ndarray:
        """Scores from 0 to 1, higher for better texts."""
        base, slope = self.score
        return 1 / (1 + np.exp(-np.clip(base - slope * self.bad_share(lines), -30, 30)))


def _train_field(lines: Lines, active: np.ndarray, bad: np.ndarray) -> LineField:
    """Fit the field to lines that are marked as good or bad, by Adam steps."""
    model = LineField()
    inner = np.ones(len(bad), bool)
    inner[lines.starts] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(2 * bad[at - 1] + bad[at], minlength=4).reshape(2, 2)
    values = np.zeros(len(model.weights) + 5)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        model.weights, model.steps, model.bias = values[:-5], values[-5:-1].reshape(2, 2), values[-1]
        chances, expected = model.chances(lines, active)
        error = chances[:, 1] - bad
        pull = np.bincount(active.ravel(), np.repeat(error, active.shape[1]), len(model.weights))
        slope = np.concatenate([pull, (expected - seen).ravel(), [error.sum()]]) / len(bad) + PULL_TO_ZERO * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(values[:-5], values[-5:-1].reshape(2, 2), float(values[-1]))


def _fit_score(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of a document's label on its share of bad text, by Newton steps."""
    inputs, values = np.stack([np.ones_like(share), -share], axis=1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ values))
        slope = inputs.T @ (good - chance) - 0.1 * values
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        values = values + np.linalg.solve(bend, slope)
    return float(values[0]), float(values[1])


def train(lines: Lines, good: np.ndarray) -> LineField:
    """Learn from texts that are marked as good (1) or bad (0).

    Without texts of both kinds the model knows only how common good texts are.
    """
    if not 0 < good.sum() < len(good):
        return LineField(score=(float(np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5))), 0.0))
    active = _with_neighbours(lines)
    text = np.repeat(np.arange(len(good)), lines.counts)
    bad = 1 - good[text]
    for left in reversed(range(ROUNDS)):
        model = _train_field(lines, active, bad)
        if left:
            chance = model.chances(lines, active)[0][:, 1]
            # The worst line of a bad text stays bad.
            worst = chance == np.maximum.reduceat(chance, lines.starts)[text]
            bad = ((1 - good[text]) * ((chance > 0.5) | worst)).astype(np.int64)
    model.score = _fit_score(model.bad_share(lines), good)
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in three, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == HELD_OUT


def _in_chunks(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[bytes]]]:
    """The texts of a batch, a bounded number of bytes at a time."""
    texts, size, at = [], 0, 0
    for nth, text in enumerate(batch.column("text")):
        texts.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(texts[-1])
        if size >= CHUNK_BYTES or nth == batch.num_rows - 1:
            yield slice(at, nth + 1), texts
            texts, size, at = [], 0, nth + 1


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_lines: int = SAMPLE_LINES) -> LineField:
    """Learn from at most ``sample_rows`` labelled documents that are not held out,
    none of more than ``sample_lines`` lines.

    Rows without a label or id are left aside; the sample is taken by a hash of
    the id, so it is the same in every run. Executors describe the lines, and only
    these descriptions reach the driver.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _in_chunks(batch):
                lines = describe_lines(texts)
                cuts = [slice(a, a + n) for a, n in zip(lines.starts, lines.counts)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name)[rows] for name in ("doc_id", "quality")),
                     pa.array([lines.traits[cut].tobytes() for cut in cuts]),
                     pa.array([lines.lengths[cut].astype(np.int32).tobytes() for cut in cuts])],
                    ["doc_id", "quality", "traits", "lengths"],
                )

    marked = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    marked = marked.select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    short = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < sample_lines
    texts = docs.where(short).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = texts.mapInArrow(describe, "doc_id long, quality int, traits binary, lengths binary")
    rows = sorted(described.collect(), key=lambda r: (r.doc_id, r.quality, bytes(r.traits)))[:sample_rows]
    traits = np.frombuffer(b"".join(r.traits for r in rows), np.uint8).reshape(-1, TRAITS)
    lengths = np.frombuffer(b"".join(r.lengths for r in rows), np.int32).astype(np.int64)
    counts = np.array([len(r.lengths) // 4 for r in rows], np.int64)
    return train(Lines(traits, lengths, counts), np.array([r.quality > 0 for r in rows], np.int64))


def score_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, higher for better texts.

    Only the text is read for the score. A null text is an empty one, which is one
    empty line. Rows without id are not held out; repeated rows score alike; an
    empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _in_chunks(batch):
                scores = model.quality(describe_lines(texts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def run_score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(prepare(spark), tables_dir, "documents")
    return score_quality(docs, fit(docs, read_table(spark, tables_dir, "labels")))
