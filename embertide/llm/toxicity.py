"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the average of the embeddings of its subwords, runs of 4 to 7 bytes
within a word and its edges. Embeddings and softmax are trained together on a
bounded sample of labelled texts. A misspelt word shares most subwords with the
word it comes from, so it scores much like it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.llm.text import byte_words
from embertide.session import prepare, read_table

# The model learns from this many labelled texts at most.
SAMPLE_ROWS = 8000
HELD_OUT_OF = 5

SUBWORD_BYTES = range(4, 8)
SLOT_BITS = 20
# Subwords in fewer of the sampled texts have no embedding. The number does not
# grow with the sample, so that words of smaller languages count as well.
MIN_TEXTS = 3
DIMENSIONS = 4
EPOCHS = 6
BATCH = 64
RATE = 0.2
# Squared slope that each embedding starts from. It keeps the first steps of rare
# subwords in proportion to their slope, so that chance finds weigh little.
FIRST_SQUARE = 1e-3
SCALE = 30.0


def subwords(text: str | None) -> np.ndarray:
    """Slots of all subwords of a text, with repeats."""
    raw = np.frombuffer(b" " + b" ".join(byte_words(text)) + b" ", np.uint8)
    edges = np.concatenate([[0], np.cumsum(raw == 32)])
    rolling = np.zeros(len(raw), np.uint64)
    found = [np.empty(0, np.int64)]
    for n in range(1, SUBWORD_BYTES.stop):
        count = len(raw) - n + 1
        if count <= 0:
            break
        rolling = rolling[:count] * np.uint64(0x100000001B3) + raw[n - 1 :] + np.uint64(1)
        if n in SUBWORD_BYTES:
            within_word = edges[n - 1 : n - 1 + count] == edges[1 : 1 + count]
            mixed = rolling[within_word] * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """What each slot adds to the log-odds, times its share of the text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        slots = subwords(text)
        odds = self.bias + (float(self.weights[slots].mean()) if len(slots) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _pack(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps from each id to the next, and counts, in the smallest types that hold them."""
    steps = np.diff(ids, prepend=0)
    return tuple(x.astype(np.min_scalar_type(x.max(initial=0))) for x in (steps, counts))


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Train embeddings and softmax by stochastic gradient descent with AdaGrad steps.

    Rare subwords weigh more than common ones. Without labels of both kinds
    the model knows only how common toxic texts are.
    """
    slots = 1 << SLOT_BITS
    bias = np.array([0.0, np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))])
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(slots, np.float32), float(bias[1]))

    rows = [_pack(*np.unique(subwords(t), return_counts=True)) for t in texts]
    totals = np.array([counts.sum() for _, counts in rows])
    seen = np.zeros(slots, np.int64)
    for steps, _ in rows:
        seen[np.cumsum(steps, dtype=np.int64)] += 1
    # Used slots are numbered from the commonest on, which keeps those close in memory.
    used = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen >= MIN_TEXTS)]
    rarity = (np.log((len(texts) + 1) / seen[used]) * SCALE).astype(np.float32)
    number = np.full(slots, -1)
    number[used] = np.arange(len(used))
    for i, (steps, counts) in enumerate(rows):
        ids = number[np.cumsum(steps, dtype=np.int64)]
        order = np.argsort(ids)[np.count_nonzero(ids < 0) :]
        rows[i] = _pack(ids[order], counts[order])

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.01, (len(used), DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 1, (DIMENSIONS, 2))
    embedding_sq, softmax_sq, bias_sq = np.full(len(used), FIRST_SQUARE, np.float32), 1e-6, 1e-6
    usable = np.array([i for i, (steps, _) in enumerate(rows) if len(steps)], np.int64)
    present, place = np.zeros(len(used), bool), np.zeros(len(used), np.int32)
    for _ in range(EPOCHS):
        order = rng.permutation(usable)
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            ids = np.concatenate([np.cumsum(rows[i][0], dtype=np.int64) for i in batch])
            counts = np.concatenate([rows[i][1] for i in batch]).astype(np.float32)
            lengths = np.array([len(rows[i][0]) for i in batch])
            starts = np.cumsum(lengths) - lengths
            share = counts / np.repeat(totals[batch].astype(np.float32), lengths) * rarity[ids]

            hidden = np.add.reduceat(embedding[ids] * share[:, None], starts)
            logits = hidden @ softmax + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = (chance - np.eye(2)[toxic[batch]]) / len(batch)

            # The errors of both classes add up to 0, so one sum per slot gives its slope.
            present[ids] = True
            touched = np.flatnonzero(present)
            present[touched] = False
            place[touched] = np.arange(len(touched))
            pull = np.bincount(place[ids], np.repeat(error[:, 1], lengths) * share)
            slope = pull[:, None] * (softmax[:, 1] - softmax[:, 0])
            embedding_sq[touched] += (slope**2).mean(axis=1)
            embedding[touched] -= RATE * slope / np.sqrt(embedding_sq[touched])[:, None]
            slope = hidden.T @ error
            softmax_sq += (slope**2).mean()
            softmax -= RATE * slope / np.sqrt(softmax_sq)
            slope = error.sum(axis=0)
            bias_sq += (slope**2).mean()
            bias -= RATE * slope / np.sqrt(bias_sq)
    # The softmax is linear, so each slot's part in the log-odds is fixed.
    weights = np.zeros(slots, np.float32)
    weights[used] = embedding @ (softmax[:, 1] - softmax[:, 0]) * rarity
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == 0


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents that are not held out.

    Rows without a label or id are left aside; the sample is taken by a hash of
    the id, so it is the same in every run.
    """
    marked = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "toxic"], kind="stable")[:sample_rows]
    return train(sample["text"].tolist(), (sample["toxic"].to_numpy() > 0).astype(np.int64))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, from 0 to 1.

    Null and empty texts get the score of a text nothing is known about.
    """
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    def score(texts: pd.Series) -> pd.Series:
        local = ToxicityModel(*shared.value)
        return pd.Series([local.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row.

    Only the text is read for the score. Rows without id are not held out;
    repeated rows score alike; an empty table gives an empty result.
    """
    return docs.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity_score(docs.sparkSession, model, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    docs = read_table(prepare(spark), tables_dir, "documents")
    return score_toxicity(docs, fit(docs, read_table(spark, tables_dir, "labels")))
