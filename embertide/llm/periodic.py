"""Periodic runs: stretches of words that repeat again and again.

Squares, which are two equal strings side by side, are caught while a text is
appended. Each time a block of 1, 2, 4, ... words is complete, a catcher stands
over it. It waits for the block to come again at a distance that no other size of
block looks after. Every appended word so advances two comparisons per size. Where
blocks in a row come again at one distance, their squares merge into a run, which
is then followed word by word to both of its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_EXPONENT = 4
MIN_LENGTH = 6
# Words appended at a time; it changes nothing but speed and memory.
PIECE = 1 << 20

RUNS_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ROWS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _pair_name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit name for the joined strings that two names stand for."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class SquareCatcher:
    """Finds the runs of a text that is appended piece by piece.

    ``names[k][i]`` stands for the ``2**k`` words from word ``i`` on. Equal names
    mean equal words: in a text of a million words, the odds against it are below
    one in a million.
    """

    def __init__(self):
        self.size = 0
        self.names: list[np.ndarray] = []
        self.named: list[int] = []
        self.caught: list[list[tuple[np.ndarray, np.ndarray]]] = []

    def _extend(self, level: int, new: np.ndarray) -> None:
        """Add names to those of a size, in an array that grows by doubling."""
        at, held = self.named[level], self.names[level]
        self.named[level] = at + len(new)
        if self.named[level] > len(held):
            grown = np.empty(max(self.named[level], 2 * len(held)), np.uint64)
            grown[:at] = held[:at]
            self.names[level] = held = grown
        held[at : self.named[level]] = new

    def append(self, words: np.ndarray) -> None:
        """Append words, given as 64-bit codes."""
        self.size += len(words)
        level, block = 0, 1
        while level == 0 or 3 * block <= self.size + 1:
            if level == len(self.names):
                self.names.append(np.empty(0, np.uint64))
                self.named.append(0)
                self.caught.append([])
            first, last = self.named[level], self.size - block + 1
            if level:
                shorter, half = self.names[level - 1], block // 2
                self._extend(level, _pair_name(shorter[first:last], shorter[first + half : last + half]))
            else:
                self._extend(0, words)
            # The strings completed by these words meet the catchers of two blocks each.
            names, here = self.names[level], np.arange(max(first, 2 * block - 1), last)
            for more in (0, block):
                distance = 2 * block - 1 + (here + 1) % block + more
                there = here - distance
                known = there >= 0 if more else slice(None)
                there, distance = there[known], distance[known]
                again = names[there] == names[here[known]]
                if again.any():
                    self.caught[level].append((there[again], distance[again]))
            level, block = level + 1, 2 * block

    def _merge(self, level: int) -> np.ndarray:
        """Runs whose periods belong to this size of block: rows of start, end, period."""
        block = 1 << level
        start, period = (np.concatenate(part) for part in zip(*self.caught[level]))
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        opens = np.ones(len(start), bool)
        opens[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + block)
        left, right = start[opens], start[np.append(opens[1:], True)] + block
        period = period[opens]
        for smaller in range(level - 1, -1, -1):
            step, names = 1 << smaller, self.names[smaller]
            at = np.maximum(left - step, 0)
            left = np.where((left >= step) & (names[at] == names[at + period]), left - step, left)
            fits = right + step + period <= self.size
            at = np.where(fits, right, 0)
            right = np.where(fits & (names[at] == names[at + period]), right + step, right)
        square = right - left >= period
        return np.stack([left, right + period, period], axis=1)[square]

    def runs(self) -> np.ndarray:
        """All runs that hold a square, as rows of start, length and smallest period,
        by start and then period."""
        found = [self._merge(level) for level, caught in enumerate(self.caught) if caught]
        if not found:
            return np.empty((0, 3), np.int64)
        runs = np.concatenate(found)
        # A stretch also repeats at multiples of its period.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        smallest = np.ones(len(runs), bool)
        smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[smallest]
        runs[:, 1] -= runs[:, 0]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: list[bytes], min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Runs of at least ``min_length`` words that hold their period ``min_exponent``
    times (2 or more) in full: rows of start, length and period."""
    catcher = SquareCatcher()
    for at in range(0, len(words), PIECE):
        piece = words[at : at + PIECE]
        catcher.append(np.fromiter(map(hash, piece), np.int64, len(piece)).view(np.uint64))
    runs = catcher.runs()
    return runs[(runs[:, 1] >= min_length) & (runs[:, 1] >= min_exponent * runs[:, 2])]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_exponent: int = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> DataFrame:
    """Per document its number of words, its periodic runs and its text with each
    run collapsed to one period: ``doc_id, n_words, runs, collapsed``.

    Words are what white space separates, and compare exactly; collapsed texts have
    single spaces. Null and empty texts have no words. Repeated rows are judged one
    by one, other columns are ignored, and an empty table gives an empty result.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                runs = find_runs(words, min_exponent, min_length)
                rows.append({
                    "doc_id": doc_id, "n_words": len(words),
                    "runs": [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()],
                    "collapsed": b" ".join(collapse(words, runs)).decode(),
                })
            yield pa.RecordBatch.from_pylist(rows, _ROWS)

    return docs.select("doc_id", "text").mapInArrow(search, RUNS_SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and
    digests of all runs and of the collapsed text."""
    longer = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.reduce(
        "runs", F.get("runs", F.lit(0)), lambda best, run: F.when(longer(run, best), run).otherwise(best)
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
