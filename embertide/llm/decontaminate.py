"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in blocks of documents: for every term, the places where
it stands, counted through the whole block. A phrase is looked up from its
rarest term: the places of the other terms, shifted by their offset in the
phrase, are intersected with what is left. Documents stand apart in the
numbering, so no phrase runs from one into the next.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.llm.text import LOWER_BYTES, ascii_lower, whole_text
from embertide.session import materialize, prepare, read_table

# Words are runs of digits, letters and anything beyond ASCII.
TERM = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER_BYTES)

WINDOW = 10
NEAR = 2
BLOCK_BYTES = 8 << 20
GAP = 16
WINDOWS_PER_PASS = 50_000

INDEX_SCHEMA = "block long, term string, places array<int>, doc_ids array<long>"


def index_block(block: int, doc_ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """Postings of a block: a row per term, and one without a term for its documents.

    That row's places are where the documents start, and where the next would.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + GAP)])
    words = np.array([w for text in texts for w in text] + [None], dtype=object)[:-1]
    codes, terms = pd.factorize(words)
    places = np.arange(len(words)) + np.repeat(np.arange(len(texts)) * GAP, lengths)
    places = np.concatenate([places[np.argsort(codes, kind="stable")], starts])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(terms))), [len(places)]])
    n = len(terms) + 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n, block)),
            pa.array([*terms, None], pa.binary()).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(places, pa.int32())),
            pa.array([None] * (n - 1) + [doc_ids], pa.list_(pa.int64())),
        ],
        ["block", "term", "places", "doc_ids"],
    )


def build_index(docs: DataFrame) -> DataFrame:
    """The stored positional index of all documents, see ``INDEX_SCHEMA``."""

    def index(batches):
        block, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                doc_ids.append(doc_id)
                texts.append(raw.translate(TERM_BYTES).split())
                size += len(raw)
                if size >= BLOCK_BYTES:
                    yield index_block(block, doc_ids, texts)
                    block, doc_ids, texts, size = block + 1, [], [], 0
        if doc_ids:
            yield index_block(block, doc_ids, texts)

    return materialize(docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA), docs.sparkSession, "term-index")


def phrase_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every run of ``width`` words of each item; a shorter item is one run."""
    terms = F.regexp_extract_all(ascii_lower(whole_text("text")), F.lit(TERM), F.lit(0))
    cut: Column = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("terms") - width + 1, F.lit(1))),
        lambda i: F.slice("terms", i, F.lit(width)),
    )
    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), terms.alias("terms"))
        .where(F.size("terms") > 0)
        .select("item", F.explode(cut).alias("words"))
        .distinct()
    )


def find_phrase(postings: dict[str, np.ndarray], words: list[str], slop: int = 0) -> np.ndarray:
    """Starts of a phrase. With ``slop``, other words may stand that many places
    from where the rarest one puts them."""
    lists = [postings.get(w) for w in words]
    if any(x is None for x in lists):
        return np.empty(0, np.int64)
    rarest, *others = sorted(range(len(words)), key=lambda i: len(lists[i]))
    starts = lists[rarest] - rarest
    for i in others:
        first = np.searchsorted(lists[i], starts + (i - slop))
        after = np.searchsorted(lists[i], starts + (i + slop), "right")
        starts = starts[after > first]
        if not len(starts):
            break
    return starts


def match_items(docs: DataFrame, items: DataFrame, width: int = WINDOW, near: int = NEAR) -> DataFrame:
    """Per document, what it shares with the items.

    ``n_hit`` counts words inside any exact occurrence of an item's window and
    ``items`` lists the items concerned; ``near_items`` lists those with a
    window whose words stand within ``near`` places of theirs. Null texts have
    no words; items without words match nothing; an item without id has an
    empty one. Repeated rows are judged one by one, other columns are ignored,
    and an empty table gives an empty result.
    """
    index = build_index(docs)
    windows = materialize(phrase_windows(items, width), docs.sparkSession, "item-windows")
    # The items are a query set, looked up in passes of bounded size.
    passes = max(1, math.ceil(windows.count() / WINDOWS_PER_PASS))
    nth_pass = F.pmod(F.xxhash64("item", "words"), F.lit(passes))
    found = None
    for n in range(passes):
        part = _match_pass(index, windows.where(nth_pass == n), near)
        found = part if found is None else found.unionByName(part)
    joined = lambda c: F.sort_array(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return (
        found.groupBy("block", "nth")
        .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
             joined("hits"), joined("items"), joined("near_items"))
        .select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items", "near_items")
    )


def _match_pass(index: DataFrame, windows: DataFrame, near: int) -> DataFrame:
    phrases = [(row.item, list(row.words)) for row in windows.collect()]
    terms = sorted({w for _, words in phrases for w in words})
    wanted = F.broadcast(index.sparkSession.createDataFrame([(t,) for t in terms] + [(None,)], "wanted string"))

    def match(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = pdf["term"].isna()
        postings = {t: p.astype(np.int64) for t, p in zip(pdf["term"][~blocks], pdf["places"][~blocks])}
        info = pdf[blocks].iloc[0]
        starts = np.asarray(info["places"], np.int64)
        n = len(starts) - 1
        hits, items, near_items = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)]
        doc_of = lambda at: np.searchsorted(starts, at, "right") - 1
        for item, words in phrases:
            close = find_phrase(postings, words, near)
            if not len(close):
                continue
            # The first word may stand up to ``near`` places later than where the match begins.
            for d in np.unique(doc_of(close + near)):
                near_items[d].add(item)
            exact = find_phrase(postings, words)
            docs_hit = doc_of(exact)
            for d in np.unique(docs_hit):
                items[d].add(item)
                hits[d].append((exact[docs_hit == d][:, None] - starts[d] + np.arange(len(words))).ravel())
        return pd.DataFrame(
            {
                "block": info["block"],
                "nth": np.arange(n),
                "doc_id": pd.array(info["doc_ids"], "Int64") if n else [],
                "n_words": np.diff(starts) - GAP,
                "hits": [np.unique(np.concatenate(h)) if h else [] for h in hits],
                "items": [sorted(x) for x in items],
                "near_items": [sorted(x) for x in near_items],
            }
        )

    return (
        index.join(wanted, F.expr("term <=> wanted"), "left_semi")
        .groupBy("block")
        .applyInPandas(
            match,
            "block long, nth long, doc_id long, n_words long, hits array<long>, "
            "items array<string>, near_items array<string>",
        )
    )


def run_match_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    prepare(spark)
    matches = match_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return matches.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
