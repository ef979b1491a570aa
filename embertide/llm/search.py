"""Ranked lexical search with the Best Position Algorithm.

Documents are indexed in blocks. Each term of a block has a list of its documents
in order of impact, the part of the score that doesn't depend on the query. A
search reads the lists of its terms from the top. Every document met is looked up
in all lists at once, which also marks its place in each. The best position of a
list is the last one before its first unmarked place: no document not yet met can
have a higher impact there. When the impacts at the best positions add up to less
than the k-th score found, no better document is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embertide.llm.text import LOWER_BYTES, whole_text
from embertide.session import fresh_output, materialize, prepare, read_table, write_parquet

# Terms are runs of digits, letters and anything beyond ASCII, with A-Z lower-cased.
TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER_BYTES)

TOP = 50
BLOCK_BYTES = 32 << 20
CHUNK_BYTES = 4 << 20
QUERIES_PER_PASS = 10_000
FIRST_STEP = 64

# A row per term: its documents by number, their impacts, and their order by
# impact. A block's row without a term has the ids of its documents.
INDEX_SCHEMA = "block long, term string, docs array<int>, impacts array<int>, order array<int>, doc_ids array<long>"


class _Block:
    """Counts of the terms of a run of documents."""

    def __init__(self):
        self.doc_ids: list[int] = []
        self.numbers: dict[bytes, int] = {}
        self.size = self.waiting = 0
        self.texts: list[list[bytes]] = []
        self.terms, self.lengths = [np.empty(0, np.int32)], []

    def add(self, doc_id: int, text: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.texts.append(text.translate(TERM_BYTES).split())
        self.size += len(text) + 1
        self.waiting += len(text)
        if self.waiting >= CHUNK_BYTES:
            self.number_terms()

    def number_terms(self) -> None:
        """Turn the waiting texts into term numbers, which take much less room."""
        words = np.array([word for text in self.texts for word in text] + [None], dtype=object)[:-1]
        codes, found = pd.factorize(words)
        known = np.array([self.numbers.setdefault(word, len(self.numbers)) for word in found], np.int32)
        self.terms.append(known[codes] if len(found) else np.empty(0, np.int32))
        self.lengths += [len(text) for text in self.texts]
        self.texts, self.waiting = [], 0

    def index(self, block: int, average: tuple[int, int]) -> pa.RecordBatch:
        self.number_terms()
        count, lengths = len(self.doc_ids), np.array(self.lengths, np.int64)
        pairs = np.concatenate(self.terms).astype(np.int64) * count + np.repeat(np.arange(count), lengths)
        pairs, times = np.unique(pairs, return_counts=True)
        terms, docs = np.divmod(pairs, count)
        impacts = impact(times.astype(np.int64), lengths[docs], *average)
        starts = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(self.numbers)))])
        order = np.lexsort((docs, -impacts, terms)) - starts[terms]
        per_term = pa.array(np.append(starts, starts[-1]), pa.int32())
        lists = [pa.ListArray.from_arrays(per_term, pa.array(x, pa.int32())) for x in (docs, impacts, order)]
        n = len(self.numbers) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, block)), pa.array([*self.numbers, None], pa.binary()).cast(pa.string()), *lists,
             pa.array([None] * (n - 1) + [self.doc_ids], pa.list_(pa.int64()))],
            ["block", "term", "docs", "impacts", "order", "doc_ids"],
        )


def impact(times, length, documents: int, terms: int):
    """What a term that occurs ``times`` in a document of ``length`` terms adds to
    its score, before the term's weight. Long documents count less."""
    norm = 50 + 50 * length * documents // terms
    return 1_000_000_000 * times // (1000 * times + 20 * norm)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """(documents with at least one term, terms in all documents)."""
    length = F.regexp_count(whole_text("text"), F.lit(TERM)).cast("long")
    row = docs.select(length.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    return row[0], row[1]


def build_index(docs: DataFrame, documents: int, terms: int) -> DataFrame:
    """The stored impact lists of all documents, see ``INDEX_SCHEMA``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                block.add(doc_id, (text.as_py() or "").encode("utf-8", "replace"))
                if block.size >= BLOCK_BYTES:
                    yield block.index(number, (documents, terms))
                    number, block = number + 1, _Block()
        if block.doc_ids:
            yield block.index(number, (documents, terms))

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)
    return materialize(rows, docs.sparkSession, "impact-lists")


class ImpactList:
    """One term's documents with their weighted impacts, in both orders."""

    def __init__(self, docs: np.ndarray, impacts: np.ndarray, order: np.ndarray, weight: int):
        self.docs, self.order = docs, order
        self.impacts = impacts.astype(np.int64) * weight
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))

    def look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given documents stand in the list, and which of them do."""
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        held = self.docs[at] == docs
        return at[held], held


def best_documents(lists: list[ImpactList], count: int, top: int = TOP) -> tuple[np.ndarray, np.ndarray]:
    """Documents, out of ``count``, among which are all of the ``top`` best, and their scores."""
    met = np.zeros(count, bool)
    marked = [np.zeros(len(x.docs), bool) for x in lists]
    best = [0] * len(lists)
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, step = 0, FIRST_STEP
    while any(b < len(x.docs) for b, x in zip(best, lists)):
        news = np.unique(np.concatenate([x.docs[x.order[depth : depth + step]] for x in lists]))
        news = news[~met[news]]
        met[news] = True
        added = np.zeros(len(news), np.int64)
        limit = 0
        for i, x in enumerate(lists):
            at, held = x.look_up(news)
            added[held] += x.impacts[at]
            marked[i][x.place[at]] = True
            gaps = marked[i][best[i] :]
            best[i] += len(gaps) if gaps.all() else int(gaps.argmin())
            # All documents of a finished list have been met.
            if best[i] < len(x.docs):
                limit += int(x.impacts[x.order[max(best[i] - 1, 0)]])
        found, scores = np.concatenate([found, news]), np.concatenate([scores, added])
        # A document that equals the k-th score may have a smaller id, so the limit must be below it.
        if len(scores) >= top and limit < np.partition(scores, -top)[-top]:
            break
        depth, step = depth + step, step * 2
    return found, scores


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each of ``queries``: ``item_id, rank, doc_id, score``.

    Equal scores rank by ``doc_id``; documents without any weighted term of the
    query are left out. Null texts have no terms. Documents without an id take no
    part. Repeated queries count once, and those that share an id but not the text
    are ranked one by one. Other columns are ignored; without documents or queries
    the result is empty.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull())
    documents, terms = corpus_size(docs)
    index = build_index(docs, documents, max(terms, 1))
    asked = queries.select("item_id", whole_text("text").alias("text")).distinct()
    asked = materialize(asked.withColumn("query", F.monotonically_increasing_id()), spark, "queries")
    # Queries are looked up in passes of bounded size, each with an output of its own.
    passes = max(1, math.ceil(asked.count() / QUERIES_PER_PASS))
    folder = fresh_output(spark, "best-documents")
    for n in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == n)
        write_parquet(_search_pass(index, part, documents, top), f"{folder}/pass={n}")
    found = spark.read.parquet(*[f"{folder}/pass={n}" for n in range(passes)])
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(asked, "query").select("item_id", "rank", "doc_id", "score")


def _search_pass(index: DataFrame, queries: DataFrame, documents: int, top: int) -> DataFrame:
    """The best documents of each block for a bounded number of queries."""
    spark = index.sparkSession
    asked = [
        (row.query, sorted({w.decode() for w in row.text.encode("utf-8", "replace").translate(TERM_BYTES).split()}))
        for row in queries.collect()
    ]
    terms = {word for _, words in asked for word in words}
    wanted = F.broadcast(spark.createDataFrame([(word,) for word in terms] + [(None,)], "wanted string"))
    lists = index.join(wanted, F.expr("term <=> wanted"), "left_semi")
    counts = lists.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("docs")).alias("df")).collect()
    weights = {row.term: math.floor(1000 * math.log((2 * documents + 2) / (2 * row.df + 1))) for row in counts}

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        block = pdf["term"].isna()
        doc_ids = np.asarray(pdf.loc[block, "doc_ids"].iloc[0], np.int64)
        opened = {
            term: ImpactList(docs, impacts, order, weights[term])
            for term, docs, impacts, order in pdf.loc[~block, ["term", "docs", "impacts", "order"]].itertuples(index=False)
            if weights[term] > 0
        }
        out = [pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64")]
        for query, words in asked:
            held = [opened[word] for word in words if word in opened]
            if held:
                found, scores = best_documents(held, len(doc_ids), top)
                first = np.lexsort((doc_ids[found], -scores))[:top]
                out.append(pd.DataFrame({"query": query, "doc_id": doc_ids[found[first]], "score": scores[first]}))
        return pd.concat(out)

    return lists.groupBy("block").applyInPandas(rank, "query long, doc_id long, score long").where("score > 0")


def run_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best of all ``documents`` for each item of ``benchmark``."""
    prepare(spark)
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
