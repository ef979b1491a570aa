"""Corpus pipeline: from raw documents to balanced shards of clean, mixed text.

Each stage takes the documents its predecessor kept and returns documents.
Stages tell documents apart by ``doc_id``; rows repeated under one id share
its fate. A table without rows passes through all stages.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.llm import decontaminate, mixing, sharding, simhash, toxicity
from embertide.session import fresh_output, prepare, read_table, write_parquet


def _ready(spark: SparkSession) -> SparkSession:
    """Apply session settings; a local session may go without a named shared folder."""
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not named and sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return prepare(spark)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``."""
    return docs.alias("d").join(dropped.select("doc_id").alias("x"), F.expr("d.doc_id <=> x.doc_id"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the toxicity model, learnt from ``labels``, rejects."""
    model = toxicity.fit(docs, read_table(_ready(spark), tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(spark, model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    _ready(spark)
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of ``benchmark``."""
    matches = decontaminate.match_items(docs, read_table(_ready(spark), tables_dir, "benchmark"))
    return _without(docs, matches.where("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights."""
    _ready(spark)
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the shard and slot of every document."""
    _ready(spark)
    return sharding.pack_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written, then read by the next stage."""
    docs = read_table(_ready(spark), tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_output(spark, "corpus-" + name.replace(" ", "-"))
        write_parquet(stage(spark, docs, tables_dir), path)
        docs = spark.read.parquet(path)
    return docs
