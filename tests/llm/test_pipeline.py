"""The corpus pipeline stage by stage, on documents made up for the test."""

import random

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(2, 8))) for _ in range(n))
    passage = prose(14)
    texts = [prose(60) for _ in range(300)]
    toxic = set(range(0, 300, 6))
    for i in toxic:
        texts[i] += " you utter moronic scumbag " * 3
    texts[1] = texts[2] = prose(50)
    texts[7] = f"{prose(20)} {passage} {prose(20)}"
    texts += [None, None, "", "one"]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, text, "en", ["a", "b", None][i % 3], len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, toxic


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_each_stage_does_its_part(spark, tables):
    folder, toxic = tables
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = stages["toxicity"](spark, docs, folder)
    assert ids(clean) == [i for i in range(304) if i not in toxic]
    apart = stages["near duplicates"](spark, clean, folder)
    # Texts without words are copies of one another; the smallest id stays.
    assert ids(apart) == [i for i in ids(clean) if i not in (2, 301, 302)]
    unseen = stages["decontamination"](spark, apart, folder)
    assert ids(unseen) == [i for i in ids(apart) if i != 7]
    mixed = stages["source mixing"](spark, unseen, folder)
    assert set(ids(mixed)) <= set(ids(unseen)) and mixed.count() > unseen.count()
    for stage in (clean, apart, unseen, mixed):
        assert stage.columns == docs.columns
    sharded = stages["sharding"](spark, mixed, folder)
    assert ids(sharded) == ids(mixed) and {"shard", "slot"} <= set(sharded.columns)


def test_the_whole_run_and_an_empty_table(spark, tables, tmp_path):
    folder, toxic = tables
    kept = set(ids(corpus_pipeline.run(spark, folder)))
    assert kept and not kept & (toxic | {2, 7, 301, 302})
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
