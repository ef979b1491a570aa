"""Catalogued datasets: id resolution, dictionary strings, feature split."""

import pytest
from pyspark.sql import functions as F

from embertide.sources import datasets as ds


def test_unknown_and_pathless_ids_fail_naming_the_id(spark, small):
    with pytest.raises(ds.UnknownDatasetError, match="12345"):
        ds.run_dataset_by_id(spark, small, 12345)
    with pytest.raises(ds.UnknownDatasetError, match="412"):
        ds.run_dataset_by_id(spark, small, 412)


def test_empty_dictionary_keeps_columns(spark, small):
    variables = spark.read.parquet(f"{small}/dataset_variables.parquet")
    out = ds.variable_dictionary(variables, 999999)
    assert out.count() == 0 and out.columns == ds.DICTIONARY_COLUMNS
    assert all(f.dataType.simpleString() == "string" for f in out.schema.fields)


def test_features_and_targets_join_back_to_rows(spark, small):
    feats = ds.run_dataset_features(spark, small)
    targets = ds.run_dataset_targets(spark, small)
    assert feats.columns == ["specimen_id", "crown_len", "crown_wid", "bract_len", "bract_wid"]
    assert targets.columns == ["specimen_id", "species"]
    rows = ds.run_dataset_by_id(spark, small)
    joined = feats.dropDuplicates(["specimen_id"]).join(targets.dropDuplicates(["specimen_id"]), "specimen_id")
    assert joined.count() == rows.select("specimen_id").distinct().count()


def test_all_strings_formats_numbers(spark):
    df = spark.createDataFrame([(1, 5.1, 51.0, float("nan"), None, "x")],
                               "a long, b double, c double, d double, e double, f string")
    assert tuple(ds.all_strings(df).first()) == ("1", "5.1", "51.0", None, None, "x")


def test_all_strings_of_empty_table(spark, small):
    empty = spark.read.parquet(f"{small}/specimens.parquet").where(F.lit(False))
    out = ds.all_strings(empty)
    assert out.count() == 0 and len(out.columns) == 7
