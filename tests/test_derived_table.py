"""Derived tables are reused while their source is unchanged and rebuilt after."""

import pandas as pd

from embertide.session import derived_table


def test_reuse_and_rebuild(spark, scratch):
    source = f"{scratch}/source.parquet"
    pd.DataFrame({"x": [1, 2, 3]}).to_parquet(source, index=False)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(source).selectExpr("sum(x) AS total")

    assert derived_table(spark, "totals", source, build).first().total == 6
    assert derived_table(spark, "totals", source, build).first().total == 6
    assert len(builds) == 1
    pd.DataFrame({"x": [1, 2, 3, 4]}).to_parquet(source, index=False)
    assert derived_table(spark, "totals", source, build).first().total == 10
    assert len(builds) == 2


def test_a_build_that_ends_late_leaves_a_readable_table(spark, scratch):
    source = f"{scratch}/source.parquet"
    pd.DataFrame({"year": [1, 2, 3]}).to_parquet(source, index=False)
    read = lambda: spark.read.parquet(source).selectExpr("year", "year AS x")

    def slow():
        # Another job builds the same table while this one is at it.
        assert derived_table(spark, "by_year", source, read, ["year"]).count() == 3
        return read()

    assert derived_table(spark, "by_year", source, slow, ["year"]).count() == 3
    again = derived_table(spark, "by_year", source, lambda: 1 / 0, ["year"])
    assert sorted(again.columns) == ["x", "year"] and again.count() == 3
