"""Stored day sets against counting the rows again."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from embertide.operators import day_sets as ds


@pytest.mark.parametrize("bits, per_bitmap", [(ds.BITS, ds.VALUES_PER_BITMAP), (8, 20)])
def test_any_set_of_days_is_counted_exactly(spark, monkeypatch, bits, per_bitmap):
    monkeypatch.setattr(ds, "BITS", bits)
    monkeypatch.setattr(ds, "VALUES_PER_BITMAP", per_bitmap)
    rng = random.Random(bits)
    rows = [(date(2023, 12, 20) + timedelta(days=rng.choice([0, 1, 2, 3, 9, 40, 41, 90])), f"v{rng.randrange(150)}") for _ in range(700)]
    frame = spark.createDataFrame([*rows, (None, "v"), (rows[0][0], None)], "on date, name string")
    sets = ds.day_sets(frame, "on", "name")
    chosen = [date(2023, 12, 21), date(2024, 1, 29), date(2024, 3, 19)]
    assert ds.count_distinct_on(sets.where(F.col("day").isin(chosen))) == len({v for d, v in rows if d in chosen})
    assert ds.count_distinct_on(sets.where("day IS NULL")) == 0
    got = {r.day: (r.distinct_1, r.distinct_3, r.distinct_45) for r in ds.rolling_distinct(sets, [3, 45, 1]).collect()}
    within = lambda day, n: len({v for d, v in rows if day - timedelta(days=n) < d <= day})
    assert got == {day: tuple(within(day, n) for n in (1, 3, 45)) for day in {d for d, _ in rows}}
