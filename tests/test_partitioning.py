"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from embertide.plans import call_analytics as ca
from embertide.plans import calls, retail
from tests.helpers import rows_of


@pytest.mark.parametrize("transform", [
    calls.dedupe_call_log, calls.top_call_types, ca.zip_dominant_neighborhood, ca.normalized_call_type_counts,
    ca.frequent_addresses, ca.incident_rollup,
])
def test_call_results_ignore_partitioning(spark, small, transform):
    df = calls.load_calls(spark, small)
    shuffled = df.orderBy(F.rand(3)).repartition(7)
    assert rows_of(transform(df)) == rows_of(transform(shuffled)) == rows_of(transform(df.coalesce(1)))


def test_dispatch_results_ignore_partitioning(spark, small):
    d = calls.dedupe_call_log(calls.load_calls(spark, small))
    for transform in (ca.unit_activity_sessions, ca.concurrent_units_peak, ca.delay_percentiles_by_battalion):
        assert rows_of(transform(d)) == rows_of(transform(d.repartition(5, "UnitID")))


def test_retail_results_ignore_partitioning(spark, small):
    lines = retail.load_invoice_lines(spark, small)
    for transform in (retail.cancellation_matching, retail.price_outliers, retail.daily_revenue_rolling):
        assert rows_of(transform(lines)) == rows_of(transform(lines.repartition(6)))


def test_group_counts_add_up(spark, small):
    df = calls.load_calls(spark, small)
    total = sum(r["count"] for r in calls.call_type_counts(df).collect())
    assert total == df.where("CallType is not null").count()
