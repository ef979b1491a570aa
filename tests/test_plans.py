"""Physical plans: pruned scans, pushed filters, bounded top-k, no Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from embertide.plans import calls


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def fire_calls(spark, small):
    return calls.load_calls(spark, small)


def test_top_k_is_bounded_and_pruned(fire_calls):
    text = plan_text(calls.top_call_types(fire_calls))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<CallType:string>" in text


def test_filter_reaches_the_scan(fire_calls):
    text = plan_text(calls.exclude_call_type(fire_calls))
    assert "PushedFilters: [IsNotNull(CallType), Not(EqualTo(CallType,Medical Incident))]" in text
    assert "ReadSchema: struct<IncidentNumber:bigint,CallType:string,AvailableDtTm:string>" in text


@pytest.mark.parametrize("transform", [
    calls.call_count, calls.count_call_types, calls.call_types, calls.slow_responses, calls.top_call_types,
    calls.neighborhoods_in_zips, calls.response_summary, calls.years_present, calls.busiest_weeks,
    calls.response_sample, calls.worst_neighborhoods, calls.derive_call_times, calls.dedupe_call_log,
])
def test_no_python_in_call_questions(fire_calls, transform):
    text = plan_text(transform(fire_calls))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_api_sample_reads_only_pages_below_the_limit(spark, small):
    from embertide.sources import feed

    text = plan_text(feed.call_api_sample(feed.load_pages(spark, small)))
    assert "LessThan(page_offset,2000)" in text


def test_csv_and_json_parsing_stay_in_the_jvm(spark, small):
    from embertide.sources import csv_lines, feed
    from embertide.session import read_table

    lines = read_table(spark, small, "call_csv_lines")
    for df in (csv_lines.parse_call_csv(lines), csv_lines.split_quarantine(lines)[1],
               feed.feed_records(feed.load_pages(spark, small))):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_dedupe_combines_before_the_shuffle(fire_calls):
    text = plan_text(calls.dedupe_call_log(fire_calls))
    assert "partial_min" in text


def test_dedupe_leaves_rows_with_a_key_of_their_own_in_place(fire_calls):
    # Only one side of the result, the rows whose key may repeat, passes an exchange by RowID.
    text = plan_text(calls.dedupe_call_log(fire_calls))
    assert "Union" in text and text.count("hashpartitioning(RowID") == 1


@pytest.mark.parametrize("year, n", [(2023, 20), (2018, 7), (1999, 20)])
def test_response_sample_takes_rows_of_the_year(fire_calls, year, n):
    # The year comes from a column that the sample no longer has.
    qualifying = Counter(
        (row.Neighborhood, row.ResponseDelayedinSecs)
        for row in calls.derive_call_times(fire_calls).where(F.year("IncidentDate") == year).collect()
    )
    sample = calls.response_sample(fire_calls, year=year, n=n)
    rows = [tuple(row) for row in sample.collect()]
    assert sample.columns == ["Neighborhood", "ResponseDelayedinSecs"]
    assert len(rows) == min(n, qualifying.total()) and not Counter(rows) - qualifying
