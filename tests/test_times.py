"""Strict parsing of the call log's date and time texts."""

import datetime as dt

from pyspark.sql import functions as F

from embertide.functions.times import parse_call_date, parse_call_time, parse_feed_time, seconds_between
from embertide.plans.calls import busiest_weeks, derive_call_times, response_summary, slow_responses
from embertide.schemas import CALL_LOG_SCHEMA


def parsed(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_midnight_and_noon(spark):
    out = parsed(spark, parse_call_time, ["01/02/2023 12:00:00 AM", "01/02/2023 12:00:00 PM"])
    assert out == [dt.datetime(2023, 1, 2, 0, 0), dt.datetime(2023, 1, 2, 12, 0)]


def test_invalid_time_texts_become_null(spark):
    bad = ["", "junk", "02/30/2023 01:00:00 AM", "01/02/2023 13:00:00 PM", "1/2/2023 1:00:00 AM",
           "01/02/2023 01:00:00 AM x", "2023-01-02T01:00:00.000", "01/02/2023 01:00:00 am",
           "01/02/2023 01:00:00 AM PST", "01/02/2023 00:30:00 AM", None]
    assert parsed(spark, parse_call_time, bad) == [None] * len(bad)


def test_dates_are_strict(spark):
    out = parsed(spark, parse_call_date, ["12/31/2023", "2/3/2023", "02/30/2023", "2023-12-31", ""])
    assert out == [dt.datetime(2023, 12, 31), None, None, None, None]


def test_feed_times(spark):
    out = parsed(spark, parse_feed_time, ["2024-12-31T16:35:47.000", "2024-12-31T16:35:47", "2024-12-31"])
    assert out == [dt.datetime(2024, 12, 31, 16, 35, 47), None, None]


def test_wall_clock_difference_ignores_daylight_saving(spark):
    df = spark.createDataFrame([("03/12/2023 01:58:00 AM", "03/12/2023 03:02:00 AM")], "a string, b string")
    out = df.select(seconds_between(parse_call_time(F.col("b")), parse_call_time(F.col("a")))).first()[0]
    assert out == 3840


def calls_frame(spark, rows):
    """Call-log rows with only the named columns set (others null)."""
    names = CALL_LOG_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, CALL_LOG_SCHEMA)


def test_delay_thresholds(spark):
    base = "01/02/2023 01:00:00 AM"
    scenes = {-1: "01/02/2023 12:59:59 AM", 0: base, 1: "01/02/2023 01:00:01 AM",
              300: "01/02/2023 01:05:00 AM", 301: "01/02/2023 01:05:01 AM", None: None}
    rows = [{"ReceivedDtTm": base, "OnSceneDtTm": s, "NumAlarms": 1, "CallDate": "01/02/2023"} for s in scenes.values()]
    df = calls_frame(spark, rows)
    assert [r[0] for r in slow_responses(df).collect()] == [301]
    summary = response_summary(df).first()
    assert (summary.TotalAlarms, summary.MinResponseDelayedinSecs, summary.MaxResponseDelayedinSecs) == (3, 1, 301)


def test_empty_summary_is_one_row_of_nulls(spark):
    summary = response_summary(calls_frame(spark, [])).collect()
    assert len(summary) == 1 and all(v is None for v in summary[0])


def test_iso_weeks_merge_year_ends(spark):
    rows = [{"CallDate": d} for d in ["01/01/2023", "12/31/2023", "01/02/2023"]]
    out = {r.IncidentWeek: r["count"] for r in busiest_weeks(calls_frame(spark, rows)).collect()}
    assert out == {52: 2, 1: 1}


def test_derived_columns_and_order(spark):
    rows = [{"CallDate": "01/02/2023", "WatchDate": "01/01/2023", "AvailableDtTm": "01/02/2023 02:00:00 PM",
             "ReceivedDtTm": "01/02/2023 01:00:00 PM", "OnSceneDtTm": "01/02/2023 01:10:00 PM"}]
    out = derive_call_times(calls_frame(spark, rows))
    assert out.columns[-4:] == ["ResponseDelayedinSecs", "IncidentDate", "OnWatchDate", "AvailableDtTS"]
    assert "CallDate" not in out.columns and len(out.columns) == 36
    r = out.first()
    assert (r.ResponseDelayedinSecs, r.IncidentDate, r.AvailableDtTS) == (
        600, dt.datetime(2023, 1, 2), dt.datetime(2023, 1, 2, 14, 0))


def test_strict_parsing_fails_on_bad_text(spark):
    import pytest

    df = spark.createDataFrame([("01/02/2023 01:00:00 AM",), (None,)], "t string")
    assert df.select(parse_call_time(F.col("t"), strict=True)).count() == 2
    bad = spark.createDataFrame([("02/30/2023 01:00:00 AM",)], "t string")
    with pytest.raises(Exception, match="not a valid call time"):
        bad.select(parse_call_time(F.col("t"), strict=True)).collect()


def test_strict_derivation_names_the_bad_text(spark):
    import pytest

    # Made-up corrupted time text for the test.
    rows = [{"CallDate": "01/02/2023", "WatchDate": "01/02/2023", "ReceivedDtTm": "01/02/2023 01:00:00 AM",
             "OnSceneDtTm": "2023-01-02T01:05:00", "AvailableDtTm": None}]
    df = calls_frame(spark, rows)
    assert derive_call_times(df).first().ResponseDelayedinSecs is None
    with pytest.raises(Exception, match="2023-01-02T01:05:00"):
        derive_call_times(df, strict=True).collect()
