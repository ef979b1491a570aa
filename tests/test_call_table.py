"""Hand-built call rows and API pages with the expected table, history and delays."""

import datetime as dt
import json

from embertide.plans.call_table import unified_call_table
from embertide.plans.calls import elapsed_response_delay
from embertide.schemas import CALL_LOG_COLUMNS, CALL_LOG_SCHEMA
from embertide.session import prepare
from embertide.sources.csv_lines import split_quarantine
from embertide.sources.feed import feed_record_history

PAGES = "page_id long, fetched_at timestamp, http_status int, body string"


def call_rows(spark, *rows):
    return prepare(spark).createDataFrame([tuple(r.get(c) for c in CALL_LOG_COLUMNS) for r in rows], CALL_LOG_SCHEMA)


def at(hour):
    return dt.datetime(2024, 12, 1, hour, tzinfo=dt.timezone.utc)


def test_each_row_comes_from_the_source_that_counts(spark):
    same = {"RowID": "1-A", "CallNumber": 1, "CallDate": "02/03/2020"}
    calls = call_rows(spark, same, {"RowID": "2-A", "AvailableDtTm": "01/01/2020 01:00:00 AM", "City": "old"}, {"RowID": "3-A"})
    exported = call_rows(spark, same, {"RowID": "2-A", "AvailableDtTm": "01/01/2020 02:00:00 AM", "City": "new"}, {"RowID": "4-A"})
    body = json.dumps([{"rowid": "3-A", "city": "fed"}, {"rowid": "5-A"}])
    pages = spark.createDataFrame([(1, at(1), 200, body)], PAGES)
    got = {r.RowID: (r.source, r.City, r.IncidentYear) for r in unified_call_table(calls, exported, pages).collect()}
    assert got == {
        "1-A": ("log", None, 2020), "2-A": ("csv", "new", None), "3-A": ("feed", "fed", None),
        "4-A": ("csv", None, None), "5-A": ("feed", None, None),
    }


def test_lines_without_a_required_field_are_set_aside(spark):
    values = {"CallNumber": "7", "UnitID": "E1", "ReceivedDtTm": "01/01/2020 01:00:00 AM"}
    lines = [",".join(values.get(c, row_id if c == "RowID" else "") for c in CALL_LOG_COLUMNS) for row_id in ("7-E1", "")]
    table = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    good, bad = split_quarantine(table, required=["RowID"])
    assert [r.RowID for r in good.collect()] == ["7-E1"]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "missing_key")]
    assert split_quarantine(table)[1].count() == 0


def test_elapsed_delay_follows_the_clocks(spark):
    times = [
        ("03/12/2023 01:58:00 AM", "03/12/2023 03:02:00 AM", 240),  # clocks go forward
        ("03/12/2023 02:30:00 AM", "03/12/2023 03:30:00 AM", 0),  # skipped time, offset before the change
        ("11/05/2023 01:30:00 AM", "11/05/2023 02:00:00 AM", 5400),  # clocks go back
        ("07/01/2023 01:00:00 AM", "07/01/2023 12:59:00 AM", -60),
        ("07/01/2023 01:00:00 AM", "soon", None),
        (None, "07/01/2023 01:00:00 AM", None),
    ]
    rows = [{"RowID": str(i), "ReceivedDtTm": a, "OnSceneDtTm": b} for i, (a, b, _) in enumerate(times)]
    got = {r.RowID: r.ResponseDelayedinSecs for r in elapsed_response_delay(call_rows(spark, *rows)).collect()}
    assert got == {str(i): expected for i, (_, _, expected) in enumerate(times)}


def test_history_has_a_row_per_change(spark):
    versions = [
        (1, 1, [{"rowid": "a", "city": "X"}, {"rowid": "a", "city": "later in the page"}, {"city": "no id"}]),
        (2, 2, [{"rowid": "a", "city": "X", "box": None}]),
        (4, 3, [{"rowid": "a", "city": "larger page id"}]),
        (3, 3, [{"rowid": "a", "box": "7"}]),
        (5, 4, [{"rowid": "a", "city": "X"}, {"rowid": "b"}]),
    ]
    rows = [(page, at(hour), 200, json.dumps(body)) for page, hour, body in versions] + [(6, at(5), 500, "{}")]
    history = feed_record_history(prepare(spark).createDataFrame(rows, PAGES))
    hour = "hour(valid_from) AS since", "hour(valid_to) AS until"
    got = history.selectExpr("rowid", "version", *hour, "changed", "city", "box").orderBy("rowid", "version").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, 1, 3, [], "X", None),
        ("a", 2, 3, 4, ["box", "city"], None, "7"),
        ("a", 3, 4, None, ["box", "city"], "X", None),
        ("b", 1, 4, None, [], None, None),
    ]
