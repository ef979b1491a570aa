"""Call-log CSV lines: positional typed parsing, quarantine and loading."""

import csv

import pyspark.sql.functions as F
import pytest

from embertide.schemas import CSV_DECLARED_SCHEMA
from embertide.sources.csv_lines import load_new_files, parse_call_csv, raw_preview, split_quarantine

GOOD = ("100,M01,20,Medical Incident,01/02/2023,01/02/2023,01/02/2023 01:00:00 AM,,,,,,,Other,,"
        "\"1 Block of A ST \"\"REAR\"\"\",San Francisco,94102,B01,01,1,2,2,2,true,Alarm,1,MEDIC,1,1,1,N1,100-M01,"
        "POINT (-122.1 37.1),1")


def fields(line):
    return next(csv.reader([line]))


def lines_frame(spark, lines, name="f.csv"):
    # Made-up export lines for the test, with a header as line 1.
    header = "Call Number,Unit ID"
    rows = [(name, 1, header)] + [(name, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def with_field(i, value):
    parts = fields(GOOD)
    parts[i] = value
    return ",".join(f'"{p}"' if ('"' in p or "," in p) and not p.startswith('"') else p for p in parts).replace(
        '"1 Block of A ST "REAR""', '"1 Block of A ST ""REAR"""')


def test_positional_typed_parse(spark):
    short = ",".join(fields(GOOD)[:5])
    long = GOOD + ",extra,more"
    bad_int = with_field(0, "12x")
    big = with_field(0, "9999999999")
    lines = [GOOD, short, long, bad_int, big, "", with_field(24, "TRUE")]
    out = parse_call_csv(lines_frame(spark, lines)).orderBy("line_no").collect()
    assert len(out) == 6
    first = out[0]
    assert first.Address == '1 Block of A ST "REAR"' and first.CallNumber == 100 and first.ALSUnit is True
    assert out[1].CallType == "Medical Incident" and out[1].RowID is None
    assert out[2].AnalysisNeighborhoods == "1"
    assert out[3].CallNumber is None and out[3].UnitID == "M01"
    assert out[4].CallNumber is None
    assert out[5].ALSUnit is True


def test_quarantine_reasons_in_order(spark):
    lines = [
        GOOD,
        ",".join(fields(GOOD)[:34]),
        with_field(17, "94l02"),
        with_field(24, "yes"),
        with_field(1, ""),
        with_field(6, "2023-01-02T01:00:00.000"),
        with_field(0, "2147483648"),
    ]
    good, bad = split_quarantine(lines_frame(spark, lines))
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {3: "field_count", 4: "bad_number", 5: "bad_number", 6: "missing_key", 7: "bad_time",
                       8: "bad_number"}
    assert [r.line_no for r in good.collect()] == [2]


def test_matches_python_csv_on_export_lines(spark, small):
    lines = spark.read.parquet(f"{small}/call_csv_lines.parquet")
    ours = {(r.file_name, r.line_no): r for r in parse_call_csv(lines).collect()}
    data = [r for r in lines.collect() if r.line_no > 1 and r.line != ""]
    assert len(ours) == len(data)
    for r in data:
        want = fields(r.line) + [None] * 35
        got = ours[(r.file_name, r.line_no)]
        for i, field in enumerate(CSV_DECLARED_SCHEMA.fields):
            raw = want[i] if want[i] != "" else None
            value = got[field.name]
            if field.dataType.simpleString() == "string":
                assert value == raw
            elif field.dataType.simpleString() == "int":
                ok = raw is not None and raw.lstrip("+-").isdigit() and -2**31 <= int(raw) < 2**31
                assert value == (int(raw) if ok else None)


def test_reload_loads_each_file_once(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/call_csv_lines.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert len(names) >= 2
    target = f"{scratch}/calls"
    first = load_new_files(spark, lines.where(F.col("file_name") < names[len(names) // 2]), target).count()
    again = load_new_files(spark, lines, target)
    assert again.count() == parse_call_csv(lines).count() > first
    assert load_new_files(spark, lines, target).count() == again.count()
    assert again.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_raw_preview_keeps_headers(spark):
    df = raw_preview(lines_frame(spark, [GOOD] * 30), n=20)
    assert df.count() == 20 and df.orderBy("line_no").first().line == "Call Number,Unit ID"


@pytest.mark.parametrize("value", ["true", "False", "tRuE"])
def test_booleans_in_any_case(spark, value):
    out = parse_call_csv(lines_frame(spark, [with_field(24, value)])).first()
    assert out.ALSUnit is (value.lower() == "true")


def test_accepted_rows_equal_the_typed_parse(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/call_csv_lines.parquet")
    good, bad = split_quarantine(lines)
    accepted = lines.join(bad.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    typed = parse_call_csv(accepted)
    assert good.exceptAll(typed).count() == 0 and typed.exceptAll(good).count() == 0
    assert good.count() + bad.count() == lines.where("line_no > 1 and line != ''").count()


def test_file_scan_matches_line_parse(spark, scratch):
    from embertide.sources.csv_lines import read_call_log_csv_files

    # Made-up export files: two header spellings, odd rows in the body.
    bodies = {
        "a.csv": ["Call Number,Unit ID,whatever", GOOD, ",".join(fields(GOOD)[:5]), with_field(0, "9999999999")],
        "b.csv": ["CALL_NUMBER,UNIT_ID", GOOD + ",extra", with_field(17, "94l02"), with_field(24, "False")],
    }
    rows = []
    for name, lines in bodies.items():
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    scanned = read_call_log_csv_files(spark, [f"{scratch}/{n}" for n in bodies])
    parsed = parse_call_csv(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    parsed = parsed.drop("file_name", "line_no")
    assert scanned.count() == 6
    assert scanned.exceptAll(parsed).count() == 0 and parsed.exceptAll(scanned).count() == 0
