"""Report files, CSV parsing and lenient loading on small made-up rows."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import lenient_integer
from quarry.plans.classifier_inputs import passenger_lines
from quarry.sources import csv_lines, files


def test_report_round_trip_keeps_odd_keys(spark, scratch):
    keys = ["", "x  ", None, "  lead", "tab\there", "ünï", "\\N-like", "\\N", "\\", "\\\\t", "\\t", "a\r\nb", "\n", "\\\n\\"] + [f"k{i:03d}" for i in range(40)]
    rows = [(k, (None if i == 3 else 1000 - i), i + 1) for i, k in enumerate(keys)]
    report = spark.createDataFrame(rows, "key string, value bigint, rank int")
    path = os.path.join(scratch, "report")
    files.write_report(report.repartition(5), path, max_records_per_file=7)
    back = sorted((r["rank"], r["key"], r["value"]) for r in files.read_report(spark, path).collect())
    assert back == [(r[2], r[0], r[1]) for r in rows]


def test_a_table_is_there_while_it_is_replaced(spark, scratch):
    first = files.replace_table(spark.createDataFrame([(1,)], "a int"), "replaced", os.path.join(scratch, "v1"))
    assert [r.a for r in first.collect()] == [1]
    again = files.replace_table(spark.createDataFrame([(2,), (3,)], "a int"), "replaced", os.path.join(scratch, "v2"))
    assert sorted(r.a for r in again.collect()) == [2, 3] == sorted(r.a for r in spark.table("replaced").collect())
    with pytest.raises(ValueError, match="other columns"):
        files.replace_table(spark.createDataFrame([("x",)], "b string"), "replaced", os.path.join(scratch, "v3"))
    assert spark.table("replaced").count() == 2


def test_lenient_integers(spark):
    values = ["NA", "", None, "1e+05", " 12 ", "1.5", "99999999999", "3e+05", "-7", "2.0", "n/a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_integer(F.col("v"), "int")).collect()]
    assert got == [0, 0, 0, 100000, 12, 0, 0, 300000, -7, 2, 0]


def test_passengers_parse_like_a_csv_reader(spark, sf001):
    lines = passenger_lines(spark, sf001).collect()
    parsed = {r["id"]: r for r in csv_lines.parse_passengers(passenger_lines(spark, sf001)).collect()}
    rejected = {r["line_no"]: r["reason"] for r in csv_lines.passenger_quarantine(passenger_lines(spark, sf001)).collect()}
    for row in lines:
        text = row["line"][:-1] if row["line"].endswith("\r") else row["line"]
        if text.split(",", 1)[0] == "PassengerId":
            assert row["line_no"] not in parsed and row["line_no"] not in rejected
            continue
        fields = next(csv.reader([text])) if text else []
        if not text:
            assert rejected[row["line_no"]] == "empty"
        elif len(fields) != 12:
            assert rejected[row["line_no"]] == "field_count"
        elif fields[5].strip() == "":
            assert row["line_no"] not in parsed and row["line_no"] not in rejected
        elif fields[5].strip() == "NA":
            assert rejected[row["line_no"]] == "not_a_number"
        else:
            got = parsed[row["line_no"]]
            assert got["passenger_id"] == int(fields[0])
            assert got["label"] == float(fields[1]) and got["pclass"] == float(fields[2])
            assert got["sex"] == (1.0 if fields[4] == "male" else -1.0)
            assert got["age"] == float(fields[5])


def test_quoted_names_with_commas(spark):
    # Made-up passenger lines: names with 0, 1 and 2 commas and an escaped quote.
    lines = [
        (1, "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        (2, '1,0,3,"Plain Name",male,22,1,0,A,7.25,,S'),
        (3, '2,1,1,"Last, Mrs. First",female,38,1,0,B,71.28,C85,C'),
        (4, '3,1,3,"Last, Jr., Mr. ""Nick"" First",Male,26,0,0,C,7.92,,S\r'),
        (5, "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
        (6, '4,2,3,"X",male,1,0,0,D,1,,S'),
        (7, ""),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    got = {r["id"]: (r["sex"], r["age"]) for r in csv_lines.parse_passengers(df).collect()}
    assert got == {2: (1.0, 22.0), 3: (-1.0, 38.0), 4: (-1.0, 26.0)}
    reasons = {r["line_no"]: r["reason"] for r in csv_lines.passenger_quarantine(df).collect()}
    assert reasons == {6: "bad_label", 7: "empty"}
    profile = csv_lines.input_profile(csv_lines.classify_passengers(df), "passengers").collect()[0]
    assert (profile["n_lines"], profile["n_headers"], profile["n_rejected"], profile["n_examples"]) == (7, 2, 2, 3)


def test_lines_with_very_many_commas(spark):
    # Made-up lines: commas outside quotes, behind a quote inside a field, and all in one quoted name.
    many = "," * 30_000
    lines = [(1, many), (2, f'x"{many}"'), (3, f'1,0,3,"A ""B{many}"" C",male,22,1,0,A,7.25,,S'), (4, f'1,0,3,"{many}",male,22,1,0,A,7.25,,S,{many}')]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    assert {r["line_no"]: r["reason"] for r in csv_lines.passenger_quarantine(df).collect()} == dict.fromkeys((1, 2, 4), "field_count")
    assert [r["id"] for r in csv_lines.parse_passengers(df).collect()] == [3]


def test_admission_reasons_in_order(spark):
    # Made-up admissions lines covering each rejection reason.
    lines = [(1, "admit,test_score,grade_avg,school_tier"), (2, "0,380,3.61,3"), (3, ""), (4, "1,3,45,2.5,3"),
             (5, "0,n/a,2.19,3"), (6, "2,400,3.0,1"), (7, "1, 500 ,3.5,2\r"), (8, "admit,x")]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    reasons = {r["line_no"]: r["reason"] for r in csv_lines.admission_quarantine(df).collect()}
    assert reasons == {3: "empty", 4: "field_count", 5: "not_a_number", 6: "bad_label"}
    ids = sorted(r["id"] for r in csv_lines.parse_admissions(df).collect())
    assert ids == [2, 7]


def _lenient(text, bits):
    """Python model of the lenient load rule for integer fields."""
    import re
    from decimal import Decimal, InvalidOperation

    t = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return 0
    try:
        d = Decimal(t)
    except InvalidOperation:
        return 0
    if d != d.to_integral_value():
        return 0
    v = int(d)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else 0


def test_capture_cut_matches_a_python_model(spark, odd_dir):
    from quarry.runtime import read_table
    from quarry.sources import capture

    table = read_table(spark, odd_dir, "log_lines")
    got = {(r["capture_file"], r["line_no"]): tuple(r) for r in capture.cut_sessions(table).collect()}
    short = {(r["capture_file"], r["line_no"]) for r in capture.quarantine(table).collect()}
    for r in table.collect():
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        f = text.split("|")
        key = (r["capture_file"], r["line_no"])
        if len(f) < 59:
            assert key in short and key not in got
            continue
        want = [r["capture_file"], r["line_no"]]
        for name, pos, type_name in capture.SESSION_FIELDS:
            raw = f[pos - 1]
            want.append(raw[:30] if type_name == "string" else _lenient(raw, 64 if type_name == "bigint" else 32))
        assert got[key] == tuple(want), key
