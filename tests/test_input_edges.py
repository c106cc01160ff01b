"""Input that parsers meet rarely; all lines are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import lenient_integer
from quarry.operators.sketches import approx_distinct
from quarry.plans import capture
from quarry.sources import files
from quarry.sources.csv_lines import classify_passengers, csv_fields


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ('1,0,3,O"Dwyer,male,22,1,0,A,7.25,,S', 'O"Dwyer'),
        ('1,0,3,"Roe, Mr. ""Jo"" A",male,22,1,0,A,7.25,,S', 'Roe, Mr. "Jo" A'),
        ('1,0,3,"a, b, c",male,22,1,0,A,7.25,,S', "a, b, c"),
        ("1,0,3,a,male,22,1,0,A,7.25,", None),
        ("1,0,3,a,male,22,1,0,A,7.25,,S,x", None),
    ],
)
def test_csv_fields(spark, line, name):
    row = spark.createDataFrame([(1, line)], "line_no long, line string")
    fields = row.select(csv_fields(F.col("line")).alias("f")).first().f
    assert (fields[3] if fields else None) == name
    assert classify_passengers(row).first().reason == (None if name else "field_count")


@pytest.mark.parametrize(
    ("text", "value"),
    [("0.9999999999999999999", 0), ("9999999999999999999e-19", 0), ("3e+05", 300000), ("1.50e1", 15), ("1.55e1", 0), ("7.000", 7), ("-20e-1", -2), ("0.0", 0), ("12", 12), ("NA", 0)],
)
def test_only_whole_numbers_are_kept(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(lenient_integer("t").alias("n")).first().n == value


def test_plain_digits_are_cast_without_a_decimal(spark):
    texts = ["2147483647", "2147483648", "-2147483648", "+5", "-0", "0" * 40 + "7", "9" * 45, " 8 ", "\t8", "6\n", "", "-", None, "4.0"]
    typed = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_integer("t").alias("n"))
    assert [r.n for r in typed.collect()] == [2147483647, 0, -2147483648, 5, 0, 7, 0, 8, 0, 6, 0, 0, 0, 4]
    assert re.search(r"cast\(trim\(t#\d+, None\) as int\)", typed._jdf.queryExecution().analyzed().toString())


def test_empty_text_counts_and_small_counts_are_exact(spark):
    rows = [(1, str(i)) for i in range(99)] + [(1, ""), (2, ""), (2, None)]
    found = spark.createDataFrame(rows, "k int, v string").groupBy("k").agg(approx_distinct("v").alias("n")).collect()
    assert {r.k: r.n for r in found} == {1: 100.0, 2: 1.0}


def test_report_keys_with_carriage_returns_and_tabs(spark, scratch):
    path = f"{scratch}/report"
    spark.createDataFrame([("a\rb\t5",), ("x\ty\t6",), ("\\N\t7",)], "value string").coalesce(1).write.text(path)
    assert [(r.key, r.value) for r in files.read_report(spark, path).orderBy("rank").collect()] == [("a\rb", 5), ("x\ty", 6), (None, 7)]


def test_incremental_job_goes_on_in_its_folder(spark, sf0001, scratch):
    root = f"{scratch}/load"
    first = capture.capture_incremental_load(spark, sf0001, root).count()
    again = capture.capture_incremental_load(spark, sf0001, root)
    assert again.count() == first == again.select("capture_file", "line_no").distinct().count()
