"""Classifier input jobs over ``passenger_lines`` and ``admission_lines``:
header stripping, strict parsing, quarantine and the input profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import output_dir, read_table
from quarry.sources import csv_lines


def passenger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_lines")


def admission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admission_lines")


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.parse_admissions(admission_lines(spark, data_dir))


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.parse_passengers(passenger_lines(spark, data_dir))


def strip_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports with every header copy removed, empty lines kept."""
    p = csv_lines.strip_headers(passenger_lines(spark, data_dir), csv_lines.PASSENGERS_HEADER)
    a = csv_lines.strip_headers(admission_lines(spark, data_dir), csv_lines.ADMISSIONS_HEADER)
    return p.select(F.lit("passengers").alias("source"), "line_no", "line").unionByName(
        a.select(F.lit("admissions").alias("source"), "line_no", "line")
    )


STRIP_REPEATED_HEADERS_SQL = """
SELECT 'passengers' AS source, line_no, line FROM passenger_lines WHERE split_part(line, ',', 1) <> 'PassengerId'
UNION ALL
SELECT 'admissions', line_no, line FROM admission_lines WHERE split_part(line, ',', 1) <> 'admit'
"""

_ADMISSIONS_CLASSIFIED_SQL = r"""
WITH l AS (SELECT line_no, line,
                  CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS t
           FROM admission_lines),
f AS (SELECT *, string_split(t, ',') AS f FROM l),
c AS (SELECT *,
        CASE WHEN split_part(line, ',', 1) = 'admit' THEN 'header'
             WHEN length(t) = 0 THEN 'empty'
             WHEN len(f) <> 4 THEN 'field_count'
             WHEN NOT (regexp_full_match(trim(f[1], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND regexp_full_match(trim(f[2], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AND regexp_full_match(trim(f[4], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                  THEN 'not_a_number'
             WHEN CAST(trim(f[1], ' ') AS DOUBLE) NOT IN (0.0, 1.0) THEN 'bad_label'
             ELSE 'ok' END AS st
      FROM f)
"""


def classify_and_write(spark: SparkSession, classified: DataFrame, job: str) -> str:
    """Write every classified line once, partitioned by status (header,
    rejected, missing_age, example), plus a counts file; returns the folder.
    Examples and quarantine both come from this single pass over the lines."""
    out = output_dir(spark, job)
    classified.write.partitionBy("status").mode("errorifexists").parquet(f"{out}/lines")
    counts = spark.read.parquet(f"{out}/lines").groupBy("status").count()
    counts.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out}/counts")
    return out


def parse_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid admissions lines as labelled examples (label, f1, f2, f3); header
    copies dropped and invalid lines quarantined with their reason."""
    out = classify_and_write(spark, csv_lines.classify_admissions(admission_lines(spark, data_dir)),
                             "parse_admissions")
    examples = spark.read.parquet(f"{out}/lines").where(F.col("status") == "example")
    return examples.select(F.col("line_no").alias("id"), "label", *csv_lines.ADMISSION_FEATURES)


PARSE_ADMISSIONS_SQL = _ADMISSIONS_CLASSIFIED_SQL + """
SELECT line_no AS id, CAST(trim(f[1], ' ') AS DOUBLE) AS label, CAST(trim(f[2], ' ') AS DOUBLE) AS f1,
       CAST(trim(f[3], ' ') AS DOUBLE) AS f2, CAST(trim(f[4], ' ') AS DOUBLE) AS f3
FROM c WHERE st = 'ok'
"""


def admission_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions lines that are neither headers nor valid, with the first failing rule."""
    return csv_lines.admission_quarantine(admission_lines(spark, data_dir))


ADMISSION_QUARANTINE_SQL = _ADMISSIONS_CLASSIFIED_SQL + """
SELECT line_no, line, st AS reason FROM c WHERE st NOT IN ('ok', 'header')
"""


def parse_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid passenger lines with an age as labelled examples (pclass, sex, age);
    header copies dropped, lines without an age counted, invalid lines quarantined."""
    out = classify_and_write(spark, csv_lines.classify_passengers(passenger_lines(spark, data_dir)),
                             "parse_passengers")
    examples = spark.read.parquet(f"{out}/lines").where(F.col("status") == "example")
    return examples.select(F.col("line_no").alias("id"), "passenger_id", "label", *csv_lines.PASSENGER_FEATURES)


def passenger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger lines that are neither headers nor valid, with the first failing rule."""
    return csv_lines.passenger_quarantine(passenger_lines(spark, data_dir))


def classifier_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line accounting of both exports: headers, rejects, missing ages, examples, positives."""
    p = csv_lines.input_profile(csv_lines.classify_passengers(passenger_lines(spark, data_dir)), "passengers")
    a = csv_lines.input_profile(csv_lines.classify_admissions(admission_lines(spark, data_dir)), "admissions")
    return p.unionByName(a)
