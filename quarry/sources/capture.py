"""Raw capture lines to the typed session table.

A capture file holds one ``|``-separated record per line, with no header and
no quoting.  Ten of its fields make up a session row.  Loading is lenient the
way a bulk table load is: an integer field that is not an integral number
becomes 0, text is cut to the column width.  Lines with too few fields cannot
be cut and go to quarantine with a reason, so every input line ends up in
exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import cut, duration, lenient_integer, strip_one_cr, traffic
from quarry.sources.csv_lines import split_once

MIN_FIELDS = 59

# 1-based field positions of the session columns in a capture record, and
# their types, in session-table column order.
SESSION_FIELDS = [
    ("region", 17, "int"),
    ("user_ip", 27, "string"),
    ("user_port", 29, "int"),
    ("domain_name", 59, "string"),
    ("app_type", 23, "int"),
    ("app_sub_type", 24, "int"),
    ("start_time", 20, "bigint"),
    ("end_time", 21, "bigint"),
    ("ul_data", 34, "int"),
    ("dl_data", 35, "int"),
]

KEY_COLUMNS = ["capture_file", "line_no"]
SESSION_COLUMNS = [name for name, _, _ in SESSION_FIELDS]


def with_shape(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_text`` (one trailing CR removed), ``_cr`` and ``n_fields``, counted without a split."""
    return (
        lines.withColumn("_cr", F.col(line_col).endswith("\r"))
        .withColumn("_text", strip_one_cr(line_col))
        .withColumn("n_fields", F.length("_text") - F.length(F.replace("_text", F.lit("|"), F.lit(""))) + 1)
    )


def cut_sessions(lines: DataFrame) -> DataFrame:
    """Accepted lines (at least 59 fields) as typed session rows keyed by
    ``capture_file`` and ``line_no``; repeated lines are kept."""
    accepted = with_shape(lines).where(F.col("n_fields") >= MIN_FIELDS)
    fields = accepted.select(*KEY_COLUMNS, split_once(F.split("_text", r"\|", -1), "_fields"))
    cols = [F.col(k) for k in KEY_COLUMNS]
    for name, pos, type_name in SESSION_FIELDS:
        raw = F.get(F.col("_fields"), pos - 1)
        if type_name == "string":
            cols.append(cut(raw).alias(name))
        else:
            cols.append(lenient_integer(raw, type_name).alias(name))
    return fields.select(*cols)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot be cut, with ``reason`` ('empty' or 'too_few_fields')."""
    short = with_shape(lines).where(F.col("n_fields") < MIN_FIELDS)
    reason = F.when(F.length("_text") == 0, F.lit("empty")).otherwise(F.lit("too_few_fields"))
    return short.select(*KEY_COLUMNS, reason.alias("reason"), "n_fields")


DAY = 86_400_000


def daily_sums(lines: DataFrame) -> DataFrame:
    """Accepted lines summed per day of their start (UTC, in milliseconds), region and application type."""
    sessions = cut_sessions(lines)
    day = F.col("start_time") - F.pmod("start_time", F.lit(DAY))
    return sessions.groupBy(day.alias("day_start"), "region", "app_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(traffic()).alias("traffic"), F.sum(duration()).alias("duration")
    )


def file_shape(lines: DataFrame) -> DataFrame:
    """Per capture file: lines, accepted lines, empty lines, field-count range, CR endings."""
    return with_shape(lines).groupBy("capture_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n_fields") >= MIN_FIELDS).alias("n_accepted"),
        F.count_if(F.length("_text") == 0).alias("n_empty"),
        F.min("n_fields").cast("int").alias("min_fields"),
        F.max("n_fields").cast("int").alias("max_fields"),
        F.count_if(F.col("_cr")).alias("n_cr"),
    )
