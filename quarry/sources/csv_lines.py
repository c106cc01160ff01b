"""Strict parsing of the two classifier CSV exports, kept as raw lines.

Exports can be concatenations, so the header line repeats inside the data:
a line is a header when the text before its first comma is the header's
first column name, and every copy is dropped.  Each remaining line is either
a labelled example or goes to quarantine with the first rule it breaks.

* Admissions: ``admit,test_score,grade_avg,school_tier`` - exactly four
  comma-separated decimal numbers, the first 0 or 1.
* Passengers: twelve CSV fields (double quotes may hold commas, ``""`` is
  one quote).  PassengerId and Pclass are integers, Survived is 0 or 1, Age
  is empty or a number.  Lines with an empty Age are valid but carry no
  example; they are counted, not imputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import is_decimal_number, is_integer_text, sign_encode, strict_double, strip_one_cr, trim_spaces

ADMISSIONS_HEADER = "admit"
PASSENGERS_HEADER = "PassengerId"
ADMISSION_FEATURES = ["f1", "f2", "f3"]
PASSENGER_FEATURES = ["pclass", "sex", "age"]
PASSENGER_FIELDS = 12

def first_field(line: Column) -> Column:
    return F.substring_index(line, ",", 1)


def is_header(line: Column, token: str) -> Column:
    return first_field(line) == F.lit(token)


def strip_headers(lines: DataFrame, token: str, line_col: str = "line") -> DataFrame:
    """Every line except the header copies, wherever they occur."""
    return lines.where(~is_header(F.col(line_col), token))


def split_once(fields: Column, name: str = "_f") -> Column:
    """``fields`` as column ``name``, computed once per row.

    The value goes through a generator (the explode of a one-element array),
    which filters cannot be pushed below; otherwise the optimizer would copy
    the split into every later condition that reads a field.
    """
    return F.explode(F.array(fields)).alias(name)


def csv_fields(text: Column, count: int = PASSENGER_FIELDS) -> Column:
    """The ``count`` fields of one CSV line as an array; an empty array when it has more or fewer.

    Quoted fields may hold commas, and ``""`` in them is one quote; a quote
    inside a field that does not start with one is an ordinary character.  The
    parser fails beyond 20,480 fields, so of lines long enough for that, those
    with too many commas outside quoted fields never reach it.
    """
    unquoted = F.regexp_replace(F.replace(text, F.lit('""'), F.lit("")), '(^|,)"[^"]*"', "$1")
    crowded = (F.length(text) > 20_000) & (F.regexp_count(unquoted, F.lit(",")) >= count)
    names = [f"c{i}" for i in range(count)]
    schema = ", ".join(f"{n} string" for n in [*names, "broken"])
    parsed = F.from_csv(F.when(~crowded, text), schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"})
    fields = F.array(*[F.coalesce(parsed[n], F.lit("")) for n in names])
    return F.when(parsed["broken"].isNull() & ~crowded, fields).otherwise(F.array().cast("array<string>"))


# --- admissions ---------------------------------------------------------------


def classify_admissions(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ('header', 'rejected', 'example') and, for
    rejects, the first failing ``reason``; examples carry label and features."""
    text = strip_one_cr("line")
    df = lines.withColumn("_text", text).select("*", split_once(F.split(F.col("_text"), ",", -1)))
    nums = [F.get(F.col("_f"), i) for i in range(4)]
    all_numbers = is_decimal_number(nums[0])
    for n in nums[1:]:
        all_numbers = all_numbers & is_decimal_number(n)
    label = strict_double(nums[0])
    reason = (
        F.when(F.length("_text") == 0, F.lit("empty"))
        .when(F.size("_f") != 4, F.lit("field_count"))
        .when(~all_numbers, F.lit("not_a_number"))
        .when(~label.isin(0.0, 1.0), F.lit("bad_label"))
    )
    status = (
        F.when(is_header(F.col("line"), ADMISSIONS_HEADER), F.lit("header"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("example"))
    )
    return df.select(
        "line_no",
        "line",
        status.alias("status"),
        F.when(status == "rejected", reason).alias("reason"),
        label.alias("label"),
        *[strict_double(nums[i + 1]).alias(name) for i, name in enumerate(ADMISSION_FEATURES)],
    )


def parse_admissions(lines: DataFrame) -> DataFrame:
    """Valid admissions lines as examples: id (the line number), label, f1, f2, f3."""
    return (
        classify_admissions(lines)
        .where(F.col("status") == "example")
        .select(F.col("line_no").alias("id"), "label", *ADMISSION_FEATURES)
    )


def admission_quarantine(lines: DataFrame) -> DataFrame:
    return classify_admissions(lines).where(F.col("status") == "rejected").select("line_no", "line", "reason")


# --- passengers ---------------------------------------------------------------


def classify_passengers(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ('header', 'rejected', 'missing_age',
    'example'), the first failing ``reason`` for rejects, and typed fields."""
    df = lines.withColumn("_text", strip_one_cr("line")).select("*", split_once(csv_fields(F.col("_text"))))
    pid, survived, pclass, sex, age = (F.get(F.col("_f"), i) for i in (0, 1, 2, 4, 5))
    age_empty = trim_spaces(age) == F.lit("")
    numbers_ok = is_integer_text(pid) & is_integer_text(pclass) & (age_empty | is_decimal_number(age))
    reason = (
        F.when(F.length("_text") == 0, F.lit("empty"))
        .when(F.size("_f") != PASSENGER_FIELDS, F.lit("field_count"))
        .when(~numbers_ok, F.lit("not_a_number"))
        .when(~trim_spaces(survived).isin("0", "1"), F.lit("bad_label"))
    )
    status = (
        F.when(is_header(F.col("line"), PASSENGERS_HEADER), F.lit("header"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .when(age_empty, F.lit("missing_age"))
        .otherwise(F.lit("example"))
    )
    return df.select(
        "line_no",
        "line",
        status.alias("status"),
        F.when(status == "rejected", reason).alias("reason"),
        trim_spaces(pid).try_cast("bigint").alias("passenger_id"),
        trim_spaces(survived).try_cast("double").alias("label"),
        trim_spaces(pclass).try_cast("double").alias("pclass"),
        sign_encode(sex).alias("sex"),
        strict_double(age).alias("age"),
    )


def parse_passengers(lines: DataFrame) -> DataFrame:
    """Valid passenger lines with an age: id (line number), passenger_id, label,
    pclass, sex (+1 male, -1 otherwise), age."""
    return (
        classify_passengers(lines)
        .where(F.col("status") == "example")
        .select(F.col("line_no").alias("id"), "passenger_id", "label", *PASSENGER_FEATURES)
    )


def passenger_quarantine(lines: DataFrame) -> DataFrame:
    return classify_passengers(lines).where(F.col("status") == "rejected").select("line_no", "line", "reason")


def input_profile(classified: DataFrame, source: str, n_features: int = 3) -> DataFrame:
    """Line accounting of one classified export: the counts add up to n_lines."""
    s = F.col("status")
    return classified.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(s == "header").alias("n_headers"),
        F.count_if(s == "rejected").alias("n_rejected"),
        F.count_if(s == "missing_age").alias("n_missing_age"),
        F.count_if(s == "example").alias("n_examples"),
        F.count_if((s == "example") & (F.col("label") == 1.0)).alias("n_positive"),
        F.lit(n_features).cast("int").alias("n_features"),
    )
