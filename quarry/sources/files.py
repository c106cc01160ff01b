"""Report, text and table sinks, and the report reader.

Report files are headerless ``key TAB value`` lines in rank order, with no
quoting and no trimming: an empty key is an empty field and NULL is ``\\N``.
In single reports a backslash in a key is doubled, and tabs and line breaks are
written as a backslash and a letter, so every key comes back exactly.
Large reports are written by many tasks: rows are range-partitioned on the
rank, so part files taken in name order hold the report in rank order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.text_files import CSV_DIALECT, numbered_blocks, placed_lines

NULL_TOKEN = "\\N"
#: Characters that would end a field or line, and the letters that stand for them behind a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def escaped(text: Column) -> Column:
    """Text as one field of a report line."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        out = F.replace(out, F.lit(char), F.lit(f"\\{letter}"))
    return out


def unescaped(field: Column) -> Column:
    """The text that ``escaped`` made ``field`` of; doubled backslashes are set apart first."""

    def restored(piece: Column) -> Column:
        for char, letter in ESCAPES.items():
            piece = F.replace(piece, F.lit(f"\\{letter}"), F.lit(char))
        return piece

    return F.array_join(F.transform(F.split(field, r"\\\\", -1), restored), "\\")


def report_line(key: str | Column = "key", value: str = "value") -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit(NULL_TOKEN)) for c in (key, F.col(value))])


def write_report(report: DataFrame, path: str, key: str = "key", value: str = "value",
                 rank: str = "rank", max_records_per_file: int = 1_000_000) -> None:
    """Write one ranked report as sorted, headerless TSV part files."""
    (
        report.select(F.col(rank), report_line(escaped(F.col(key).cast("string")), value).alias("value"))
        .orderBy(rank)
        .select("value")
        .write.option("maxRecordsPerFile", max_records_per_file)
        .mode("errorifexists")
        .text(path)
    )


def write_reports(reports: DataFrame, path: str, report: str = "report",
                  max_records_per_file: int = 1_000_000) -> None:
    """Write several reports at once, one sub-folder ``report=<name>`` each,
    every folder sorted by rank across its part files."""
    (
        reports.select(F.col(report), F.col("rank"), report_line().alias("value"))
        .orderBy(report, "rank")
        .select(report, "value")
        .write.partitionBy(report)
        .option("maxRecordsPerFile", max_records_per_file)
        .mode("errorifexists")
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report` back: rank (line position from 1), key, value.

    Lines are numbered through all part files in name order; large files are
    read by many tasks.
    """
    lines = placed_lines(spark, path, glob="part-*").withColumn("report", F.lit(path))
    value = F.substring_index("line", "\t", -1)
    key = F.col("line").substr(F.lit(1), F.length("line") - F.length(value) - 1)
    fields = numbered_blocks(lines, "report").select(F.col("line_no").cast("int").alias("rank"), key.alias("key"), value.alias("value"))
    return fields.select(
        "rank", F.when(F.col("key") != NULL_TOKEN, unescaped(F.col("key"))).alias("key"),
        F.when(F.col("value") != NULL_TOKEN, F.col("value")).cast("bigint").alias("value"),
    )


def write_lines(lines: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a single string column as text part files."""
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_metric_lines(spark: SparkSession, path: str, items) -> None:
    """Write ``name: value`` lines in the given order (NULL as ``null``).

    Meant for a handful of summary figures, so the lines go to one file.
    """
    lines = [f"{name}: {'null' if value is None else value}" for name, value in items]
    (spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
     .coalesce(1).sortWithinPartitions("i").select("value").write.mode("errorifexists").text(path))


def write_csv_extract(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Headered CSV that keeps empty strings, padding, line breaks and NULLs apart.

    A file is read back by one task, hence the limit on its records.
    """
    (
        df.write.mode("errorifexists")
        .options(**CSV_DIALECT, header=True, emptyValue='""', nullValue="")
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def replace_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Point catalog table ``table`` at a new version holding the rows of ``df``.

    The rows are written to ``location`` (a fresh folder), then the external
    table is moved there in one step, so it exists at every moment and readers
    see the old version or the new one, never a mix.  Earlier versions stay
    where they are.  A managed table of the same name, or one with other
    columns, is refused rather than dropped.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=location, source="parquet")
        return spark.table(table)
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").collect()
    if kind and kind[0]["data_type"].strip().upper() == "MANAGED":
        raise ValueError(f"{table} is a managed table; refusing to replace it")
    if spark.table(table).dtypes != df.dtypes:
        raise ValueError(f"{table} has other columns than the new rows; refusing to replace it")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
