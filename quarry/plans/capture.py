"""Capture-file jobs: raw ``log_lines`` to the session table, quarantine, file
profiles, the nine report files, and incremental loading of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sessions as session_ops
from quarry.runtime import checkpoint, output_dir, read_table, written
from quarry.sources import capture, files, incremental, text_files

SESSION_TABLE, EXTRACT_TABLE = "session_table", "session_extract"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


# DuckDB: strip one CR, split on '|', lenient integers, 30-character text.
_FIELDS_SQL = """
WITH l AS (SELECT capture_file, line_no,
                  CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS t
           FROM log_lines)
SELECT capture_file, line_no, t, string_split(t, '|') AS f, CAST(len(string_split(t, '|')) AS INTEGER) AS n_fields FROM l
"""


def _lenient_sql(expr: str, type_name: str) -> str:
    d = f"TRY_CAST(trim({expr}, ' ') AS DECIMAL(38,18))"
    ok = f"regexp_full_match(trim({expr}, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"coalesce(TRY_CAST(CASE WHEN {ok} AND {d} = floor({d}) THEN {d} END AS {type_name}), 0)"


_SESSION_ROWS_SQL = f"""
SELECT capture_file, line_no,
       {_lenient_sql('f[17]', 'INTEGER')} AS region,
       substring(f[27], 1, 30) AS user_ip,
       {_lenient_sql('f[29]', 'INTEGER')} AS user_port,
       substring(f[59], 1, 30) AS domain_name,
       {_lenient_sql('f[23]', 'INTEGER')} AS app_type,
       {_lenient_sql('f[24]', 'INTEGER')} AS app_sub_type,
       {_lenient_sql('f[20]', 'BIGINT')} AS start_time,
       {_lenient_sql('f[21]', 'BIGINT')} AS end_time,
       {_lenient_sql('f[34]', 'INTEGER')} AS ul_data,
       {_lenient_sql('f[35]', 'INTEGER')} AS dl_data
FROM ({_FIELDS_SQL}) x WHERE n_fields >= 59
"""


def capture_to_session_table(spark: SparkSession, data_dir: str, table: str = SESSION_TABLE) -> DataFrame:
    """Cut accepted capture lines into the session table (replacing it), write a
    headered CSV extract of the ten columns and the quarantine of short lines."""
    lines = _lines(spark, data_dir)
    out = output_dir(spark, "capture_to_session_table")
    rows = capture.cut_sessions(lines)
    loaded = files.replace_table(rows, table, f"{out}/table")
    files.write_csv_extract(loaded.select(*capture.SESSION_COLUMNS), f"{out}/extract")
    capture.quarantine(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return loaded


CAPTURE_TO_SESSION_TABLE_SQL = _SESSION_ROWS_SQL


def session_csv_load(spark: SparkSession, data_dir: str, table: str = EXTRACT_TABLE) -> DataFrame:
    """Export the session records as headered CSV files and load the files into a typed table, replacing it."""
    out = output_dir(spark, "session_csv_load")
    files.write_csv_extract(read_table(spark, data_dir, "net_sessions").select(*capture.SESSION_COLUMNS), f"{out}/extract")
    return files.replace_table(text_files.load_session_csv(spark, f"{out}/extract"), table, f"{out}/table")


SESSION_CSV_LOAD_SQL = """
SELECT coalesce(region, 0) AS region, substring(user_ip, 1, 30) AS user_ip, coalesce(user_port, 0) AS user_port,
       substring(domain_name, 1, 30) AS domain_name, coalesce(app_type, 0) AS app_type, coalesce(app_sub_type, 0) AS app_sub_type,
       coalesce(start_time, 0) AS start_time, coalesce(end_time, 0) AS end_time, coalesce(ul_data, 0) AS ul_data, coalesce(dl_data, 0) AS dl_data
FROM net_sessions
"""


def capture_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines with fewer than 59 fields, with the reason."""
    return capture.quarantine(_lines(spark, data_dir))


CAPTURE_LINE_QUARANTINE_SQL = f"""
SELECT capture_file, line_no, CASE WHEN length(t) = 0 THEN 'empty' ELSE 'too_few_fields' END AS reason, n_fields
FROM ({_FIELDS_SQL}) x WHERE n_fields < 59
"""


def capture_file_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: lines, accepted lines, empty lines, field counts, CR endings."""
    return capture.file_shape(_lines(spark, data_dir))


CAPTURE_FILE_SHAPE_SQL = f"""
SELECT x.capture_file, count(*) AS n_lines, count(*) FILTER (WHERE n_fields >= 59) AS n_accepted,
       count(*) FILTER (WHERE length(t) = 0) AS n_empty, CAST(min(n_fields) AS INTEGER) AS min_fields,
       CAST(max(n_fields) AS INTEGER) AS max_fields,
       count(*) FILTER (WHERE ends_with(l.line, chr(13))) AS n_cr
FROM ({_FIELDS_SQL}) x JOIN log_lines l USING (capture_file, line_no)
GROUP BY x.capture_file
"""

# The nine reports, in DuckDB, over a view ``s`` of session rows.
_REPORTS_OVER_S = """
WITH m AS (SELECT *, CAST(dl_data AS BIGINT) + CAST(ul_data AS BIGINT) AS tr, end_time - start_time AS du,
                  substring(domain_name, 1, 30) AS dk FROM s),
u AS (SELECT region, count(DISTINCT user_ip) AS users, count(DISTINCT user_port) AS ports FROM m WHERE region <> 0 GROUP BY 1),
g AS (
  SELECT 'region_users' AS report, CAST(region AS VARCHAR) AS key, users AS value,
         row_number() OVER (ORDER BY ports DESC, region) AS rank FROM u
  UNION ALL SELECT 'region_traffic', CAST(k AS VARCHAR), v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT region AS k, sum(tr) AS v FROM m WHERE region <> 0 GROUP BY 1)
  UNION ALL SELECT 'region_time', CAST(k AS VARCHAR), v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT region AS k, sum(du) AS v FROM m WHERE region <> 0 GROUP BY 1)
  UNION ALL SELECT 'app_traffic', CAST(k AS VARCHAR), v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT app_type AS k, sum(tr) AS v FROM m GROUP BY 1)
  UNION ALL SELECT 'app_time', CAST(k AS VARCHAR), v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT app_type AS k, sum(du) AS v FROM m GROUP BY 1)
  UNION ALL SELECT 'im_traffic', CAST(k AS VARCHAR), v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT app_sub_type AS k, sum(tr) AS v FROM m WHERE app_type = 1 GROUP BY 1)
  UNION ALL SELECT 'im_time', CAST(k AS VARCHAR), v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT app_sub_type AS k, sum(du) AS v FROM m WHERE app_type = 1 GROUP BY 1)
  UNION ALL SELECT 'domain_traffic', k, v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT dk AS k, sum(tr) AS v FROM m GROUP BY 1)
  UNION ALL SELECT 'domain_time', k, v, row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST)
    FROM (SELECT dk AS k, sum(du) AS v FROM m GROUP BY 1))
SELECT report, key, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank FROM g
"""


def session_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine ranked reports in one job, each written as a sorted headerless TSV folder."""
    # The reports are both written and returned: materialise them once.
    reports = checkpoint(session_ops.all_reports(read_table(spark, data_dir, "net_sessions")))
    out = output_dir(spark, "session_reports_batch")
    files.write_reports(reports, out)
    return reports


SESSION_REPORTS_BATCH_SQL = "WITH s AS (SELECT * FROM net_sessions), " + _REPORTS_OVER_S.strip()[len("WITH "):]


def capture_to_reports(spark: SparkSession, data_dir: str, table: str = SESSION_TABLE) -> DataFrame:
    """Raw capture lines to the session table to the nine report files, in one run."""
    lines = _lines(spark, data_dir)
    out = output_dir(spark, "capture_to_reports")
    loaded = files.replace_table(capture.cut_sessions(lines), table, f"{out}/table")
    capture.quarantine(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    reports = checkpoint(session_ops.all_reports(loaded.select(*capture.SESSION_COLUMNS)))
    files.write_reports(reports, f"{out}/reports")
    return reports


CAPTURE_TO_REPORTS_SQL = f"WITH s AS ({_SESSION_ROWS_SQL}), " + _REPORTS_OVER_S.strip()[len("WITH "):]


def report_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the domain traffic report as a TSV file and read it back unchanged."""
    report = session_ops.domain_traffic(read_table(spark, data_dir, "net_sessions"))
    out = output_dir(spark, "report_export_roundtrip")
    files.write_report(report, out, key="domain_name", value="traffic")
    return files.read_report(spark, out)


REPORT_EXPORT_ROUNDTRIP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC NULLS FIRST) AS INTEGER) AS rank, k AS key, v AS value
FROM (SELECT substring(domain_name, 1, 30) AS k,
             CAST(sum(CAST(dl_data AS BIGINT) + CAST(ul_data AS BIGINT)) AS BIGINT) AS v
      FROM net_sessions GROUP BY 1)
"""


def session_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four chart series: app-type traffic and time as top four plus Others,
    and messaging sub-type shares of traffic and time; each written as a file."""
    sessions = read_table(spark, data_dir, "net_sessions")
    names = read_table(spark, data_dir, "app_types")
    parts = []
    for chart, report_fn, value in (
        ("app_traffic", session_ops.app_traffic, "traffic"),
        ("app_time", session_ops.app_time, "duration"),
    ):
        top = session_ops.top_k_with_others(report_fn(sessions), "app_type", value, names, k=4)
        parts.append(top.select(
            F.lit(chart).alias("chart"), "rank", F.col("app_type").cast("string").alias("key"),
            F.col("app_name").alias("name"), F.col(value).cast("double").alias("value"),
        ))
    shares = session_ops.subtype_shares(sessions)
    for chart, share, rank in (("im_traffic", "traffic_share", "traffic_rank"), ("im_time", "time_share", "time_rank")):
        parts.append(shares.select(
            F.lit(chart).alias("chart"), F.col(rank).alias("rank"), F.col("app_sub_type").cast("string").alias("key"),
            F.lit(None).cast("string").alias("name"), F.col(share).alias("value"),
        ))
    series = parts[0]
    for p in parts[1:]:
        series = series.unionByName(p)
    series = written(series)
    out = output_dir(spark, "session_chart_data")
    (series.orderBy("chart", "rank").write.partitionBy("chart").mode("errorifexists")
     .option("header", True).csv(out))
    return series


SESSION_CHART_DATA_SQL = """
WITH m AS (SELECT *, CAST(dl_data AS BIGINT) + CAST(ul_data AS BIGINT) AS tr, end_time - start_time AS du FROM net_sessions),
app_t AS (SELECT app_type, sum(tr) AS v FROM m GROUP BY 1),
app_d AS (SELECT app_type, sum(du) AS v FROM m GROUP BY 1),
atr AS (SELECT *, row_number() OVER (ORDER BY v DESC NULLS LAST, app_type ASC NULLS FIRST) AS rank FROM app_t),
adr AS (SELECT *, row_number() OVER (ORDER BY v DESC NULLS LAST, app_type ASC NULLS FIRST) AS rank FROM app_d),
im AS (SELECT app_sub_type, sum(tr) AS t, sum(du) AS d FROM m WHERE app_type = 1 GROUP BY 1),
ims AS (SELECT app_sub_type,
               CASE WHEN sum(t) OVER () = 0 THEN NULL ELSE CAST(t AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) END AS ts,
               CASE WHEN sum(d) OVER () = 0 THEN NULL ELSE CAST(d AS DOUBLE) / CAST(sum(d) OVER () AS DOUBLE) END AS ds
        FROM im)
SELECT 'app_traffic' AS chart, CAST(rank AS INTEGER) AS rank, CAST(r.app_type AS VARCHAR) AS key,
       coalesce(a.app_name, 'Unknown') AS name, CAST(v AS DOUBLE) AS value
FROM atr r LEFT JOIN app_types a ON a.app_type = r.app_type WHERE rank <= 4
UNION ALL SELECT 'app_traffic', 5, NULL, 'Others', CAST(sum(v) AS DOUBLE) FROM atr WHERE rank > 4 HAVING count(*) > 0
UNION ALL
SELECT 'app_time', CAST(rank AS INTEGER), CAST(r.app_type AS VARCHAR), coalesce(a.app_name, 'Unknown'), CAST(v AS DOUBLE)
FROM adr r LEFT JOIN app_types a ON a.app_type = r.app_type WHERE rank <= 4
UNION ALL SELECT 'app_time', 5, NULL, 'Others', CAST(sum(v) AS DOUBLE) FROM adr WHERE rank > 4 HAVING count(*) > 0
UNION ALL
SELECT 'im_traffic', CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, app_sub_type ASC NULLS FIRST) AS INTEGER),
       CAST(app_sub_type AS VARCHAR), CAST(NULL AS VARCHAR), ts FROM ims
UNION ALL
SELECT 'im_time', CAST(row_number() OVER (ORDER BY ds DESC NULLS LAST, app_sub_type ASC NULLS FIRST) AS INTEGER),
       CAST(app_sub_type AS VARCHAR), CAST(NULL AS VARCHAR), ds FROM ims
"""


def capture_incremental_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all capture files that are not loaded yet into a session table, each exactly once.

    ``root`` is the folder of an earlier load to go on with, stopped or not; by
    default a new one.  One run takes every outstanding file, so the input is
    scanned as often for a thousand files as for one.  Returns the committed table.
    """
    root = root or output_dir(spark, "capture_incremental_load")
    incremental.load_new_files(_lines(spark, data_dir), root)
    return incremental.read_loaded(spark, root)


CAPTURE_INCREMENTAL_LOAD_SQL = _SESSION_ROWS_SQL


def capture_daily_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Traffic and time per day, region and application, kept current as capture files arrive.

    Each run counts only the files that ``root``, the folder of earlier runs, has not counted yet.
    """
    root = root or output_dir(spark, "capture_daily_rollup")
    incremental.load_new_files(_lines(spark, data_dir), root, stored=capture.daily_sums)
    return incremental.read_daily(spark, root)


CAPTURE_DAILY_ROLLUP_SQL = f"""
SELECT start_time - ((start_time % 86400000) + 86400000) % 86400000 AS day_start, region, app_type, count(*) AS sessions,
       CAST(sum(CAST(dl_data AS BIGINT) + ul_data) AS BIGINT) AS traffic, CAST(sum(end_time - start_time) AS BIGINT) AS duration
FROM ({_SESSION_ROWS_SQL}) s GROUP BY 1, 2, 3
"""
