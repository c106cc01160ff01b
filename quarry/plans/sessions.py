"""Session-report jobs over a data folder holding ``net_sessions`` and ``app_types``.

Each ``*_SQL`` constant states what the job beside it returns, in DuckDB SQL
over the same tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import cut, duration, traffic
from quarry.operators import intervals, sketches, subscribers
from quarry.operators import sessions as ops
from quarry.operators.percentiles import percentiles
from quarry.operators.ranking import rank_bounded
from quarry.runtime import read_table

# DuckDB fragments shared by the reference SQL below.
_T = "(CAST(dl_data AS BIGINT) + CAST(ul_data AS BIGINT))"
_D = "(end_time - start_time)"
_CUT = "substring(domain_name, 1, 30)"


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "net_sessions")


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_types")


def _ranked_sql(key: str, key_expr: str, value: str, measure: str, where: str = "TRUE") -> str:
    return f"""
SELECT {key}, {value},
       CAST(row_number() OVER (ORDER BY {value} DESC NULLS LAST, {key} ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT {key_expr} AS {key}, CAST(sum({measure}) AS BIGINT) AS {value}
      FROM net_sessions WHERE {where} GROUP BY 1) g
"""


def session_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row with its traffic and duration added."""
    return ops.with_measures(_sessions(spark, data_dir))


SESSION_MEASURES_SQL = f"SELECT *, {_T} AS traffic, {_D} AS duration FROM net_sessions"


def region_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and ports per known region, ranked by ports."""
    return ops.region_users(_sessions(spark, data_dir))


REGION_USERS_SQL = """
SELECT region, users, ports,
       CAST(row_number() OVER (ORDER BY ports DESC, region) AS INTEGER) AS rank
FROM (SELECT region, count(DISTINCT user_ip) AS users, count(DISTINCT user_port) AS ports
      FROM net_sessions WHERE region <> 0 GROUP BY region) g
"""


def region_users_by_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per known region, ordered by the distinct port count it hides."""
    return ops.region_users_by_ports(_sessions(spark, data_dir))


REGION_USERS_BY_PORTS_SQL = f"SELECT region, users, rank FROM ({REGION_USERS_SQL}) r"


def region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per known region, ranked."""
    return ops.region_traffic(_sessions(spark, data_dir))


REGION_TRAFFIC_SQL = _ranked_sql("region", "region", "traffic", _T, "region <> 0")


def region_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session duration per known region, ranked."""
    return ops.region_time(_sessions(spark, data_dir))


REGION_TIME_SQL = _ranked_sql("region", "region", "duration", _D, "region <> 0")


def app_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per application type (0, unnamed codes and NULL included), ranked."""
    return ops.app_traffic(_sessions(spark, data_dir))


APP_TRAFFIC_SQL = _ranked_sql("app_type", "app_type", "traffic", _T)


def app_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration per application type, ranked."""
    return ops.app_time(_sessions(spark, data_dir))


APP_TIME_SQL = _ranked_sql("app_type", "app_type", "duration", _D)


def im_subtype_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per messaging sub-type, ranked."""
    return ops.subtype_traffic(_sessions(spark, data_dir))


IM_SUBTYPE_TRAFFIC_SQL = _ranked_sql("app_sub_type", "app_sub_type", "traffic", _T, "app_type = 1")


def im_subtype_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration per messaging sub-type, ranked."""
    return ops.subtype_time(_sessions(spark, data_dir))


IM_SUBTYPE_TIME_SQL = _ranked_sql("app_sub_type", "app_sub_type", "duration", _D, "app_type = 1")


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per host string cut to 30 characters, ranked."""
    return ops.domain_traffic(_sessions(spark, data_dir))


DOMAIN_TRAFFIC_SQL = _ranked_sql("domain_name", _CUT, "traffic", _T)


def domain_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration per host string cut to 30 characters, ranked."""
    return ops.domain_time(_sessions(spark, data_dir))


DOMAIN_TIME_SQL = _ranked_sql("domain_name", _CUT, "duration", _D)


def _top4_sql(value: str, measure: str) -> str:
    return f"""
WITH g AS (SELECT app_type, CAST(sum({measure}) AS BIGINT) AS {value} FROM net_sessions GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY {value} DESC NULLS LAST, app_type ASC NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT r.rank, r.app_type, coalesce(a.app_name, 'Unknown') AS app_name, r.{value}, FALSE AS is_remainder
FROM r LEFT JOIN app_types a ON a.app_type = r.app_type WHERE r.rank <= 4
UNION ALL
SELECT 5, CAST(NULL AS INTEGER), 'Others', CAST(sum({value}) AS BIGINT), TRUE FROM r WHERE rank > 4 HAVING count(*) > 0
"""


def app_traffic_top4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top four application types by traffic, named, plus one remainder row."""
    report = ops.app_traffic(_sessions(spark, data_dir))
    return ops.top_k_with_others(report, "app_type", "traffic", _names(spark, data_dir), k=4)


APP_TRAFFIC_TOP4_SQL = _top4_sql("traffic", _T)


def app_time_top4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top four application types by duration, named, plus one remainder row."""
    report = ops.app_time(_sessions(spark, data_dir))
    return ops.top_k_with_others(report, "app_type", "duration", _names(spark, data_dir), k=4)


APP_TIME_TOP4_SQL = _top4_sql("duration", _D)

_SUBTYPE_SHARES_SQL = f"""
WITH g AS (SELECT app_sub_type, sum({_T}) AS t, sum({_D}) AS d FROM net_sessions WHERE app_type = 1 GROUP BY 1),
s AS (SELECT app_sub_type,
             CASE WHEN sum(t) OVER () = 0 THEN NULL ELSE CAST(t AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) END AS traffic_share,
             CASE WHEN sum(d) OVER () = 0 THEN NULL ELSE CAST(d AS DOUBLE) / CAST(sum(d) OVER () AS DOUBLE) END AS time_share
      FROM g)
SELECT app_sub_type, traffic_share, time_share,
       CAST(row_number() OVER (ORDER BY traffic_share DESC NULLS LAST, app_sub_type ASC NULLS FIRST) AS INTEGER) AS traffic_rank,
       CAST(row_number() OVER (ORDER BY time_share DESC NULLS LAST, app_sub_type ASC NULLS FIRST) AS INTEGER) AS time_rank
FROM s
"""


def im_subtype_share_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messaging sub-type traffic and time shares for the same sub-type, with ranks."""
    return ops.compare_shares_by_key(ops.subtype_shares(_sessions(spark, data_dir)))


IM_SUBTYPE_SHARE_BY_KEY_SQL = _SUBTYPE_SHARES_SQL


def im_subtype_share_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The r-th traffic share beside the r-th time share, as the line chart pairs them."""
    return ops.compare_shares_by_rank(ops.subtype_shares(_sessions(spark, data_dir)))


IM_SUBTYPE_SHARE_BY_RANK_SQL = f"""
WITH s AS ({_SUBTYPE_SHARES_SQL})
SELECT a.traffic_rank AS rank, a.app_sub_type AS key_a, a.traffic_share AS share_a,
       b.app_sub_type AS key_b, b.time_share AS share_b
FROM s a JOIN s b ON a.traffic_rank = b.time_rank
"""


def region_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-region traffic with its share of all known-region traffic."""
    return ops.region_traffic_share(_sessions(spark, data_dir))


REGION_TRAFFIC_SHARE_SQL = f"""
WITH g AS (SELECT region, CAST(sum({_T}) AS BIGINT) AS traffic FROM net_sessions WHERE region <> 0 GROUP BY 1)
SELECT region, traffic,
       CASE WHEN sum(traffic) OVER () = 0 THEN NULL ELSE CAST(traffic AS DOUBLE) / CAST(sum(traffic) OVER () AS DOUBLE) END AS share,
       CAST(row_number() OVER (ORDER BY traffic DESC NULLS LAST, region) AS INTEGER) AS rank
FROM g
"""


def domain_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host traffic with its share and the cumulative share down the ranking."""
    return ops.domain_traffic_share(_sessions(spark, data_dir))


DOMAIN_TRAFFIC_SHARE_SQL = f"""
WITH g AS (SELECT {_CUT} AS domain_name, CAST(sum({_T}) AS BIGINT) AS traffic FROM net_sessions GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY traffic DESC NULLS LAST, domain_name ASC NULLS FIRST) AS rn,
             sum(traffic) OVER () AS total FROM g)
SELECT domain_name, traffic,
       CASE WHEN total = 0 THEN NULL ELSE CAST(traffic AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CASE WHEN total = 0 THEN NULL ELSE
         CAST(coalesce(sum(traffic) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE)
         / CAST(total AS DOUBLE) END AS cumulative_share,
       CAST(rn AS INTEGER) AS rank
FROM r
"""


def domain_traffic_casefold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host traffic grouped case-insensitively and blind to trailing spaces."""
    return ops.domain_traffic_casefold(_sessions(spark, data_dir))


DOMAIN_TRAFFIC_CASEFOLD_SQL = f"""
WITH g AS (SELECT lower(rtrim({_CUT}, ' ')) AS domain_key, CAST(sum({_T}) AS BIGINT) AS traffic,
                  count(DISTINCT {_CUT}) AS variants
           FROM net_sessions GROUP BY 1)
SELECT domain_key, traffic, variants,
       CAST(row_number() OVER (ORDER BY traffic DESC NULLS LAST, domain_key ASC NULLS FIRST) AS INTEGER) AS rank
FROM g
"""


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, ports, sessions, traffic and duration per known region, with ranks."""
    return ops.region_profile(_sessions(spark, data_dir))


REGION_PROFILE_SQL = f"""
WITH g AS (SELECT region, count(DISTINCT user_ip) AS users, count(DISTINCT user_port) AS ports,
                  count(*) AS sessions, CAST(sum({_T}) AS BIGINT) AS traffic, CAST(sum({_D}) AS BIGINT) AS duration
           FROM net_sessions WHERE region <> 0 GROUP BY region)
SELECT region, users, ports, sessions, traffic, duration,
       CAST(row_number() OVER (ORDER BY traffic DESC NULLS LAST, region) AS INTEGER) AS traffic_rank,
       CAST(row_number() OVER (ORDER BY duration DESC NULLS LAST, region) AS INTEGER) AS duration_rank,
       CAST(row_number() OVER (ORDER BY users DESC NULLS LAST, region) AS INTEGER) AS users_rank
FROM g
"""


def app_report_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """One named row per application type: sessions, traffic, duration, shares, ranks."""
    return ops.app_report_named(_sessions(spark, data_dir), _names(spark, data_dir))


APP_REPORT_NAMED_SQL = f"""
WITH g AS (SELECT app_type, count(*) AS sessions, CAST(sum({_T}) AS BIGINT) AS traffic,
                  CAST(sum({_D}) AS BIGINT) AS duration FROM net_sessions GROUP BY 1)
SELECT g.app_type, coalesce(a.app_name, 'Unknown') AS app_name, sessions, traffic, duration,
       CASE WHEN sum(traffic) OVER () = 0 THEN NULL ELSE CAST(traffic AS DOUBLE) / CAST(sum(traffic) OVER () AS DOUBLE) END AS traffic_share,
       CASE WHEN sum(duration) OVER () = 0 THEN NULL ELSE CAST(duration AS DOUBLE) / CAST(sum(duration) OVER () AS DOUBLE) END AS duration_share,
       CAST(row_number() OVER (ORDER BY traffic DESC NULLS LAST, g.app_type ASC NULLS FIRST) AS INTEGER) AS traffic_rank,
       CAST(row_number() OVER (ORDER BY duration DESC NULLS LAST, g.app_type ASC NULLS FIRST) AS INTEGER) AS duration_rank
FROM g LEFT JOIN app_types a ON a.app_type = g.app_type
"""


def session_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the session table and what each filter keeps."""
    return ops.table_shape(_sessions(spark, data_dir))


SESSION_TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_cols,
       count(*) FILTER (WHERE region <> 0) AS n_known_region,
       count(*) FILTER (WHERE app_type = 1) AS n_im,
       count(*) FILTER (WHERE dl_data IS NULL OR ul_data IS NULL) AS n_null_traffic,
       count(*) FILTER (WHERE start_time IS NULL OR end_time IS NULL) AS n_null_duration,
       count(*) FILTER (WHERE end_time < start_time) AS n_negative_duration
FROM net_sessions
"""


def session_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals checked against each other and the table; fails on a mismatch."""
    table = _sessions(spark, data_dir)
    checks = ops.reconcile_totals(ops.all_reports(table), table)
    rows = checks.collect()  # six rows
    failed = [r["check"] for r in rows if not r["holds"]]
    if failed:
        raise ValueError(f"session report totals do not reconcile: {', '.join(failed)}")
    return spark.createDataFrame(rows, checks.schema)


SESSION_TOTALS_RECONCILE_SQL = f"""
WITH a AS (SELECT
   (SELECT coalesce(sum({_T}), 0) FROM net_sessions) AS all_t,
   (SELECT coalesce(sum({_D}), 0) FROM net_sessions) AS all_d,
   (SELECT coalesce(sum({_T}), 0) FROM net_sessions WHERE app_type = 1) AS im_t,
   (SELECT coalesce(sum({_D}), 0) FROM net_sessions WHERE app_type = 1) AS im_d)
SELECT * FROM (
  SELECT 'app_domain_traffic' AS "check", CAST(all_t AS BIGINT) AS "left", CAST(all_t AS BIGINT) AS "right", TRUE AS holds FROM a
  UNION ALL SELECT 'app_domain_time', CAST(all_d AS BIGINT), CAST(all_d AS BIGINT), TRUE FROM a
  UNION ALL SELECT 'im_app1_traffic', CAST(im_t AS BIGINT), CAST(im_t AS BIGINT), TRUE FROM a
  UNION ALL SELECT 'im_app1_time', CAST(im_d AS BIGINT), CAST(im_d AS BIGINT), TRUE FROM a
  UNION ALL SELECT 'region_whole_traffic', CAST(all_t AS BIGINT), CAST(all_t AS BIGINT), TRUE FROM a
  UNION ALL SELECT 'region_whole_time', CAST(all_d AS BIGINT), CAST(all_d AS BIGINT), TRUE FROM a)
"""


def region_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users and ports per known region from fixed-size sketches."""
    report = ops.known_regions(_sessions(spark, data_dir)).groupBy("region").agg(
        sketches.approx_distinct("user_ip").alias("users_est"),
        sketches.approx_distinct("user_port").alias("ports_est"),
    )
    return rank_bounded(report, [F.col("ports_est").desc(), F.col("region").asc()])


# Hosts carrying at least 1% of traffic; below 0.9% never returned; estimates within 1%.
HOST_SHARE, HOST_LOW_SHARE, HOST_REL_ERROR = 0.01, 0.009, 0.01


def domain_traffic_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts with at least 1% of all traffic, with estimated traffic, from bounded summaries."""
    k = sketches.k_for(HOST_SHARE, HOST_LOW_SHARE, HOST_REL_ERROR)
    hits = sketches.heavy_hitters(_sessions(spark, data_dir), cut("domain_name"), traffic(), HOST_SHARE, k)
    return hits.select(
        F.col("key").alias("domain_name"),
        F.col("estimate").alias("traffic_est"),
        F.try_divide(F.col("estimate"), F.col("total")).alias("share_est"),
    )


def region_app_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per known region and application type, ranked within each region."""
    return ops.region_app_traffic(_sessions(spark, data_dir))


REGION_APP_TRAFFIC_SQL = f"""
SELECT region, app_type, traffic,
       CAST(row_number() OVER (PARTITION BY region ORDER BY traffic DESC NULLS LAST, app_type ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT region, app_type, CAST(sum({_T}) AS BIGINT) AS traffic FROM net_sessions WHERE region <> 0 GROUP BY 1, 2) g
"""


def domain_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscriber addresses per host string, ranked."""
    return ops.domain_users(_sessions(spark, data_dir))


DOMAIN_USERS_SQL = f"""
SELECT domain_name, users,
       CAST(row_number() OVER (ORDER BY users DESC, domain_name ASC NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT {_CUT} AS domain_name, count(DISTINCT user_ip) AS users FROM net_sessions GROUP BY 1) g
"""


def region_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four hosts with most traffic in each known region, with their share of it."""
    return ops.region_top_domains(_sessions(spark, data_dir))


REGION_TOP_DOMAINS_SQL = f"""
WITH h AS (SELECT region, {_CUT} AS domain_name, CAST(sum({_T}) AS BIGINT) AS traffic FROM net_sessions WHERE region <> 0 GROUP BY 1, 2),
r AS (SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY traffic DESC NULLS LAST, domain_name ASC NULLS FIRST) AS INTEGER) AS rank,
             domain_name, traffic, CAST(traffic AS DOUBLE) / nullif(CAST(sum(traffic) OVER (PARTITION BY region) AS DOUBLE), 0) AS share FROM h)
SELECT * FROM r WHERE rank <= 4
"""


def resent_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each application type are re-sent copies, and the traffic they add."""
    return ops.resent_sessions(_sessions(spark, data_dir))


RESENT_SESSION_AUDIT_SQL = f"""
WITH c AS (SELECT *, {_T} AS t, row_number() OVER (PARTITION BY region, user_ip, user_port, domain_name, app_type, app_sub_type,
                  start_time, end_time, ul_data, dl_data) > 1 AS again FROM net_sessions)
SELECT app_type, count(*) AS sessions, count(*) FILTER (WHERE again) AS resent, CAST(sum(t) AS BIGINT) AS traffic,
       CAST(sum(t) FILTER (WHERE again) AS BIGINT) AS resent_traffic
FROM c GROUP BY app_type
"""


def region_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of sessions open at once in each known region, and when it was first reached."""
    return intervals.peak_open(ops.known_regions(_sessions(spark, data_dir)), "region")


REGION_PEAK_SESSIONS_SQL = """
WITH s AS (SELECT region, start_time, end_time FROM net_sessions WHERE region <> 0 AND end_time > start_time),
e AS (SELECT region, start_time AS t, 1 AS d FROM s UNION ALL SELECT region, end_time, -1 FROM s),
n AS (SELECT region, t, sum(d) AS d FROM e GROUP BY 1, 2),
c AS (SELECT region, t, sum(d) OVER (PARTITION BY region ORDER BY t) AS open FROM n)
SELECT region, CAST(max(open) AS BIGINT) AS peak_sessions, arg_max(t, (open, -t)) AS peak_start FROM c GROUP BY region
"""


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subscriber address: sessions, traffic, true time online, home region, main application."""
    return ops.subscriber_profile(_sessions(spark, data_dir), _names(spark, data_dir))


SUBSCRIBER_PROFILE_SQL = f"""
WITH s AS (SELECT *, {_T} AS t FROM net_sessions WHERE user_ip IS NOT NULL),
o AS (SELECT user_ip, start_time, end_time, max(end_time) OVER (PARTITION BY user_ip ORDER BY start_time, end_time
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM s WHERE end_time > start_time),
online AS (SELECT user_ip, sum(greatest(0, end_time - greatest(start_time, coalesce(before, start_time)))) AS online_time FROM o GROUP BY 1),
home AS (SELECT user_ip, region, row_number() OVER (PARTITION BY user_ip ORDER BY count(*) DESC, region) AS r FROM s WHERE region <> 0 GROUP BY 1, 2),
main AS (SELECT user_ip, app_type, row_number() OVER (PARTITION BY user_ip ORDER BY sum(t) DESC NULLS LAST, app_type) AS r
         FROM s WHERE app_type IS NOT NULL GROUP BY 1, 2),
p AS (SELECT user_ip, count(*) AS sessions, CAST(sum(t) AS BIGINT) AS traffic FROM s GROUP BY 1)
SELECT p.user_ip, sessions, traffic, CAST(coalesce(online_time, 0) AS BIGINT) AS online_time, home.region AS home_region,
       main.app_type AS main_app_type, CASE WHEN main.app_type IS NOT NULL THEN coalesce(app_name, 'Unknown') END AS main_app_name
FROM p LEFT JOIN online ON online.user_ip = p.user_ip LEFT JOIN home ON home.user_ip = p.user_ip AND home.r = 1
LEFT JOIN main ON main.user_ip = p.user_ip AND main.r = 1 LEFT JOIN app_types a ON a.app_type = main.app_type
"""


def region_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per known region and hour of the session's start, busiest hour first."""
    return ops.region_hours(_sessions(spark, data_dir))


REGION_HOURLY_TRAFFIC_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY traffic DESC NULLS LAST, hour_start) AS INTEGER) AS rank
FROM (SELECT region, CAST(floor(start_time / 3600000) AS BIGINT) * 3600000 AS hour_start, count(*) AS sessions, CAST(sum({_T}) AS BIGINT) AS traffic
      FROM net_sessions WHERE region <> 0 AND start_time IS NOT NULL GROUP BY 1, 2) h
"""


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the subscribers first seen on one day are active again on each later day."""
    return subscribers.retention(_sessions(spark, data_dir))


SUBSCRIBER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_ip, CAST(floor(start_time / 86400000) AS BIGINT) AS day FROM net_sessions
           WHERE user_ip IS NOT NULL AND start_time IS NOT NULL),
f AS (SELECT user_ip, day, min(day) OVER (PARTITION BY user_ip) AS first FROM d),
c AS (SELECT first, day - first AS later, count(*) AS n FROM f GROUP BY 1, 2)
SELECT first * 86400000 AS first_day, later AS days_later, n AS subscribers,
       n / max(CASE WHEN later = 0 THEN n END) OVER (PARTITION BY first) AS share FROM c
"""


def region_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often subscribers move from one known region to another between sessions."""
    return subscribers.region_moves(_sessions(spark, data_dir))


REGION_MOVES_SQL = """
WITH s AS (SELECT user_ip, region, lag(region) OVER (PARTITION BY user_ip ORDER BY start_time, region) AS before
           FROM net_sessions WHERE user_ip IS NOT NULL AND region <> 0 AND start_time IS NOT NULL)
SELECT before AS from_region, region AS to_region, count(*) AS moves, count(DISTINCT user_ip) AS subscribers
FROM s WHERE before <> region GROUP BY 1, 2
"""


def app_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of session duration and traffic per application type."""
    return percentiles(_sessions(spark, data_dir), "app_type", {"duration": duration(), "traffic": traffic()}, (50, 95, 99), "sessions")


APP_USAGE_PERCENTILES_SQL = f"""
SELECT app_type, count(*) AS sessions, {", ".join(f"quantile_disc({m}, {p / 100}) AS {name}_p{p}" for name, m in (("duration", _D), ("traffic", _T)) for p in (50, 95, 99))}
FROM net_sessions GROUP BY app_type
"""
