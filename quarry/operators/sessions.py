"""Ranked reports over the network-session table.

A session row carries region, subscriber address and port, server host,
application type and sub-type, start and end times (ms) and upload and
download bytes.  *Traffic* is download plus upload in 64 bits and *duration*
is end minus start; both are NULL when an operand is NULL and sums skip them.

Every report ranks its groups by value descending, NULLs last, ties by key
ascending with the NULL key first, so ranks are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import cut, duration, ratio, traffic
from quarry.operators.intervals import HOUR, online_time
from quarry.operators.ranking import ordered_totals, rank_bounded
from quarry.runtime import checkpoint, shuffle_partitions, written

MESSAGING = 1  # application type code of instant messaging

SESSION_COLUMNS = [
    "region",
    "user_ip",
    "user_port",
    "domain_name",
    "app_type",
    "app_sub_type",
    "start_time",
    "end_time",
    "ul_data",
    "dl_data",
]


def with_measures(sessions: DataFrame) -> DataFrame:
    """Add ``traffic`` and ``duration`` to every row, copies included."""
    return sessions.withColumn("traffic", traffic()).withColumn("duration", duration())


def known_regions(sessions: DataFrame) -> DataFrame:
    """Rows whose region is neither 0 (unknown) nor NULL."""
    return sessions.where(F.col("region") != 0)


def for_app_type(sessions: DataFrame, code: int = MESSAGING) -> DataFrame:
    return sessions.where(F.col("app_type") == code)


def report_order(value: str, key: str) -> list[Column]:
    return [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]


def rank_small_report(report: DataFrame, value: str, key: str, rank_col: str = "rank") -> DataFrame:
    """Rank a report whose key is a small code set (one window task)."""
    return rank_bounded(report, report_order(value, key), rank_col)


def rank_large_report(report: DataFrame, value: str, key: str, rank_col: str = "rank") -> DataFrame:
    """Rank a report with an unbounded key set (range-partitioned)."""
    return ordered_totals(report, report_order(value, key), rank_col=rank_col)


def sum_by(sessions: DataFrame, key: Column, key_name: str, measure: Column, value_name: str) -> DataFrame:
    return sessions.groupBy(key.alias(key_name)).agg(F.sum(measure).alias(value_name))


# --- the nine reports -------------------------------------------------------


def region_users(sessions: DataFrame) -> DataFrame:
    """Distinct addresses and ports per known region, ranked by distinct ports.

    Addresses are compared as exact strings.  Spark plans the two distinct
    counts with a map-side de-duplication, so a hot address (a NAT gateway)
    is collapsed before the shuffle.
    """
    report = (
        known_regions(sessions)
        .groupBy("region")
        .agg(
            F.count_distinct("user_ip").alias("users"),
            F.count_distinct("user_port").alias("ports"),
        )
    )
    return rank_small_report(report, "ports", "region").select("region", "users", "ports", "rank")


def region_users_by_ports(sessions: DataFrame) -> DataFrame:
    """The two-column form: users per region, ordered by the hidden port count."""
    return region_users(sessions).select("region", "users", "rank")


def region_traffic(sessions: DataFrame) -> DataFrame:
    report = sum_by(known_regions(sessions), F.col("region"), "region", traffic(), "traffic")
    return rank_small_report(report, "traffic", "region")


def region_time(sessions: DataFrame) -> DataFrame:
    report = sum_by(known_regions(sessions), F.col("region"), "region", duration(), "duration")
    return rank_small_report(report, "duration", "region")


def app_traffic(sessions: DataFrame) -> DataFrame:
    report = sum_by(sessions, F.col("app_type"), "app_type", traffic(), "traffic")
    return rank_small_report(report, "traffic", "app_type")


def app_time(sessions: DataFrame) -> DataFrame:
    report = sum_by(sessions, F.col("app_type"), "app_type", duration(), "duration")
    return rank_small_report(report, "duration", "app_type")


def subtype_traffic(sessions: DataFrame, app_type: int = MESSAGING) -> DataFrame:
    report = sum_by(for_app_type(sessions, app_type), F.col("app_sub_type"), "app_sub_type", traffic(), "traffic")
    return rank_small_report(report, "traffic", "app_sub_type")


def subtype_time(sessions: DataFrame, app_type: int = MESSAGING) -> DataFrame:
    report = sum_by(for_app_type(sessions, app_type), F.col("app_sub_type"), "app_sub_type", duration(), "duration")
    return rank_small_report(report, "duration", "app_sub_type")


def domain_traffic(sessions: DataFrame) -> DataFrame:
    """Traffic per host string cut to 30 characters, otherwise exact."""
    report = sum_by(sessions, cut("domain_name"), "domain_name", traffic(), "traffic")
    return rank_large_report(report, "traffic", "domain_name")


def domain_time(sessions: DataFrame) -> DataFrame:
    report = sum_by(sessions, cut("domain_name"), "domain_name", duration(), "duration")
    return rank_large_report(report, "duration", "domain_name")


# --- shares, names and top-k ------------------------------------------------


def label_codes(df: DataFrame, names: DataFrame, key: str = "app_type", name_col: str = "app_name",
                unknown: str = "Unknown") -> DataFrame:
    """Attach display names by exact code; codes without a name get ``unknown``."""
    lookup = names.select(F.col(key).alias("_code"), F.col(name_col).alias("_name"))
    joined = df.join(lookup, df[key] == lookup["_code"], "left")
    return joined.withColumn(name_col, F.coalesce(F.col("_name"), F.lit(unknown))).drop("_code", "_name")


def share_of_total(report: DataFrame, value: str, share_col: str = "share") -> DataFrame:
    """value / (sum of value over the small report); NULL for a 0 or NULL total."""
    total = F.sum(F.col(value)).over(Window.partitionBy())
    return report.withColumn(share_col, ratio(F.col(value), total))


def top_k_with_others(report: DataFrame, key: str, value: str, names: DataFrame, k: int = 4,
                      name_col: str = "app_name") -> DataFrame:
    """The first ``k`` ranked groups, named, plus one remainder row summing the rest.

    The remainder row (rank k+1, NULL key, name ``Others``) exists only when
    more than ``k`` groups do.
    """
    key_type = dict(report.dtypes)[key]
    top = label_codes(report.where(F.col("rank") <= k), names, key, name_col).select(
        F.col("rank"), F.col(key), F.col(name_col), F.col(value), F.lit(False).alias("is_remainder")
    )
    rest = (
        report.where(F.col("rank") > k)
        .agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(
            F.lit(k + 1).cast("int").alias("rank"),
            F.lit(None).cast(key_type).alias(key),
            F.lit("Others").alias(name_col),
            F.col(value),
            F.lit(True).alias("is_remainder"),
        )
    )
    return top.unionByName(rest)


def subtype_shares(sessions: DataFrame, app_type: int = MESSAGING) -> DataFrame:
    """Per sub-type of one application type: traffic and time shares with ranks."""
    grouped = for_app_type(sessions, app_type).groupBy("app_sub_type").agg(
        F.sum(traffic()).alias("traffic"), F.sum(duration()).alias("duration")
    )
    shared = share_of_total(share_of_total(grouped, "traffic", "traffic_share"), "duration", "time_share")
    shared = rank_small_report(shared, "traffic_share", "app_sub_type", "traffic_rank")
    return rank_small_report(shared, "time_share", "app_sub_type", "time_rank")


def compare_shares_by_rank(shares: DataFrame) -> DataFrame:
    """Pair the r-th traffic share with the r-th time share; keys may differ."""
    a = shares.select(F.col("traffic_rank").alias("rank"), F.col("app_sub_type").alias("key_a"),
                      F.col("traffic_share").alias("share_a"))
    b = shares.select(F.col("time_rank").alias("rank"), F.col("app_sub_type").alias("key_b"),
                      F.col("time_share").alias("share_b"))
    return a.join(b, "rank", "full").select("rank", "key_a", "share_a", "key_b", "share_b")


def compare_shares_by_key(shares: DataFrame) -> DataFrame:
    return shares.select("app_sub_type", "traffic_share", "time_share", "traffic_rank", "time_rank")


def region_traffic_share(sessions: DataFrame) -> DataFrame:
    report = sum_by(known_regions(sessions), F.col("region"), "region", traffic(), "traffic")
    return rank_small_report(share_of_total(report, "traffic"), "traffic", "region").select(
        "region", "traffic", "share", "rank"
    )


def domain_traffic_share(sessions: DataFrame) -> DataFrame:
    """Host traffic with its share of the total and the cumulative share by rank."""
    report = sum_by(sessions, cut("domain_name"), "domain_name", traffic(), "traffic")
    ranked = ordered_totals(report, report_order("traffic", "domain_name"), sums=["traffic"],
                            rank_col="rank", totals=True)
    return ranked.select(
        "domain_name",
        "traffic",
        ratio(F.col("traffic"), F.col("total_traffic")).alias("share"),
        ratio(F.col("cum_traffic"), F.col("total_traffic")).alias("cumulative_share"),
        "rank",
    )


def domain_traffic_casefold(sessions: DataFrame) -> DataFrame:
    """Host traffic grouped as a case-insensitive, trailing-space-blind column would.

    Key: cut to 30 characters, trailing spaces removed, then lower-cased
    (full Unicode mapping).  ``variants`` counts distinct cut strings per key.
    """
    cut_name = cut("domain_name")
    keyed = sessions.select(cut_name.alias("_cut"), F.lower(F.rtrim(cut_name)).alias("domain_key"),
                            traffic().alias("_traffic"))
    report = keyed.groupBy("domain_key").agg(
        F.sum("_traffic").alias("traffic"), F.count_distinct("_cut").alias("variants")
    )
    return rank_large_report(report, "traffic", "domain_key").select("domain_key", "traffic", "variants", "rank")


def region_profile(sessions: DataFrame) -> DataFrame:
    report = known_regions(sessions).groupBy("region").agg(
        F.count_distinct("user_ip").alias("users"),
        F.count_distinct("user_port").alias("ports"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum(traffic()).alias("traffic"),
        F.sum(duration()).alias("duration"),
    )
    report = rank_small_report(report, "traffic", "region", "traffic_rank")
    report = rank_small_report(report, "duration", "region", "duration_rank")
    report = rank_small_report(report, "users", "region", "users_rank")
    return report.select("region", "users", "ports", "sessions", "traffic", "duration",
                         "traffic_rank", "duration_rank", "users_rank")


def app_report_named(sessions: DataFrame, names: DataFrame) -> DataFrame:
    report = sessions.groupBy("app_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(traffic()).alias("traffic"),
        F.sum(duration()).alias("duration"),
    )
    report = share_of_total(report, "traffic", "traffic_share")
    report = share_of_total(report, "duration", "duration_share")
    report = rank_small_report(report, "traffic", "app_type", "traffic_rank")
    report = rank_small_report(report, "duration", "app_type", "duration_rank")
    return label_codes(report, names).select(
        "app_type", "app_name", "sessions", "traffic", "duration", "traffic_share",
        "duration_share", "traffic_rank", "duration_rank"
    )


def table_shape(sessions: DataFrame) -> DataFrame:
    """Size of the session table and how many rows each report filter keeps."""
    n_cols = len(sessions.columns)
    return sessions.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_cols"),
        F.count_if(F.col("region") != 0).alias("n_known_region"),
        F.count_if(F.col("app_type") == MESSAGING).alias("n_im"),
        F.count_if(F.col("dl_data").isNull() | F.col("ul_data").isNull()).alias("n_null_traffic"),
        F.count_if(F.col("start_time").isNull() | F.col("end_time").isNull()).alias("n_null_duration"),
        F.count_if(F.col("end_time") < F.col("start_time")).alias("n_negative_duration"),
    )


# --- all reports in one scan -----------------------------------------------

_SET_REGION, _SET_APP, _SET_SUB, _SET_DOMAIN = "region", "app", "sub", "domain"


def grouped_sums(sessions: DataFrame) -> DataFrame:
    """Traffic and duration sums for every region, app type, (app type,
    sub-type) and cut host, from a single scan using grouping sets.

    Output: ``grouping`` (which set), the four keys, ``traffic``, ``duration``.
    """
    prepared = sessions.select(
        "region", "app_type", "app_sub_type", cut("domain_name").alias("domain_key"),
        traffic().alias("_traffic"), duration().alias("_duration"),
    )
    grouped = prepared.groupingSets(
        [["region"], ["app_type"], ["app_type", "app_sub_type"], ["domain_key"]],
        "region", "app_type", "app_sub_type", "domain_key",
    ).agg(
        F.sum("_traffic").alias("traffic"),
        F.sum("_duration").alias("duration"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits, most significant first: region, app_type, app_sub_type, domain_key
    which = (
        F.when(F.col("_gid") == 0b0111, F.lit(_SET_REGION))
        .when(F.col("_gid") == 0b1011, F.lit(_SET_APP))
        .when(F.col("_gid") == 0b1001, F.lit(_SET_SUB))
        .when(F.col("_gid") == 0b1110, F.lit(_SET_DOMAIN))
    )
    return grouped.withColumn("grouping", which).drop("_gid")


REPORT_NAMES = [
    "region_users",
    "region_traffic",
    "region_time",
    "app_traffic",
    "app_time",
    "im_traffic",
    "im_time",
    "domain_traffic",
    "domain_time",
]


def all_reports(sessions: DataFrame) -> DataFrame:
    """The nine ranked session reports as one frame: report, key (text), value, rank.

    Eight reports come from one grouping-sets scan; the distinct-count report
    needs its own.  Keys are ranked in their original type before they are
    turned into text.
    """
    # One row per group of the four key sets: small next to the table, and
    # read by eight reports, so it is materialised once.
    sums = checkpoint(grouped_sums(sessions))

    def pick(name: str, grouping: str, key: str, measure: str, where: Column | None = None,
             key_type: str = "bigint") -> DataFrame:
        rows = sums.where(F.col("grouping") == grouping)
        if where is not None:
            rows = rows.where(where)
        return rows.select(F.lit(name).alias("report"), F.col(key).cast(key_type).alias("key"),
                           F.col(measure).cast("bigint").alias("value"))

    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    known = (F.col("region") != 0)
    im = F.col("app_type") == MESSAGING
    # Code-keyed reports: a handful of rows each, ranked in one window per report.
    coded = union([
        pick("region_traffic", _SET_REGION, "region", "traffic", known),
        pick("region_time", _SET_REGION, "region", "duration", known),
        pick("app_traffic", _SET_APP, "app_type", "traffic"),
        pick("app_time", _SET_APP, "app_type", "duration"),
        pick("im_traffic", _SET_SUB, "app_sub_type", "traffic", im),
        pick("im_time", _SET_SUB, "app_sub_type", "duration", im),
    ])
    w = Window.partitionBy("report").orderBy(*report_order("value", "key"))
    coded = coded.select("report", F.col("key").cast("string").alias("key"), "value",
                         F.row_number().over(w).cast("int").alias("rank"))
    # Host reports: any number of keys, ranked together by range partitioning.
    hosts = union([
        pick("domain_traffic", _SET_DOMAIN, "domain_key", "traffic", key_type="string"),
        pick("domain_time", _SET_DOMAIN, "domain_key", "duration", key_type="string"),
    ])
    hosts = ordered_totals(hosts, report_order("value", "key"), group_cols=["report"], rank_col="rank")
    users = region_users(sessions).select(
        F.lit("region_users").alias("report"), F.col("region").cast("string").alias("key"),
        F.col("users").alias("value"), "rank",
    )
    return union([users, coded, hosts.select("report", "key", "value", "rank")])


def reconcile_totals(reports: DataFrame, sessions: DataFrame) -> DataFrame:
    """Cross-checks between the finished reports of :func:`all_reports` and the table.

    One row per check with ``left``, ``right`` and ``holds`` (equal, NULLs
    taken as 0).  Reports are held against each other and against plain sums over
    the table, all in exact 64-bit integers, so a report that lost or
    double-counted a group fails.
    """
    unknown = F.col("region").isNull() | (F.col("region") == 0)
    names = {"traffic": traffic(), "time": duration()}

    def total(value: Column, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast("bigint")

    table = sessions.agg(*[total(m).alias(f"whole_{n}") for n, m in names.items()],
                         *[total(m, unknown).alias(f"unknown_{n}") for n, m in names.items()]).collect()[0]
    of = {f"{r}_{n}": F.col("report") == f"{r}_{n}" for r in ("app", "domain", "im", "region") for n in names}
    found = reports.agg(*[total(F.col("value"), where).alias(name) for name, where in of.items()],
                        *[total(F.col("value"), of[f"app_{n}"] & (F.col("key") == str(MESSAGING))).alias(f"app1_{n}") for n in names]).collect()[0]
    rows = []
    for n in names:
        rows += [
            (f"app_domain_{n}", found[f"app_{n}"], found[f"domain_{n}"]),
            (f"im_app1_{n}", found[f"im_{n}"], found[f"app1_{n}"]),
            (f"region_whole_{n}", found[f"region_{n}"] + table[f"unknown_{n}"], table[f"whole_{n}"]),
        ]
    return sessions.sparkSession.createDataFrame([(*r, r[1] == r[2]) for r in rows], "check string, left bigint, right bigint, holds boolean")


def region_app_traffic(sessions: DataFrame) -> DataFrame:
    """Traffic per known region and application type, ranked within each region.

    After aggregation a region holds at most one row per application type, so
    the per-region window stays small even for the busiest region.
    """
    report = known_regions(sessions).groupBy("region", "app_type").agg(F.sum(traffic()).alias("traffic"))
    w = Window.partitionBy("region").orderBy(*report_order("traffic", "app_type"))
    return report.withColumn("rank", F.row_number().over(w).cast("int"))


def region_hours(sessions: DataFrame) -> DataFrame:
    """Sessions and traffic per known region and hour they start in (UTC, in milliseconds), ranked within each region."""
    hour = F.col("start_time") - F.pmod("start_time", F.lit(HOUR))
    started = known_regions(sessions).where("start_time is not null")
    report = started.groupBy("region", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("sessions"), F.sum(traffic()).alias("traffic"))
    w = Window.partitionBy("region").orderBy(*report_order("traffic", "hour_start"))
    return report.withColumn("rank", F.row_number().over(w).cast("int"))


def domain_users(sessions: DataFrame) -> DataFrame:
    """Distinct subscriber addresses per host string cut to 30 characters, ranked."""
    report = sessions.groupBy(cut("domain_name").alias("domain_name")).agg(
        F.count_distinct("user_ip").alias("users"))
    return rank_large_report(report, "users", "domain_name")


def region_top_domains(sessions: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` hosts (cut to 30 characters) with most traffic in each known region.

    ``share`` is of all the region's traffic.  Each task keeps its own first
    ``k`` of a region before rows are moved, so a region with very many hosts
    sends no more than the others.
    """
    hosts = known_regions(sessions).groupBy("region", cut("domain_name").alias("domain_name")).agg(F.sum(traffic()).alias("traffic"))
    w = Window.partitionBy("region").orderBy(*report_order("traffic", "domain_name"))
    top = hosts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    whole = hosts.groupBy("region").agg(F.sum("traffic").alias("_whole"))
    return top.join(whole, "region").select("region", "rank", "domain_name", "traffic", ratio("traffic", "_whole").alias("share"))


def resent_sessions(sessions: DataFrame) -> DataFrame:
    """Per application type: all and re-sent records, their traffic and that of the re-sent ones.

    Records equal in every column, nulls included, are copies; all but one of
    them are re-sent.
    """
    copies = sessions.groupBy(*SESSION_COLUMNS).count().withColumn("_traffic", traffic())
    again = F.col("count") - 1
    return copies.groupBy("app_type").agg(
        F.sum("count").alias("sessions"),
        F.sum(again).alias("resent"),
        F.sum(F.col("_traffic") * F.col("count")).alias("traffic"),
        F.sum(F.when(again > 0, F.col("_traffic") * again)).alias("resent_traffic"),
    )


def subscriber_profile(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """One row per subscriber address: sessions, traffic, time online, home region, main application.

    Rows without an address are left out.  The home region has most sessions,
    the main application most traffic; ties go to the smaller code.  Sessions
    are first summed per address, region and application, of which even a
    gateway address has few.
    """
    known = sessions.where(F.col("user_ip").isNotNull())
    cells = known.groupBy("user_ip", "region", "app_type").agg(F.count(F.lit(1)).alias("n"), F.sum(traffic()).alias("traffic"))
    by_code = cells.groupingSets([["user_ip", "region"], ["user_ip", "app_type"]], "user_ip", "region", "app_type").agg(
        F.sum("n").alias("n"), F.sum("traffic").alias("traffic"), (F.grouping("app_type") == 1).alias("of_region"),
    )
    of_region = F.col("of_region")
    home = F.min(F.when(of_region & (F.col("region") != 0), F.struct(-F.col("n"), "region")))
    app = F.struct(F.col("traffic").isNull(), -F.col("traffic"), "app_type")
    main = F.min(F.when(~of_region & F.col("app_type").isNotNull(), app))
    # Written once, as it also tells which addresses are busy.
    profile = written(by_code.groupBy("user_ip").agg(
        F.sum(F.when(of_region, F.col("n"))).alias("sessions"), F.sum(F.when(of_region, F.col("traffic"))).alias("traffic"),
        home["region"].alias("home_region"), main["app_type"].alias("app_type"),
    ))
    # More sessions than a task's even share: always fewer addresses than there are tasks.
    share = (profile.agg(F.sum("sessions")).first()[0] or 0) / shuffle_partitions(sessions.sparkSession)
    online = online_time(known, "user_ip", busy=profile.where(F.col("sessions") > share).select("user_ip"))
    named = label_codes(profile.join(online, "user_ip", "left"), names)
    return named.select(
        "user_ip", "sessions", "traffic", F.coalesce("online_time", F.lit(0)).alias("online_time"), "home_region",
        F.col("app_type").alias("main_app_type"), F.when(F.col("app_type").isNotNull(), F.col("app_name")).alias("main_app_name"),
    )
