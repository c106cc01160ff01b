"""Session operators on small made-up rows with edge cases."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.functions import cut, sign_encode, to_label, traffic
from quarry.operators import intervals
from quarry.operators import sessions as ops

SCHEMA = ("region int, user_ip string, user_port int, domain_name string, app_type int, app_sub_type int, "
          "start_time bigint, end_time bigint, ul_data int, dl_data int")


def session(region=1, ip="10.0.0.1", port=1, domain="a", app=1, sub=1, start=0, end=1, ul=1, dl=1):
    return (region, ip, port, domain, app, sub, start, end, ul, dl)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_region_users_ranked_by_ports(spark):
    # Made-up rows: region 1 has three addresses on one port, region 2 one address on two ports.
    rows = [session(1, f"10.0.0.{i}", 80) for i in range(3)] + [session(2, "10.0.0.9", p) for p in (1, 2)]
    rows += [session(0, "10.9.9.9", 5), session(None, "10.9.9.8", 6)]
    got = [(r["region"], r["users"], r["ports"], r["rank"]) for r in ops.region_users(frame(spark, rows)).orderBy("rank").collect()]
    assert got == [(2, 1, 2, 1), (1, 3, 1, 2)]


def test_traffic_does_not_overflow(spark):
    df = frame(spark, [session(ul=2147483647, dl=2147483647), session(ul=None)])
    assert [r[0] for r in df.select(traffic()).collect()] == [4294967294, None]


def test_cut_groups_long_hosts(spark):
    long_a = "x" * 30 + "-first"
    long_b = "x" * 30 + "-second"
    df = frame(spark, [session(domain=long_a), session(domain=long_b), session(domain=""), session(domain=" a ")])
    got = {r["domain_name"]: r["traffic"] for r in ops.domain_traffic(df).collect()}
    assert got == {"x" * 30: 4, "": 2, " a ": 2}


def _names(spark):
    return spark.createDataFrame([(c, f"name{c}") for c in range(1, 19)], "app_type int, app_name string")


def test_top_four_plus_remainder(spark):
    rows = [session(app=a, ul=0, dl=v) for a, v in zip((1, 2, 3, 4, 5, 6), (50, 40, 30, 20, 7, 3))]
    report = ops.app_traffic(frame(spark, rows))
    got = [tuple(r) for r in ops.top_k_with_others(report, "app_type", "traffic", _names(spark)).orderBy("rank").collect()]
    assert got == [(1, 1, "name1", 50, False), (2, 2, "name2", 40, False), (3, 3, "name3", 30, False),
                   (4, 4, "name4", 20, False), (5, None, "Others", 10, True)]


def test_no_remainder_with_few_groups(spark):
    rows = [session(app=a, ul=0, dl=v) for a, v in zip((1, 2, 3), (5, 4, 3))]
    report = ops.app_traffic(frame(spark, rows))
    assert ops.top_k_with_others(report, "app_type", "traffic", _names(spark)).count() == 3


def test_unknown_and_named_codes_in_top_four(spark):
    rows = [session(app=a, ul=0, dl=v) for a, v in zip((0, 18, 3, None, 5), (50, 40, 30, 20, 1))]
    report = ops.app_traffic(frame(spark, rows))
    got = {r["rank"]: (r["app_type"], r["app_name"]) for r in ops.top_k_with_others(report, "app_type", "traffic", _names(spark)).collect()}
    assert got == {1: (0, "Unknown"), 2: (18, "name18"), 3: (3, "name3"), 4: (None, "Unknown"), 5: (None, "Others")}


def test_shares_paired_by_rank_and_by_key(spark):
    # Made-up rows: sub-type a has traffic 3 and time 1, sub-type b traffic 1 and time 4.
    rows = [session(sub=1, ul=0, dl=3, start=0, end=1), session(sub=2, ul=0, dl=1, start=0, end=4)]
    shares = ops.subtype_shares(frame(spark, rows))
    by_rank = [tuple(r) for r in ops.compare_shares_by_rank(shares).orderBy("rank").collect()]
    assert by_rank == [(1, 1, 0.75, 2, 0.8), (2, 2, 0.25, 1, 0.2)]
    by_key = {r["app_sub_type"]: (r["traffic_share"], r["time_share"]) for r in ops.compare_shares_by_key(shares).collect()}
    assert by_key == {1: (0.75, 0.2), 2: (0.25, 0.8)}


def test_sign_and_threshold_encodings(spark):
    df = spark.createDataFrame([("male", 0.49), ("female", 0.5), ("Male", None), ("", 0.51)], "s string, p double")
    got = [tuple(r) for r in df.select(sign_encode("s"), to_label("p")).collect()]
    assert got == [(1.0, 0.0), (-1.0, 1.0), (-1.0, None), (-1.0, 1.0)]


def test_reconcile_holds_on_odd_rows(spark):
    rows = [session(region=r, app=a, sub=s, domain=d, ul=u, dl=v, start=0, end=e)
            for r, a, s, d, u, v, e in [(0, 1, 1, "a", 1, 2, 5), (None, 1, None, None, 2, None, 3),
                                        (3, None, 2, "b", 5, 5, 0), (4, 2, 1, "a", 7, 7, None)]]
    table = frame(spark, rows)
    reports = ops.all_reports(table).cache()

    def failing(report=None, key=None):
        kept = reports.where(~((F.col("report") == report) & F.col("key").eqNullSafe(key))) if report else reports
        checks = ops.reconcile_totals(kept, table).collect()
        assert len(checks) == 6
        return {r["check"] for r in checks if not r["holds"]}

    assert failing() == set()
    assert failing("region_time", "4") == set()  # a group that adds nothing
    assert failing("region_traffic", "4") == {"region_whole_traffic"}
    assert failing("domain_traffic", "a") == {"app_domain_traffic"}
    assert failing("app_time", "1") == {"app_domain_time", "im_app1_time"}
    reports.unpersist()


def test_cut_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 40,)], "d string")
    assert df.select(F.length(cut("d"))).collect()[0][0] == 30


#: Made-up records with every sum small enough to check by hand: region 7 is busiest in traffic, region 5 in time.
WORKED = [
    session(region=5, app=1, sub=2, domain="a.example", start=0, end=100, ul=1, dl=2),
    session(region=5, app=1, sub=3, domain="b.example", start=50, end=60, ul=4, dl=0),
    session(region=7, app=2, sub=2, domain="a.example", start=10, end=5, ul=10, dl=20),
    session(region=7, app=1, sub=2, domain="b.example", start=0, end=None, ul=None, dl=9),
    session(region=0, app=None, sub=None, domain=None, start=0, end=7, ul=100, dl=0),
]


def test_ranked_sums_by_hand(spark):
    df = frame(spark, WORKED)
    want = {
        ops.region_traffic: [(7, 30, 1), (5, 7, 2)],
        ops.region_time: [(5, 110, 1), (7, -5, 2)],
        ops.app_traffic: [(None, 100, 1), (2, 30, 2), (1, 7, 3)],
        ops.app_time: [(1, 110, 1), (None, 7, 2), (2, -5, 3)],
        ops.subtype_traffic: [(3, 4, 1), (2, 3, 2)],
        ops.subtype_time: [(2, 100, 1), (3, 10, 2)],
        ops.domain_traffic: [(None, 100, 1), ("a.example", 33, 2), ("b.example", 4, 3)],
        ops.domain_time: [("a.example", 95, 1), ("b.example", 10, 2), (None, 7, 3)],
    }
    for report, rows in want.items():
        assert [tuple(r) for r in report(df).orderBy("rank").collect()] == rows, report.__name__


def test_top_hosts_of_each_region(spark):
    rows = [session(region=1, domain=d, ul=0, dl=v) for d, v in (("a", 40), ("b", 30), ("c", 20), ("d", 5), ("e", 5), ("a", 0))]
    rows += [session(region=2, domain=None, ul=None), session(region=2, domain="", ul=0, dl=0), session(region=0), session(region=None)]
    got = {(r["region"], r["rank"]): (r["domain_name"], r["traffic"], r["share"]) for r in ops.region_top_domains(frame(spark, rows)).collect()}
    assert got == {(1, 1): ("a", 40, 0.4), (1, 2): ("b", 30, 0.3), (1, 3): ("c", 20, 0.2), (1, 4): ("d", 5, 0.05),
                   (2, 1): ("", 0, None), (2, 2): (None, None, None)}


def test_resent_records(spark):
    one, unknown = session(app=1, ul=2, dl=3), session(app=1, ip=None, ul=None, dl=3)
    rows = [one, one, one, unknown, unknown, session(app=1, ip=" 10.0.0.1"), session(app=None, ul=None), session(app=None, ul=None)]
    got = {r["app_type"]: tuple(r)[1:] for r in ops.resent_sessions(frame(spark, rows)).collect()}
    assert got == {1: (6, 3, 17, 10), None: (2, 1, None, None)}


def test_subscriber_profile(spark):
    rows = [
        session(region=3, ip="x", app=1, start=0, end=10, ul=1, dl=1),
        session(region=3, ip="x", app=1, start=0, end=10, ul=1, dl=1),  # a re-sent copy
        session(region=2, ip="x", app=9, start=5, end=20, ul=2, dl=2),  # overlaps by 5
        session(region=2, ip="x", app=9, start=20, end=25, ul=None, dl=2),  # touches
        session(region=0, ip="x", app=None, start=40, end=41, ul=90, dl=0),  # after a pause
        session(region=0, ip="x", app=4, start=7, end=3, ul=None, dl=0),  # ends before it starts
        session(region=None, ip="y", app=None, start=None, end=3, ul=None, dl=0),
        session(region=1, ip=None, app=1),
        session(region=1, ip="x ", app=4, start=0, end=2, ul=None, dl=0),
    ]
    got = {r["user_ip"]: tuple(r)[1:] for r in ops.subscriber_profile(frame(spark, rows), _names(spark).where("app_type != 9")).collect()}
    assert got == {"x": (6, 98, 26, 2, 1, "name1"), "y": (1, None, 0, None, None, None), "x ": (1, None, 2, 1, 4, "name4")}


def test_only_busy_subscribers_are_ordered_over_many_tasks(spark, monkeypatch):
    rng = random.Random(5)
    others = ["", None, *map(str, range(20))]
    rows = [session(ip=rng.choice(("b", rng.choice(others))), start=s, end=s + rng.choice((-1, 0, 3, 30))) for s in rng.choices(range(400), k=300)]
    rows += rows[:30] + [session(ip="a", start=None), session(ip="b", end=None), session(ip="c", start=5, end=5)]
    ordered, ordered_totals = [], intervals.ordered_totals

    def noted(df, *args, **kwargs):
        ordered.extend(r["user_ip"] for r in df.collect())
        return ordered_totals(df, *args, **kwargs)

    monkeypatch.setattr(intervals, "ordered_totals", noted)
    got = {r["user_ip"]: r["online_time"] for r in ops.subscriber_profile(frame(spark, rows), _names(spark)).collect()}
    want = {r[1]: set() for r in rows if r[1] is not None}
    for r in rows:
        if r[1] is not None and None not in r[6:8]:
            want[r[1]].update(range(r[6], r[7]))
    assert got == {ip: len(moments) for ip, moments in want.items()}
    assert set(ordered) == {"b"}
