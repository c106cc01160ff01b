"""Retention, moves, busy hours and percentiles by hand and over many tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators import sessions as ops
from quarry.operators.percentiles import percentiles
from quarry.operators.subscribers import region_moves, retention
from tests.test_session_edges import frame, session

DAY, HOUR = 86_400_000, 3_600_000


def test_retention_by_hand(spark):
    starts = [("a", 0), ("a", DAY - 1), ("a", 2 * DAY), ("b", 5), ("c", DAY), ("c", 2 * DAY), ("d", -1), (None, 7), ("e", None)]
    got = sorted(tuple(r) for r in retention(frame(spark, [session(ip=i, start=s) for i, s in starts])).collect())
    assert got == [(-DAY, 0, 1, 1.0), (0, 0, 2, 1.0), (0, 2, 1, 0.5), (DAY, 0, 1, 1.0), (DAY, 1, 1, 1.0)]


def test_moves_of_a_busy_address(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaaab"), rng.choice((None, 0, 1, 2, 3)), rng.choice((None, *range(600)))) for _ in range(3000)]
    rows += rows[:100]
    want, last = {}, {}
    for ip, start, region in sorted((i, s, r) for i, r, s in rows if r and s is not None):
        if last.get(ip, region) != region:
            want.setdefault((last[ip], region), []).append(ip)
        last[ip] = region
    got = region_moves(frame(spark, [session(ip=i, region=r, start=s) for i, r, s in rows]).repartition(5)).collect()
    assert {(r["from_region"], r["to_region"]): (r["moves"], r["subscribers"]) for r in got} == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_busiest_hour_comes_first(spark):
    rows = [session(region=1, start=s, ul=0, dl=v) for s, v in ((0, 5), (HOUR - 1, 1), (HOUR, 6), (-1, 9), (2 * HOUR, None), (None, 99))] + [session(region=0)]
    got = [tuple(r) for r in ops.region_hours(frame(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, -HOUR, 1, 9, 1), (1, 0, 2, 6, 2), (1, HOUR, 1, 6, 3), (1, 2 * HOUR, 1, None, 4)]


def test_percentiles_are_values_that_occur(spark):
    rng = random.Random(5)
    rows = [("big", rng.randrange(-50, 900)) for _ in range(2000)] + [("big", None), ("one", 7), ("two", 1), ("two", 2), ("none", None), (None, 3)]
    got = percentiles(spark.createDataFrame(rows, "k string, v int"), "k", {"v": F.col("v"), "w": -F.col("v")}, (50, 99)).collect()
    big = sorted(v for k, v in rows[:2000])
    down = [-v for v in reversed(big)]
    want = {"big": (2001, big[999], big[1979], down[999], down[1979]), "one": (1, 7, 7, -7, -7), "two": (2, 1, 2, -2, -1), "none": (1, *[None] * 4), None: (1, 3, 3, -3, -3)}
    assert {r["k"]: tuple(r)[1:] for r in got} == want
