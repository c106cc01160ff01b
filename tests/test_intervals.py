"""Open sessions over time, on made-up rows and against a plain count per moment."""

from __future__ import annotations

import random

from quarry.operators import intervals
from quarry.operators.intervals import HOUR, online_time, peak_open

SCHEMA = "region int, start_time bigint, end_time bigint"


def test_peak_by_hand(spark):
    rows = [
        (1, 0, 10), (1, 5, 15), (1, 10, 20), (1, 12, 13),  # 10 ends one and starts one: never three before 12
        (2, 3, 4), (2, 4, 5), (2, 3, 4),  # copies count, touching sessions don't overlap
        (3, 9, 9), (3, 9, 2), (3, None, 5), (3, 5, None), (4, -5, 1),
    ]
    got = {r["region"]: (r["peak_sessions"], r["peak_start"]) for r in peak_open(spark.createDataFrame(rows, SCHEMA), "region").collect()}
    assert got == {1: (3, 12), 2: (2, 3), 4: (1, -5)}


def test_one_busy_key_over_many_tasks(spark):
    rng = random.Random(4)
    rows = [(1 if rng.random() < 0.8 else rng.randrange(2, 5), s, s + rng.choice((0, 1, 3, 40))) for s in rng.choices(range(3000), k=4000)]
    rows += [(1, 100, 2500)] + rows[:50]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    open_at = {}
    for region, start, end in rows:
        for moment in range(start, end):
            open_at[region, moment] = open_at.get((region, moment), 0) + 1
    want = {k: sorted((-n, m) for (r, m), n in open_at.items() if r == k) for k in range(1, 5)}
    peaks = {r["region"]: (-r["peak_sessions"], r["peak_start"]) for r in peak_open(table, "region").collect()}
    assert peaks == {k: v[0] for k, v in want.items()}
    online = {r["region"]: r["online_time"] for r in online_time(table, "region").collect()}
    assert online == {k: len(v) for k, v in want.items()}


def test_peaks_over_many_hours(spark, monkeypatch):
    rng = random.Random(7)
    unit = HOUR // 50  # starts and ends fall on both sides of full hours, and before time 0
    rows = [(rng.choice((1, 1, 2, None)), s * unit, (s + rng.choice((0, 1, 4, 300))) * unit) for s in rng.choices(range(-500, 500), k=1500)]
    rows += rows[:40] + [(3, -2 * HOUR, 90 * HOUR), (3, 50 * HOUR, 50 * HOUR + 1), (4, 2**63 - 9, 2**63 - 1), (4, -(2**63) + 1, -(2**63) + 2)]
    ordered, ordered_totals = [], intervals.ordered_totals

    def counted(df, *args, **kwargs):
        ordered.append(df.count())
        return ordered_totals(df, *args, **kwargs)

    monkeypatch.setattr(intervals, "ordered_totals", counted)
    got = {r["region"]: (r["peak_sessions"], r["peak_start"]) for r in peak_open(spark.createDataFrame(rows, SCHEMA), "region").collect()}

    want = {}
    for region in {r[0] for r in rows}:
        own = [(s, e) for r, s, e in rows if r == region and e > s]
        want[region] = min((-sum(s <= at < e for s, e in own), at) for at, _ in own)
    assert got == {k: (-n, at) for k, (n, at) in want.items()}
    # Only hours are put in order over all tasks, not each start and end.
    moments = {(r, t) for r, s, e in rows if e > s for t in (s, e)}
    assert ordered[0] <= len({(r, t // HOUR) for r, t in moments}) < len(moments) / 2
