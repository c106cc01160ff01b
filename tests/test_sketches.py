"""Bounded-memory estimates checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import sketches, words
from quarry.plans import sessions, text
from quarry.runtime import read_table


def test_region_users_approx_within_five_percent(spark, sf001):
    exact = {r["region"]: r for r in sessions.region_users(spark, sf001).collect()}
    approx = {r["region"]: r for r in sessions.region_users_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for region, e in exact.items():
        a = approx[region]
        for got, want in ((a["users_est"], e["users"]), (a["ports_est"], e["ports"])):
            if want <= 100:
                assert got == want
            else:
                assert abs(got - want) <= 0.05 * want


def _check_hitters(found: dict, exact: dict, total: float, share: float, low: float, rel: float):
    for key, value in exact.items():
        if value >= share * total:
            assert key in found, key
    for key, est in found.items():
        assert exact[key] >= low * total
        assert abs(est - exact[key]) <= rel * exact[key]


def test_domain_heavy_hitters_within_bounds(spark, odd_dir):
    rows = sessions.domain_traffic_heavy_hitters(spark, odd_dir).collect()
    found = {r["domain_name"]: r["traffic_est"] for r in rows}
    report = sessions.domain_traffic(spark, odd_dir).collect()
    exact = {r["domain_name"]: r["traffic"] or 0 for r in report}
    _check_hitters(found, exact, sum(exact.values()), 0.01, 0.009, 0.01)


def test_word_heavy_hitters_within_bounds(spark, sf001):
    found = {r["word"]: r["count_est"] for r in text.word_heavy_hitters_approx(spark, sf001).collect()}
    exact = {r["word"]: r["count"] for r in text.word_count(spark, sf001).collect()}
    _check_hitters(found, exact, sum(exact.values()), 0.001, 0.0009, 0.01)


def test_summary_reduction_keeps_the_guarantee(spark, sf001):
    """With few counters the summaries must shed keys, and the bound still holds."""
    tokens = words.words(read_table(spark, sf001, "corpus_lines")).repartition(4)
    k = 50
    hits = sketches.heavy_hitters(tokens, F.col("word"), F.lit(1.0), 0.05, k).collect()
    exact = {r["word"]: r["count"] for r in text.word_count(spark, sf001).collect()}
    total = sum(exact.values())
    slack = total / (k + 1)
    found = {r["key"]: r["estimate"] for r in hits}
    for word, n in exact.items():
        if n >= 0.05 * total:
            assert word in found
    for word, est in found.items():
        assert abs(est - exact[word]) <= slack / 2 + 1e-9
