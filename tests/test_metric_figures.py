"""Metric formulas pinned to known figures for fixed confusion counts, and the
ROC area checked against a brute-force pairwise count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import metrics

# (tp, tn, fp, fn) and the figures they must give, rounded to six places:
# ROC area of the 0/1 predictions, accuracy, precision, tpr, tnr, fpr, fnr.
RATE_CASES = [
    ((57, 119, 25, 31), (0.737058, 0.758621, 0.695122, 0.647727, 0.826389, 0.173611, 0.352273)),
    ((38, 73, 17, 18), (0.744841, 0.760274, 0.690909, 0.678571, 0.811111, 0.188889, 0.321429)),
    ((17, 34, 8, 9), (0.731685, 0.750000, 0.680000, 0.653846, 0.809524, 0.190476, 0.346154)),
]
# (tp, tn, fp, fn) with ROC area, accuracy and PR area (curve from (0, 1)) of the 0/1 predictions.
PR_CASES = [
    ((65, 122, 11, 40), (0.768170, 0.785714, 0.821189)),
    ((43, 69, 8, 29), (0.746663, 0.751678, 0.817495)),
    ((18, 34, 4, 18), (0.697368, 0.702703, 0.780713)),
]


def expand(spark, tp, tn, fp, fn, one_fold_each=False):
    cells = [(1, 1.0)] * tp + [(0, 0.0)] * tn + [(0, 1.0)] * fp + [(1, 0.0)] * fn
    rows = [(i if one_fold_each else 0, label, score) for i, (label, score) in enumerate(cells)]
    return spark.createDataFrame(rows, "fold int, label int, score double")


@pytest.mark.parametrize("counts,want", RATE_CASES)
def test_rates_and_hard_auc(spark, counts, want):
    c = metrics.with_ratios(metrics.confusion_counts(expand(spark, *counts), ["fold"]))
    r = c.withColumn("auc", metrics.hard_auc(c)).collect()[0]
    got = (r["auc"], r["accuracy"], r["precision"], r["tpr"], r["tnr"], r["fpr"], r["fnr"])
    assert [round(x, 6) for x in got] == list(want)


@pytest.mark.parametrize("counts,want", PR_CASES)
def test_pr_area_from_one(spark, counts, want):
    scored = expand(spark, *counts)
    c = metrics.with_ratios(metrics.confusion_counts(scored, ["fold"]))
    r = c.withColumn("auc", metrics.hard_auc(c)).collect()[0]
    pr = metrics.pr_area(metrics.thresholds(scored, ["fold"]), ["fold"]).collect()[0]["pr_area"]
    assert (round(r["auc"], 6), round(r["accuracy"], 6), round(pr, 6)) == want


def test_one_row_folds_average_to_the_positive_share(spark):
    scored = expand(spark, 197, 360, 64, 93, one_fold_each=True)
    per_fold = metrics.confusion_counts(scored, ["fold"])
    mean = per_fold.select(F.avg(metrics.hard_auc(per_fold))).collect()[0][0]
    pooled = metrics.with_ratios(per_fold.agg(*[F.sum(k).alias(k) for k in ("tp", "tn", "fp", "fn")])).collect()[0]
    assert round(mean, 6) == 0.406162
    got = (pooled["accuracy"], pooled["precision"], pooled["tpr"], pooled["tnr"], pooled["fpr"], pooled["fnr"])
    assert [round(x, 6) for x in got] == [0.780112, 0.754789, 0.679310, 0.849057, 0.150943, 0.320690]


def test_zero_denominators_give_null(spark):
    c = metrics.with_ratios(metrics.confusion_counts(expand(spark, 0, 5, 0, 3), ["fold"])).collect()[0]
    assert c["precision"] is None and c["tpr"] == 0.0 and c["fpr"] == 0.0
    c = metrics.with_ratios(metrics.confusion_counts(expand(spark, 2, 0, 0, 1), ["fold"])).collect()[0]
    assert c["tnr"] is None and c["fpr"] is None and c["precision"] == 1.0


def test_roc_area_is_the_pairwise_win_rate(spark):
    rng = random.Random(7)
    # Made-up scores with many ties, in two groups.
    rows = [(g, rng.random() < 0.4, round(rng.random(), 1)) for g in (0, 1) for _ in range(300)]
    df = spark.createDataFrame([(g, int(y), s) for g, y, s in rows], "fold int, label int, score double")
    got = {r["fold"]: r["auc"] for r in metrics.roc_area(metrics.thresholds(df, ["fold"]), ["fold"]).collect()}
    for g in (0, 1):
        pos = [s for gg, y, s in rows if gg == g and y]
        neg = [s for gg, y, s in rows if gg == g and not y]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got[g] - wins / (len(pos) * len(neg))) < 1e-12


def test_areas_agree_with_the_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(11)
    # Made-up scores with ties.
    rows = [(0, int(rng.random() < 0.45), round(rng.random(), 2)) for _ in range(500)]
    df = spark.createDataFrame(rows, "fold int, label int, score double")
    th = metrics.thresholds(df, ["fold"])
    auc = metrics.roc_area(th, ["fold"]).collect()[0]["auc"]
    pr_first = metrics.pr_area(th, ["fold"], start="first").collect()[0]["pr_area"]
    pr_one = metrics.pr_area(th, ["fold"], start="one").collect()[0]["pr_area"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    labelled = df.withColumn("label", F.col("label").cast("double"))
    assert abs(auc - ev.setMetricName("areaUnderROC").evaluate(labelled)) < 1e-12
    assert abs(pr_first - ev.setMetricName("areaUnderPR").evaluate(labelled)) < 1e-12
    assert pr_one >= pr_first


def test_table_shape(spark):
    from quarry.operators.shape import table_shape

    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, split string")
    assert table_shape(df).collect()[0].asDict() == {"n_rows": 3, "n_cols": 2}
    got = {r["split"]: (r["n_rows"], r["n_cols"]) for r in table_shape(df, ["split"]).collect()}
    assert got == {"a": (2, 1), "b": (1, 1)}


def test_six_decimals_round_half_up(spark):
    df = spark.createDataFrame([(1 / 128,), (2 / 3,), (1.0,), (0.0,)], "x double")
    got = [r[0] for r in df.select(metrics.six_decimals(F.col("x"))).collect()]
    assert got == ["0.007813", "0.666667", "1.000000", "0.000000"]


#: Made-up scores of one model; at 0.5 they give two hits, one false alarm, one miss and one right rejection.
SCORED = [("m", 1, 0.9), ("m", 0, 0.8), ("m", 1, 0.8), ("m", 1, 0.3), ("m", 0, 0.1)]


def test_matrix_and_recall_by_hand(spark):
    df = spark.createDataFrame(SCORED, "model_name string, label int, score double")
    assert sorted(tuple(r) for r in metrics.confusion_matrix(df).collect()) == [("m", 0, 0, 1), ("m", 0, 1, 1), ("m", 1, 0, 1), ("m", 1, 1, 2)]
    assert sorted(tuple(r) for r in metrics.class_recall(df).collect()) == [("m", 0, 2, 0.5), ("m", 1, 3, pytest.approx(2 / 3))]


def test_thresholds_and_curves_by_hand(spark):
    th = metrics.thresholds(spark.createDataFrame(SCORED, "model_name string, label int, score double"), ["model_name"])
    found = metrics.threshold_metrics(th, ["model_name"]).orderBy(F.col("threshold").desc()).collect()
    # threshold, hits, false alarms, precision, recall, F1 and F2, worked out as fractions.
    want = [(0.9, 1, 0, 1, 1 / 3, 1 / 2, 5 / 13), (0.8, 2, 1, 2 / 3, 2 / 3, 2 / 3, 2 / 3), (0.3, 3, 1, 3 / 4, 1, 6 / 7, 15 / 16), (0.1, 3, 2, 3 / 5, 1, 3 / 4, 15 / 17)]
    assert [tuple(r)[1:] for r in found] == [pytest.approx(w) for w in want]
    roc = metrics.roc_points(th, ["model_name"]).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in roc] == [pytest.approx(w) for w in [(0, 0), (0, 1 / 3), (1 / 2, 2 / 3), (1 / 2, 1), (1, 1), (1, 1)]]
    pr = metrics.pr_points(th, ["model_name"]).orderBy("point").collect()
    assert [(r["recall"], r["precision"]) for r in pr] == [pytest.approx(w) for w in [(0, 1), (1 / 3, 1), (2 / 3, 2 / 3), (1, 3 / 4), (1, 3 / 5)]]


def test_metric_files_hold_the_lines_in_order(spark, scratch):
    from quarry.sources import files

    files.write_metric_lines(spark, f"{scratch}/metrics", [("train", 7), ("auc", "0.500000"), ("precision", None)])
    assert [r[0] for r in spark.read.text(f"{scratch}/metrics").collect()] == ["train: 7", "auc: 0.500000", "precision: null"]


def test_scores_fall_in_their_range(spark):
    rows = [("m", 1, 0.3), ("m", 0, 0.7), ("m", 1, 0.29999), ("m", 1, 1.0), ("m", 0, 0.9), ("m", 0, 0.0), ("m", 1, 1.01), ("m", 1, -0.1)]
    got = metrics.calibration(spark.createDataFrame(rows, "model_name string, label int, score double")).collect()
    assert {r["bin"]: (r["n"], r["mean_score"], r["observed"]) for r in got} == {
        0: (1, 0.0, 0.0), 2: (1, 0.29999, 1.0), 3: (1, 0.3, 1.0), 7: (1, 0.7, 0.0), 9: (2, 0.95, 0.5)}


def test_models_compared_on_shared_examples(spark):
    # Made-up scores: c shares one example with a and none with b.
    right = {"a": [1, 1, 1, 0, 1], "b": [1, 0, 0, 1], "c": [0]}
    rows = [(i if m != "c" else 4, m, 1, float(r)) for m, found in right.items() for i, r in enumerate(found)]
    got = metrics.compare_pairs(spark.createDataFrame(rows, "example_id int, model_name string, label int, score double")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == {
        ("a", "b"): (4, 0.75, 0.5, 2, 1, pytest.approx(1 / 3**0.5)), ("a", "c"): (1, 1.0, 0.0, 1, 0, 1.0)}
