"""Classifier jobs: fits, predictions and validation over the two CSV exports.

Admissions examples have label ``admit`` and features f1, f2, f3; passenger
examples have label ``Survived`` and features pclass, sex (+1 male, -1
otherwise) and age.  Logistic models have no intercept and, unless stated,
no penalty.  Splits hash the example id with seed 17.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import to_label
from quarry.operators import metrics, models, validation
from quarry.plans.classifier_inputs import (
    PARSE_ADMISSIONS_SQL,
    admission_lines,
    admissions,
    classify_and_write,
    passenger_lines,
    passengers,
)
from quarry.runtime import output_dir, written
from quarry.sources import csv_lines, files
from quarry.sources.csv_lines import ADMISSION_FEATURES, PASSENGER_FEATURES

SEED = 17
HOLDOUT = (0.7, 0.3)


def _fmt(x) -> str | None:
    return None if x is None else f"{x:.6f}"


def _grouped_metrics(test: DataFrame, group_cols: Sequence[str], prediction: str = "prediction") -> dict:
    """Per group: counts, ratios, ROC area and PR area (from (0, 1)) of the 0/1
    predictions, computed for all groups in the same passes."""
    scored = test.select(*group_cols, F.col("label").cast("int").alias("label"), F.col(prediction).alias("score"))
    counts = metrics.with_ratios(metrics.confusion_counts(scored, group_cols))
    out = {tuple(r[g] for g in group_cols): r.asDict()
           for r in counts.withColumn("auc", metrics.hard_auc(counts)).collect()}
    for r in metrics.pr_area(metrics.thresholds(scored, group_cols), group_cols).collect():
        out[tuple(r[g] for g in group_cols)]["pr_area"] = r["pr_area"]
    return out


def _pooled_metrics(test: DataFrame, prediction: str = "prediction") -> dict:
    """Counts, ratios, ROC area and PR area of 0/1 predictions over all rows."""
    return _grouped_metrics(test.withColumn("_g", F.lit(1)), ["_g"], prediction).get((1,), {})


# --- fits -------------------------------------------------------------------------------


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing on all admissions examples."""
    return models.fit_naive_bayes(admissions(spark, data_dir), ADMISSION_FEATURES)


FIT_NAIVE_BAYES_SQL = """
WITH x AS (SELECT CAST(label AS INTEGER) AS c, f1, f2, f3 FROM ({parse}) px),
cls AS (SELECT * FROM (VALUES (0), (1)) t(c)),
s AS (SELECT cls.c, count(x.c) AS n_c, coalesce(sum(f1), 0) AS s1, coalesce(sum(f2), 0) AS s2, coalesce(sum(f3), 0) AS s3
      FROM cls LEFT JOIN x ON x.c = cls.c GROUP BY cls.c),
p AS (SELECT *, ln((n_c + 1.0) / (sum(n_c) OVER () + 2.0)) AS log_prior, s1 + s2 + s3 AS r FROM s)
SELECT c AS class, 'f1' AS feature, log_prior, ln((s1 + 1.0) / (r + 3.0)) AS log_weight FROM p
UNION ALL SELECT c, 'f2', log_prior, ln((s2 + 1.0) / (r + 3.0)) FROM p
UNION ALL SELECT c, 'f3', log_prior, ln((s3 + 1.0) / (r + 3.0)) FROM p
""".replace("{parse}", PARSE_ADMISSIONS_SQL)


def _weights(spark: SparkSession, df: DataFrame, features: Sequence[str], l2: float = 0.0) -> DataFrame:
    fit = models.fit_logistic(df, features, l2=l2)
    return models.weights_frame(spark, fit)


def fit_logistic_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression without intercept on all passenger examples."""
    return _weights(spark, passengers(spark, data_dir), PASSENGER_FEATURES)


def fit_logistic_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admissions logistic model: no penalty and no intercept."""
    return _weights(spark, admissions(spark, data_dir), ADMISSION_FEATURES)


def fit_logistic_l2(spark: SparkSession, data_dir: str, l2: float = 0.1) -> DataFrame:
    """Ridge-penalised logistic regression without intercept on unscaled admissions features."""
    return _weights(spark, admissions(spark, data_dir), ADMISSION_FEATURES, l2=l2)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A five-tree, depth-four forest on all admissions examples: one row per tree."""
    model = models.fit_random_forest(admissions(spark, data_dir), ADMISSION_FEATURES)
    return models.forest_summary(spark, model)


# --- splits and predictions -------------------------------------------------------------


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions examples assigned to train or test, 70/30, by a seeded hash of the id."""
    return validation.split_rows(admissions(spark, data_dir), weights=HOLDOUT, seed=SEED).select("id", "split")


SPLIT_ROWS_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5('17:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
                THEN 'train' ELSE 'test' END AS split
FROM ({parse}) px
""".replace("{parse}", PARSE_ADMISSIONS_SQL)


def training_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passenger examples except the one with the smallest id, removed by id."""
    df = passengers(spark, data_dir)
    held_out = df.agg(F.min("id").alias("id"))
    return validation.training_complement(df, held_out)


def _passenger_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    df = validation.split_rows(passengers(spark, data_dir), weights=HOLDOUT, seed=SEED)
    fit = models.fit_logistic(df.where(F.col("split") == "train"), PASSENGER_FEATURES)
    return models.logistic_score(df.where(F.col("split") == "test"), fit)


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out passengers scored with the survival probability of a model fitted on the rest."""
    return _passenger_holdout(spark, data_dir).select("id", "label", "score")


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out passengers with predicted survival (score >= 0.5) beside the true label."""
    return _passenger_holdout(spark, data_dir).select("id", "label", "score", to_label("score").alias("prediction"))


def forest_vote_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions test rows predicted by a majority vote of five trees fitted on the train rows."""
    df = validation.split_rows(admissions(spark, data_dir), weights=HOLDOUT, seed=SEED)
    model = models.fit_random_forest(df.where(F.col("split") == "train"), ADMISSION_FEATURES)
    voted = models.forest_votes(model, df.where(F.col("split") == "test"), ADMISSION_FEATURES)
    return voted.select("id", "label", "votes", "prediction")


# --- whole holdout jobs -----------------------------------------------------------------


def naive_bayes_admissions_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, split 70/30, fit naive Bayes on train, predict test, write the metrics file."""
    base = output_dir(spark, "naive_bayes_admissions_holdout")
    csv_lines.admission_quarantine(admission_lines(spark, data_dir)).write.mode("errorifexists") \
        .parquet(f"{base}/quarantine")
    df = validation.split_rows(admissions(spark, data_dir), weights=HOLDOUT, seed=SEED)
    params = models.fit_naive_bayes(df.where(F.col("split") == "train"), ADMISSION_FEATURES).collect()
    pred = models.naive_bayes_prediction(params, ADMISSION_FEATURES)
    out = df.select("id", "split", "label", F.when(F.col("split") == "test", pred).alias("prediction"))
    m = _pooled_metrics(out.where(F.col("split") == "test"))
    sizes = out.groupBy("split").count().collect()
    size = {r["split"]: r["count"] for r in sizes}
    files.write_metric_lines(spark, f"{base}/metrics", [
        ("train", size.get("train", 0)), ("test", size.get("test", 0)), ("seed", SEED),
        ("auc", _fmt(m.get("auc"))), ("accuracy", _fmt(m.get("accuracy"))),
        ("class_0_recall", _fmt(m.get("tnr"))),
    ])
    return out


def random_forest_admissions_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, split 70/30, fit a five-tree forest, vote on test rows, write error and metrics."""
    df = validation.split_rows(admissions(spark, data_dir), weights=HOLDOUT, seed=SEED)
    model = models.fit_random_forest(df.where(F.col("split") == "train"), ADMISSION_FEATURES)
    voted = models.forest_votes(model, df, ADMISSION_FEATURES)
    out = voted.select("id", "split", "label", F.when(F.col("split") == "test", F.col("prediction")).alias("prediction"))
    m = _pooled_metrics(out.where(F.col("split") == "test"))
    size = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    err = None if m.get("accuracy") is None else 1.0 - m["accuracy"]
    files.write_metric_lines(spark, output_dir(spark, "random_forest_admissions_holdout"), [
        ("train", size.get("train", 0)), ("test", size.get("test", 0)), ("seed", SEED),
        ("test_error", _fmt(err)), ("auc", _fmt(m.get("auc"))), ("accuracy", _fmt(m.get("accuracy"))),
        ("precision", _fmt(m.get("precision"))),
    ])
    return out


def logistic_admissions_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, split 70/30, fit unpenalised logistic regression, score test rows, write metrics
    and precision/recall/F-measures by threshold of the 0/1 predictions."""
    df = validation.split_rows(admissions(spark, data_dir), weights=HOLDOUT, seed=SEED)
    fit = models.fit_logistic(df.where(F.col("split") == "train"), ADMISSION_FEATURES)
    scored = models.logistic_score(df, fit)
    is_test = F.col("split") == "test"
    out = scored.select("id", "split", "label", F.when(is_test, F.col("score")).alias("score"),
                        F.when(is_test, to_label("score")).alias("prediction"))
    test = out.where(is_test)
    m = _pooled_metrics(test)
    size = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    base = output_dir(spark, "logistic_admissions_holdout")
    files.write_metric_lines(spark, f"{base}/metrics", [
        ("train", size.get("train", 0)), ("test", size.get("test", 0)), ("seed", SEED),
        ("auc", _fmt(m.get("auc"))), ("accuracy", _fmt(m.get("accuracy"))), ("pr_area", _fmt(m.get("pr_area"))),
    ])
    hard = test.select(F.lit(1).alias("_g"), F.col("label").cast("int").alias("label"), F.col("prediction").alias("score"))
    by_threshold = metrics.threshold_metrics(metrics.thresholds(hard, ["_g"]), ["_g"]).drop("_g")
    by_threshold.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{base}/by_threshold")
    return out


def _holdout_files(spark: SparkSession, job: str, rows: DataFrame, items: Sequence[str]) -> None:
    """One metrics file per test share; all shares are measured in the same passes."""
    m = _grouped_metrics(rows.where(F.col("split") == "test"), ["test_share"])
    sizes: dict = {}
    for r in rows.groupBy("test_share", "split").count().collect():
        sizes.setdefault(r["test_share"], {})[r["split"]] = r["count"]
    base = output_dir(spark, job)
    for share in sorted(sizes):
        got = m.get((share,), {})
        values = {"train": sizes[share].get("train", 0), "test": sizes[share].get("test", 0), "seed": SEED}
        values.update({k: _fmt(got.get(k)) for k in ("auc", "accuracy", "precision", "tpr", "tnr", "fpr", "fnr",
                                                        "pr_area")})
        files.write_metric_lines(spark, f"{base}/share={share:g}", [(k, values[k]) for k in items])


def passenger_repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdouts with test shares 0.33, 0.2 and 0.1, fitted together, one metrics file each."""
    rows = written(validation.holdouts(passengers(spark, data_dir), PASSENGER_FEATURES, (0.33, 0.2, 0.1), SEED))
    _holdout_files(spark, "passenger_repeated_holdout", rows,
                   ["train", "test", "auc", "accuracy", "precision", "tpr", "tnr", "fpr", "fnr"])
    return rows


def passenger_holdout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdouts with test shares 0.33, 0.2, 0.1 and 1/724, with PR-area metrics files."""
    rows = written(validation.holdouts(passengers(spark, data_dir), PASSENGER_FEATURES, (0.33, 0.2, 0.1, 1 / 724), SEED))
    _holdout_files(spark, "passenger_holdout_shares", rows, ["train", "test", "auc", "accuracy", "pr_area"])
    return rows


def passenger_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-fold cross-validation for k = 3, 5, 10 with out-of-fold scores, and a per-k summary."""
    rows = written(validation.k_fold(passengers(spark, data_dir), PASSENGER_FEATURES, (3, 5, 10), SEED))
    counts = metrics.with_ratios(metrics.confusion_counts(
        rows.select("k", F.col("label").cast("int").alias("label"), "score"), ["k"]))
    counts.withColumn("auc", metrics.hard_auc(counts)).coalesce(1).write.mode("errorifexists") \
        .option("header", True).csv(output_dir(spark, "passenger_kfold"))
    return rows


def passenger_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger scored by the model fitted on all others, with pooled metrics written."""
    rows = written(validation.leave_one_out(passengers(spark, data_dir), PASSENGER_FEATURES))
    scored = rows.select(F.col("id").alias("fold"), F.col("label").cast("int").alias("label"), "score")
    per_fold = metrics.confusion_counts(scored, ["fold"])
    per_fold = per_fold.withColumn("_auc", metrics.hard_auc(per_fold))
    pooled = per_fold.agg(*[F.sum(c).alias(c) for c in ("tp", "tn", "fp", "fn")], F.avg("_auc").alias("auc_mean"))
    pooled = metrics.with_ratios(pooled)
    r = pooled.withColumn("auc_pooled", metrics.hard_auc(pooled)).collect()[0]
    files.write_metric_lines(spark, output_dir(spark, "passenger_leave_one_out"), [
        ("n", r["n"]), ("accuracy", _fmt(r["accuracy"])), ("precision", _fmt(r["precision"])),
        ("tpr", _fmt(r["tpr"])), ("tnr", _fmt(r["tnr"])), ("fpr", _fmt(r["fpr"])), ("fnr", _fmt(r["fnr"])),
        ("auc_mean", _fmt(r["auc_mean"])), ("auc_pooled", _fmt(r["auc_pooled"])),
    ])
    return rows


def passenger_leave_one_out_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step leave-one-out scores from a single full fit, for data too large for refits."""
    return validation.leave_one_out_approx(passengers(spark, data_dir), PASSENGER_FEATURES)


# --- saved models, penalties and comparisons ---------------------------------------------


def passenger_scores_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the survival model, save it, and score every valid passenger line with the saved model.

    Lines without an age take the mean age of the fitted ones; invalid lines go to quarantine.
    """
    out = classify_and_write(spark, csv_lines.classify_passengers(passenger_lines(spark, data_dir)), "passenger_scores_all")
    valid = spark.read.parquet(f"{out}/lines").where(F.col("status").isin("example", "missing_age"))
    examples = valid.where(F.col("status") == "example")
    fit = models.fit_logistic(examples, PASSENGER_FEATURES)
    models.save_logistic(spark, fit, f"{out}/model", {"age": examples.agg(F.avg("age")).collect()[0][0]})
    scored = models.score_with_saved(valid, f"{out}/model")
    return scored.select(F.col("line_no").alias("id"), "passenger_id", F.col("age").isNotNull().alias("age_known"), "score")


PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5


def _folded_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return written(admissions(spark, data_dir).withColumn("fold", F.pmod("id", F.lit(FOLDS)).cast("int")))


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out log loss of four ridge penalties of the admissions model, and the weights each gives on all rows."""
    return validation.penalty_search(_folded_admissions(spark, data_dir), ADMISSION_FEATURES, PENALTIES, FOLDS)


def admissions_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three classifiers cross-validated on the same five folds of the admissions, with a file of their pooled metrics."""
    rows = written(validation.compare_classifiers(_folded_admissions(spark, data_dir), ADMISSION_FEATURES, FOLDS))
    counts = metrics.with_ratios(metrics.confusion_counts(rows, ["model"], F.col("prediction")))
    scores = counts.select("model", "accuracy", "precision", metrics.hard_auc(counts).alias("auc"))
    (scores.coalesce(1).sortWithinPartitions(F.col("accuracy").desc(), "model").write.mode("errorifexists")
     .option("header", True).csv(output_dir(spark, "admissions_model_comparison")))
    return rows


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of both logistic models with standard errors, z values and odds ratios with 95 percent limits."""
    rows = []
    for model, df, features in (("admissions", admissions(spark, data_dir), ADMISSION_FEATURES),
                                ("passengers", passengers(spark, data_dir), PASSENGER_FEATURES)):
        fit = models.fit_logistic(df, features)
        rows += [(model, f, float(w), float(e)) for f, w, e in zip(features, fit.single(), fit.std_errors(), strict=True)]
    weight, error = F.col("weight"), F.col("std_error")
    return spark.createDataFrame(rows, "model string, feature string, weight double, std_error double").select(
        "*", (weight / error).alias("z_value"), F.exp(weight).alias("odds_ratio"),
        F.exp(weight - 1.96 * error).alias("odds_low"), F.exp(weight + 1.96 * error).alias("odds_high"),
    )
