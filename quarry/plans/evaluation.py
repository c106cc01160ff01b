"""Evaluation jobs over ``scored_examples``: one row per example per model with
the fold it was held out in, its true label and the model's score.

Rows without a label or score are dropped and resent copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics
from quarry.operators.ranking import rank_bounded
from quarry.runtime import output_dir, read_table, written


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.dedupe_scored(read_table(spark, data_dir, "scored_examples"))


# DuckDB: the de-duplicated examples ``b`` with their 0/1 prediction.
_BASE = """
WITH b AS (SELECT DISTINCT ON (example_id, model_name) example_id, model_name, fold, label, score,
                  CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred
           FROM scored_examples WHERE label IS NOT NULL AND score IS NOT NULL),
cc AS (SELECT model_name, fold,
              count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn,
              count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp, count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn
       FROM b GROUP BY model_name, fold)
"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, tn, fp, fn per model and fold at the 0.5 threshold."""
    return metrics.confusion_counts(scored(spark, data_dir))


CONFUSION_COUNTS_SQL = _BASE + "SELECT model_name, fold, tp, tn, fp, fn FROM cc"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual class by predicted class per model, pooled over folds, empty cells as 0."""
    return metrics.confusion_matrix(scored(spark, data_dir))


CONFUSION_MATRIX_SQL = _BASE + """
, m AS (SELECT model_name, sum(tp) AS tp, sum(tn) AS tn, sum(fp) AS fp, sum(fn) AS fn FROM cc GROUP BY 1)
SELECT model_name, 0 AS label, 0 AS prediction, CAST(tn AS BIGINT) AS n FROM m
UNION ALL SELECT model_name, 0, 1, CAST(fp AS BIGINT) FROM m
UNION ALL SELECT model_name, 1, 0, CAST(fn AS BIGINT) FROM m
UNION ALL SELECT model_name, 1, 1, CAST(tp AS BIGINT) FROM m
"""


def accuracy_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples, accuracy and error per model and fold."""
    r = metrics.with_ratios(metrics.confusion_counts(scored(spark, data_dir)))
    return r.select("model_name", "fold", "n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"))


ACCURACY_BY_FOLD_SQL = _BASE + f"""
SELECT model_name, fold, tp + tn + fp + fn AS n, {_div('tp + tn', 'tp + tn + fp + fn')} AS accuracy,
       1.0 - {_div('tp + tn', 'tp + tn + fp + fn')} AS error
FROM cc
"""


def precision_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP / (TP + FP) per model and fold; NULL without predicted positives."""
    r = metrics.with_ratios(metrics.confusion_counts(scored(spark, data_dir)))
    return r.select("model_name", "fold", "precision")


PRECISION_BY_FOLD_SQL = _BASE + f"SELECT model_name, fold, {_div('tp', 'tp + fp')} AS precision FROM cc"


def rates_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive and negative rates per model and fold."""
    r = metrics.with_ratios(metrics.confusion_counts(scored(spark, data_dir)))
    return r.select("model_name", "fold", "tpr", "tnr", "fpr", "fnr")


RATES_BY_FOLD_SQL = _BASE + f"""
SELECT model_name, fold, {_div('tp', 'tp + fn')} AS tpr, {_div('tn', 'tn + fp')} AS tnr,
       {_div('fp', 'tn + fp')} AS fpr, {_div('fn', 'tp + fn')} AS fnr
FROM cc
"""


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each actual class per model, pooled over folds."""
    return metrics.class_recall(scored(spark, data_dir))


CLASS_RECALL_SQL = _BASE + """
SELECT model_name, label, count(*) AS n, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS recall
FROM b GROUP BY model_name, label
"""


def metrics_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled metrics per model as 'name: value' lines, also written one file per model."""
    counts = metrics.confusion_counts(scored(spark, data_dir), ["model_name"])
    lines = written(metrics.metric_lines(counts))
    out = output_dir(spark, "metrics_report_lines")
    (lines.repartition("model_name").sortWithinPartitions("model_name", "line_no")
     .select("model_name", "line").write.partitionBy("model_name").mode("errorifexists").text(out))
    return lines


def _fmt6(x: str) -> str:
    return f"coalesce(CAST(CAST(round(CAST({x} AS DECIMAL(38,18)), 6) AS DECIMAL(38,6)) AS VARCHAR), 'null')"


METRICS_REPORT_LINES_SQL = _BASE + f"""
, m AS (SELECT model_name, sum(tp) AS tp, sum(tn) AS tn, sum(fp) AS fp, sum(fn) AS fn FROM cc GROUP BY 1)
SELECT model_name, 1 AS line_no, 'n: ' || CAST(tp + tn + fp + fn AS VARCHAR) AS line FROM m
UNION ALL SELECT model_name, 2, 'accuracy: ' || {_fmt6(_div('tp + tn', 'tp + tn + fp + fn'))} FROM m
UNION ALL SELECT model_name, 3, 'precision: ' || {_fmt6(_div('tp', 'tp + fp'))} FROM m
UNION ALL SELECT model_name, 4, 'tpr: ' || {_fmt6(_div('tp', 'tp + fn'))} FROM m
UNION ALL SELECT model_name, 5, 'tnr: ' || {_fmt6(_div('tn', 'tn + fp'))} FROM m
UNION ALL SELECT model_name, 6, 'fpr: ' || {_fmt6(_div('fp', 'tn + fp'))} FROM m
UNION ALL SELECT model_name, 7, 'fnr: ' || {_fmt6(_div('fn', 'tp + fn'))} FROM m
"""

# DuckDB: cumulative counts per distinct score, highest first.
_THRESHOLDS = _BASE + """
, t AS (SELECT model_name, fold, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM b GROUP BY model_name, fold, score),
c AS (SELECT model_name, fold, threshold, pos, neg,
             sum(pos) OVER (PARTITION BY model_name, fold ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY model_name, fold ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER (PARTITION BY model_name, fold) AS "P", sum(neg) OVER (PARTITION BY model_name, fold) AS "N",
             row_number() OVER (PARTITION BY model_name, fold ORDER BY threshold DESC) AS point
      FROM t)
"""


def _rate_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and F2 at every distinct score per model and fold."""
    th = metrics.thresholds(scored(spark, data_dir))
    return metrics.threshold_metrics(th)


SCORE_THRESHOLDS_SQL = _THRESHOLDS + f"""
, p AS (SELECT model_name, fold, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
               {_div('tp', 'tp + fp')} AS precision, {_rate_sql('tp', '"P"')} AS recall FROM c)
SELECT *, CASE WHEN precision = 0 AND recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
          CASE WHEN precision = 0 AND recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2
FROM p
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per model and fold from (0, 0) through every threshold to (1, 1)."""
    return metrics.roc_points(metrics.thresholds(scored(spark, data_dir)))


ROC_CURVE_SQL = _THRESHOLDS + f"""
SELECT model_name, fold, 0 AS point, 0.0 AS fpr, 0.0 AS tpr FROM c GROUP BY model_name, fold
UNION ALL SELECT model_name, fold, CAST(point AS INTEGER), {_rate_sql('fp', '"N"')}, {_rate_sql('tp', '"P"')} FROM c
UNION ALL SELECT model_name, fold, CAST(max(point) + 1 AS INTEGER), 1.0, 1.0 FROM c GROUP BY model_name, fold
"""


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per model and fold starting at (0, 1)."""
    return metrics.pr_points(metrics.thresholds(scored(spark, data_dir)))


PR_CURVE_SQL = _THRESHOLDS + f"""
SELECT model_name, fold, 0 AS point, 0.0 AS recall, 1.0 AS precision FROM c GROUP BY model_name, fold
UNION ALL SELECT model_name, fold, CAST(point AS INTEGER), {_rate_sql('tp', '"P"')}, {_div('tp', 'tp + fp')} FROM c
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid ROC area of the scores per model and fold, plus each model pooled (fold NULL)."""
    s = scored(spark, data_dir)
    both = s.unionByName(s.withColumn("fold", F.lit(None).cast("int")))
    return metrics.roc_area(metrics.thresholds(both))


_AUC_OVER = """
SELECT model_name, fold,
       CASE WHEN max("N") = 0 THEN 1.0 WHEN max("P") = 0 THEN 0.0
            ELSE CAST(sum(neg * (2 * tp - pos)) AS DOUBLE) / (2.0 * max("P") * max("N")) END AS auc
FROM c GROUP BY model_name, fold
"""

AREA_UNDER_ROC_SQL = _THRESHOLDS.replace(
    "FROM scored_examples WHERE",
    "FROM (SELECT * FROM scored_examples UNION ALL SELECT example_id, model_name, CAST(NULL AS INTEGER), label, score "
    "FROM scored_examples) WHERE",
).replace("DISTINCT ON (example_id, model_name)", "DISTINCT ON (example_id, model_name, fold IS NULL)") + _AUC_OVER


def area_under_roc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the 0/1 predictions per model and fold."""
    counts = metrics.confusion_counts(scored(spark, data_dir))
    return counts.select("model_name", "fold", metrics.hard_auc(counts).alias("auc"))


def _hard_auc_sql(tp="tp", tn="tn", fp="fp", fn="fn") -> str:
    return (f"CASE WHEN {tn} + {fp} = 0 THEN 1.0 WHEN {tp} + {fn} = 0 THEN 0.0 "
            f"ELSE (CAST({tp} AS DOUBLE) / ({tp} + {fn}) + CAST({tn} AS DOUBLE) / ({tn} + {fp})) / 2.0 END")


AREA_UNDER_ROC_HARD_SQL = _BASE + f"SELECT model_name, fold, {_hard_auc_sql()} AS auc FROM cc"


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve from (0, 1), per model and fold."""
    return metrics.pr_area(metrics.thresholds(scored(spark, data_dir)))


AREA_UNDER_PR_SQL = _THRESHOLDS + f"""
SELECT model_name, fold,
       sum({_rate_sql('pos', '"P"')} * (CAST(tp AS DOUBLE) / (tp + fp)
           + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg) END) / 2.0)
         AS pr_area
FROM c GROUP BY model_name, fold
"""


def summarize_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: fold count, pooled counts and ratios, AUC averaged over folds and pooled."""
    per_fold = metrics.confusion_counts(scored(spark, data_dir))
    per_fold = per_fold.withColumn("_auc", metrics.hard_auc(per_fold))
    pooled = per_fold.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_folds"),
        *[F.sum(c).alias(c) for c in ("tp", "tn", "fp", "fn")],
        F.avg("_auc").alias("auc_mean"),
    )
    r = metrics.with_ratios(pooled)
    return r.select(
        "model_name", "n_folds", "n", "tp", "tn", "fp", "fn", "accuracy", "precision",
        "tpr", "tnr", "fpr", "fnr", "auc_mean", metrics.hard_auc(r).alias("auc_pooled"),
    )


SUMMARIZE_FOLDS_SQL = _BASE + f"""
, f AS (SELECT *, {_hard_auc_sql()} AS a FROM cc),
m AS (SELECT model_name, count(*) AS n_folds, CAST(sum(tp) AS BIGINT) AS tp, CAST(sum(tn) AS BIGINT) AS tn,
             CAST(sum(fp) AS BIGINT) AS fp, CAST(sum(fn) AS BIGINT) AS fn, avg(a) AS auc_mean FROM f GROUP BY 1)
SELECT model_name, n_folds, tp + tn + fp + fn AS n, tp, tn, fp, fn,
       {_div('tp + tn', 'tp + tn + fp + fn')} AS accuracy, {_div('tp', 'tp + fp')} AS precision,
       {_div('tp', 'tp + fn')} AS tpr, {_div('tn', 'tn + fp')} AS tnr, {_div('fp', 'tn + fp')} AS fpr,
       {_div('fn', 'tp + fn')} AS fnr, auc_mean, {_hard_auc_sql()} AS auc_pooled
FROM m
"""


def model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All models compared on pooled ROC area, PR area and accuracy, best first."""
    s = scored(spark, data_dir).withColumn("fold", F.lit(None).cast("int"))
    th = metrics.thresholds(s, ["model_name"])
    auc = metrics.roc_area(th, ["model_name"])
    pra = metrics.pr_area(th, ["model_name"])
    counts = metrics.with_ratios(metrics.confusion_counts(s, ["model_name"]))
    board = (counts.select("model_name", "n", (F.col("tp") + F.col("fn")).alias("positives"), "accuracy")
             .join(auc, "model_name").join(pra, "model_name"))
    # One row per model: a small table, ranked in one window.
    ranked = rank_bounded(board, [F.col("auc").desc_nulls_last(), F.col("model_name").asc()])
    return ranked.select("model_name", "n", "positives", "auc", "pr_area", "accuracy", "rank")


MODEL_SCOREBOARD_SQL = _THRESHOLDS.replace("fold, score AS threshold", "NULL AS fold, score AS threshold").replace(
    "GROUP BY model_name, fold, score)", "GROUP BY model_name, score)") + f"""
, au AS ({_AUC_OVER}),
pa AS (SELECT model_name,
              sum({_rate_sql('pos', '"P"')} * (CAST(tp AS DOUBLE) / (tp + fp)
                  + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg) END) / 2.0)
                AS pr_area FROM c GROUP BY model_name),
k AS (SELECT model_name, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
             avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM b GROUP BY 1)
SELECT k.model_name, n, positives, auc, pr_area, accuracy,
       CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, k.model_name) AS INTEGER) AS rank
FROM k JOIN au USING (model_name) JOIN pa USING (model_name)
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against the observed share of positives, per model and tenth of the score range."""
    return metrics.calibration(scored(spark, data_dir))


SCORE_CALIBRATION_SQL = _BASE + """
SELECT model_name, (SELECT CAST(count(*) AS INTEGER) FROM (VALUES (0.1::DOUBLE), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9)) t(x)
                    WHERE score >= x) AS bin, count(*) AS n, avg(score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed
FROM b WHERE score BETWEEN 0 AND 1 GROUP BY ALL
"""


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two logged models compared on the examples both have scored."""
    return metrics.compare_pairs(scored(spark, data_dir))


MODEL_PAIR_COMPARISON_SQL = _BASE + """
, p AS (SELECT x.model_name AS model_a, y.model_name AS model_b, x.pred = x.label AS a, y.pred = y.label AS b
        FROM b x JOIN b y ON x.example_id = y.example_id AND x.model_name < y.model_name),
s AS (SELECT model_a, model_b, count(*) AS n, count(*) FILTER (WHERE a) AS ra, count(*) FILTER (WHERE b) AS rb,
             count(*) FILTER (WHERE a AND NOT b) AS only_a, count(*) FILTER (WHERE b AND NOT a) AS only_b FROM p GROUP BY 1, 2)
SELECT model_a, model_b, n, ra / n AS accuracy_a, rb / n AS accuracy_b, only_a, only_b,
       CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) / sqrt(only_a + only_b) END AS z
FROM s
"""
