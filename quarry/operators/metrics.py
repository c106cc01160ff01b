"""Binary-classification metrics over scored examples.

Input rows carry ``label`` (0/1), ``score`` (probability of class 1) and
grouping columns such as ``model_name`` and ``fold``.  Class 1 is positive
and the decision threshold is 0.5 (a score of exactly 0.5 predicts 1).

Curves and areas never gather a group into one task: scores are first
aggregated to one row per distinct score, then cumulative counts come from
:func:`quarry.operators.ranking.ordered_totals`.  Each trapezoid is computed
from its own row's cumulative and per-score counts, so no ``lag`` is needed.
Ratios with a zero denominator are NULL, never NaN or an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import ratio
from quarry.operators.ranking import ordered_totals

THRESHOLD = 0.5
MODEL_FOLD = ["model_name", "fold"]


def dedupe_scored(scored: DataFrame, key: Sequence[str] = ("example_id", "model_name")) -> DataFrame:
    """Drop rows without label or score and keep one row per example and model."""
    return scored.where(F.col("label").isNotNull() & F.col("score").isNotNull()).dropDuplicates(list(key))


def predicted(score: Column | str = "score", threshold: float = THRESHOLD) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def confusion_counts(scored: DataFrame, group_cols: Sequence[str] = MODEL_FOLD,
                     prediction: Column | None = None) -> DataFrame:
    """tp, tn, fp, fn per group in one aggregate."""
    p = predicted() if prediction is None else prediction
    y = F.col("label")
    return scored.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def with_ratios(counts: DataFrame) -> DataFrame:
    """Accuracy, precision and the four rates from tp/tn/fp/fn columns."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    return counts.select(
        "*",
        n.alias("n"),
        ratio(tp + tn, n).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("tpr"),
        ratio(tn, tn + fp).alias("tnr"),
        ratio(fp, tn + fp).alias("fpr"),
        ratio(fn, tp + fn).alias("fnr"),
    )


def confusion_matrix(scored: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """All four (label, prediction) cells per group, empty cells as n = 0."""
    counts = confusion_counts(scored, group_cols)
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, prediction, n)"
    return counts.select(*group_cols, F.expr(cells)).select(
        *group_cols, F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("bigint")
    )


def class_recall(scored: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group and actual class: examples and the share predicted as that class."""
    return scored.groupBy(*group_cols, F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((predicted() == F.col("label")).cast("double")).alias("recall"),
    )


def hard_auc(counts: DataFrame) -> Column:
    """Trapezoid ROC area of 0/1 predictions from confusion counts:
    (tpr + tnr) / 2 with both classes, 1 with only positives, 0 with only negatives."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    pos, neg = tp + fn, tn + fp
    both = (ratio(tp, pos) + ratio(tn, neg)) / F.lit(2.0)
    return F.when(neg == 0, F.lit(1.0)).when(pos == 0, F.lit(0.0)).otherwise(both)


def per_score(scored: DataFrame, group_cols: Sequence[str], score: Column | str = "score") -> DataFrame:
    """One row per group and distinct score with its positive and negative counts."""
    s = F.col(score) if isinstance(score, str) else score
    y = F.col("label")
    return scored.groupBy(*group_cols, s.cast("double").alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def thresholds(scored: DataFrame, group_cols: Sequence[str] = MODEL_FOLD,
               score: Column | str = "score") -> DataFrame:
    """Cumulative counts at every distinct score, highest first.

    Columns: group columns, ``threshold``, ``pos``/``neg`` at that score,
    ``tp``/``fp`` at or above it, ``P``/``N`` of the group, ``point`` (1-based).
    """
    counts = per_score(scored, group_cols, score)
    cum = ordered_totals(counts, [F.col("threshold").desc()], sums=["pos", "neg"],
                         group_cols=list(group_cols), rank_col="point", totals=True)
    return cum.select(
        *group_cols, "threshold", "pos", "neg",
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
        F.coalesce(F.col("total_pos"), F.lit(0)).alias("P"), F.coalesce(F.col("total_neg"), F.lit(0)).alias("N"),
        "point",
    )


def _rate(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (a curve with no positives or negatives)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def threshold_metrics(th: DataFrame, group_cols: Sequence[str] = MODEL_FOLD) -> DataFrame:
    """Precision, recall, F1 and F2 at each threshold."""
    p = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _rate(F.col("tp"), F.col("P"))

    def f_measure(beta: float) -> Column:
        b2 = beta * beta
        return F.when((F.col("precision") == 0) & (F.col("recall") == 0), F.lit(0.0)).otherwise(
            (1 + b2) * F.col("precision") * F.col("recall") / (b2 * F.col("precision") + F.col("recall"))
        )

    out = th.select(*group_cols, "threshold", "tp", "fp", p.alias("precision"), r.alias("recall"))
    return out.withColumn("f1", f_measure(1.0)).withColumn("f2", f_measure(2.0))


def roc_points(th: DataFrame, group_cols: Sequence[str] = MODEL_FOLD) -> DataFrame:
    """(0, 0), one point per threshold, then (1, 1)."""
    inner = th.select(*group_cols, "point", _rate(F.col("fp"), F.col("N")).alias("fpr"),
                      _rate(F.col("tp"), F.col("P")).alias("tpr"))
    ends = th.groupBy(*group_cols).agg(F.max("point").alias("_k"))
    start = ends.select(*group_cols, F.lit(0).alias("point"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    close = ends.select(*group_cols, (F.col("_k") + 1).cast("int").alias("point"), F.lit(1.0).alias("fpr"),
                        F.lit(1.0).alias("tpr"))
    return start.unionByName(inner).unionByName(close)


def pr_points(th: DataFrame, group_cols: Sequence[str] = MODEL_FOLD, start: str = "one") -> DataFrame:
    """A starting point at recall 0, then one point per threshold.

    ``start='one'`` starts at precision 1; ``start='first'`` starts at the
    precision of the highest threshold, as Spark's own evaluator does.
    """
    inner = th.select(*group_cols, "point", _rate(F.col("tp"), F.col("P")).alias("recall"),
                      ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))
    if start == "one":
        first = th.select(*group_cols).distinct().select(
            *group_cols, F.lit(0).alias("point"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    elif start == "first":
        first = inner.where(F.col("point") == 1).select(
            *group_cols, F.lit(0).alias("point"), F.lit(0.0).alias("recall"), "precision")
    else:
        raise ValueError("start must be 'one' or 'first'")
    return first.unionByName(inner)


def roc_area(th: DataFrame, group_cols: Sequence[str] = MODEL_FOLD) -> DataFrame:
    """Trapezoid area under the ROC curve per group.

    With both classes present every step from the previous threshold adds
    neg * (2 tp - pos) / (2 P N), summed in exact integers before one
    division; with only positives the closing segment gives 1, with only
    negatives the area is 0.
    """
    step = F.col("neg").cast("decimal(38,0)") * (2 * F.col("tp") - F.col("pos")).cast("decimal(38,0)")
    agg = th.groupBy(*group_cols).agg(
        F.sum(step).alias("_num"), F.max("P").alias("_P"), F.max("N").alias("_N")
    )
    both = F.col("_num").cast("double") / (2.0 * F.col("_P").cast("double") * F.col("_N").cast("double"))
    auc = F.when(F.col("_N") == 0, F.lit(1.0)).when(F.col("_P") == 0, F.lit(0.0)).otherwise(both)
    return agg.select(*group_cols, auc.alias("auc"))


def pr_area(th: DataFrame, group_cols: Sequence[str] = MODEL_FOLD, start: str = "one") -> DataFrame:
    """Trapezoid area under the PR curve per group, starting at (0, 1) or, with
    ``start='first'``, at (0, precision of the highest threshold)."""
    if start not in ("one", "first"):
        raise ValueError("start must be 'one' or 'first'")
    prev_tp = F.col("tp") - F.col("pos")
    prev_n = prev_tp + F.col("fp") - F.col("neg")
    prec = F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")
    opening = F.lit(1.0) if start == "one" else prec
    prev_prec = F.when(prev_n == 0, opening).otherwise(prev_tp.cast("double") / prev_n.cast("double"))
    width = _rate(F.col("pos"), F.col("P"))
    return th.groupBy(*group_cols).agg(F.sum(width * (prec + prev_prec) / 2.0).alias("pr_area"))


def six_decimals(x: Column) -> Column:
    """Text of x rounded half-up to six decimals, exactly six digits after the point."""
    return F.round(x.cast("decimal(38,18)"), 6).cast("decimal(38,6)").cast("string")


def metric_lines(counts: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Seven 'name: value' lines per group from summed confusion counts."""
    r = with_ratios(counts)

    def fmt(c: str) -> Column:
        return F.coalesce(six_decimals(F.col(c)), F.lit("null"))

    items = [
        ("n", F.col("n").cast("string")),
        ("accuracy", fmt("accuracy")),
        ("precision", fmt("precision")),
        ("tpr", fmt("tpr")),
        ("tnr", fmt("tnr")),
        ("fpr", fmt("fpr")),
        ("fnr", fmt("fnr")),
    ]
    arr = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), F.concat(F.lit(f"{name}: "), v).alias("line"))
                    for i, (name, v) in enumerate(items)])
    return r.select(*group_cols, F.inline(arr))


def calibration(scored: DataFrame, group: str = "model_name", bins: int = 10) -> DataFrame:
    """Mean score beside the share of positives, per ``group`` and score range.

    Range b runs from b/bins (included) to (b + 1)/bins (excluded), the last
    one to 1; scores outside 0 to 1 are left out.  Scores are held against the
    limits themselves, as a product like 0.29 * 100 can fall short of its range.
    """
    score = F.col("score")
    place = sum(((score >= F.lit(b / bins)).cast("int") for b in range(1, bins)), F.lit(0))
    return scored.where(score.between(0, 1)).groupBy(group, place.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg((F.col("label") == 1).cast("int")).alias("observed")
    )


def compare_pairs(scored: DataFrame, group: str = "model_name", example: str = "example_id") -> DataFrame:
    """Every two models on the examples both have scored.

    An example is first written as the list of its models and whether each was
    right.  There are few different lists, so models are paired within those and
    not within examples.  ``z`` is the difference in standard errors (McNemar),
    NULL if the models are right and wrong together.
    """
    right = F.struct(F.col(group).alias("model"), (predicted() == F.col("label")).alias("right"))
    lists = scored.groupBy(example).agg(F.sort_array(F.collect_list(right)).alias("models")).groupBy("models").agg(F.count(F.lit(1)).alias("n"))
    first = lists.select("n", "models", F.explode("models").alias("a"))
    pairs = first.select("n", "a", F.explode("models").alias("b")).where("a.model < b.model")
    n, a, b = F.col("n"), F.col("a.right"), F.col("b.right")
    sums = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.sum("n").alias("n"), F.sum(F.when(a, n).otherwise(0)).alias("_a"), F.sum(F.when(b, n).otherwise(0)).alias("_b"),
        F.sum(F.when(a & ~b, n).otherwise(0)).alias("only_a"), F.sum(F.when(b & ~a, n).otherwise(0)).alias("only_b"),
    )
    z = F.try_divide((F.col("only_a") - F.col("only_b")).cast("double"), F.sqrt(F.col("only_a") + F.col("only_b")))
    return sums.select("model_a", "model_b", "n", ratio("_a", "n").alias("accuracy_a"), ratio("_b", "n").alias("accuracy_b"), "only_a", "only_b", z.alias("z"))
