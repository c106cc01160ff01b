"""Binary classifiers: multinomial naive Bayes, logistic regression, random forest.

* Naive Bayes is closed form: one grouped aggregate gives the class counts
  and per-class feature sums; the six parameters come back to the driver and
  prediction is a column expression.
* Logistic regression is fitted by Newton's method (iteratively re-weighted
  least squares).  Each step is one distributed aggregate of the gradient
  and Hessian, grouped by a model key, so many models (k-fold, several
  holdout shares) are fitted together in the same passes over the data.
  Only d + d(d+1)/2 sums per model reach the driver, where the d x d systems
  are solved.  It converges to the exact maximiser, detects separation and
  rank deficiency, and supports an L2 penalty.
* The random forest is ``pyspark.ml``'s; predictions can be a majority vote
  of the trees (each tree one vote) or the library's averaged probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --- naive Bayes -------------------------------------------------------------------


def fit_naive_bayes(df: DataFrame, features: Sequence[str], label: str = "label",
                    classes: Sequence[int] = (0, 1), smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes parameters, one row per class and feature.

    log_prior = ln((n_c + s) / (n + C s)); log_weight = ln((S_cj + s) / (sum_j S_cj + d s)),
    where S_cj is the sum of feature j over class c.  Classes without rows
    still get a row (from smoothing alone).
    """
    spark = df.sparkSession
    d = len(features)
    c_count = len(classes)
    sums = df.groupBy(F.col(label).cast("int").alias("class")).agg(
        F.count(F.lit(1)).alias("n_c"), *[F.sum(F.col(f)).alias(f"s_{f}") for f in features]
    )
    all_classes = spark.createDataFrame([(int(c),) for c in classes], "class int")
    # The class list is tiny and fixed; the aggregate has one row per class.
    full = all_classes.join(sums, "class", "left").na.fill(0, ["n_c", *[f"s_{f}" for f in features]])
    n_total = F.sum("n_c").over(Window.partitionBy())
    row_total = sum((F.col(f"s_{f}") for f in features), F.lit(0.0))
    lp = F.log((F.col("n_c") + smoothing) / (n_total + c_count * smoothing))
    stack = ", ".join(f"'{f}', ln((s_{f} + {smoothing}) / (_row + {d} * {smoothing}))" for f in features)
    return full.select("class", lp.alias("log_prior"), row_total.alias("_row"),
                       *[f"s_{f}" for f in features]).select(
        "class", F.expr(f"stack({d}, {stack}) as (feature, log_weight)"), "log_prior"
    ).select("class", "feature", "log_prior", "log_weight")


def naive_bayes_by_fold(df: DataFrame, features: Sequence[str], fold: str = "fold", label: str = "label",
                        smoothing: float = 1.0) -> DataFrame:
    """Out-of-fold predictions: each row by the naive Bayes model of the other folds, as ``prediction``.

    The class counts and feature sums of every fold come from one aggregate and
    add up to the models of all folds.  Labels are 0 and 1; a tie gives 0.
    """
    sums = {"n": F.lit(1.0)} | {f: F.col(f) for f in features}
    per_fold = df.groupBy(fold).agg(*[
        F.coalesce(F.sum(F.when(F.col(label) == c, value)), F.lit(0.0)).alias(f"_{name}_{c}") for name, value in sums.items() for c in (0, 1)
    ])
    # One row per fold: a handful, so a window over all of them is small.
    others = Window.partitionBy()
    rest = {c: F.sum(c).over(others) - F.col(c) for c in per_fold.columns if c != fold}
    n = rest["_n_0"] + rest["_n_1"]

    def log_odds(name: str) -> Column:
        weight = [F.log((rest[f"_{name}_{c}"] + smoothing) / (sum((rest[f"_{f}_{c}"] for f in features), F.lit(0.0)) + len(features) * smoothing)) for c in (0, 1)]
        return weight[1] - weight[0]

    prior = F.log((rest["_n_1"] + smoothing) / (n + 2 * smoothing)) - F.log((rest["_n_0"] + smoothing) / (n + 2 * smoothing))
    model = per_fold.select(F.col(fold).alias("_fold"), prior.alias("_prior"), *[log_odds(f).alias(f"_odds_{f}") for f in features])
    score = sum((F.col(f) * F.col(f"_odds_{f}") for f in features), F.col("_prior"))
    joined = df.join(model, df[fold].eqNullSafe(model["_fold"]))
    return joined.select(*df.columns, F.when(score > 0, 1.0).otherwise(0.0).alias("prediction"))


def naive_bayes_prediction(params: Sequence, features: Sequence[str]) -> Column:
    """Prediction column from collected parameter rows (class, feature, log_prior,
    log_weight): the class with the larger joint log likelihood, ties to 0."""
    prior: dict[int, float] = {}
    weight: dict[tuple[int, str], float] = {}
    for r in params:
        prior[int(r["class"])] = float(r["log_prior"])
        weight[(int(r["class"]), r["feature"])] = float(r["log_weight"])

    def score(c: int) -> Column:
        expr = F.lit(prior[c])
        for f in features:
            expr = expr + F.col(f) * F.lit(weight[(c, f)])
        return expr

    return F.when(score(1) > score(0), F.lit(1.0)).otherwise(F.lit(0.0))


# --- logistic regression -----------------------------------------------------------


class FitError(RuntimeError):
    """The likelihood has no unique maximum (separable classes or rank-deficient features)."""


@dataclass
class LogisticFit:
    """Weights per model key (a tuple of group values; ``()`` for a single model).

    ``hessians`` holds the mean loss's second derivatives at the weights, and
    ``rows`` how many rows (their summed weight) each model was fitted on.
    """

    features: list[str]
    group_cols: list[str]
    weights: dict[tuple, np.ndarray]
    iterations: int = 0
    hessians: dict[tuple, np.ndarray] = field(default_factory=dict)
    rows: dict[tuple, float] = field(default_factory=dict)

    def single(self) -> np.ndarray:
        return self.weights[()]

    def std_errors(self, key: tuple = ()) -> np.ndarray:
        """Standard errors of an unpenalised model's weights, from the inverse of the summed Hessian."""
        return np.sqrt(np.diag(np.linalg.inv(self.hessians[key] * self.rows[key])))

    def to_frame(self, spark) -> DataFrame:
        """One row per model key and feature with its weight."""
        rows = [(*key, f, float(w[i])) for key, w in self.weights.items() for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, [*self.group_cols, "feature", "weight"])


def _sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def _softplus(eta: Column) -> Column:
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def _coef_frame(spark, group_cols, group_types, features, weights: dict[tuple, np.ndarray]) -> DataFrame:
    fields = [T.StructField(g, group_types[g], True) for g in group_cols]
    fields += [T.StructField(f"_w_{f}", T.DoubleType(), False) for f in features]
    rows = [(*key, *[float(x) for x in w]) for key, w in weights.items()]
    return spark.createDataFrame(rows, T.StructType(fields))


BROADCAST_MODELS = 100_000  # coefficient tables up to this many models are broadcast


def _with_coefs(df: DataFrame, coefs: DataFrame, group_cols: Sequence[str], n_models: int) -> DataFrame:
    right = F.broadcast(coefs) if n_models <= BROADCAST_MODELS else coefs
    cond = None
    for g in group_cols:
        c = df[g].eqNullSafe(right[g])
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "inner")
    for g in group_cols:
        joined = joined.drop(right[g])
    return joined


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
    l2: float = 0.0,
    l2_col: str | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> LogisticFit:
    """Fit logistic regression without intercept for every model key.

    Minimises (1/n) sum w_i [softplus(x_i . b) - y_i x_i . b] + (l2 / 2) |b|^2
    per group, by damped Newton steps.  ``weight_col`` gives row weights
    (a weight of 0 removes a row).  ``l2_col`` names a group column that holds
    each model's own penalty, so all candidates are fitted in the same passes.  Raises :class:`FitError` when a group's
    maximum does not exist.
    """
    features = list(features)
    user_groups = list(group_cols)
    # A single model is keyed by a constant, so every Newton step runs the same
    # plan with a new coefficient table (no weights baked into generated code).
    group_cols = user_groups or ["_model"]
    d = len(features)
    spark = df.sparkSession
    source = df if user_groups else df.withColumn("_model", F.lit(0))
    data = source.select(*group_cols, *[F.col(f).cast("double").alias(f) for f in features],
                         F.col(label).cast("double").alias("_y"),
                         (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("_wt"))
    # Equal rows act as one with their summed weight, so steps run over distinct patterns.
    data = data.groupBy(*group_cols, *features, "_y").agg(F.sum("_wt").alias("_wt")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        group_types = {g: data.schema[g].dataType for g in group_cols}
        if user_groups:
            keys = [tuple(r) for r in data.select(*group_cols).distinct().collect()]
        else:
            keys = [(0,)]
        weights = {k: np.zeros(d) for k in keys}
        prev_obj: dict[tuple, float] = {}
        prev_w: dict[tuple, np.ndarray] = {}
        active = set(keys)
        hessians: dict[tuple, np.ndarray] = {}
        n_rows: dict[tuple, float] = {}
        penalties = {k: float(k[group_cols.index(l2_col)]) if l2_col else l2 for k in keys}
        it = 0
        pairs = [(j, k) for j in range(d) for k in range(j, d)]
        while active:
            it += 1
            if it > max_iter:
                raise FitError(
                    f"logistic regression did not converge in {max_iter} Newton steps for "
                    f"{len(active)} model(s); the classes may be separable"
                )
            current = {k: weights[k] for k in active}
            coefs = _coef_frame(spark, group_cols, group_types, features, current)
            rows = _with_coefs(data, coefs, group_cols, len(current))
            wcols = [F.col(f"_w_{f}") for f in features]
            eta = sum((F.col(f) * w for f, w in zip(features, wcols)), F.lit(0.0))
            rows = rows.select(*group_cols, *features, "_y", "_wt", eta.alias("_eta"))
            p = _sigmoid(F.col("_eta"))
            r = p * (F.lit(1.0) - p)
            aggs = [F.sum("_wt").alias("_n"),
                    F.sum(F.col("_wt") * (_softplus(F.col("_eta")) - F.col("_y") * F.col("_eta"))).alias("_loss")]
            aggs += [F.sum(F.col("_wt") * (F.col("_y") - p) * F.col(f)).alias(f"_g{j}") for j, f in enumerate(features)]
            aggs += [F.sum(F.col("_wt") * r * F.col(features[j]) * F.col(features[k])).alias(f"_h{j}_{k}")
                     for j, k in pairs]
            sums = rows.groupBy(*group_cols).agg(*aggs).collect()
            for row in sums:
                key = tuple(row[g] for g in group_cols)
                if key not in active:
                    continue
                w, penalty = weights[key], penalties[key]
                n_rows[key] = n = float(row["_n"] or 0.0)
                if n <= 0:
                    raise FitError(f"model {key} has no training rows")
                obj = float(row["_loss"]) / n + 0.5 * penalty * float(w @ w)
                if key in prev_obj and obj > prev_obj[key] + 1e-12 * (1 + abs(prev_obj[key])):
                    # The last step overshot: go half way back and re-evaluate.
                    weights[key] = 0.5 * (prev_w[key] + w)
                    continue
                g = np.array([float(row[f"_g{j}"]) for j in range(d)]) / n - penalty * w
                h = np.zeros((d, d))
                for j, k in pairs:
                    h[j, k] = h[k, j] = float(row[f"_h{j}_{k}"]) / n
                h += penalty * np.eye(d)
                if not np.all(np.isfinite(h)) or np.linalg.cond(h) > 1e13:
                    raise FitError(
                        f"features are rank-deficient or the classes are separable for model {key}; "
                        "the likelihood has no unique maximum"
                    )
                step = np.linalg.solve(h, g)
                prev_obj[key], prev_w[key] = obj, w.copy()
                new = w + step
                if np.max(np.abs(new)) > 1e8:
                    raise FitError(f"weights diverge for model {key}; the classes are separable")
                weights[key] = new
                hessians[key] = h
                if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(new))):
                    active.discard(key)
        if not user_groups:
            weights = {(): weights[(0,)]}
            hessians, n_rows = ({(): v for v in found.values()} for found in (hessians, n_rows))
        return LogisticFit(features, user_groups, weights, it, hessians, n_rows)
    finally:
        data.unpersist()


def _with_score(df: DataFrame, eta: Column, score_col: str, loss_col: str | None, label: str) -> DataFrame:
    added = {score_col: _sigmoid(eta)}
    if loss_col:
        added[loss_col] = _softplus(eta) - F.col(label) * eta
    return df.withColumns(added)


def logistic_score(df: DataFrame, fit: LogisticFit, score_col: str = "score",
                   key_cols: Sequence[str] | None = None, loss_col: str | None = None,
                   label: str = "label") -> DataFrame:
    """Add the probability of class 1.  With grouped models, rows are matched to
    their model by ``key_cols`` (default: the fit's group columns).  ``loss_col``
    adds each row's log loss."""
    features = fit.features
    if not fit.group_cols:
        w = fit.single()
        eta = sum((F.col(f) * F.lit(float(w[i])) for i, f in enumerate(features)), F.lit(0.0))
        return _with_score(df, eta, score_col, loss_col, label)
    keys = list(key_cols or fit.group_cols)
    spark = df.sparkSession
    types = {g: df.schema[k].dataType for g, k in zip(fit.group_cols, keys)}
    coefs = _coef_frame(spark, fit.group_cols, types, features, fit.weights)
    coefs = coefs.select(*[F.col(g).alias(f"_key_{i}") for i, g in enumerate(fit.group_cols)],
                         *[F.col(f"_w_{f}") for f in features])
    right = F.broadcast(coefs) if len(fit.weights) <= BROADCAST_MODELS else coefs
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(right[f"_key_{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    eta = sum((F.col(f) * F.col(f"_w_{f}") for f in features), F.lit(0.0))
    out = _with_score(joined, eta, score_col, loss_col, label)
    return out.drop(*[f"_key_{i}" for i in range(len(keys))], *[f"_w_{f}" for f in features])


def weights_frame(spark, fit: LogisticFit) -> DataFrame:
    """(feature, weight) rows of a single-model fit."""
    w = fit.single()
    return spark.createDataFrame([(f, float(w[i])) for i, f in enumerate(fit.features)],
                                 "feature string, weight double")


def save_logistic(spark, fit: LogisticFit, path: str, fills: dict[str, float] | None = None) -> None:
    """Write a single model to a new folder: feature, its place, weight, and the value for a missing one."""
    w, fills = fit.single(), fills or {}
    rows = [(i, f, float(w[i]), fills.get(f)) for i, f in enumerate(fit.features)]
    spark.createDataFrame(rows, "place int, feature string, weight double, fill double").coalesce(1).write.mode("errorifexists").parquet(path)


def score_with_saved(df: DataFrame, path: str, score_col: str = "score") -> DataFrame:
    """Add the probability of class 1 by a model from :func:`save_logistic`; missing features take their saved fill."""
    saved = df.sparkSession.read.parquet(path).orderBy("place").collect()
    fit = LogisticFit([f"_x{r.place}" for r in saved], [], {(): np.array([r.weight for r in saved])})
    filled = df.withColumns({f"_x{r.place}": F.coalesce(F.col(r.feature), F.lit(r.fill)) for r in saved})
    return logistic_score(filled, fit, score_col).drop(*fit.features)


# --- random forest -------------------------------------------------------------------


def fit_random_forest(df: DataFrame, features: Sequence[str], label: str = "label", num_trees: int = 5,
                      max_depth: int = 4, max_bins: int = 32, seed: int = 12345):
    """Two-class forest with continuous features (gini, 'auto' feature subsets)."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    rf = RandomForestClassifier(featuresCol="_features", labelCol=label, numTrees=num_trees,
                                maxDepth=max_depth, maxBins=max_bins, impurity="gini",
                                featureSubsetStrategy="auto", seed=seed)
    return rf.fit(assembled)


def forest_votes(model, df: DataFrame, features: Sequence[str], vote: str = "majority") -> DataFrame:
    """Add ``votes`` (trees predicting 1) and ``prediction``.

    With ``vote='majority'`` each tree is applied as its own model and has one
    equal vote; a tie (even tree count) predicts 0.  With ``vote='soft'`` the
    prediction is the forest's own, from the averaged class probabilities.
    """
    if vote not in ("majority", "soft"):
        raise ValueError("vote must be 'majority' or 'soft'")
    from pyspark.ml.feature import VectorAssembler

    out = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    tree_cols = []
    for i, tree in enumerate(model.trees):
        tree = tree.copy()
        tree.setFeaturesCol("_features")
        tree.setPredictionCol(f"_tree_{i}")
        tree.setRawPredictionCol(f"_raw_{i}")
        tree.setProbabilityCol(f"_prob_{i}")
        out = tree.transform(out).drop(f"_raw_{i}", f"_prob_{i}")
        tree_cols.append(f"_tree_{i}")
    votes = sum((F.col(c) for c in tree_cols), F.lit(0.0)).cast("int")
    n = len(tree_cols)
    out = out.withColumn("votes", votes)
    if vote == "soft":
        out = (model.copy().setFeaturesCol("_features").setPredictionCol("_soft")
               .setRawPredictionCol("_soft_raw").setProbabilityCol("_soft_prob").transform(out))
        out = out.withColumn("prediction", F.col("_soft")).drop("_soft", "_soft_raw", "_soft_prob")
    else:
        out = out.withColumn("prediction", F.when(F.col("votes") * 2 > n, F.lit(1.0)).otherwise(F.lit(0.0)))
    return out.drop("_features", *tree_cols)


def forest_summary(spark, model) -> DataFrame:
    """One row per tree: its depth and node count."""
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int")

