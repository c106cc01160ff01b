"""Splitting and validation for the logistic models.

Splits hash each row id with a seed (``hash_uniform``), so a row's split
depends only on its id and the seed, never on order or partitioning.

Several holdouts or all k folds are fitted at once: counts of equal rows are
replicated once per model they train (a narrow ``explode`` over a constant-size
list) and :func:`quarry.operators.models.fit_logistic` fits every model key in the
same aggregation passes.

Leave-one-out is done per distinct (features, label) pattern: equal rows give
equal folds, so there are as many models as patterns, not rows.

* ``leave_one_out`` refits without a row wherever leaving it out moves the
  model noticeably: all those refits take their Newton steps together, each
  step one pass over the patterns.  The squared moves of all rows add up to
  about the number of features, so few rows of a large table need a refit.
  For the others the full-data gradient, expanded to fifth order around the
  full fit, gives the same weights to rounding; the expansion's moments come
  from one aggregate and are solved per pattern in ``mapInPandas``.
* ``leave_one_out_approx`` is the one-step (Pregibon) update from the full
  fit: a single projection with the inverse Hessian.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import hash_uniform, to_label
from quarry.operators.models import (
    FitError,
    LogisticFit,
    fit_logistic,
    fit_random_forest,
    forest_votes,
    logistic_score,
    naive_bayes_by_fold,
)
from quarry.runtime import checkpoint


def split_rows(df: DataFrame, id_col: str | Sequence[str] = "id", weights: Sequence[float] = (0.7, 0.3),
               seed: int = 17, names: Sequence[str] = ("train", "test"), split_col: str = "split") -> DataFrame:
    """Assign each row to one of ``names`` with probabilities ``weights`` by hashing
    its identity (one column, or a list of columns that together identify a row)."""
    total = float(sum(weights))
    u = hash_uniform(id_col, seed)
    expr = None
    acc = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(split_col, expr)


def assign_folds(df: DataFrame, k: int, id_col: str = "id", seed: int = 17, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 from a hash of the id, salted with the seed and k."""
    u = hash_uniform(id_col, f"{seed}/k{k}")
    return df.withColumn(fold_col, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def training_complement(df: DataFrame, held_out: DataFrame, id_col: str = "id") -> DataFrame:
    """Every row whose id is not held out; rows equal in value to a held-out row stay."""
    return df.join(held_out.select(id_col), id_col, "left_anti")


def holdouts(df: DataFrame, features: Sequence[str], test_shares: Sequence[float], seed: int = 17,
             id_col: str = "id", label: str = "label", seeds: Sequence[int] | None = None) -> DataFrame:
    """Seeded holdouts, one per test share (and per seed), all fitted together.

    Returns one row per share and input row: test_share, id, split, label,
    and for test rows score and prediction (NULL for train rows).  With
    ``seeds`` each share is repeated once per seed (a repeated holdout) and a
    ``seed`` column is added.
    """
    shares = F.array(*[F.lit(float(s)) for s in test_shares])
    expanded = df.withColumn("test_share", F.explode(shares))
    keys = ["test_share"]
    if seeds is None:
        u = hash_uniform(id_col, seed)
    else:
        expanded = expanded.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))
        u = hash_uniform(id_col, F.col("seed"))
        keys.append("seed")
    expanded = expanded.withColumn(
        "split", F.when(u < F.lit(1.0) - F.col("test_share"), F.lit("train")).otherwise(F.lit("test"))
    )
    fit = fit_logistic(expanded.where(F.col("split") == "train"), features, label, group_cols=keys)
    scored = logistic_score(expanded, fit)
    is_test = F.col("split") == "test"
    return scored.select(
        *keys, id_col, "split", label,
        F.when(is_test, F.col("score")).alias("score"),
        F.when(is_test, to_label("score")).alias("prediction"),
    )


def without_own_fold(patterns: DataFrame, folds: int | Column, fold: str = "fold", whole: bool = False) -> DataFrame:
    """Copies of grouped examples for every model they train: all ``target`` folds but their own.

    With ``whole`` they also train a model of all rows, whose ``target`` is -1.
    """
    last = F.lit(folds) - 1 if isinstance(folds, int) else folds - 1
    targets = F.filter(F.sequence(F.lit(-1 if whole else 0), last), lambda t: t != F.col(fold))
    return patterns.withColumn("target", F.explode(targets))


def k_fold(df: DataFrame, features: Sequence[str], ks: Sequence[int] = (3, 5, 10), seed: int = 17,
           id_col: str = "id", label: str = "label") -> DataFrame:
    """Real k-fold cross-validation for every k: each row is scored by the model
    fitted on the other folds of its k.  All sum(ks) models train together, on
    counts of equal examples, which are grouped before they are copied."""

    def fold(k: int) -> Column:
        return F.least(F.floor(hash_uniform(id_col, f"{seed}/k{k}") * k), F.lit(k - 1)).cast("int")

    placed = df.withColumns({f"_fold_{k}": fold(k) for k in ks})
    of_ks = F.explode(F.array(*[F.struct(F.lit(int(k)).alias("k"), F.col(f"_fold_{k}").alias("fold")) for k in ks]))
    patterns = placed.groupBy(*features, label, *[f"_fold_{k}" for k in ks]).agg(F.count(F.lit(1)).alias("_n"))
    grouped = patterns.select(*features, label, "_n", of_ks.alias("_of")).select(*features, label, "_n", "_of.*")
    train = without_own_fold(grouped, F.col("k"))
    fit = fit_logistic(train, features, label, group_cols=["k", "target"], weight_col="_n")
    rows = placed.select(*df.columns, of_ks.alias("_of")).select(*df.columns, "_of.*")
    scored = logistic_score(rows, fit, key_cols=["k", "fold"])
    return scored.select("k", id_col, "fold", label, "score", to_label("score").alias("prediction"))


def penalty_search(df: DataFrame, features: Sequence[str], penalties: Sequence[float], folds: int = 5, fold: str = "fold",
                   label: str = "label") -> DataFrame:
    """Mean held-out log loss of each L2 penalty, and its weights on all rows.

    ``fold`` holds each row's fold, from 0.  The models of all penalties and
    folds are fitted in the same passes over counts of equal examples.
    Returns lambda, log_loss, is_best (the smallest loss; of equal ones the
    largest penalty) and a ``w_`` column per feature.
    """
    patterns = df.groupBy(fold, *features, label).agg(F.count(F.lit(1)).alias("_n"))
    tried = checkpoint(patterns.withColumn("lambda", F.explode(F.array(*[F.lit(float(p)) for p in penalties]))))
    fit = fit_logistic(without_own_fold(tried, folds, fold, whole=True), features, label, ["lambda", "target"], "_n", l2_col="lambda")
    scored = logistic_score(tried, fit, key_cols=["lambda", fold], loss_col="_loss", label=label)
    losses = scored.groupBy("lambda").agg((F.sum(F.col("_n") * F.col("_loss")) / F.sum("_n")).alias("log_loss")).collect()
    best = min(losses, key=lambda r: (r["log_loss"], -r["lambda"]), default=None)
    rows = [(r["lambda"], r["log_loss"], r is best, *map(float, fit.weights[r["lambda"], -1])) for r in losses]
    weights = ", ".join(f"w_{f} double" for f in features)
    return df.sparkSession.createDataFrame(rows, f"lambda double, log_loss double, is_best boolean, {weights}")


def compare_classifiers(df: DataFrame, features: Sequence[str], folds: int = 5, fold: str = "fold", id_col: str = "id",
                        label: str = "label") -> DataFrame:
    """Out-of-fold 0/1 predictions of naive Bayes, logistic regression and a random forest on the same folds.

    One row per model and input row: model, ``id_col``, ``fold``, ``label``, prediction.
    """
    patterns = df.groupBy(fold, *features, label).agg(F.count(F.lit(1)).alias("_n"))
    fit = fit_logistic(without_own_fold(patterns, folds, fold), features, label, ["target"], "_n")
    found = {
        "naive_bayes": naive_bayes_by_fold(df, features, fold, label),
        "logistic": logistic_score(df, fit, key_cols=[fold]).withColumn("prediction", to_label("score")),
    }
    parts = [rows.withColumn("model", F.lit(name)) for name, rows in found.items()]
    for own in range(folds):
        forest = fit_random_forest(df.where(F.col(fold) != own), features, label)
        parts.append(forest_votes(forest, df.where(F.col(fold) == own), features).withColumn("model", F.lit("random_forest")))
    return reduce(DataFrame.union, [p.select("model", id_col, fold, label, "prediction") for p in parts])


# --- leave-one-out -------------------------------------------------------------------


EXPANSION_ORDER = 5  # terms of the full-data gradient expansion in leave_one_out
FAR_MOVE = 1e-4  # squared move of the model beyond which a row's fold is refitted
BROADCAST_PATTERNS = 2_000_000  # pattern tables up to this many rows are broadcast


def _patterns(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("_count"))


def sigmoid_derivative_polys(order: int) -> list[np.ndarray]:
    """Coefficients (in p = sigmoid(eta), lowest power first) of the first
    ``order`` derivatives of the sigmoid: P1 = p - p^2, P(k+1) = P(k)' (p - p^2)."""
    base = np.array([0.0, 1.0, -1.0])
    polys = [base]
    for _ in range(order - 1):
        polys.append(np.polynomial.polynomial.polymul(np.polynomial.polynomial.polyder(polys[-1]), base))
    return polys


def _moments(df: DataFrame, features: Sequence[str], label: str, w: np.ndarray, order: int = 5):
    """Gradient of the log-likelihood at ``w`` and the tensors
    A_m = sum sigmoid^(m)(eta) x^(m+1) for m = 1..order, from one aggregate over patterns."""
    d = len(features)
    eta = sum((F.col(f) * F.lit(float(w[i])) for i, f in enumerate(features)), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    derivs = []
    for coeffs in sigmoid_derivative_polys(order):
        expr = F.lit(0.0)
        for power, c in enumerate(coeffs):
            if c:
                expr = expr + F.lit(float(c)) * F.pow(p, F.lit(float(power)))
        derivs.append(expr)
    y = F.col(label)
    aggs = [F.sum(F.col("_count") * (y - p) * F.col(f)).alias(f"g_{i}") for i, f in enumerate(features)]
    index_sets = {}
    for m in range(1, order + 1):
        for combo in combinations_with_replacement(range(d), m + 1):
            name = f"a{m}_" + "_".join(map(str, combo))
            prod = F.col("_count") * derivs[m - 1]
            for j in combo:
                prod = prod * F.col(features[j])
            aggs.append(F.sum(prod).alias(name))
            index_sets[name] = (m, combo)
    row = df.agg(*aggs).collect()[0]
    g0 = np.array([float(row[f"g_{i}"]) for i in range(d)])
    tensors = [np.zeros((d,) * (m + 1)) for m in range(1, order + 1)]
    for name, (m, combo) in index_sets.items():
        val = float(row[name])
        for perm in set(permutations(combo)):
            tensors[m - 1][perm] = val
    return g0, tensors


def _contract(tensor: np.ndarray, delta: np.ndarray, times: int) -> np.ndarray:
    """Contract the last ``times`` axes of ``tensor`` with each row of ``delta``:
    shape (d,)*(k) -> (b,) + (d,)*(k - times)."""
    out = np.broadcast_to(tensor, (delta.shape[0],) + tensor.shape)
    for _ in range(times):
        out = np.einsum("b...k,bk->b...", out, delta)
    return out


def _solve_folds(batch: pd.DataFrame, features, label, w, g0, tensors, max_iter=50, tol=1e-12):
    """Newton solve, for every pattern of a batch, of

        G(delta) - x (y - sigmoid(x . (w + delta))) = 0,

    with G the full-data gradient expanded around ``w``:
    G(delta) = g0 - sum_m A_m[delta^m] / m!."""
    x = batch[list(features)].to_numpy(dtype=float)
    y = batch[label].to_numpy(dtype=float)
    b, d = x.shape
    eta0 = x @ w
    delta = np.zeros((b, d))
    converged = np.zeros(b, dtype=bool)
    factorial = [1.0]
    for m in range(1, len(tensors) + 2):
        factorial.append(factorial[-1] * m)
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-(eta0 + np.einsum("bi,bi->b", x, delta))))
        full = np.broadcast_to(g0, (b, d)).copy()
        jac = np.zeros((b, d, d))
        for m, a in enumerate(tensors, start=1):
            partial = _contract(a, delta, m - 1)          # (b, d, d)
            jac -= partial / factorial[m - 1]
            full -= np.einsum("bij,bj->bi", partial, delta) / factorial[m]
        resid = full - x * (y - p)[:, None]
        jac += (p * (1 - p))[:, None, None] * np.einsum("bi,bj->bij", x, x)
        step = np.linalg.solve(jac, -resid[:, :, None])[:, :, 0]
        delta = delta + step
        converged = np.max(np.abs(step), axis=1) <= tol * (1.0 + np.max(np.abs(w + delta), axis=1))
        if converged.all():
            break
    score = 1.0 / (1.0 + np.exp(-np.einsum("bi,bi->b", x, w[None, :] + delta)))
    out = batch[list(features) + [label]].copy()
    out["_score"] = score
    out["_ok"] = converged & np.isfinite(score)
    return out


def _quadratic(features: Sequence[str], h_inv: np.ndarray) -> Column:
    """x' H^-1 x as a column."""
    pairs = [(i, j) for i in range(len(features)) for j in range(len(features))]
    return sum((F.col(features[i]) * F.col(features[j]) * F.lit(float(h_inv[i, j])) for i, j in pairs), F.lit(0.0))


def _refit_without(patterns: DataFrame, features: list[str], label: str, left_out: pd.DataFrame, w: np.ndarray,
                   max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Weights fitted on all rows but one, for each row of ``left_out``, by damped Newton steps from ``w``.

    Every step sums gradient, Hessian and loss of all unfinished models in one
    pass over ``patterns``.  Raises :class:`FitError` when a model has no maximum.
    """
    x, y = left_out[features].to_numpy(float), left_out[label].to_numpy(float)
    n, d = x.shape
    weights, before, best = np.tile(w, (n, 1)), np.tile(w, (n, 1)), np.full(n, np.inf)
    active = np.arange(n)

    def sums(xs: np.ndarray, ys: np.ndarray, count: np.ndarray, models: np.ndarray) -> np.ndarray:
        """Per model: gradient, Hessian and loss over the rows, side by side."""
        eta = xs @ models.T
        p = 1.0 / (1.0 + np.exp(-np.clip(eta, -700, 700)))
        squares = np.einsum("bi,bj->bij", xs, xs).reshape(len(xs), -1)
        loss = count @ (np.logaddexp(0.0, eta) - ys[:, None] * eta)
        return np.hstack([((ys[:, None] - p) * count[:, None]).T @ xs, (p * (1 - p) * count[:, None]).T @ squares, loss[:, None]])

    for _ in range(max_iter):
        if not len(active):
            return weights
        current = weights[active]

        def each(batches, current=current):
            total = np.zeros((len(current), d + d * d + 1))
            for batch in batches:
                rows = batch[features].to_numpy(float), batch[label].to_numpy(float), batch["_count"].to_numpy(float)
                for at in range(0, len(batch), 1000):
                    part = [r[at:at + 1000] for r in rows]
                    for low in range(0, len(current), 1000):
                        total[low:low + 1000] += sums(*part, current[low:low + 1000])
            yield pd.DataFrame({"at": np.arange(total.size), "x": total.ravel()})

        found = patterns.mapInPandas(each, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
        total = np.zeros((len(active), d + d * d + 1))
        total.ravel()[found["at"].to_numpy()] = found["x"].to_numpy()
        for k, model in enumerate(active):
            total[k] -= sums(x[model:model + 1], y[model:model + 1], np.ones(1), current[k:k + 1])[0]
        going = []
        for model, own in zip(active, total):
            gradient, hessian, loss = own[:d], own[d:-1].reshape(d, d), own[-1]
            if loss > best[model] + 1e-11 * (1 + abs(best[model])):
                weights[model] = 0.5 * (before[model] + weights[model])  # the last step overshot
                going.append(model)
                continue
            if not np.isfinite(hessian).all() or np.linalg.cond(hessian) > 1e13 or loss < 1e-7:
                raise FitError("a leave-one-out refit has no maximum; without one row the classes are separable")
            step = np.linalg.solve(hessian, gradient)
            best[model], before[model] = loss, weights[model]
            weights[model] = weights[model] + step
            if np.max(np.abs(step)) > tol * (1.0 + np.max(np.abs(weights[model]))):
                going.append(model)
        active = np.array(going, dtype=int)
    if len(active):
        raise FitError(f"{len(active)} leave-one-out refits did not converge; the classes may be separable without one row")
    return weights


def leave_one_out(df: DataFrame, features: Sequence[str], label: str = "label", id_col: str = "id") -> DataFrame:
    """Score every row by the model fitted on all other rows (by id).

    Returns id, label, score, prediction.  Raises :class:`FitError` when the
    full fit or any fold's fit has no maximum.
    """
    features = list(features)
    keys = [*features, label]
    rows = df.select(id_col, *[F.col(k).cast("double").alias(k) for k in keys])
    patterns = checkpoint(_patterns(rows, features, label))
    full: LogisticFit = fit_logistic(patterns, features, label, weight_col="_count")
    w = full.single()
    g0, tensors = _moments(patterns, features, label, w, order=EXPANSION_ORDER)
    schema = ", ".join(f"`{f}` double" for f in features) + f", `{label}` double, _score double, _ok boolean"

    # How far the model moves without a row, in units of its own uncertainty.
    eta = sum((F.col(f) * F.lit(float(w[i])) for i, f in enumerate(features)), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    q = _quadratic(features, np.linalg.inv(tensors[0]))
    kept = F.greatest(F.lit(1.0) - p * (F.lit(1.0) - p) * q, F.lit(1e-9))
    is_far = q * F.pow((F.col(label) - p) / kept, F.lit(2.0)) > FAR_MOVE

    def solve(batches):
        for batch in batches:
            if len(batch):
                yield _solve_folds(batch, features, label, w, g0, tensors)

    solved = patterns.where(~is_far).mapInPandas(solve, schema)
    far = patterns.where(is_far).select(*keys).toPandas()
    if len(far):
        refitted = _refit_without(patterns, features, label, far, w)
        far["_score"] = 1.0 / (1.0 + np.exp(-np.einsum("bi,bi->b", far[features].to_numpy(float), refitted)))
        far["_ok"] = True
        solved = solved.unionByName(df.sparkSession.createDataFrame(far, schema))
    solved = checkpoint(solved)
    if solved.where(~F.col("_ok")).limit(1).count():
        raise FitError("a leave-one-out refit did not converge; some fold has no maximum")
    # One score per pattern.  A common pattern can hold a large share of the
    # rows, so the pattern table is broadcast whenever its counted size allows;
    # beyond that the join is left to adaptive skew-join splitting.
    n_patterns = solved.count()
    right = F.broadcast(solved) if n_patterns <= BROADCAST_PATTERNS else solved
    joined = rows.join(right, keys, "left")
    return joined.select(id_col, label, F.col("_score").alias("score"), to_label("_score").alias("prediction"))


def leave_one_out_approx(df: DataFrame, features: Sequence[str], label: str = "label",
                         id_col: str = "id") -> DataFrame:
    """One-step leave-one-out scores from the full fit.

    With H the Hessian of the log-likelihood at the fit and q = x' H^-1 x,
    the held-out margin is eta - q (y - p) / (1 - p (1 - p) q).
    Returns id, label, score_est, prediction.
    """
    features = list(features)
    patterns = checkpoint(_patterns(df.select(*[F.col(c).cast("double").alias(c) for c in (*features, label)]), features, label))
    w = fit_logistic(patterns, features, label, weight_col="_count").single()
    _, (a1,) = _moments(patterns, features, label, w, order=1)
    h_inv = np.linalg.inv(a1)
    eta = sum((F.col(f) * F.lit(float(w[i])) for i, f in enumerate(features)), F.lit(0.0))
    q = _quadratic(features, h_inv)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    eta_loo = eta - q * (F.col(label) - p) / (F.lit(1.0) - p * (F.lit(1.0) - p) * q)
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta_loo))
    return df.select(id_col, label, score.alias("score_est")).withColumn("prediction", to_label("score_est"))

