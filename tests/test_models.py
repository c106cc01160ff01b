"""Model fits and validation checked against brute-force numpy refits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import models, validation
from quarry.plans import classifiers
from quarry.plans.classifier_inputs import admissions, passengers

FEATURES = ["x1", "x2", "x3"]


def newton(x, y, l2=0.0, iters=100):
    """Reference fit: minimise mean log-loss + l2/2 |w|^2 without intercept."""
    w = np.zeros(x.shape[1])
    n = len(y)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (y - p) / n - l2 * w
        h = (x * (p * (1 - p))[:, None]).T @ x / n + l2 * np.eye(len(w))
        step = np.linalg.solve(h, g)
        w = w + step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def made_up_examples(n=150, seed=3):
    """Made-up labelled rows with repeated patterns, for the brute-force checks."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(1, 4, n), rng.choice([-1.0, 1.0], n), rng.integers(1, 30, n)]).astype(float)
    eta = 0.6 - 0.5 * x[:, 0] + 0.8 * x[:, 1] + 0.02 * x[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    return x, y


def frame(spark, x, y):
    rows = [(i + 1, float(y[i]), *map(float, x[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "id bigint, label double, x1 double, x2 double, x3 double")


def test_logistic_matches_reference_fit(spark, sf001):
    df = passengers(spark, sf001)
    pdf = df.toPandas()
    want = newton(pdf[["pclass", "sex", "age"]].to_numpy(), pdf["label"].to_numpy())
    got = models.fit_logistic(df, ["pclass", "sex", "age"]).single()
    assert np.allclose(got, want, rtol=1e-8, atol=1e-10)


def test_l2_fit_matches_reference(spark, sf001):
    df = admissions(spark, sf001)
    pdf = df.toPandas()
    want = newton(pdf[["f1", "f2", "f3"]].to_numpy(), pdf["label"].to_numpy(), l2=0.1)
    rows = classifiers.fit_logistic_l2(spark, sf001).collect()
    got = np.array([dict((r["feature"], r["weight"]) for r in rows)[f] for f in ("f1", "f2", "f3")])
    assert np.allclose(got, want, rtol=1e-7)


def test_grouped_fit_equals_separate_fits(spark):
    x, y = made_up_examples()
    df = frame(spark, x, y).withColumn("g", (F.col("id") % 3).cast("int"))
    fit = models.fit_logistic(df, FEATURES, group_cols=["g"])
    for g in range(3):
        mask = (np.arange(1, len(y) + 1) % 3) == g
        assert np.allclose(fit.weights[(g,)], newton(x[mask], y[mask]), rtol=1e-8, atol=1e-10)


def test_separable_classes_fail_with_message(spark):
    # Made-up rows: the label is exactly the sign of x2.
    rows = [(i, 1.0 if i % 2 else 0.0, 1.0, 1.0 if i % 2 else -1.0, float(i % 5)) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "id bigint, label double, x1 double, x2 double, x3 double")
    with pytest.raises(models.FitError):
        models.fit_logistic(df, FEATURES)


def test_leave_one_out_matches_refits(spark):
    x, y = made_up_examples(n=120)
    df = frame(spark, x, y)
    got = {r["id"]: r["score"] for r in validation.leave_one_out(df, FEATURES).collect()}
    approx = {r["id"]: r["score_est"] for r in validation.leave_one_out_approx(df, FEATURES).collect()}
    for i in range(len(y)):
        keep = np.arange(len(y)) != i
        w = newton(x[keep], y[keep])
        exact = 1 / (1 + np.exp(-x[i] @ w))
        assert abs(got[i + 1] - exact) <= 1e-6 * max(1.0, exact)
        assert abs(approx[i + 1] - exact) <= 2e-3


def test_k_fold_scores_come_from_other_folds(spark):
    x, y = made_up_examples(n=200)
    df = frame(spark, x, y)
    out = validation.k_fold(df, FEATURES, ks=(3,), seed=17).toPandas().sort_values("id")
    folds = out["fold"].to_numpy()
    for f in range(3):
        train = folds != f
        w = newton(x[train], y[train])
        want = 1 / (1 + np.exp(-x[~train] @ w))
        assert np.allclose(out["score"].to_numpy()[~train], want, rtol=1e-7)


def test_holdouts_fit_on_exactly_their_train_rows(spark):
    x, y = made_up_examples(n=200)
    out = validation.holdouts(frame(spark, x, y), FEATURES, (0.3, 0.1), seed=17).toPandas()
    for share, part in out.groupby("test_share"):
        part = part.sort_values("id")
        train = (part["split"] == "train").to_numpy()
        w = newton(x[train], y[train])
        want = 1 / (1 + np.exp(-x[~train] @ w))
        assert np.allclose(part["score"].to_numpy()[~train], want, rtol=1e-7)
        assert part["score"][train].isna().all()


def test_split_is_layout_independent(spark, sf001):
    df = admissions(spark, sf001)
    one = {r["id"]: r["split"] for r in validation.split_rows(df.coalesce(1)).collect()}
    eight = {r["id"]: r["split"] for r in validation.split_rows(df.repartition(8)).collect()}
    assert one == eight
    n = len(one)
    n_test = sum(1 for s in one.values() if s == "test")
    assert abs(n_test - 0.3 * n) <= 4 * np.sqrt(n * 0.3 * 0.7)
    other = {r["id"]: r["split"] for r in validation.split_rows(df, seed=18).collect()}
    changed = sum(one[i] != other[i] for i in one) / n
    assert 0.35 < changed < 0.49


def test_training_complement_keeps_equal_rows(spark):
    # Made-up rows: ids 1 and 2 carry identical values.
    rows = [(1, 0.0, 1.0, 1.0, 1.0), (2, 0.0, 1.0, 1.0, 1.0), (3, 1.0, 2.0, -1.0, 5.0)]
    df = spark.createDataFrame(rows, "id bigint, label double, x1 double, x2 double, x3 double")
    out = validation.training_complement(df, df.where("id = 1"))
    assert sorted(r["id"] for r in out.collect()) == [2, 3]


def test_forest_majority_vote(spark, sf001):
    df = validation.split_rows(admissions(spark, sf001))
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    model = models.fit_random_forest(train, ["f1", "f2", "f3"])
    assert len(model.trees) == 5 and max(t.depth for t in model.trees) <= 4
    voted = models.forest_votes(model, test, ["f1", "f2", "f3"]).toPandas()
    assert ((voted["votes"] >= 3) == (voted["prediction"] == 1.0)).all()
    accuracy = (voted["prediction"] == voted["label"]).mean()
    majority = max(voted["label"].mean(), 1 - voted["label"].mean())
    assert accuracy >= majority


def test_naive_bayes_predicts_larger_joint_likelihood(spark, sf001):
    df = admissions(spark, sf001)
    params = models.fit_naive_bayes(df, ["f1", "f2", "f3"]).collect()
    pred = df.select("f1", "f2", "f3", models.naive_bayes_prediction(params, ["f1", "f2", "f3"]).alias("p")).toPandas()
    lp = {r["class"]: r["log_prior"] for r in params}
    lw = {(r["class"], r["feature"]): r["log_weight"] for r in params}
    s = {c: lp[c] + sum(pred[f] * lw[(c, f)] for f in ("f1", "f2", "f3")) for c in (0, 1)}
    assert ((s[1] > s[0]).astype(float) == pred["p"]).all()


def test_forest_soft_vote_uses_averaged_probability(spark, sf001):
    df = validation.split_rows(admissions(spark, sf001))
    model = models.fit_random_forest(df.where("split = 'train'"), ["f1", "f2", "f3"])
    test = df.where("split = 'test'")
    soft = models.forest_votes(model, test, ["f1", "f2", "f3"], vote="soft").select("id", "prediction")
    from pyspark.ml.feature import VectorAssembler

    own = model.transform(VectorAssembler(inputCols=["f1", "f2", "f3"], outputCol="_features").transform(test))
    want = {r["id"]: r["prediction"] for r in own.select("id", "prediction").collect()}
    assert {r["id"]: r["prediction"] for r in soft.collect()} == want


def test_repeated_holdout_seeds_match_single_seed_runs(spark):
    x, y = made_up_examples(n=200)
    df = frame(spark, x, y)
    both = validation.holdouts(df, FEATURES, (0.3,), seeds=(17, 18)).toPandas()
    for seed in (17, 18):
        one = validation.holdouts(df, FEATURES, (0.3,), seed=seed).toPandas().sort_values("id")
        part = both[both["seed"] == seed].sort_values("id")
        assert list(part["split"]) == list(one["split"])
        assert np.allclose(part["score"].fillna(-1).to_numpy(), one["score"].fillna(-1).to_numpy(), rtol=1e-9)


def test_leave_one_out_on_passenger_rows_matches_refits(spark, sf0001):
    df = passengers(spark, sf0001)
    pdf = df.toPandas().sort_values("id")
    x = pdf[["pclass", "sex", "age"]].to_numpy()
    y = pdf["label"].to_numpy()
    got = {r["id"]: r["score"] for r in validation.leave_one_out(df, ["pclass", "sex", "age"]).collect()}
    approx = {r["id"]: r["score_est"] for r in validation.leave_one_out_approx(df, ["pclass", "sex", "age"]).collect()}
    for i, row_id in enumerate(pdf["id"]):
        keep = np.arange(len(y)) != i
        exact = 1 / (1 + np.exp(-x[i] @ newton(x[keep], y[keep])))
        assert abs(got[row_id] - exact) <= 1e-4 * exact
        assert abs(approx[row_id] - exact) <= 2e-3


def test_predict_score_uses_a_model_fitted_on_the_other_rows(spark, sf001):
    all_rows = passengers(spark, sf001).toPandas().set_index("id")
    scored = classifiers.predict_score(spark, sf001).toPandas().set_index("id")
    train = all_rows.drop(index=scored.index)
    w = newton(train[["pclass", "sex", "age"]].to_numpy(), train["label"].to_numpy())
    test = all_rows.loc[scored.index]
    want = 1 / (1 + np.exp(-test[["pclass", "sex", "age"]].to_numpy() @ w))
    assert np.allclose(scored["score"].to_numpy(), want, rtol=1e-4)
    assert (scored["label"] == test["label"]).all()


def test_fold_sizes_are_balanced(spark, sf001):
    df = passengers(spark, sf001)
    n = df.count()
    for k in (3, 5, 10):
        sizes = [r["count"] for r in validation.assign_folds(df, k).groupBy("fold").count().collect()]
        assert len(sizes) == k and sum(sizes) == n
        sd = np.sqrt(n * (1 / k) * (1 - 1 / k))
        assert all(abs(s - n / k) <= 4 * sd for s in sizes)


def test_split_on_a_composite_identity(spark, sf001):
    from quarry.runtime import read_table
    from quarry.sources import capture

    rows = capture.cut_sessions(read_table(spark, sf001, "log_lines"))
    key = ["capture_file", "line_no"]
    one = {(r[0], r[1]): r[2] for r in validation.split_rows(rows.coalesce(1), id_col=key).select(*key, "split").collect()}
    many = {(r[0], r[1]): r[2] for r in validation.split_rows(rows.repartition(7), id_col=key).select(*key, "split").collect()}
    assert one == many and set(one.values()) == {"train", "test"}


def test_leave_one_out_refits_around_extreme_and_few_rows(spark):
    # Made-up rows: one mistyped value far outside the others, then a very small table.
    x, y = made_up_examples(n=400)
    x[7, 2] = 2900.0
    for x, y in ((x, y), made_up_examples(n=25, seed=4)):
        got = {r["id"]: r["score"] for r in validation.leave_one_out(frame(spark, x, y), FEATURES).collect()}
        for i in range(len(y)):
            keep = np.arange(len(y)) != i
            w = models.fit_logistic(frame(spark, x[keep], y[keep]), FEATURES).single() if i == 7 else newton(x[keep], y[keep])
            exact = 1 / (1 + np.exp(-x[i] @ w))
            assert abs(got[i + 1] - exact) <= 1e-4 * exact


def test_leave_one_out_reports_a_refit_without_a_maximum(spark):
    # Made-up rows: only the last one keeps the sign of x2 from telling the classes apart.
    rows = [(i, float(i % 2), 1.0, 1.0 if i % 2 else -1.0, float(i % 5)) for i in range(1, 41)] + [(41, 0.0, 1.0, 1.0, 2.0)]
    rows += [(42, 1.0, 1.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "id bigint, label double, x1 double, x2 double, x3 double")
    with pytest.raises(models.FitError):
        validation.leave_one_out(df, FEATURES)


def test_every_penalty_and_fold_is_fitted(spark):
    x, y = made_up_examples(200)
    df = frame(spark, x, y).withColumn("fold", (F.col("id") % 4).cast("int"))
    penalties, folds = (0.01, 0.3, 2.0), np.arange(1, 201) % 4
    got = {r["lambda"]: r for r in validation.penalty_search(df, FEATURES, penalties, 4).collect()}
    want = {}
    for penalty in penalties:
        losses = np.zeros(200)
        for own in range(4):
            eta = x[folds == own] @ newton(x[folds != own], y[folds != own], penalty)
            losses[folds == own] = np.logaddexp(0, eta) - y[folds == own] * eta
        want[penalty] = losses.mean()
        assert got[penalty]["log_loss"] == pytest.approx(want[penalty], rel=1e-8)
        assert np.allclose([got[penalty][f"w_{f}"] for f in FEATURES], newton(x, y, penalty), rtol=1e-7)
    assert [p for p in penalties if got[p]["is_best"]] == [min(want, key=want.get)]


def test_coefficient_errors_match_the_inverse_hessian(spark):
    x, y = made_up_examples()
    fit = models.fit_logistic(frame(spark, x, y), FEATURES)
    w = newton(x, y)
    p = 1 / (1 + np.exp(-x @ w))
    assert np.allclose(fit.std_errors(), np.sqrt(np.diag(np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x))), rtol=1e-7)


def test_saved_model_scores_rows_without_a_value(spark, scratch):
    x, y = made_up_examples()
    df = frame(spark, x, y)
    fit = models.fit_logistic(df, FEATURES)
    models.save_logistic(spark, fit, f"{scratch}/model", {"x3": 12.5})
    gappy = df.withColumn("x3", F.when(F.col("id") % 2 == 0, F.col("x3")))
    scored = models.score_with_saved(gappy, f"{scratch}/model")
    assert scored.columns == [*df.columns, "score"]
    filled = np.where(np.arange(1, len(y) + 1) % 2 == 0, x[:, 2], 12.5)
    want = 1 / (1 + np.exp(-np.column_stack([x[:, :2], filled]) @ newton(x, y)))
    assert np.allclose([r["score"] for r in scored.orderBy("id").collect()], want, rtol=1e-8)


def test_classifiers_predict_what_they_have_not_seen(spark):
    x, y = made_up_examples(240)
    x[:, 1] = x[:, 1] > 0  # counts, as naive Bayes takes them
    df = frame(spark, x, y).withColumn("fold", (F.col("id") % 3).cast("int"))
    rows = validation.compare_classifiers(df, FEATURES, 3).collect()
    assert len(rows) == len({(r["model"], r["id"]) for r in rows}) == 3 * 240
    found = {(r["model"], r["id"]): r["prediction"] for r in rows}
    fold = np.arange(1, 241) % 3
    for own in range(3):
        seen, sums = fold != own, {}
        for c in (0, 1):
            s = x[seen & (y == c)].sum(axis=0)
            sums[c] = np.log((s + 1) / (s.sum() + 3)), np.log(((seen & (y == c)).sum() + 1) / (seen.sum() + 2))
        w = newton(x[seen], y[seen])
        for i in np.flatnonzero(~seen):
            scores = [sums[c][1] + x[i] @ sums[c][0] for c in (0, 1)]
            assert found["naive_bayes", i + 1] == float(scores[1] > scores[0])
            assert found["logistic", i + 1] == float(x[i] @ w >= 0)
    assert np.mean([found["random_forest", i + 1] == y[i] for i in range(240)]) > 0.55


def test_k_fold_scores_match_refits(spark):
    x, y = made_up_examples()
    df = frame(spark, x, y)
    got = {(r["k"], r["id"]): (r["fold"], r["score"]) for r in validation.k_fold(df, FEATURES, (2, 3)).collect()}
    assert len(got) == 2 * len(y)
    for k in (2, 3):
        folds = np.array([got[k, i + 1][0] for i in range(len(y))])
        for own in range(k):
            w = newton(x[folds != own], y[folds != own])
            scores = [got[k, i + 1][1] for i in np.flatnonzero(folds == own)]
            assert np.allclose(scores, 1 / (1 + np.exp(-x[folds == own] @ w)), rtol=1e-7)
