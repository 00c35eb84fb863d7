"""Order statistics, seeded draws, lasso and classifiers against brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import classifiers as clf
from riskframe.operators.lasso import Moments, fold_moments, lasso_cv, lasso_fit
from riskframe.operators.metrics import confusion_matrices, model_comparison
from riskframe.operators.order_stats import _brackets, bracket_values, exact_medians, kth_values
from riskframe.operators.sampling import balanced_training_set, holdout_split


def test_kth_values_match_sorting(spark):
    rng = np.random.default_rng(3)
    ints = rng.integers(0, 40, 5001).astype(float).tolist() + [None] * 5
    gauss = rng.normal(size=5006).tolist()
    df = spark.createDataFrame(list(zip(ints, gauss)), "a double, b double")
    ranks = {"a": [0, 1, 2500, 5000], "b": [0, 77, 5005]}
    # A tiny accuracy makes the brackets wide and exercises the exact walk.
    got = kth_values(df, ranks, accuracy=20)
    whole = kth_values(df, ranks)
    sa = sorted(v for v in ints if v is not None)
    sb = sorted(gauss)
    for k in ranks["a"]:
        assert got[("a", k)] == sa[k]
    for k in ranks["b"]:
        assert got[("b", k)] == sb[k]
    assert whole == got


def test_exact_medians_even_odd_and_empty(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, None, None), (3.0, 1.0, None), (4.0, 3.0, None), (None, 3.0, None)],
                               "a double, b double, c double")
    got = exact_medians(df, ["a", "b", "c"])
    assert got["a"] == (4, 2.5)
    assert got["b"] == (4, 3.0)
    assert got["c"] == (0, None)


def _applicants(spark, n, positives_every=7):
    rows = [(1000 + 13 * i, 1 if i % positives_every == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int")


def test_holdout_split_size_and_stability(spark):
    app = _applicants(spark, 11)
    split = holdout_split(app).toPandas()
    assert (split.split == "test").sum() == 3 and (split.split == "train").sum() == 8
    big = _applicants(spark, 997)
    a = holdout_split(big).toPandas().set_index("SK_ID_CURR").split
    b = holdout_split(big.repartition(5).orderBy(F.rand(1))).toPandas().set_index("SK_ID_CURR").split
    assert (a.sort_index() == b.sort_index()).all()
    assert (a == "test").sum() == math.ceil(0.2 * 997)
    c = holdout_split(big, seed=43).toPandas().set_index("SK_ID_CURR").split
    assert not (a.sort_index() == c.sort_index()).all()


def test_balanced_training_set(spark):
    app = _applicants(spark, 500)
    split = holdout_split(app)
    train = split.where("split = 'train'").toPandas()
    bal = balanced_training_set(split).toPandas()
    pos = (train.TARGET == 1).sum()
    assert (bal.TARGET == 1).sum() == pos and (bal.TARGET == 0).sum() == pos
    assert set(bal.SK_ID_CURR) <= set(train.SK_ID_CURR)
    assert (balanced_training_set(split, negatives=5).toPandas().TARGET == 0).sum() == 5
    with pytest.raises(ValueError):
        balanced_training_set(split, negatives=10_000)


def _brute_lasso(X, y, alpha, iters=20000):
    """Proximal gradient descent on the same objective, run to convergence."""
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    step = n / (np.linalg.norm(Xc, 2) ** 2)
    w = np.zeros(p)
    for _ in range(iters):
        g = Xc.T @ (Xc @ w - yc) / n
        z = w - step * g
        w = np.sign(z) * np.maximum(np.abs(z) - step * alpha, 0)
    return w, ym - xm @ w


def test_each_rank_is_searched_in_its_own_bracket(spark):
    n = 40_000
    df = spark.range(n).select((F.col("id") * 7919 % n).cast("double").alias("a"))
    pending = [("a", n * i // 5) for i in range(1, 5)]
    bounds = _brackets(df, pending, {"a": n}, 1 / 1000, 1000)
    sizes = {r["slot"]: r["count"] for r in bracket_values(df, pending, bounds).groupBy("slot").count().collect()}
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) <= 8 * n / 1000
    assert kth_values(df, {"a": [k for _, k in pending]}, accuracy=1000) == {t: float(t[1]) for t in pending}


def test_lasso_fit_converges_with_more_features_than_rows():
    rng = np.random.default_rng(9)
    X = rng.normal(size=(40, 90)) @ rng.normal(size=(90, 90))
    y = (rng.normal(size=40) > 0).astype(float)
    m = Moments(40.0, X.sum(0), y.sum(), X.T @ X, X.T @ y, y @ y)
    w = None
    for alpha in np.logspace(1, -3, 30):
        w, b = lasso_fit(m, alpha, w)
        bound = np.abs((X - X.mean(0)).T @ (y - b - X @ w)).max() / 40
        assert bound <= alpha + 0.02 * np.abs(X).max()


def test_lasso_fit_matches_proximal_gradient(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(300, 6))
    y = (X[:, 0] - 0.5 * X[:, 2] + rng.normal(size=300) > 0).astype(float)
    folds = np.arange(300) % 3
    with_fold = spark.createDataFrame(
        [(int(f), *map(float, r), float(t)) for f, r, t in zip(folds, X, y)],
        "fold int, " + ", ".join(f"x{i} double" for i in range(6)) + ", y double",
    ).repartition(4)
    per = fold_moments(with_fold, [f"x{i}" for i in range(6)], "y", "fold", 3)
    for f in range(3):
        sub, ys = X[folds == f], y[folds == f]
        assert per[f].n == len(sub) and np.allclose(per[f].sxx, sub.T @ sub)
        assert np.allclose(per[f].sx, sub.sum(0)) and np.isclose(per[f].syy, ys @ ys)
    m = per[0] + per[1] + per[2]
    for alpha in (0.1, 0.01, 0.001):
        w, b = lasso_fit(m, alpha, tol=1e-12)
        bw, bb = _brute_lasso(X, y, alpha)
        assert np.allclose(w, bw, atol=1e-6) and abs(b - bb) < 1e-6


def test_lasso_cv_path_shape(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 4))
    y = (X[:, 1] > 0).astype(float)
    rows = [(i, float(t), *map(float, r)) for i, (r, t) in enumerate(zip(X, y))]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET double, " + ", ".join(f"f{i} double" for i in range(4)))
    cv = lasso_cv(df, [f"f{i}" for i in range(4)], "TARGET", "SK_ID_CURR")
    assert len(cv.path) == 500 and len({a for a, *_ in cv.path}) == 100
    mean = {}
    for a, f, err, _ in cv.path:
        mean[a] = mean.get(a, 0) + err / 5
    assert min(mean, key=mean.get) == pytest.approx(cv.alpha)
    assert abs(cv.coef[1]) > 0.02


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int, x array<double>")


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    train_x = np.round(rng.normal(size=(300, 3)), 1)  # rounding makes equal distances
    test_x = np.round(rng.normal(size=(60, 3)), 1)
    train_y = (train_x[:, 0] > 0).astype(int)
    train = _vectors(spark, [(i, int(t), x.tolist()) for i, (x, t) in enumerate(zip(train_x, train_y))])
    test = _vectors(spark, [(10_000 + i, 0, x.tolist()) for i, x in enumerate(test_x)])
    got = clf.nearest_neighbours(train, test).toPandas()
    for i, q in enumerate(test_x):
        d = np.sqrt(((train_x - q) ** 2).sum(1))
        order = sorted(range(len(d)), key=lambda j: (d[j], j))[:3]
        mine = got[got.SK_ID_CURR == 10_000 + i].sort_values("rank")
        assert mine.neighbour.tolist() == order
        assert np.allclose(mine.distance.tolist(), [d[j] for j in order])
    pred = clf.knn_predict(got_df := spark.createDataFrame(got), test).toPandas()
    assert len(pred) == 60 and got_df.count() == 180


def test_nearest_neighbours_across_cells_and_among_copies(spark):
    rng = np.random.default_rng(8)
    train_x = np.round(rng.normal(size=(4_000, 4)), 1)
    train_x[:1_500] = train_x[0]  # more copies than a cell holds
    test_x = np.vstack([train_x[0], np.round(rng.normal(size=(300, 4)) * 2, 1)])
    train = _vectors(spark, [(5_000 - i, i % 2, x.tolist()) for i, x in enumerate(train_x)])
    test = _vectors(spark, [(10_000 + i, 0, x.tolist()) for i, x in enumerate(test_x)])
    search = clf.NeighbourSearch(train, 3, seed=1, cell_rows=600)
    assert search.points.groupBy("cell").count().where("count <= 1200").count() > 2
    assert search.candidates(test).count() < 301 * 3 * 4
    got = clf.nearest_neighbours(train, test, cell_rows=600).toPandas()
    assert len(got) == 3 * 301
    for i, q in enumerate(test_x):
        d = np.sqrt(sum((train_x[:, j] - q[j]) ** 2 for j in range(4)))
        order = np.lexsort((5_000 - np.arange(4_000), d))[:3]
        mine = got[got.SK_ID_CURR == 10_000 + i].sort_values("rank")
        assert mine.neighbour.tolist() == (5_000 - order).tolist()
        assert np.allclose(mine.distance, d[order])


@pytest.mark.parametrize("model", [clf.decision_tree, clf.linear_svm])
def test_classifiers_separate_what_is_separable(spark, model):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, [float(rng.normal() + 6 * (i % 2)), float(rng.normal())]) for i in range(200)]
    pred = clf.predict(model(_vectors(spark, rows[:120])), _vectors(spark, rows[120:])).toPandas()
    assert len(pred) == 80 and (pred.TARGET == pred.prediction).mean() > 0.97


def test_naive_bayes_against_formula(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(80, 2))
    y = (X[:, 0] + 0.3 * rng.normal(size=80) > 0).astype(int)
    train = _vectors(spark, [(i, int(t), x.tolist()) for i, (x, t) in enumerate(zip(X, y))])
    params = clf.naive_bayes_parameters(train, ["a", "b"])
    p = params.toPandas()
    eps = 1e-3 * X.var(0).max()
    for cls in (0, 1):
        sub = X[y == cls]
        rows = p[p["class"] == cls].sort_values("position")
        assert np.allclose(rows["mean"], sub.mean(0))
        assert np.allclose(rows["variance"], sub.var(0) + eps)
        assert rows["prior"].iloc[0] == pytest.approx((y == cls).mean())
    pred = clf.naive_bayes_predict(params, train).toPandas().sort_values("SK_ID_CURR")
    def score(x, cls):
        r = p[p["class"] == cls].sort_values("position")
        v, m = r["variance"].values, r["mean"].values
        return math.log(r["prior"].iloc[0]) - 0.5 * np.sum(np.log(2 * np.pi * v) + (x - m) ** 2 / v)
    want = [1 if score(x, 1) > score(x, 0) else 0 for x in X]
    assert pred.prediction.tolist() == want


def test_metrics_laws(spark):
    a = spark.createDataFrame([(1, 1, 1), (2, 0, 1), (3, 0, 0)], "SK_ID_CURR bigint, TARGET int, prediction int")
    b = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 0, 0)], "SK_ID_CURR bigint, TARGET int, prediction int")
    cmp = {r["Model"]: r for r in model_comparison({"A": a, "B": b}).collect()}
    assert cmp["A"]["Accuracy"] == 0.6667 and cmp["A"]["MAE"] == pytest.approx(1 / 3)
    assert cmp["B"]["RMSE"] ** 2 == pytest.approx(cmp["B"]["MSE"])
    cells = confusion_matrices({"A": a, "B": b}).toPandas()
    assert len(cells) == 8
    assert cells.groupby("Model").rows.sum().tolist() == [3, 3]
    assert cells[(cells.Model == "B") & (cells.predicted == 1)].rows.sum() == 0
