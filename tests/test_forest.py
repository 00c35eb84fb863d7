"""The random forest: pure leaves at any depth, and the same behaviour for large and small nodes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import forest


def vectors(spark, x, y, first=0):
    rows = [(first + i, int(t), [float(v) for v in row]) for i, (row, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, x array<double>")


def depth(tree):
    level = [0] * len(tree["left"])
    for i, (a, b) in enumerate(zip(tree["left"], tree["right"])):
        if a >= 0:
            level[a] = level[b] = level[i] + 1
    return max(level)


def test_a_tree_deeper_than_thirty_levels_ends_in_pure_leaves():
    # Runs of equal labels grow towards one end, so each split takes off the largest one.
    sizes = [int(1.3**k) + 1 for k in range(36)]
    y = np.repeat(np.arange(len(sizes)) % 2, sizes).astype(float)
    x = np.arange(len(y), dtype=float)[:, None]
    tree = forest.grow(x, y, np.ones(len(y)), 1, np.random.default_rng(1))
    assert depth(tree) > 30
    assert {s for s, f in zip(tree["share"], tree["feature"]) if f < 0} == {0.0, 1.0}
    assert (np.array(tree["share"])[forest.leaves(tree, x)] == y).all()


@pytest.mark.parametrize("rows_per_task", [20_000, 250])
def test_forest_learns_bands_and_predicts_every_row(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", rows_per_task)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 4))
    y = (np.floor(x[:, 0] * 2) % 2).astype(int)
    parts = forest.fit_forest(vectors(spark, x[:600], y[:600]), trees=5)
    got = forest.predict_forest(parts, vectors(spark, x, y)).toPandas().sort_values("SK_ID_CURR")
    assert len(got) == 700
    right = (got.TARGET == got.prediction).to_numpy()
    assert right[:600].mean() > 0.98 and right[600:].mean() > 0.7
    leaves = [s for r in parts.collect() for s, f, n in zip(r.share, r.feature, r.next) if f < 0 and n is None]
    assert set(leaves) == {0.0, 1.0}


def test_a_tree_of_thirty_thousand_rows_is_grown_in_one_step(spark):
    x = F.array(F.rand(1), F.rand(2))
    rows = spark.range(60_000).select(F.col("id").alias("SK_ID_CURR"), F.pmod("id", F.lit(2)).cast("int").alias("TARGET"), x.alias("x"))
    parts = forest.fit_forest(rows.where("x[0] > 0.5 OR TARGET = 0"), trees=1).collect()
    assert [p.level for p in parts] == [0]


def test_order_of_rows_does_not_matter(spark):
    rng = np.random.default_rng(5)
    rows = vectors(spark, rng.normal(size=(200, 3)), rng.integers(0, 2, 200))
    found = [sorted(map(str, forest.fit_forest(r, trees=2).collect())) for r in (rows, rows.repartition(3))]
    assert found[0] == found[1]


@pytest.mark.parametrize("rows_per_task", [20_000, 60])
def test_rows_that_no_feature_tells_apart_share_a_leaf(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", rows_per_task)
    x = np.array([[1.0, 2.0]] * 90 + [[5.0, 2.0]] * 60)
    y = [int(i % 3 == 0) for i in range(90)] + [1] * 60
    parts = forest.fit_forest(vectors(spark, x, y), trees=3)
    got = forest.predict_forest(parts, vectors(spark, x, y)).toPandas().sort_values("SK_ID_CURR")
    assert got.prediction.tolist() == [0] * 90 + [1] * 60


def test_no_rows_to_predict_and_no_rows_to_learn_from(spark):
    rows = vectors(spark, [[1.0], [2.0]], [0, 1])
    assert forest.predict_forest(forest.fit_forest(rows), rows.limit(0)).count() == 0
    assert [r.prediction for r in forest.predict_forest(forest.fit_forest(rows.limit(0)), rows).collect()] == [0, 0]


def test_rows_meet_the_parts_of_deep_trees_in_one_step(spark, monkeypatch):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 60)
    rng = np.random.default_rng(7)
    rows = vectors(spark, rng.normal(size=(500, 3)), rng.integers(0, 2, 500))
    parts = forest.fit_forest(rows, trees=2)
    assert parts.agg({"level": "max"}).first()[0] > 1
    written = []
    monkeypatch.setattr(forest, "materialize", lambda df, purpose: written.append(purpose) or df)
    got = forest.predict_forest(parts, rows)
    assert written == ["forest-groups"]
    assert got.where("prediction = TARGET").count() > 400
