"""The resumable training run: stage outputs, resume after a stop, scoring and the scorecard."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe import jobs
from riskframe.operators.classifiers import NeighbourSearch
from riskframe.operators.metrics import auc_table, cutoff_table
from riskframe.plans.training import MODEL_NAMES, TrainingRun, input_fingerprint, source_paths
from riskframe.session import scratch_path


@pytest.fixture(scope="module")
def run_dir(spark):
    return scratch_path(spark, "training-test")


def test_run_resumes_from_completed_stages(spark, sf01, run_dir):
    first = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    split = first.split().toPandas()
    assert (split.split == "test").sum() == math.ceil(0.2 * len(split))
    marker = os.path.join(run_dir, "holdout_split")
    files = sorted(os.listdir(marker))
    # A new run object over the same folder reads the finished stages instead of rebuilding them.
    second = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    assert second.completed("holdout_split") and not second.completed("model_comparison")
    assert sorted(os.listdir(marker)) == files
    comparison = second.run().toPandas()
    assert sorted(comparison.Model) == sorted(MODEL_NAMES.values())
    assert (abs(comparison.MAE - comparison.MSE) < 1e-12).all()
    assert (abs(comparison.RMSE ** 2 - comparison.MSE) < 1e-12).all()


def test_lasso_kept_follows_coefficients(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    lasso = run.lasso().toPandas()
    assert ((lasso.coefficient.abs() >= 0.02) == lasso.kept).all()
    path = run.lasso_path().toPandas()
    assert path.alpha.nunique() == 100 and (path.groupby("alpha").size() == 5).all()


def test_scores_match_logistic_predictions_and_scorecard(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    scores = run.score(run.applicants(), scratch_path(spark, "scores-test")).toPandas()
    assert len(scores) == run.applicants().count()
    assert ((scores.probability >= 0.65).astype(int) == scores.prediction).all()
    preds = run.logistic_regression().toPandas().merge(scores, on="SK_ID_CURR")
    assert np.allclose(preds.probability_x, preds.probability_y, rtol=1e-12, atol=1e-12)
    card = run.logistic_coefficients().toPandas().set_index("feature")
    test = run.test_rows().toPandas().merge(preds, on="SK_ID_CURR")
    kept = [n for _, n in run.kept()]
    w = card.loc[kept, "weight"].values
    z = card.loc["(intercept)", "weight"] + np.stack(test.x.values) @ w
    assert np.allclose(1 / (1 + np.exp(-z)), test.probability_x, atol=1e-9)
    assert np.allclose(card.odds_ratio, np.exp(card.weight))


def test_nearest_neighbour_laws(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    nn = run.neighbours().toPandas().sort_values(["SK_ID_CURR", "rank"])
    assert (nn.groupby("SK_ID_CURR").size() == 3).all()
    assert (nn.groupby("SK_ID_CURR").distance.apply(lambda d: d.is_monotonic_increasing)).all()
    knn = run.knn().toPandas().set_index("SK_ID_CURR")
    votes = nn.groupby("SK_ID_CURR").neighbour_target.sum()
    assert ((votes >= 2).astype(int) == knn.prediction.loc[votes.index]).all()


def test_every_model_flags_positives_more_often(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    for name, rows in run.predictions().items():
        rate = rows.groupBy("TARGET").agg(F.avg("prediction").alias("p")).toPandas().set_index("TARGET").p
        assert rate[1] > rate[0], name


def test_neighbour_search_compares_few_pairs(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    rng = np.random.default_rng(8)
    rows = lambda n, first: spark.createDataFrame(
        [(first + i, i % 2, rng.normal(size=3).tolist()) for i in range(n)], "SK_ID_CURR bigint, TARGET int, x array<double>")
    train, test = rows(3000, 0), rows(500, 10_000)
    assert NeighbourSearch(train, 3, seed=1).candidates(test).count() < 0.2 * 3000 * 500
    assert run.neighbours().count() == 3 * run.test_rows().count()


def test_a_rewritten_table_starts_a_new_run(spark):
    path = scratch_path(spark, "rewritten")
    seen = []
    for n in (5, 5, 6):
        spark.range(n).coalesce(1).write.mode("overwrite").parquet(path)
        seen.append(str(input_fingerprint(spark, {"t": path})))
        assert seen[-1] == str(input_fingerprint(spark, {"t": path}))
    assert len(set(seen)) == 3


def test_selection_that_keeps_nothing_is_an_error(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=scratch_path(spark, "none-kept"), cutoff=1e9, alphas=3)
    done = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    run._memo.update({"model_matrix": done.matrix(), "balanced_training_set": done.balanced()})
    run.preparation = done.preparation
    with pytest.raises(ValueError, match="no feature"):
        run.lasso()


def test_stored_models_repeat_their_test_predictions(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    scores = run.score_all_models(run.applicants(), scratch_path(spark, "all-scores-test"))
    assert scores.count() == 6 * run.applicants().count()
    for name, rows in run.predictions().items():
        again = rows.join(scores.where(F.col("Model") == name).withColumnRenamed("prediction", "again"), "SK_ID_CURR")
        assert again.count() == rows.count() and again.where("prediction != again").count() == 0, name


def test_cutoff_table_agrees_with_the_confusion_matrix(spark, sf01, run_dir):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    table = cutoff_table(run.logistic_regression()).toPandas().set_index("cutoff_pct").sort_index()
    assert list(table.index) == list(range(101)) and table.flagged[0] == run.test_rows().count()
    cells = run.confusion().where("Model = 'Logistic Regression' AND predicted = 1").toPandas().set_index("actual").rows
    assert (table.true_positives[65], table.false_positives[65]) == (cells[1], cells[0])
    assert (table[["flagged", "true_positives", "false_positives"]].diff().dropna() <= 0).all(axis=None)


def test_auc_equals_all_pairs_with_ties(spark):
    rng = np.random.default_rng(6)
    rows = [(name, int(rng.random() < 0.3), float(np.round(rng.random(), digits))) for name, digits in (("a", 1), ("b", 6)) for _ in range(400)]
    rows += [("only positives", 1, 0.4)] * 3
    got = {r.g: r.auc for r in auc_table(spark.createDataFrame(rows, "g string, TARGET int, probability double"), "g").collect()}
    for name in ("a", "b"):
        ones, zeros = ([p for g, t, p in rows if g == name and t == label] for label in (1, 0))
        wins = sum((p > q) + (p == q) / 2 for p in ones for q in zeros)
        assert got[name] == pytest.approx(wins / len(ones) / len(zeros))
    assert got["only positives"] is None


def test_ablation_leaves_out_each_source(spark, sf01):
    table = {r.left_out: r for r in jobs.history_source_ablation(spark, sf01).collect()}
    assert set(table) == {"none", "bureau", "installments_payments", "pos_cash_balance", "credit_card_balance", "previous_application"}
    for name, row in table.items():
        assert 0 < row.kept_features <= row.features and row.auc > 0.5
        assert row.auc_loss == pytest.approx(table["none"].auc - row.auc)
        assert name == "none" or row.features < table["none"].features


def test_rows_for_the_classifiers_are_not_sent_to_every_task(spark, sf01, run_dir, monkeypatch):
    run = TrainingRun(spark, source_paths(sf01), run_dir=run_dir)
    stage = run.stage
    monkeypatch.setattr(run, "stage", lambda name, build: build() if name == "model_rows" else stage(name, build))
    plan = run.model_rows()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
