"""What each source of credit history adds: leave it out, select features anew, refit and compare.

All variants share one model matrix, since a feature's preparation does not depend on
other columns.  One pass over the training rows gives the moments of all features; the lasso of a
variant works on the block of the features that it may use.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import classifiers as clf
from riskframe.operators.lasso import assign_folds, fold_moments, lasso_from_moments
from riskframe.operators.metrics import auc_table
from riskframe.plans import features as fe
from riskframe.plans.preparation import Preparation, fit_preparation, reject_null_labels
from riskframe.plans.training import KEY, LABEL, TrainingRun
from riskframe.session import materialize
from riskframe.sources.ingest import typed_tables

NOTHING = "none"
RESULT = "left_out string, features bigint, kept_features bigint"


def columns_by_source(applicants: DataFrame, tables: dict[str, DataFrame]) -> dict[str, set[str]]:
    """The columns of the applicant table that each history source gives; bureau includes its monthly statuses."""
    found = {
        "installments_payments": fe.installment_features(tables["installments_payments"]),
        "pos_cash_balance": fe.pos_cash_features(tables["pos_cash_balance"]),
        "credit_card_balance": fe.credit_card_features(tables["credit_card_balance"]),
        "previous_application": fe.previous_application_features(tables["previous_application"]),
    }
    columns = {source: set(df.columns) - {KEY} for source, df in found.items()}
    known = set(tables["application"].columns).union(*columns.values())
    return {"bureau": set(applicants.columns) - known} | columns


def feature_columns(preparation: Preparation) -> list[str | None]:
    """The column behind each matrix feature; None for indicators, which come from the application itself."""
    behind = {name: column for name, column, _ in preparation.numeric}
    return [behind.get(name) for name in preparation.features]


def history_source_ablation(run: TrainingRun) -> DataFrame:
    """One row per source left out, and one for none: features, kept_features, auc and auc_loss.

    Every variant is fitted on the run's balanced training set and judged on its test
    applicants.  Earlier applications, which the run itself does not use, are among the sources.  A
    variant whose lasso keeps no feature gives all applicants the same probability.
    """
    return run.stage("history_source_ablation", lambda: _compare(run))


def _compare(run: TrainingRun) -> DataFrame:
    run.ingest()
    tables = typed_tables(run.spark, run.path("ingested"))
    applicants = run.applicants().join(fe.previous_application_features(tables["previous_application"]), KEY, "left")
    applicants = materialize(applicants, "ablation-applicants")
    reject_null_labels(applicants)
    preparation = fit_preparation(applicants)
    parts = run.balanced().select(KEY, F.lit("train").alias("part")).union(run.split().where("split = 'test'").select(KEY, F.lit("test")))
    matrix = materialize(preparation.transform(applicants).join(parts, KEY), "ablation-matrix")
    train, test = (matrix.where(F.col("part") == part) for part in ("train", "test"))

    names = [f"f{i}" for i in range(len(preparation.features))]
    folds = run.params["folds"]
    moments = fold_moments(assign_folds(train.select(KEY, LABEL, *names), KEY, folds, run.params["seed"]), names, LABEL, "fold", folds)
    behind = feature_columns(preparation)

    def variant(item: tuple[str, set[str]]) -> tuple[str, int, int, DataFrame]:
        left_out, columns = item
        usable = [i for i, column in enumerate(behind) if column not in columns]
        weights = lasso_from_moments(run.spark, [m.of(usable) for m in moments], run.params["alphas"]).coef
        kept = [usable[i] for i in np.flatnonzero(np.abs(weights) >= run.params["cutoff"])]
        scores = test.select(LABEL, F.lit(0.5).alias("probability"))
        if kept:
            x = F.array(*[F.col(names[i]) for i in kept]).alias("x")
            model = clf.logistic_regression(train.select(KEY, LABEL, x))
            scores = clf.logistic_scores(model, test.select(KEY, LABEL, x)).select(LABEL, "probability")
        return left_out, len(usable), len(kept), scores.withColumn("left_out", F.lit(left_out))

    with ThreadPoolExecutor(max_workers=3) as pool:
        variants = list(pool.map(variant, ({NOTHING: set()} | columns_by_source(applicants, tables)).items()))
    auc = auc_table(reduce(DataFrame.union, [v[3] for v in variants]), "left_out")
    auc = materialize(auc, "ablation-auc")
    whole = auc.where(F.col("left_out") == NOTHING).select(F.col("auc").alias("whole"))
    sizes = run.spark.createDataFrame([v[:3] for v in variants], RESULT)
    # One row joins one row per source.
    return sizes.join(auc, "left_out", "left").join(F.broadcast(whole), how="left").select(
        "left_out", "features", "kept_features", "auc", (F.col("whole") - F.col("auc")).alias("auc_loss"))
