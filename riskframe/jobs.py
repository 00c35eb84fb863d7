"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

The folder holds one parquet file (or folder) per table, named
``<table>.parquet``.  Feature and report jobs read the tables directly; the
modelling jobs share one :class:`TrainingRun` per folder, whose written
stages are reused by every later job in the same storage location.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.metrics import cutoff_table
from riskframe.plans import ablation
from riskframe.plans import features as fe
from riskframe.plans import preparation as prep
from riskframe.plans.quality import history_table_profile as _profile
from riskframe.plans.training import TrainingRun, source_paths
from riskframe.session import scratch_path, storage_root
from riskframe.sources.ingest import ingest_credit_history as _ingest
from riskframe.sources.tables import read_table, read_tables


def training_run(spark: SparkSession, base: str) -> TrainingRun:
    """The training run over the tables in ``base`` with the standard parameters."""
    return TrainingRun(spark, source_paths(base))


# ------------------------------------------------------------------ history features

def installment_payment_terms(spark: SparkSession, base: str) -> DataFrame:
    return fe.installment_payment_terms(read_table(spark, base, "installments_payments"))


def installment_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.installment_features(read_table(spark, base, "installments_payments"))


def installment_features_windowed(spark: SparkSession, base: str) -> DataFrame:
    return fe.installment_features_windowed(read_table(spark, base, "installments_payments"))


def previous_application_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.previous_application_features(read_table(spark, base, "previous_application"))


def pos_cash_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.pos_cash_features(read_table(spark, base, "pos_cash_balance"))


def credit_card_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.credit_card_features(read_table(spark, base, "credit_card_balance"))


def bureau_summary(spark: SparkSession, base: str) -> DataFrame:
    return fe.bureau_summary(read_table(spark, base, "bureau"))


def loan_status_shares(spark: SparkSession, base: str) -> DataFrame:
    return fe.loan_status_shares(read_table(spark, base, "bureau_balance"))


def loan_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    return fe.loan_status_transitions(read_table(spark, base, "bureau_balance"))


def bureau_status_profile(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ["bureau", "bureau_balance"])
    return fe.bureau_status_profile(t["bureau"], t["bureau_balance"])


def bureau_features(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base, ["bureau", "bureau_balance"])
    return fe.bureau_features(t["bureau"], t["bureau_balance"])


def applicant_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.applicant_features(read_tables(spark, base))


# ----------------------------------------------------------------------- ingestion

def ingest_credit_history(spark: SparkSession, base: str) -> DataFrame:
    """Typed and quarantine tables in the shared storage; a rerun over the same folder replaces them."""
    name = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]
    return _ingest(spark, source_paths(base), os.path.join(storage_root(spark), f"credit-history-{name}"))


def history_table_profile(spark: SparkSession, base: str) -> DataFrame:
    return _profile(read_tables(spark, base))


# ----------------------------------------------------------------- application reports

def target_class_balance(spark: SparkSession, base: str) -> DataFrame:
    return prep.target_class_balance(read_table(spark, base, "application"))


def categorical_levels(spark: SparkSession, base: str) -> DataFrame:
    return prep.categorical_levels(read_table(spark, base, "application"))


def median_fill_values(spark: SparkSession, base: str) -> DataFrame:
    return prep.median_fill_values(spark, read_table(spark, base, "application"))


def approx_median_fill_values(spark: SparkSession, base: str) -> DataFrame:
    return prep.approx_median_fill_values(spark, read_table(spark, base, "application"))


def scaling_statistics(spark: SparkSession, base: str) -> DataFrame:
    return prep.scaling_statistics(spark, read_table(spark, base, "application"))


# ---------------------------------------------------------------------- preparation

def feature_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return prep.feature_quality_report(training_run(spark, base).applicants())


def model_matrix(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).matrix_map()


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).split()


def balanced_training_set(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).balanced()


def train_fitted_matrix(spark: SparkSession, base: str) -> DataFrame:
    run = training_run(spark, base)
    matrix, _ = prep.train_fitted_matrix(run.applicants(), run.split())
    return matrix


# ------------------------------------------------------------------------ modelling

def lasso_feature_selection(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).lasso().select("feature", "coefficient", "kept")


def lasso_cv_path(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).lasso_path()


def decision_tree_predictions(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).decision_tree()


def random_forest_predictions(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).random_forest()


def naive_bayes_parameters(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).naive_bayes_parameters().select(
        "class", "feature", "prior", "mean", "variance"
    )


def naive_bayes_predictions(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).naive_bayes()


def nearest_training_applicants(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).neighbours()


def knn_predictions(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).knn()


def logistic_regression_predictions(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).logistic_regression()


def logistic_regression_coefficients(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).logistic_coefficients()


def linear_svm_predictions(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).linear_svm()


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).comparison()


def confusion_matrices(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).confusion()


def default_cutoff_table(spark: SparkSession, base: str) -> DataFrame:
    """What other cutoffs of the logistic regression would catch and wrongly flag."""
    return cutoff_table(training_run(spark, base).logistic_regression())


def credit_risk_training_run(spark: SparkSession, base: str) -> DataFrame:
    return training_run(spark, base).run()


def score_applicants(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every application with the stored preparation and model of the run."""
    run = training_run(spark, base)
    return run.score(run.applicants(), scratch_path(spark, "scores"))


def score_applicants_all_models(spark: SparkSession, base: str) -> DataFrame:
    """Decisions of all six stored classifiers on every application."""
    run = training_run(spark, base)
    return run.score_all_models(run.applicants(), scratch_path(spark, "all-scores"))


def history_source_ablation(spark: SparkSession, base: str) -> DataFrame:
    """What each credit-history source adds to the prediction of defaults."""
    return ablation.history_source_ablation(training_run(spark, base))
