"""The whole credit-risk analysis as a resumable sequence of written stages.

Stages, in order: ingest the raw tables; roll them up into the applicant
feature table; fit the preparation and write the model matrix; draw the
holdout split and the balanced training set; select features with the
cross-validated lasso; train the six classifiers and write their test
predictions; write confusion matrices and the model comparison.

Every stage writes its result under the run folder (on the shared storage
the session names in ``spark.checkpoint.dir``) and then a completion marker.
A run that stops resumes from the last completed stage: finished stages are
read back, a half-written stage is rewritten from scratch (``overwrite``).
Later stages always start from written tables, so a lost executor costs a
re-read, not a recomputation of everything upstream.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskframe.operators import classifiers as clf
from riskframe.operators.forest import fit_forest, predict_forest
from riskframe.operators.lasso import lasso_cv
from riskframe.operators.metrics import confusion_matrices, labelled, model_comparison
from riskframe.operators.sampling import balanced_training_set, holdout_split
from riskframe.plans.features import applicant_features
from riskframe.plans.preparation import Preparation, features_map, fit_preparation, reject_null_labels
from riskframe.session import materialize, storage_root
from riskframe.sources.ingest import ingest_credit_history, read_source, typed_tables
from riskframe.sources.tables import SCHEMAS, table_path

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Model names as they appear in the comparison and the confusion matrices.
MODEL_NAMES = {
    "decision_tree": "CART",
    "random_forest": "Random Forest",
    "naive_bayes": "Naive Bayes",
    "knn": "KNN",
    "logistic_regression": "Logistic Regression",
    "linear_svm": "Linear SVM",
}


def source_paths(base: str) -> dict[str, str]:
    """The seven raw tables stored as ``<base>/<name>.parquet``."""
    return {n: table_path(base, n) for n in SCHEMAS}


def input_fingerprint(spark: SparkSession, sources: dict[str, str]) -> dict[str, list]:
    """Number, size, latest change and a hash of the files behind each source, on any file system.

    A run folder is reused only for the same files, so rewriting a table
    starts a new run instead of reading stale stages.
    """
    def described(path: str) -> list:
        # Lists the files; their content is not read.
        files = spark.read.format("binaryFile").load(path).select("path", "length", F.col("modificationTime").cast("double").alias("at"))
        hashed = F.sum(F.xxhash64("path", "length", "at").cast("decimal(38,0)"))
        row = files.agg(F.count(F.lit(1)), F.sum("length"), F.max("at"), hashed).first()
        return [str(x) for x in row]

    return {name: described(path) for name, path in sorted(sources.items())}


class TrainingRun:
    """One resumable run of the analysis over a set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[str, str],
        run_dir: str | None = None,
        seed: int = 42,
        test_fraction: float = 0.2,
        cutoff: float = 0.02,
        folds: int = 5,
        alphas: int = 100,
    ):
        self.spark = spark
        self.sources = dict(sources)
        self.params = {"seed": seed, "test_fraction": test_fraction, "cutoff": cutoff,
                       "folds": folds, "alphas": alphas}
        if run_dir is None:
            text = json.dumps(
                {"sources": self.sources, "params": self.params, "inputs": input_fingerprint(spark, self.sources)},
                sort_keys=True,
            )
            digest = hashlib.sha256(text.encode()).hexdigest()[:16]
            run_dir = os.path.join(storage_root(spark), f"credit-risk-run-{digest}")
        self.run_dir = run_dir.rstrip("/")
        self._memo: dict[str, DataFrame] = {}

    # --------------------------------------------------------------- stage plumbing

    def path(self, stage: str) -> str:
        return os.path.join(self.run_dir, stage)

    def _marker(self, stage: str) -> str:
        return os.path.join(self.run_dir, "completed", stage)

    def completed(self, stage: str) -> bool:
        try:
            return self.spark.read.json(self._marker(stage)).count() > 0
        except AnalysisException:
            return False

    def _mark(self, stage: str) -> None:
        self.spark.createDataFrame([(stage,)], "stage string").write.mode("overwrite").json(
            self._marker(stage)
        )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's table: read back when completed, else built, written and marked."""
        if name in self._memo:
            return self._memo[name]
        if not self.completed(name):
            build().write.mode("overwrite").parquet(self.path(name))
            self._mark(name)
        df = self.spark.read.parquet(self.path(name))
        self._memo[name] = df
        return df

    # --------------------------------------------------------------------- stages

    def ingest(self) -> DataFrame:
        return self.stage(
            "ingest_report",
            lambda: ingest_credit_history(self.spark, self.sources, self.path("ingested")),
        )

    def applicants(self) -> DataFrame:
        def build():
            self.ingest()
            return applicant_features(typed_tables(self.spark, self.path("ingested")))
        return self.stage("applicant_features", build)

    def preparation(self) -> Preparation:
        def build():
            apps = self.applicants()
            reject_null_labels(apps)
            prep = fit_preparation(apps)
            return self.spark.createDataFrame([(prep.to_json(),)], "preparation string")
        row = self.stage("preparation", build).first()
        return Preparation.from_json(row["preparation"])

    def matrix(self) -> DataFrame:
        """Wide model matrix: KEY, TARGET and positional feature columns f0, f1, ..."""
        return self.stage("model_matrix", lambda: self.preparation().transform(self.applicants()))

    def matrix_map(self) -> DataFrame:
        return features_map(self.matrix(), self.preparation().features, [KEY, LABEL])

    def labels(self) -> DataFrame:
        """Key and label of every usable application, read from the raw table alone."""
        rows = read_source(self.spark, "application", self.sources["application"]).select(KEY, LABEL)
        return rows.where(F.col(KEY).isNotNull())

    def split(self) -> DataFrame:
        return self.stage(
            "holdout_split",
            lambda: holdout_split(self.labels(),
                                  self.params["test_fraction"], self.params["seed"]),
        )

    def balanced(self) -> DataFrame:
        return self.stage(
            "balanced_training_set",
            lambda: balanced_training_set(self.split(), self.params["seed"]),
        )

    def _lasso(self):
        names = self.preparation().features
        rows = self.matrix().join(self.balanced().select(KEY).hint("merge"), KEY, "inner")
        cols = [f"f{i}" for i in range(len(names))]
        return names, lasso_cv(rows, cols, LABEL, KEY, folds=self.params["folds"],
                               n_alphas=self.params["alphas"], seed=self.params["seed"])

    def lasso(self) -> DataFrame:
        """(feature, coefficient, kept, position) per matrix feature, and the CV path beside it."""
        def build():
            names, cv = self._lasso()
            self.spark.createDataFrame(
                cv.path, "alpha double, fold int, validation_mse double, nonzero bigint"
            ).write.mode("overwrite").parquet(self.path("lasso_cv_path"))
            cutoff = self.params["cutoff"]
            if not (abs(cv.coef) >= cutoff).any():
                raise ValueError("the lasso kept no feature; nothing to train the classifiers on")
            return self.spark.createDataFrame(
                [(n, float(w), bool(abs(w) >= cutoff), i) for i, (n, w) in enumerate(zip(names, cv.coef))],
                "feature string, coefficient double, kept boolean, position int",
            )
        return self.stage("lasso_features", build)

    def lasso_path(self) -> DataFrame:
        self.lasso()
        return self.spark.read.parquet(self.path("lasso_cv_path"))

    def kept(self) -> list[tuple[int, str]]:
        rows = self.lasso().where("kept").orderBy("position").collect()
        return [(r["position"], r["feature"]) for r in rows]

    def model_rows(self) -> DataFrame:
        """Balanced training rows and test rows with the kept features only, written once for all classifiers."""
        def build():
            x = F.array(*[F.col(f"f{p}") for p, _ in self.kept()]).alias("x")
            parts = self.balanced().select(KEY, F.lit("train").alias("part")).union(
                self.split().where(F.col("split") == "test").select(KEY, F.lit("test"))
            )
            # The rows look small to the planner, which would send all of them to every task.
            return self.matrix().select(KEY, LABEL, x).join(parts.hint("merge"), KEY)
        return self.stage("model_rows", build)

    def train_rows(self) -> DataFrame:
        return self.model_rows().where(F.col("part") == "train").drop("part")

    def test_rows(self) -> DataFrame:
        return self.model_rows().where(F.col("part") == "test").drop("part")

    # ---------------------------------------------------------------- classifiers

    def model(self, name: str, kind: type, fit: Callable):
        """A fitted model: loaded when the run has it, else fitted on the training rows and saved."""
        path = self.path(f"{name}_model")
        if not self.completed(f"{name}_model"):
            fit(self.train_rows()).write().overwrite().save(path)
            self._mark(f"{name}_model")
        return kind.load(path)

    def tree_model(self) -> DecisionTreeClassificationModel:
        return self.model("decision_tree", DecisionTreeClassificationModel,
                          lambda rows: clf.decision_tree(rows, seed=self.params["seed"]))

    def forest_parts(self) -> DataFrame:
        return self.stage("random_forest_parts", lambda: fit_forest(self.train_rows(), seed=self.params["seed"]))

    def svm_model(self) -> LinearSVCModel:
        return self.model("linear_svm", LinearSVCModel, clf.linear_svm)

    def logistic_model(self) -> LogisticRegressionModel:
        return self.model("logistic_regression", LogisticRegressionModel, clf.logistic_regression)

    def decision_tree(self) -> DataFrame:
        return self.stage("predictions_decision_tree", lambda: clf.predict(self.tree_model(), self.test_rows()))

    def random_forest(self) -> DataFrame:
        return self.stage("predictions_random_forest", lambda: predict_forest(self.forest_parts(), self.test_rows()))

    def naive_bayes_parameters(self) -> DataFrame:
        names = [n for _, n in self.kept()]
        return self.stage("naive_bayes_parameters",
                          lambda: clf.naive_bayes_parameters(self.train_rows(), names))

    def naive_bayes(self) -> DataFrame:
        return self.stage("predictions_naive_bayes",
                          lambda: clf.naive_bayes_predict(self.naive_bayes_parameters(), self.test_rows()))

    def neighbours(self) -> DataFrame:
        return self.stage("nearest_training_applicants",
                          lambda: clf.nearest_neighbours(self.train_rows(), self.test_rows(),
                                                         seed=self.params["seed"]))

    def knn(self) -> DataFrame:
        return self.stage("predictions_knn",
                          lambda: clf.knn_predict(self.neighbours(), self.test_rows()))

    def logistic_regression(self) -> DataFrame:
        return self.stage("predictions_logistic_regression",
                          lambda: clf.logistic_scores(self.logistic_model(), self.test_rows()))

    def logistic_coefficients(self) -> DataFrame:
        def build():
            model = self.logistic_model()
            names = [n for _, n in self.kept()]
            w = model.coefficients.toArray().tolist()
            rows = [(n, float(x)) for n, x in zip(names, w)] + [("(intercept)", float(model.intercept))]
            df = self.spark.createDataFrame(rows, "feature string, weight double")
            return df.withColumn("odds_ratio", F.exp("weight"))
        return self.stage("logistic_regression_coefficients", build)

    def linear_svm(self) -> DataFrame:
        return self.stage("predictions_linear_svm", lambda: clf.predict(self.svm_model(), self.test_rows()))

    def predictions(self) -> dict[str, DataFrame]:
        return {
            MODEL_NAMES["decision_tree"]: self.decision_tree(),
            MODEL_NAMES["random_forest"]: self.random_forest(),
            MODEL_NAMES["naive_bayes"]: self.naive_bayes(),
            MODEL_NAMES["knn"]: self.knn(),
            MODEL_NAMES["logistic_regression"]: self.logistic_regression(),
            MODEL_NAMES["linear_svm"]: self.linear_svm(),
        }

    def confusion(self) -> DataFrame:
        return self.stage("confusion_matrices", lambda: confusion_matrices(self.predictions()))

    def comparison(self) -> DataFrame:
        return self.stage("model_comparison", lambda: model_comparison(self.predictions()))

    def run(self) -> DataFrame:
        """Every stage in order; returns the model comparison."""
        self.confusion()
        return self.comparison()

    # ------------------------------------------------------------------- scoring

    def prepared(self, applicants: DataFrame) -> DataFrame:
        """Key, an empty label and the kept features of any applicant rows, with this run's stored statistics."""
        kept = [n for _, n in self.kept()]
        wide = self.preparation().transform(applicants.drop(LABEL), keep=kept)
        return wide.select(KEY, F.lit(None).cast("int").alias(LABEL), F.array(*[F.col(f"f{i}") for i in range(len(kept))]).alias("x"))

    def score_all_models(self, applicants: DataFrame, out: str) -> DataFrame:
        """(SK_ID_CURR, Model, prediction) of all six stored classifiers, written to ``out``; nothing is refitted.

        An applicant who is a training row counts among their own nearest neighbours.
        """
        rows = materialize(self.prepared(applicants), "prepared-applicants")
        near = clf.nearest_neighbours(self.train_rows(), rows, seed=self.params["seed"])
        decisions = {
            "decision_tree": clf.predict(self.tree_model(), rows),
            "random_forest": predict_forest(self.forest_parts(), rows),
            "naive_bayes": clf.naive_bayes_predict(self.naive_bayes_parameters(), rows),
            "knn": clf.knn_predict(near, rows),
            "logistic_regression": clf.logistic_scores(self.logistic_model(), rows),
            "linear_svm": clf.predict(self.svm_model(), rows),
        }
        scores = labelled({MODEL_NAMES[m]: df for m, df in decisions.items()}, KEY).select(KEY, "Model", "prediction")
        scores.write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)

    def scored(self, applicants: DataFrame) -> DataFrame:
        """SK_ID_CURR, probability and prediction by the stored logistic model, not yet written."""
        return clf.logistic_scores(self.logistic_model(), self.prepared(applicants)).select(KEY, "probability", "prediction")

    def score(self, applicants: DataFrame, out: str | None = None) -> DataFrame:
        """Probability of default and decision for any applicant rows, never refitting.

        Uses this run's stored preparation, kept features and logistic model;
        unseen levels give all-zero indicators and missing values the stored
        medians.  The scores are written to ``out`` (default: the run folder).
        """
        target = out or self.path("scores")
        self.scored(applicants).write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)
