"""A stored table of default scores that follows new account history.

A finished training run supplies the preparation, the kept features and the
logistic model; none of them is ever refitted here.  Three feature stores keep
the instalment, point-of-sale and card features current from mergeable sums.
A batch of new history updates those stores, and only the applicants named in
it are scored again.

The score table records which batches it has taken in.  A batch that stopped
after the feature stores had it, but before its scores were written, is
therefore caught up by the next merge, whichever batch that is.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.plans.features import KEY
from riskframe.plans.refresh import (
    DEFAULT_BUCKETS,
    BucketedTable,
    CreditCardFeatureStore,
    InstallmentFeatureStore,
    PosCashFeatureStore,
)
from riskframe.plans.training import TrainingRun
from riskframe.session import materialize
from riskframe.sources.ingest import typed_tables, usable

SCORES = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()), T.StructField("rescored", T.BooleanType()),
])
# The name under which the history that the model was fitted on is recorded.
FITTED = "fitted"


class ApplicantScoreStore:
    """Scores of all applications of a training run: SK_ID_CURR, probability, prediction, rescored.

    ``rescored`` tells whether an applicant has been named in a batch since the model was fitted.
    """

    def __init__(self, run: TrainingRun, root: str, buckets: int = DEFAULT_BUCKETS):
        self.run = run
        self.scores = BucketedTable(run.spark, os.path.join(root, "scores"), SCORES, buckets)
        kinds = [InstallmentFeatureStore, PosCashFeatureStore, CreditCardFeatureStore]
        self.histories = {k.source: k(run.spark, os.path.join(root, k.source), buckets) for k in kinds}

    def table(self) -> DataFrame:
        """The scores after the last completed merge."""
        return self.scores.table()

    def start(self) -> DataFrame:
        """Store the run's own history and the score of every application; does nothing once that is done."""
        if not self.scores.applied():
            applicants = self.run.applicants()
            typed = typed_tables(self.run.spark, self.run.path("ingested"), list(self.histories))
            for name, store in self.histories.items():
                store.apply(FITTED, typed[name])
            keys = applicants.select(KEY).distinct()
            scored = self.run.scored(applicants).withColumn("rescored", F.lit(False))
            self.scores.replace(keys, list(range(self.scores.buckets)), scored, FITTED)
        return self.table()

    def merge(self, batch_id: str, new_rows: dict[str, DataFrame]) -> DataFrame:
        """Take in new rows of any of the three histories and score the applicants they name again.

        Rows without a linking key are left out, as when a run loads its tables.
        Merging a batch again, also after a stop midway, changes nothing more.
        """
        self.start()
        for name, rows in new_rows.items():
            self.histories[name].apply(batch_id, rows.where(usable(name)))
        scored = {r["batch"] for r in self.scores.applied()} - {batch_id}
        named = [keys for store in self.histories.values() if (keys := store.keys_of_batches(scored)) is not None]
        if not named:
            return self.table()
        keys = materialize(reduce(DataFrame.union, named).distinct().withColumn("bucket", self.scores.bucket()), "rescored-keys")
        touched = sorted(r["bucket"] for r in keys.select("bucket").distinct().collect())
        fresh = self.run.scored(self._applicants(keys.select(KEY), touched)).withColumn("rescored", F.lit(True))
        self.scores.replace(keys, touched, fresh, batch_id)
        # Batches that had stopped before their scores are taken in now, too.
        caught_up = {r["batch"] for store in self.histories.values() for r in store.applied()} - scored - {batch_id}
        for other in sorted(caught_up):
            self.scores.replace(keys, [], None, other)
        return self.table()

    def _applicants(self, keys: DataFrame, touched: list[int]) -> DataFrame:
        """Feature rows of some applicants: current history features beside the run's other ones."""
        applicants = self.run.applicants()
        current = [store.table(touched) for store in self.histories.values()]
        changing = {c for df in current for c in df.columns} - {KEY}
        rows = applicants.drop(*changing).join(keys, KEY, "left_semi")
        return reduce(lambda left, right: left.join(right, KEY, "left"), current, rows).select(*applicants.columns)
