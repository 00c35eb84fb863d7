"""Stored scores that follow new account history, against scoring all applications anew."""

import pytest
from pyspark.sql import functions as F

from comparing import frames_equal
from riskframe.plans.features import applicant_features
from riskframe.plans.refresh import CreditCardFeatureStore, PosCashFeatureStore
from riskframe.plans.scoring import ApplicantScoreStore
from riskframe.plans.training import TrainingRun, source_paths
from riskframe import jobs
from riskframe.session import scratch_path
from riskframe.sources.tables import read_table, read_tables

HISTORIES = ["installments_payments", "pos_cash_balance", "credit_card_balance"]


@pytest.mark.parametrize("kind,whole", [(PosCashFeatureStore, jobs.pos_cash_features), (CreditCardFeatureStore, jobs.credit_card_features)])
def test_account_features_merged_in_batches_equal_one_pass(spark, odd, kind, whole):
    rows = read_table(spark, odd, kind.source)
    part = F.pmod(F.xxhash64("MONTHS_BALANCE", "SK_ID_PREV"), F.lit(3))
    store = kind(spark, scratch_path(spark, "account-store"), buckets=4)
    for batch in (0, 1, 2, 1):
        store.apply(str(batch), rows.where(part == batch))
    want = whole(spark, odd).toPandas()
    frames_equal(store.table().toPandas(), want, "SK_ID_CURR")
    frames_equal(store.apply("empty", rows.limit(0)).toPandas(), want, "SK_ID_CURR")


def test_merged_scores_equal_scoring_everything_anew(spark, sf01, monkeypatch):
    tables = read_tables(spark, sf01)
    # Few applicants are named in the new rows, so that most stored scores have to stay.
    group = F.pmod(F.col("SK_ID_CURR"), F.lit(10))
    late = {"installments_payments": F.col("DAYS_INSTALMENT") >= -200, "pos_cash_balance": F.col("MONTHS_BALANCE") >= -6,
            "credit_card_balance": F.col("MONTHS_BALANCE") >= -6}
    is_new = {n: F.coalesce(late[n] & (group < 2), F.lit(False)) for n in HISTORIES}
    sources = source_paths(sf01)
    for name in HISTORIES:
        sources[name] = scratch_path(spark, f"old-{name}")
        tables[name].where(~is_new[name]).write.parquet(sources[name])
    run = TrainingRun(spark, sources, scratch_path(spark, "score-run"), folds=3, alphas=20)
    store = ApplicantScoreStore(run, scratch_path(spark, "score-store"), buckets=4)
    before = store.start().toPandas()
    frames_equal(before, run.scored(run.applicants()).toPandas().assign(rescored=False), "SK_ID_CURR")

    batches = [{n: tables[n].where(is_new[n] & (group == g)) for n in HISTORIES} for g in (0, 1)]
    # The first batch stops before its scores are stored; the second one has to catch it up.
    with monkeypatch.context() as broken:
        broken.setattr(store, "_applicants", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge("first", batches[0])
    frames_equal(store.table().toPandas(), before, "SK_ID_CURR")
    merged = store.merge("second", batches[1]).toPandas()

    want = run.scored(applicant_features(tables)).toPandas()
    named = {r[0] for n in HISTORIES for r in tables[n].where(is_new[n]).select("SK_ID_CURR").distinct().collect()}
    want["rescored"] = want["SK_ID_CURR"].isin(named)
    assert 0 < want["rescored"].sum() < len(want) / 2
    frames_equal(merged, want, "SK_ID_CURR", rtol=1e-6)
    assert {r["batch"] for r in store.scores.applied()} == {"fitted", "first", "second"}
    frames_equal(store.merge("first", batches[0]).toPandas(), want, "SK_ID_CURR", rtol=1e-6)
