"""History rollups against plain SQL run by DuckDB, and against brute force for the map features."""

import math
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from riskframe import jobs
from riskframe.plans import features as fe
from riskframe.plans import reference_sql
from riskframe.sources.tables import read_table
from comparing import duck, frames_equal

SQL_CHECKED = [
    ("installment_payment_terms", ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "SK_ID_CURR", "DAYS_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT"]),
    ("installment_features", "SK_ID_CURR"),
    ("pos_cash_features", "SK_ID_CURR"),
    ("credit_card_features", "SK_ID_CURR"),
    ("target_class_balance", "TARGET"),
    ("categorical_levels", ["column_name", "level"]),
    ("median_fill_values", "column_name"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", SQL_CHECKED)
def test_matches_reference_sql(spark, scale, name, key):
    from comparing import data_dir

    base = data_dir(scale)
    got = getattr(jobs, name)(spark, base).toPandas()
    want = duck(base).execute(reference_sql(name)).df()
    frames_equal(got, want, key)


def _maps_equal(a, b, rel=1e-9):
    a = dict(a) if a is not None else None
    b = dict(b) if b is not None else None
    if a is None or b is None:
        return a is b
    if set(a) != set(b):
        return False
    for k in a:
        x, y = a[k], b[k]
        if x is None or y is None:
            if x is not y:
                return False
        elif not (x == y or math.isclose(x, y, rel_tol=rel)):
            return False
    return True


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bureau_summary(spark, scale):
    from comparing import data_dir

    base = data_dir(scale)
    got = jobs.bureau_summary(spark, base).toPandas().sort_values("SK_ID_CURR").reset_index(drop=True)
    want = duck(base).execute(reference_sql("bureau_summary")).df().sort_values("SK_ID_CURR").reset_index(drop=True)
    scalar = [c for c in want.columns if not c.endswith("_COUNTS")]
    frames_equal(got[scalar], want[scalar], "SK_ID_CURR")
    for c in ("CREDIT_ACTIVE_COUNTS", "CREDIT_TYPE_COUNTS"):
        for x, y in zip(got[c], want[c]):
            assert _maps_equal(x, y)


def _brute_loan_shares(bb: pd.DataFrame):
    """Per loan: months with a MONTHS_BALANCE, rows per status, from plain Python loops."""
    statuses = sorted({s for s in bb["STATUS"] if s is not None and s == s})
    months, rows, any_status = defaultdict(int), defaultdict(lambda: defaultdict(int)), set()
    for loan, m, s in zip(bb["SK_ID_BUREAU"], bb["MONTHS_BALANCE"], bb["STATUS"]):
        if m is not None and m == m:
            months[loan] += 1
        if s is not None and s == s:
            rows[loan][s] += 1
            any_status.add(loan)
    out = {}
    for loan in any_status:
        n = months[loan]
        share = {}
        for s in statuses:
            x = rows[loan][s]
            share[s] = x / n if n else (math.inf if x > 0 else None)
        out[loan] = (n, share)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loan_status_shares_and_profile(spark, scale):
    from comparing import data_dir

    base = data_dir(scale)
    bb = spark.read.parquet(f"{base}/bureau_balance.parquet").toPandas()
    bureau = spark.read.parquet(f"{base}/bureau.parquet").toPandas()
    brute = _brute_loan_shares(bb)

    got = jobs.loan_status_shares(spark, base).toPandas()
    assert len(got) == len(brute)
    for loan, n, shares in zip(got["SK_ID_BUREAU"], got["MONTHS_CNT"], got["STATUS_SHARES"]):
        assert n == brute[loan][0]
        assert _maps_equal(shares, brute[loan][1])

    sums, counts, seen = defaultdict(lambda: defaultdict(float)), defaultdict(lambda: defaultdict(int)), set()
    for cur, loan in zip(bureau["SK_ID_CURR"], bureau["SK_ID_BUREAU"]):
        if cur is None or cur != cur or loan not in brute:
            continue
        seen.add(cur)
        for s, v in brute[loan][1].items():
            if v is not None:
                sums[cur][s] += v
                counts[cur][s] += 1
    statuses = sorted({s for _, sh in brute.values() for s in sh})
    profile = jobs.bureau_status_profile(spark, base).toPandas()
    assert set(profile["SK_ID_CURR"]) == seen
    for cur, shares in zip(profile["SK_ID_CURR"], profile["STATUS_SHARES"]):
        want = {s: (sums[cur][s] / counts[cur][s] if counts[cur][s] else None) for s in statuses}
        assert _maps_equal(shares, want)


def test_features_are_not_sent_to_every_task(spark, odd):
    assert "BroadcastHashJoin" not in jobs.applicant_features(spark, odd)._jdf.queryExecution().executedPlan().toString()


def test_bureau_features_attach_profile(spark, odd):
    feats = jobs.bureau_features(spark, odd)
    summary = jobs.bureau_summary(spark, odd)
    profile = jobs.bureau_status_profile(spark, odd)
    assert feats.count() == summary.count()
    no_profile = summary.join(profile, "SK_ID_CURR", "left_anti").select("SK_ID_CURR")
    rows = feats.join(no_profile, "SK_ID_CURR").select("STATUS_SHARES").collect()
    assert all(r["STATUS_SHARES"] is None for r in rows)


def test_payment_terms_laws(spark, odd):
    t = jobs.installment_payment_terms(spark, odd).toPandas()
    assert len(t) == spark.read.parquet(f"{odd}/installments_payments.parquet").count()
    assert ((t.DAYS_PAST_DUE == 0) | (t.DAYS_BEFORE_DUE == 0)).all()
    assert (t.DAYS_PAST_DUE >= 0).all() and (t.DAYS_BEFORE_DUE >= 0).all()


def test_previous_applications_against_plain_sums(spark, odd):
    plain = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    total = Counter()
    rows = spark.read.parquet(os.path.join(odd, "previous_application.parquet")).where("SK_ID_CURR IS NOT NULL").collect()
    for r in rows:
        total[r.SK_ID_CURR] += 1
        if r.NAME_YIELD_GROUP is not None:
            cell = plain[r.SK_ID_CURR][r.NAME_YIELD_GROUP]
            cell[0] += 1
            cell[1] += r.AMT_CREDIT if r.AMT_CREDIT is not None and r.AMT_CREDIT == r.AMT_CREDIT else 0
    got = jobs.previous_application_features(spark, odd).collect()
    assert {r.SK_ID_CURR: r.PREVIOUS_APPLICATION_CNT for r in got} == total
    for r in got:
        want = plain[r.SK_ID_CURR]
        assert r.PREVIOUS_YIELD_COUNTS == {k: n for k, (n, _) in want.items()}
        assert r.PREVIOUS_YIELD_AMT_CREDIT == pytest.approx({k: s for k, (_, s) in want.items()})
        assert set(r.PREVIOUS_STATUS_COUNTS) == set(r.PREVIOUS_STATUS_AMT_APPLICATION)


def test_windowed_features_equal_those_of_the_window_alone(spark, odd):
    payments = read_table(spark, odd, "installments_payments")
    got = jobs.installment_features_windowed(spark, odd)
    for months in (3, 24):
        alone = fe.installment_features(payments.where(f"DAYS_INSTALMENT BETWEEN {-30 * months} AND 0"))
        frames_equal(got.where(f"MONTHS = {months}").drop("MONTHS").toPandas(), alone.toPandas(), "SK_ID_CURR")


def test_status_transitions_against_plain_pairs(spark, odd):
    months = defaultdict(set)
    for r in spark.read.parquet(os.path.join(odd, "bureau_balance.parquet")).dropna().collect():
        months[r.SK_ID_BUREAU, r.MONTHS_BALANCE].add(r.STATUS)
    want = Counter((a, b) for (loan, m), here in months.items() for a in here for b in months.get((loan, m + 1), ()))
    got = jobs.loan_status_transitions(spark, odd).collect()
    assert {(r.from_status, r.to_status): r.transitions for r in got} == want
    shares = defaultdict(float)
    for r in got:
        shares[r.from_status] += r.share
    assert all(s == pytest.approx(1) for s in shares.values())
