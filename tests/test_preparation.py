"""Model matrix laws, fitted-on-train statistics and the application reports."""

import math

import numpy as np
import pandas as pd
import pytest

from riskframe.plans.preparation import model_matrix

from riskframe import jobs
from riskframe.plans import preparation as prep
from riskframe.sources.tables import read_table


def _applicants(spark):
    # Made-up applicant rows covering maps, strings, infinities and the employment sentinel.
    rows = [
        (1, 0, "A", 10.0, -100, {"x": 1}, {"0": 0.5}),
        (2, 1, "B", float("inf"), 365243, None, {"0": None}),
        (3, 0, None, 30.0, -300, {"y": 2}, None),
        (4, 1, "A ", float("nan"), -400, {"x": 3, "y": 1}, {"0": 1.0}),
        (5, 0, "A", 50.0, None, {}, {"0": 0.0}),
    ]
    return spark.createDataFrame(
        rows,
        "SK_ID_CURR bigint, TARGET int, KIND string, AMT double, DAYS_EMPLOYED bigint, "
        "CREDIT_TYPE_COUNTS map<string,bigint>, STATUS_SHARES map<string,double>",
    )


def test_model_matrix_laws(spark):
    matrix, fitted = prep.model_matrix(_applicants(spark))
    rows = matrix.toPandas()
    names = fitted.features
    assert names == ["AMT", "DAYS_EMPLOYED", "CREDIT_TYPE_x", "CREDIT_TYPE_y", "STATUS_0",
                     "KIND_A", "KIND_A ", "KIND_B", "KIND_nan"]
    values = np.array([[r[n] for n in names] for r in rows.FEATURES])
    assert np.isfinite(values).all()
    for j, n in enumerate(names):
        col = values[:, j]
        if fitted.stds[n] > 0:
            assert col.mean() == pytest.approx(0, abs=1e-12) and col.var() == pytest.approx(1)
    # AMT: values 10, 30, 50 after cleaning -> median 30 fills the two missing entries.
    assert fitted.medians["AMT"] == 30.0
    # DAYS_EMPLOYED: the sentinel is missing, so the median is of -100, -300, -400.
    assert fitted.medians["DAYS_EMPLOYED"] == -300.0
    # CREDIT_TYPE_x: 1, null(map null), 0, 3, 0 -> median of 0, 0, 1, 3 is 0.5.
    assert fitted.medians["CREDIT_TYPE_x"] == 0.5


def test_model_matrix_rejects_null_labels(spark):
    df = _applicants(spark).union(spark.createDataFrame([(9, None, "A", 1.0, 1, None, None)], _applicants(spark).schema))
    with pytest.raises(ValueError):
        prep.model_matrix(df)


def test_split_rows_are_not_sent_to_every_task(spark):
    split = spark.createDataFrame([(i, "train" if i < 5 else "test") for i in range(1, 6)], "SK_ID_CURR bigint, split string")
    matrix, _ = prep.train_fitted_matrix(_applicants(spark), split)
    assert "BroadcastHashJoin" not in matrix._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in prep.with_split(_applicants(spark), split)._jdf.queryExecution().executedPlan().toString()
    assert matrix.count() == 5


def test_applicants_meet_their_split_once(spark):
    # Made-up split: applicant 2 twice, 4 and 5 not at all, one without a key and one who never applied.
    parts = [(1, "train"), (2, "train"), (2, "train"), (3, "test"), (None, "train"), (9, "test")]
    matrix, fitted = prep.train_fitted_matrix(_applicants(spark), spark.createDataFrame(parts, "SK_ID_CURR bigint, split string"))
    assert "Join" not in matrix._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.SK_ID_CURR, r.split) for r in matrix.collect()) == [(1, "train"), (2, "train"), (2, "train"), (3, "test")]
    assert fitted.medians["DAYS_EMPLOYED"] == -100.0


def test_train_fitted_matrix_uses_training_rows_only(spark):
    apps = _applicants(spark)
    split = spark.createDataFrame([(1, "train"), (2, "train"), (3, "train"), (4, "test"), (5, "test")],
                                  "SK_ID_CURR bigint, split string")
    matrix, fitted = prep.train_fitted_matrix(apps, split)
    rows = {r["SK_ID_CURR"]: r for r in matrix.collect()}
    # 'A ' is seen only in test rows: no indicator exists for it and row 4 has zeros in every KIND level.
    assert "KIND_A " not in fitted.features
    kinds = [n for n in fitted.features if n.startswith("KIND_") and n != "KIND_nan"]
    row4 = rows[4]["FEATURES"]
    for n in kinds:
        assert row4[n] == pytest.approx((0 - fitted.means[n]) / fitted.divisor(n))
    train = np.array([[rows[k]["FEATURES"][n] for n in fitted.features] for k in (1, 2, 3)])
    for j, n in enumerate(fitted.features):
        if fitted.stds[n] > 0:
            assert train[:, j].mean() == pytest.approx(0, abs=1e-12)
    changed_test = apps.where("SK_ID_CURR != 5")
    again, _ = prep.train_fitted_matrix(changed_test, split)
    for r in again.collect():
        if r["SK_ID_CURR"] in (1, 2, 3):
            assert r["FEATURES"] == rows[r["SK_ID_CURR"]]["FEATURES"]


def test_scaling_and_approx_medians(spark, sf01):
    app = read_table(spark, sf01, "application").toPandas()
    exact = {r["column_name"]: r for r in jobs.median_fill_values(spark, sf01).collect()}
    approx = {r["column_name"]: r for r in jobs.approx_median_fill_values(spark, sf01).collect()}
    scaling = {r["column_name"]: r for r in jobs.scaling_statistics(spark, sf01).collect()}
    for c, row in exact.items():
        x = app[c].astype(float).replace([np.inf, -np.inf], np.nan)
        if c == "DAYS_EMPLOYED":
            x = x.where(x != 365243)
        vals = np.sort(x.dropna().values)
        assert approx[c]["non_null"] == row["non_null"] == len(vals)
        if len(vals):
            v = approx[c]["median"]
            assert (vals <= v).sum() >= 0.499 * len(vals) and (vals >= v).sum() >= 0.499 * len(vals)
            filled = x.fillna(row["median"])
            assert scaling[c]["mean"] == pytest.approx(filled.mean())
            assert scaling[c]["std"] == pytest.approx(filled.std(ddof=0))


def test_feature_quality_report_counts(spark):
    apps = _applicants(spark)
    rep = {r["column_name"]: r for r in prep.feature_quality_report(apps).collect()}
    assert rep["AMT"]["pos_inf"] == 1 and rep["AMT"]["nans"] == 1 and rep["AMT"]["nulls"] == 0
    assert rep["DAYS_EMPLOYED"]["sentinels"] == 1 and rep["DAYS_EMPLOYED"]["nulls"] == 1
    assert rep["CREDIT_TYPE_x"]["nulls"] == 1
    assert rep["STATUS_0"]["nulls"] == 2
    for r in rep.values():
        assert r["nulls"] + r["nans"] + r["pos_inf"] + r["neg_inf"] <= r["rows"] == 5


def test_a_level_named_nan_shares_the_missing_indicator(spark):
    rows = [(1, 0, "nan"), (2, 1, None), (3, 0, "b")]
    table, _ = model_matrix(spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET int, C string"))
    got = {r.SK_ID_CURR: r.FEATURES for r in table.collect()}
    assert set(got[1]) == {"C_nan", "C_b"}
    assert got[1] == got[2] and got[1]["C_nan"] > 0 > got[3]["C_nan"]


def test_map_features_are_clean_and_look_up_each_key_once(spark):
    rows = [(1, {"a": 2.0, "b": float("inf")}), (2, {"a": float("nan")}), (3, None), (4, {"a": None}), (5, {})]
    df = spark.createDataFrame(rows, "SK_ID_CURR long, m map<string,double>")
    features = dict(prep.Preparation(numeric=[("m_a", "m", "a"), ("m_b", "m", "b")]).candidate_columns())
    got = df.select("SK_ID_CURR", *[c.alias(n) for n, c in features.items()]).orderBy("SK_ID_CURR").collect()
    assert [tuple(r)[1:] for r in got] == [(2.0, None), (None, 0.0), (None, None), (None, 0.0), (0.0, 0.0)]
    assert str(features["m_a"]).count("map_contains_key") == 1
