"""Exact repeats in the history tables."""

from riskframe.plans import quality
from riskframe.plans.quality import repeated_rows


def test_repeats_are_counted_after_rows_are_dealt_out(spark):
    rows = spark.createDataFrame([(1, 0.0), (1, -0.0), (1, None), (1, None), (2, 0.5)], "a long, b double")
    found = repeated_rows(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
    assert found.first()["repeated_rows"] == 2


def test_rows_are_dealt_out_once_and_without_their_hash(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 2)
    # Made-up rows: nulls in different columns, NaN, and no value at all.
    rows = [(None, 1, None), (1, None, None), (1, None, None), (None, None, float("nan")), (None, None, float("nan")), (None, None, None)]
    found = repeated_rows(spark.createDataFrame(rows, "a long, b long, c double"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "_row" not in plan[plan.index("Exchange hashpartitioning"):]
    assert found.first()["repeated_rows"] == 2


def test_a_table_without_rows_repeats_none(spark):
    assert repeated_rows(spark.createDataFrame([], "a long, b double")).first()["repeated_rows"] == 0
