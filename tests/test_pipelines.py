"""Ingestion, CSV reading, table profiles, incremental refresh and feature streams."""

import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskframe import jobs
from riskframe.plans.features import bureau_status_profile
from riskframe.plans.refresh import InstallmentFeatureStore
from riskframe.session import scratch_path
from riskframe.sources.ingest import ingest_credit_history, quarantine_tables, read_csv_table, typed_tables
from riskframe.sources.tables import SCHEMAS, read_table, table_path
from riskframe.streaming import features as streams
from comparing import frames_equal


def test_ingest_counts_and_rerun(spark, odd):
    out = scratch_path(spark, "ingest-test")
    sources = {n: table_path(odd, n) for n in SCHEMAS}
    first = {r["table_name"]: r for r in ingest_credit_history(spark, sources, out).collect()}
    again = {r["table_name"]: r for r in ingest_credit_history(spark, sources, out).collect()}
    assert first == again
    for r in first.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_quarantined"]
    typed = typed_tables(spark, out)
    assert typed["installments_payments"].where(F.isnan("AMT_PAYMENT")).count() == 0
    assert typed["installments_payments"].count() == first["installments_payments"]["rows_written"]
    with pytest.raises(AnalysisException):
        typed_tables(spark, out + "-lost", ["bureau"])["bureau"].count()


def test_each_outcome_is_written_by_itself(spark, sf001):
    out = scratch_path(spark, "outcomes")
    report = ingest_credit_history(spark, {"application": table_path(sf001, "application")}, out).first()
    counts = [spark.read.parquet(f"{out}/application/ingest_outcome={part}").count() for part in ("written", "quarantined")]
    assert counts == [report["rows_written"], 0] and counts[0] == report["rows_read"] > 0


def test_quarantined_rows_keep_their_values(spark):
    # A made-up payment without an applicant, whose amount is NaN.
    schema = SCHEMAS["installments_payments"]
    rows = [tuple(float("nan") if f.name == "AMT_PAYMENT" else None if f.name == "SK_ID_CURR" else 1 if f.dataType.simpleString() == "bigint" else 1.0
                  for f in schema.fields)]
    source = scratch_path(spark, "nan-source")
    spark.createDataFrame(rows, schema).write.parquet(source)
    out = scratch_path(spark, "nan-ingest")
    ingest_credit_history(spark, {"installments_payments": source}, out)
    aside = quarantine_tables(spark, out, ["installments_payments"])["installments_payments"].first()
    assert math.isnan(aside["AMT_PAYMENT"]) and aside["SK_ID_CURR"] is None


def test_unfinished_merge_leaves_the_stored_table_as_it_was(spark, sf001):
    payments = spark.read.parquet(table_path(sf001, "installments_payments"))
    store = InstallmentFeatureStore(spark, scratch_path(spark, "half-merge"))
    before = store.apply("old", payments.where("DAYS_INSTALMENT < -500")).toPandas()
    # What a stop in the middle of the next merge leaves behind: payments, and half a manifest.
    os.makedirs(os.path.join(store.root, "manifest", "00000001").removeprefix("file:"))
    with open(os.path.join(store.root, "manifest", "00000001", "part-0.json").removeprefix("file:"), "w") as f:
        f.write('{"version": 1, "bucket": 3, "holder": 1}\n')
    frames_equal(store.table().toPandas(), before, "SK_ID_CURR")
    after = store.apply("new", payments.where("NOT DAYS_INSTALMENT < -500")).toPandas()
    frames_equal(after, jobs.installment_features(spark, sf001).toPandas(), "SK_ID_CURR")


def test_csv_reader_tokens_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up application rows: a quoted name with a comma, null tokens, spaces and accents kept as text.
    header = ",".join(f.name for f in SCHEMAS["application"].fields)
    row1 = ['1', '0', '"Cash, loans"', 'F', 'N', '0', '1.5', '2.0', 'NA', 'N/A', ' Working', 'XNA',
            'Married', '"say ""hi"""', 'Café', '-100', 'NaN', '1', 'null', 'NULL', '0.5']
    row2 = ['2', '1', '', 'M', 'Y', '1', '3.0', '4.0', '5.0', '6.0', 'Pensioner ', 'Higher', '',
            '"two\nlines"', 'x', '-200', '-5', '2', '0.1', '0.2', '0.3']
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ",".join(row1) + "\n" + ",".join(row2) + "\n")
    rows = {r["SK_ID_CURR"]: r for r in read_csv_table(spark, folder, "application").collect()}
    assert rows[1]["NAME_CONTRACT_TYPE"] == "Cash, loans"
    assert rows[1]["AMT_ANNUITY"] is None and rows[1]["AMT_GOODS_PRICE"] is None
    assert rows[1]["NAME_INCOME_TYPE"] == " Working" and rows[1]["NAME_EDUCATION_TYPE"] == "XNA"
    assert rows[1]["OCCUPATION_TYPE"] == 'say "hi"' and rows[1]["ORGANIZATION_TYPE"] == "Café"
    assert rows[1]["DAYS_EMPLOYED"] is None and rows[1]["EXT_SOURCE_1"] is None
    assert rows[2]["NAME_CONTRACT_TYPE"] is None and rows[2]["OCCUPATION_TYPE"] == "two\nlines"
    assert rows[2]["NAME_INCOME_TYPE"] == "Pensioner " and rows[2]["DAYS_EMPLOYED"] == -5


def test_history_table_profile_brute_force(spark, odd):
    t = {n: spark.read.parquet(table_path(odd, n)).toPandas() for n in SCHEMAS}
    got = {r["table_name"]: r for r in jobs.history_table_profile(spark, odd).collect()}
    apps = set(t["application"].SK_ID_CURR.dropna())
    bureau_ids = set(t["bureau"].SK_ID_BUREAU.dropna())
    prev = set(t["previous_application"].SK_ID_PREV.dropna())
    for name, key, parents in [("bureau", "SK_ID_CURR", apps), ("bureau_balance", "SK_ID_BUREAU", bureau_ids),
                               ("installments_payments", "SK_ID_CURR", apps)]:
        df = t[name]
        r = got[name]
        assert r["rows"] == len(df)
        assert r["null_key_rows"] == df[key].isna().sum()
        assert r["orphan_rows"] == (df[key].notna() & ~df[key].isin(parents)).sum()
        assert r["repeated_rows"] == len(df) - len(df.astype(str).drop_duplicates())
    ip = t["installments_payments"]
    assert got["installments_payments"]["unknown_account_rows"] == (~ip.SK_ID_PREV.isin(prev)).sum()
    for name in ["bureau", "previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance"]:
        assert got[name]["covered_applicants"] == len(apps & set(t[name].SK_ID_CURR.dropna()))
    bb = t["bureau_balance"]
    linked = t["bureau"][t["bureau"].SK_ID_BUREAU.isin(set(bb.SK_ID_BUREAU.dropna()))]
    assert got["bureau_balance"]["covered_applicants"] == len(apps & set(linked.SK_ID_CURR.dropna()))
    assert got["bureau"]["unknown_account_rows"] is None


def test_refresh_equals_full_recompute_and_is_idempotent(spark, odd):
    payments = spark.read.parquet(table_path(odd, "installments_payments"))
    store = InstallmentFeatureStore(spark, scratch_path(spark, "refresh-test"))
    old = payments.where(F.col("DAYS_INSTALMENT") < -60)
    new = payments.where(~(F.col("DAYS_INSTALMENT") < -60) | F.col("DAYS_INSTALMENT").isNull())
    store.apply("old", old)
    merged = store.apply("new", new).toPandas()
    want = jobs.installment_features(spark, odd).toPandas()
    frames_equal(merged, want, "SK_ID_CURR")
    frames_equal(store.apply("new", new).toPandas(), want, "SK_ID_CURR")


@pytest.mark.parametrize("table,make,batch", [
    ("installments_payments", streams.installment_features_stream, jobs.installment_features),
    ("pos_cash_balance", streams.pos_cash_features_stream, jobs.pos_cash_features),
    ("credit_card_balance", streams.credit_card_features_stream, jobs.credit_card_features),
])
def test_streams_survive_restart(spark, odd, table, make, batch):
    raw = spark.read.parquet(table_path(odd, table))
    landing = scratch_path(spark, "landing")
    job = make(spark, scratch_path(spark, "stream-out"))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(landing)
    job.drain(landing, files_per_batch=1)
    second.repartition(3).write.mode("append").parquet(landing)
    job.drain(landing, files_per_batch=1)
    job.drain(landing, files_per_batch=1)  # nothing new: no row counted twice
    frames_equal(job.table_now().toPandas(), batch(spark, odd).toPandas(), "SK_ID_CURR", rtol=1e-9)


def test_status_profile_stream_survives_restart(spark, odd):
    raw = spark.read.parquet(table_path(odd, "bureau_balance"))
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "stream-out")
    bureau = read_table(spark, odd, "bureau")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(landing)
    assert streams.bureau_status_profile_stream(spark, out, bureau).table_now().count() == 0
    streams.bureau_status_profile_stream(spark, out, bureau).drain(landing)
    second.write.mode("append").parquet(landing)
    restarted = streams.bureau_status_profile_stream(spark, out, bureau)
    restarted.drain(landing)
    flat = lambda df: df.selectExpr("SK_ID_CURR", "explode(STATUS_SHARES) AS (status, share)").toPandas()
    frames_equal(flat(restarted.table_now()), flat(jobs.bureau_status_profile(spark, odd)), ["SK_ID_CURR", "status"])


def test_status_profile_stream_never_merges_with_the_stored_counts(spark, monkeypatch):
    def stop(*_):
        raise RuntimeError("the stored counts were read again")

    monkeypatch.setattr(streams.CurrentTable, "_newest", stop)
    # Made-up months: repeated, without a month, a status or a loan, and loan 1 goes on in the second batch.
    batches = [[(1, -1, "0"), (1, -1, "0"), (2, -1, None), (3, None, "C")], [(1, -2, "1"), (None, -1, "0"), (4, -1, "0"), (4, -2, None)]]
    bureau = spark.createDataFrame([(10, 1), (10, 1), (10, 4), (11, 4), (12, 2), (13, 3), (None, 1), (14, None)], "SK_ID_CURR long, SK_ID_BUREAU long")
    months = [spark.createDataFrame(rows, SCHEMAS["bureau_balance"]) for rows in batches]
    landing = scratch_path(spark, "landing")
    job = streams.bureau_status_profile_stream(spark, scratch_path(spark, "stream-out"), bureau)
    for rows in months:
        rows.coalesce(1).write.mode("append").parquet(landing)
        job.drain(landing)
    shares = lambda df: {r.SK_ID_CURR: r.STATUS_SHARES for r in df.collect()}
    assert shares(job.table_now()) == shares(bureau_status_profile(bureau, months[0].union(months[1])))


def test_current_table_ignores_an_unfinished_batch(spark):
    table = streams.CurrentTable(spark, scratch_path(spark, "current"), ["k"])
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    seen = lambda: {(r.k, r.v) for r in table.read().collect()}
    table.merge(rows(("a", 1), (None, 1)), 0)
    table.merge(rows(("b", 2), (None, 2)), 1)
    assert seen() == {("a", 1), ("b", 2), (None, 2)}
    # A batch that stopped after its rows, before its note: the table before it counts, and a replay repairs it.
    rows(("lost", 0)).write.mode("overwrite").parquet(table._path("rows", 0))
    assert seen() == {("a", 1), ("b", 2), (None, 2)}
    for _ in range(2):
        table.merge(rows(("a", 3)), 2)
        assert seen() == {("a", 3), ("b", 2), (None, 2)}


def test_a_repeated_batch_that_stops_midway_loses_no_payments(spark, sf001, monkeypatch):
    from riskframe.plans import refresh

    payments = read_table(spark, sf001, "installments_payments")
    part = F.pmod(F.xxhash64("SK_ID_PREV"), F.lit(2))
    store = InstallmentFeatureStore(spark, scratch_path(spark, "refresh-stop-test"), buckets=4)
    before = store.apply("first", payments.where(part == 0)).toPandas()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "merge_installment_partials", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.apply("first", payments.where(part == 0))
    frames_equal(store.table().toPandas(), before, "SK_ID_CURR")
    after = store.apply("second", payments.where(part == 1)).toPandas()
    frames_equal(after, jobs.installment_features(spark, sf001).toPandas(), "SK_ID_CURR", rtol=1e-6)


def test_a_replayed_batch_that_stops_midway_shows_the_whole_table_before_it(spark):
    table = streams.CurrentTable(spark, scratch_path(spark, "replay"), ["k"])
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k long, v long")
    table.merge(rows((1, 1), (2, 2)), 0)
    table.merge(rows((2, 5), (3, 3)), 1)

    def stop(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        table.merge(rows((2, 5), (3, 3)), 1, derive=stop)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1), (2, 2)]
    table.merge(rows((2, 5), (3, 3)), 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1), (2, 5), (3, 3)]
