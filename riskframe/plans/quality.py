"""Referential checks of the history tables against their parents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, link key, parent table, parent key) for each history table.
LINKS = [
    ("bureau", "SK_ID_CURR", "application", "SK_ID_CURR"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_CURR", "application", "SK_ID_CURR"),
    ("installments_payments", "SK_ID_CURR", "application", "SK_ID_CURR"),
    ("pos_cash_balance", "SK_ID_CURR", "application", "SK_ID_CURR"),
    ("credit_card_balance", "SK_ID_CURR", "application", "SK_ID_CURR"),
]
ACCOUNT_HISTORIES = {"installments_payments", "pos_cash_balance", "credit_card_balance"}
# Rows that one task compares when it looks for exact repeats.
ROWS_PER_TASK = 500_000


def _flagged(df: DataFrame, key: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag`` = 1 where its key occurs among ``parent_keys`` (distinct)."""
    return df.join(parent_keys.select(F.col(key), F.lit(1).alias(flag)), key, "left")


def repeated_rows(df: DataFrame) -> DataFrame:
    """One row, ``repeated_rows``: how many rows equal an earlier one in all columns.

    Nearly all rows differ, so counting them where they are read would only fill a task's memory.  They
    are dealt out by a hash first, about ROWS_PER_TASK to each task.  The hash does not compress, so it is
    not sent along but computed again where the rows arrive.
    """
    tasks = df.count() // ROWS_PER_TASK + 1
    row_hash = F.xxhash64(*df.columns)
    dealt = df.repartition(tasks, row_hash).withColumn("_row", row_hash)
    return dealt.groupBy("_row", *df.columns).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_rows"))


METRICS = ["rows", "null_key_rows", "orphan_rows", "repeated_rows", "covered_applicants", "unknown_account_rows"]


def _metric_rows(name: str, agg: DataFrame) -> DataFrame:
    """A one-row aggregate turned into (table_name, metric, value) rows."""
    return agg.select(
        F.lit(name).alias("table_name"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in agg.columns
        ])).alias("m"),
    ).select("table_name", "m.metric", "m.value")


def history_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, null keys, orphans, exact repeats, covered applicants and unknown accounts per table.

    Each table is read in one pass for its counts (parent keys arrive through
    a left join with the distinct parent keys) and one grouping for its exact
    repeats.  Tables keyed by applicant count the applicants they cover in
    the same pass, as the distinct keys that found their parent; the monthly
    bureau balances reach applicants through the bureau loans they name.  All
    of them form one DataFrame, so the whole profile runs as a single job.
    """
    app_keys = tables["application"].select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull()).distinct()
    prev_keys = tables["previous_application"].select("SK_ID_PREV").where(F.col("SK_ID_PREV").isNotNull()).distinct()
    parts = []
    for name, key, parent, pkey in LINKS:
        df = tables[name]
        parents = tables[parent].select(F.col(pkey).alias(key)).where(F.col(key).isNotNull()).distinct()
        probe = _flagged(df.select(key, *(["SK_ID_PREV"] if name in ACCOUNT_HISTORIES else [])), key, parents, "_parent")
        if name in ACCOUNT_HISTORIES:
            probe = _flagged(probe, "SK_ID_PREV", prev_keys, "_account")
            unknown = F.count_if(F.col("_account").isNull())
        else:
            unknown = F.lit(None).cast("bigint")
        counts = [
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            F.count_if(F.col(key).isNotNull() & F.col("_parent").isNull()).alias("orphan_rows"),
            unknown.alias("unknown_account_rows"),
        ]
        if key == "SK_ID_CURR" and parent == "application":
            counts.append(F.count_distinct(F.when(F.col("_parent").isNotNull(), F.col(key))).alias("covered_applicants"))
        else:
            linked = tables["bureau"].join(df.select("SK_ID_BUREAU").distinct(), "SK_ID_BUREAU", "left_semi")
            applicants = linked.select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull()).distinct()
            covered = app_keys.join(applicants, "SK_ID_CURR", "left_semi")
            parts.append(_metric_rows(name, covered.agg(F.count(F.lit(1)).alias("covered_applicants"))))
        parts.append(_metric_rows(name, probe.agg(*counts)))
        parts.append(_metric_rows(name, repeated_rows(df)))
    long = reduce(DataFrame.unionByName, parts)
    wide = long.groupBy("table_name").pivot("metric", METRICS).agg(F.first("value"))
    return wide.select("table_name", *[F.col(m).cast("bigint").alias(m) for m in METRICS])
