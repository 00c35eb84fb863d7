"""Per-applicant features kept current while history rows arrive as a stream.

Each job is a Structured Streaming aggregation over a folder of parquet
files read with the table's declared schema.  Spark keeps the running
aggregate of every key in its state store and records progress in the
checkpoint folder, so a stopped job restarts from its last committed batch
with no row lost or counted twice.

Every micro-batch emits the keys it changed (update mode), and ``foreachBatch``
merges them into the written current table.  A job that publishes a table made
from all keys has them all emitted (complete mode), so nothing needs merging.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskframe.functions.expressions import flag_above, nan_to_null
from riskframe.plans.features import (
    INSTALLMENT_SPEC,
    KEY,
    installment_rows,
    aggregate_by_spec,
    level_share_map,
)
from riskframe.sources.tables import SCHEMAS, conform


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the parquet files arriving in ``folder``, typed as ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(folder), SCHEMAS[table])


class CurrentTable:
    """The newest row of every key, written again after each batch.

    Two folders take turns.  Each has a note of the batch it was written by, and
    the note follows the rows, so while one folder is being rewritten the other
    one counts.  A batch that is replayed starts from the table before it.
    Reading costs the same after any number of batches.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark, self.root, self.keys = spark, root, keys

    def _path(self, part: str, turn: int) -> str:
        return os.path.join(self.root, part, f"turn={turn}")

    def _latest(self, before: float = math.inf) -> int | None:
        """The folder that holds the newest finished batch below ``before``."""
        batches = {}
        for turn in (0, 1):
            try:
                note = self.spark.read.schema("batch long").json(self._path("finished", turn)).first()
            except AnalysisException:
                continue
            if note and 0 <= note["batch"] < before:
                batches[turn] = note["batch"]
        return max(batches, key=batches.get, default=None)

    def read(self, part: str = "rows") -> DataFrame | None:
        """The table after the last finished batch, or None before the first."""
        turn = self._latest()
        return None if turn is None else self.spark.read.parquet(self._path(part, turn))

    def merge(self, changed: DataFrame, batch: int, derive: Callable[[DataFrame], DataFrame] | None = None, whole: bool = False) -> None:
        """Replace the rows of all keys in ``changed``; ``derive`` makes a second table from the whole.

        With ``whole``, ``changed`` has one row for every key there is, and is the new table as it stands.
        """
        last = self._latest(before=batch)
        turn = 0 if last is None else 1 - last
        newest = changed if whole else self._newest(changed, last)
        self._note(turn, -1)  # a replayed batch rewrites the folder that readers use, so they go back to the other one
        newest.write.mode("overwrite").parquet(self._path("rows", turn))
        if derive:
            derive(self.spark.read.parquet(self._path("rows", turn))).write.mode("overwrite").parquet(self._path("derived", turn))
        self._note(turn, batch)

    def _newest(self, changed: DataFrame, last: int | None) -> DataFrame:
        """The rows in ``changed``, and those of all other keys from the folder ``last``."""
        rows = changed.withColumn("_new", F.lit(1))
        if last is not None:
            rows = rows.unionByName(self.spark.read.parquet(self._path("rows", last)).withColumn("_new", F.lit(0)))
        values = [c for c in changed.columns if c not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_new").alias("row")).select(*self.keys, "row.*")

    def _note(self, turn: int, batch: int) -> None:
        """Say which batch a folder holds; -1 for none."""
        self.spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("overwrite").json(self._path("finished", turn))


# ------------------------------------------------------------------ feature streams

def installment_stream_aggregates() -> list[Column]:
    """The thirteen repayment aggregates, with distinct versions kept as a per-key set."""
    return [
        F.collect_set("NUM_INSTALMENT_VERSION").alias("_versions"),
        *aggregate_by_spec(INSTALLMENT_SPEC, "INSTALLMENT"),
    ]


def installment_features_from(state: DataFrame) -> DataFrame:
    cols = [c for c in state.columns if c not in (KEY, "_versions")]
    return state.select(
        KEY, F.size("_versions").cast("bigint").alias("INSTALLMENT_NUM_INSTALMENT_VERSION_NUNIQUE"), *cols
    )


def pos_cash_stream_aggregates() -> list[Column]:
    return [
        F.collect_set("SK_ID_PREV").alias("_accounts"),
        F.sum(flag_above("SK_DPD_DEF")).cast("bigint").alias("TIMES_PAST_DUE"),
        F.coalesce(F.sum("SK_DPD_DEF"), F.lit(0)).cast("bigint").alias("TOTAL_DPD"),
        F.max("SK_DPD_DEF").cast("bigint").alias("MAX_DPD"),
    ]


def pos_cash_features_from(state: DataFrame) -> DataFrame:
    return state.select(
        KEY, F.size("_accounts").cast("bigint").alias("PREVIOUS_ACCOUNTS"),
        "TIMES_PAST_DUE", "TOTAL_DPD", "MAX_DPD",
    )


def credit_card_stream_aggregates() -> list[Column]:
    return [
        F.collect_set("SK_ID_PREV").alias("_accounts"),
        F.sum(flag_above("SK_DPD_DEF")).cast("bigint").alias("TIMES_PAST_DUE_CREDIT"),
        F.coalesce(F.sum("SK_DPD_DEF"), F.lit(0)).cast("bigint").alias("TOTAL_DPD_CREDIT"),
        F.max("SK_DPD_DEF").cast("bigint").alias("MAX_DPD_CREDIT"),
        nan_to_null(F.avg("AMT_TOTAL_RECEIVABLE")).alias("AVG_AMT_TOT_RECEIVABLE"),
    ]


def credit_card_features_from(state: DataFrame) -> DataFrame:
    return state.select(
        KEY, F.size("_accounts").cast("bigint").alias("PREVIOUS_ACCOUNTS_CREDIT"),
        "TIMES_PAST_DUE_CREDIT", "TOTAL_DPD_CREDIT", "MAX_DPD_CREDIT", "AVG_AMT_TOT_RECEIVABLE",
        (F.col("AVG_AMT_TOT_RECEIVABLE") * F.col("TIMES_PAST_DUE_CREDIT").cast("double")).alias(
            "AVG_TOT_REC_PAST_DUE_INTERR"
        ),
    )


class FeatureStream:
    """One streaming feature job: source folder, output folder and checkpoint.

    ``finish`` turns each changed aggregate into a row of the current table;
    ``derive``, where given, makes the published table from all of these rows.
    """

    def __init__(self, spark: SparkSession, table: str, keys: list[str],
                 prepare: Callable[[DataFrame], DataFrame], aggs: list[Column],
                 finish: Callable[[DataFrame], DataFrame], out: str,
                 derive: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.table, self.keys = spark, table, keys
        self.prepare, self.aggs, self.finish, self.derive = prepare, aggs, finish, derive
        self.current = CurrentTable(spark, os.path.join(out, "current"), keys)
        self.checkpoint = os.path.join(out, "checkpoint")

    def _changes(self, rows: DataFrame) -> DataFrame:
        return self.prepare(rows).groupBy(*self.keys).agg(*self.aggs)

    def drain(self, source: str, files_per_batch: int | None = None) -> None:
        """Process every file now in ``source`` and stop; a later call resumes from there."""
        whole = self.derive is not None
        query = (
            self._changes(read_stream(self.spark, source, self.table, files_per_batch))
            .writeStream.outputMode("complete" if whole else "update").option("checkpointLocation", self.checkpoint).trigger(availableNow=True)
            .foreachBatch(lambda changed, batch: self.current.merge(self.finish(changed), batch, self.derive, whole))
            .start()
        )
        query.awaitTermination()

    def table_now(self) -> DataFrame:
        """The written table; an empty one before the first batch."""
        rows = self.current.read("derived" if self.derive else "rows")
        if rows is not None:
            return rows
        none = self.finish(self._changes(self.spark.createDataFrame([], SCHEMAS[self.table])))
        return self.derive(none) if self.derive else none


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col(KEY).isNotNull())


def installment_features_stream(spark: SparkSession, out: str) -> FeatureStream:
    return FeatureStream(spark, "installments_payments", [KEY],
                         lambda df: installment_rows(_keyed(df)),
                         installment_stream_aggregates(), installment_features_from, out)


def pos_cash_features_stream(spark: SparkSession, out: str) -> FeatureStream:
    return FeatureStream(spark, "pos_cash_balance", [KEY], _keyed,
                         pos_cash_stream_aggregates(), pos_cash_features_from, out)


def credit_card_features_stream(spark: SparkSession, out: str) -> FeatureStream:
    return FeatureStream(spark, "credit_card_balance", [KEY], _keyed,
                         credit_card_stream_aggregates(), credit_card_features_from, out)


def bureau_status_profile_stream(spark: SparkSession, out: str, bureau: DataFrame) -> FeatureStream:
    """Counters per (loan, status), and the profile of every applicant of ``bureau`` made from them.

    Status values need not be known in advance: each (loan, status) pair is
    its own key in the state store.
    """
    return FeatureStream(
        spark, "bureau_balance", ["SK_ID_BUREAU", "STATUS"],
        lambda df: df.where(F.col("SK_ID_BUREAU").isNotNull()),
        [F.count(F.lit(1)).alias("rows"), F.count("MONTHS_BALANCE").alias("months")],
        lambda df: df, out, lambda counts: bureau_status_profile_from_counts(counts, bureau),
    )


def bureau_status_profile_from_counts(counts: DataFrame, bureau: DataFrame) -> DataFrame:
    """The per-applicant mean status shares from per-(loan, status) counters."""
    levels = sorted(r["STATUS"] for r in counts.where(F.col("STATUS").isNotNull()).select("STATUS").distinct().collect())
    per_loan = counts.groupBy("SK_ID_BUREAU").agg(
        F.sum("months").alias("MONTHS_CNT"),
        F.count("STATUS").alias("_statuses"),
        *[F.coalesce(F.sum(F.when(F.col("STATUS") == F.lit(v), F.col("rows"))), F.lit(0)).alias(f"__s_{i}")
          for i, v in enumerate(levels)],
    ).where(F.col("_statuses") > 0)
    return level_share_map(per_loan, bureau, levels)
