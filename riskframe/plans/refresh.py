"""Stored per-applicant tables, upserted batch by batch.

Applicants are spread over a fixed number of hash buckets.  Layout of one
stored table under its folder:

* ``partials/attempt=<a>/bucket=<b>``: mergeable sums of one attempt to apply a batch;
* ``features/v=<n>/bucket=<b>``: the rows of bucket ``b`` as written by version ``n``;
* ``manifest/<n>``: which version holds each bucket after version ``n``;
* ``applied/<n>``: the batch that version ``n`` applied, and the attempt that holds its sums.

Applying a batch writes its sums to a new folder, recomputes the features
of just the applicants it touches (from the stored sums of all batches, never
from old rows, reading only the buckets they live in), carries the untouched rows of those buckets
over by an anti join, and writes only the touched buckets as a new version.
The batch's record is written last, so a merge that stops midway leaves the
previous table in force, and reapplying a batch produces the same rows.
The work per batch is bounded by the buckets it touches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from riskframe.plans.features import (
    INSTALLMENT_COLUMNS,
    KEY,
    account_partials,
    installment_partials,
    merge_credit_card_partials,
    merge_installment_partials,
    merge_pos_cash_partials,
)
from riskframe.sources.tables import SCHEMAS, conform

DEFAULT_BUCKETS = 64


def _with(schema: T.StructType, **more: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, *[T.StructField(name, kind) for name, kind in more.items()]])


class BucketedTable:
    """A stored table of rows per applicant; each new version rewrites only the buckets it changes."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.buckets = buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(KEY)), F.lit(self.buckets)).cast("int")

    def _read_json(self, folder: str) -> list[Row]:
        try:
            return self.spark.read.option("recursiveFileLookup", "true").json(
                os.path.join(self.root, folder)
            ).collect()
        except AnalysisException:
            return []

    def applied(self) -> list[Row]:
        """The record (version, batch, attempt) of every finished merge, oldest first."""
        return sorted(self._read_json("applied"), key=lambda r: r["version"])

    def _manifest(self) -> tuple[int, dict[int, int]]:
        """(latest finished version, bucket -> version holding it).

        The batch's own record is written after the manifest, so a manifest
        without one may be incomplete and is left alone.
        """
        latest = max((r["version"] for r in self.applied()), default=-1)
        if latest < 0:
            return -1, {}
        rows = self._read_json(os.path.join("manifest", f"{latest:08d}"))
        return latest, {r["bucket"]: r["holder"] for r in rows if r["bucket"] >= 0}

    def table(self, only: Iterable[int] | None = None) -> DataFrame:
        """The table after the last completed merge, or just the rows of some buckets."""
        holders = self._manifest()[1]
        wanted = holders.keys() if only is None else holders.keys() & set(only)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.root, "features", f"v={holders[b]}", f"bucket={b}") for b in sorted(wanted)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, keys: DataFrame, touched: list[int], fresh: DataFrame | None, batch_id: str, attempt: str = "") -> None:
        """Put the ``fresh`` rows in place of all rows of the applicants in ``keys``, who live in the ``touched`` buckets."""
        latest, holders = self._manifest()
        version = latest + 1
        if touched:
            kept = self.table(touched).join(keys.select(KEY), KEY, "left_anti")
            merged = kept.unionByName(fresh).withColumn("bucket", self.bucket())
            folder = os.path.join(self.root, "features", f"v={version}")
            merged.write.mode("overwrite").partitionBy("bucket").parquet(folder)
            # A bucket without any row has no folder.
            rows = self.spark.read.schema(_with(self.schema, bucket=T.IntegerType())).parquet(folder)
            written = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
            holders = {b: v for b, v in holders.items() if b not in touched} | dict.fromkeys(written, version)
        self.spark.createDataFrame(
            [(version, b, v) for b, v in sorted(holders.items())] or [(version, -1, -1)],
            "version int, bucket int, holder int",
        ).write.mode("overwrite").json(os.path.join(self.root, "manifest", f"{version:08d}"))
        self.spark.createDataFrame([(version, batch_id, attempt)], "version int, batch string, attempt string").write.mode(
            "overwrite"
        ).json(os.path.join(self.root, "applied", f"{version:08d}"))


class FeatureStore(BucketedTable):
    """The features that one history table gives each applicant, kept current from mergeable sums."""

    source: str

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        nothing = self.partials(spark.createDataFrame([], SCHEMAS[self.source]))
        self.sums_schema = _with(nothing.schema, attempt=T.StringType(), bucket=T.IntegerType())
        super().__init__(spark, root, self.merged(nothing).schema, buckets)

    def partials(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def merged(self, partials: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _sums(self, attempts: Iterable[str]) -> DataFrame:
        folder = os.path.join(self.root, "partials")
        paths = [os.path.join(folder, f"attempt={a}") for a in sorted(attempts)]
        return self.spark.read.schema(self.sums_schema).option("basePath", folder).parquet(*paths)

    def keys_of_batches(self, known: set[str]) -> DataFrame | None:
        """Applicants named in finished batches other than the ``known`` ones; None without such a batch."""
        attempts = {r["batch"]: r["attempt"] for r in self.applied() if r["batch"] not in known}
        return self._sums(attempts.values()).select(KEY) if attempts else None

    def apply(self, batch_id: str, rows: DataFrame) -> DataFrame:
        """Upsert the features of every applicant that ``rows`` names."""
        # Every attempt has its own folder, so one that stops leaves the sums of an earlier one alone.
        attempt = uuid.uuid4().hex
        sums = self.partials(conform(rows, SCHEMAS[self.source])).withColumn("bucket", self.bucket())
        sums.write.partitionBy("bucket").parquet(os.path.join(self.root, "partials", f"attempt={attempt}"))

        keys = self._sums([attempt]).select(KEY, "bucket").distinct()
        touched = sorted(r["bucket"] for r in keys.select("bucket").distinct().collect())
        fresh = None
        if touched:
            # The latest finished attempt of each batch makes up the history.
            known = {r["batch"]: r["attempt"] for r in self.applied()} | {batch_id: attempt}
            history = self._sums(known.values()).where(F.col("bucket").isin(touched))
            fresh = self.merged(history.join(keys.select(KEY), KEY, "left_semi").drop("attempt", "bucket"))
        self.replace(keys, touched, fresh, batch_id, attempt)
        return self.table()


class InstallmentFeatureStore(FeatureStore):
    source = "installments_payments"

    def partials(self, rows: DataFrame) -> DataFrame:
        return installment_partials(rows)

    def merged(self, partials: DataFrame) -> DataFrame:
        return merge_installment_partials(partials).select(*INSTALLMENT_COLUMNS)


class PosCashFeatureStore(FeatureStore):
    source = "pos_cash_balance"

    def partials(self, rows: DataFrame) -> DataFrame:
        return account_partials(rows)

    def merged(self, partials: DataFrame) -> DataFrame:
        return merge_pos_cash_partials(partials)


class CreditCardFeatureStore(FeatureStore):
    source = "credit_card_balance"

    def partials(self, rows: DataFrame) -> DataFrame:
        return account_partials(rows, ("AMT_TOTAL_RECEIVABLE",))

    def merged(self, partials: DataFrame) -> DataFrame:
        return merge_credit_card_partials(partials)
