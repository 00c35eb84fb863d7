"""Load raw credit tables into typed tables, quarantining rows that cannot be linked.

Each source is read with its declared schema, NaN is stored as NULL, and
every row lacking a key it needs goes to a quarantine table with all its
values.  Both are written with ``overwrite`` as two partitions of one folder,
so rerunning the job, also after a stop midway, replaces the tables instead of
appending twice.  Each partition is written by itself: writing both at once
would first sort all rows by their outcome.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.csvfiles import csv_fields
from riskframe.sources.tables import LINK_KEYS, SCHEMAS, conform

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint"


def usable(name: str):
    """True for rows whose linking keys are all present."""
    cond = F.lit(True)
    for k in LINK_KEYS[name]:
        cond = cond & F.col(k).isNotNull()
    return cond


def ingest_table(spark: SparkSession, name: str, raw: DataFrame, out_dir: str, rows: int) -> tuple[int, int]:
    """Write the typed and the quarantined rows of one source, which has ``rows`` rows.

    The source is read again for the quarantined rows only if the typed ones are not all.  NaN counts as missing in typed rows; quarantined ones keep all values as they came.

    Rows land in ``<out_dir>/<name>/ingest_outcome=written`` and
    ``<out_dir>/<name>/ingest_outcome=quarantined``; the counts come from the written
    files' metadata.  Returns (written, quarantined).
    """
    declared = conform(raw, SCHEMAS[name], nan_as_null=False)
    typed = declared.where(usable(name)).withColumns({
        f.name: F.nanvl(f.name, F.lit(None).cast("double")) for f in SCHEMAS[name].fields if isinstance(f.dataType, T.DoubleType)
    })

    def write(part: DataFrame, outcome: str) -> int:
        folder = os.path.join(out_dir, name, f"ingest_outcome={outcome}")
        part.write.mode("overwrite").parquet(folder)
        return spark.read.schema(part.schema).parquet(folder).count()

    written = write(typed, "written")
    rest = declared.where(~usable(name)) if written < rows else spark.createDataFrame([], declared.schema)
    return written, write(rest, "quarantined")


def ingest_credit_history(spark: SparkSession, sources: dict[str, str], out_dir: str) -> DataFrame:
    """Ingest each named source file or folder (Parquet or CSV); one report row per source.

    ``rows_read`` counts the source itself, so ``rows_read = rows_written +
    rows_quarantined`` checks that nothing was lost on the way.  The sources
    are independent, so their jobs are submitted together: small tables then
    share the cluster with large ones instead of each holding it alone.
    """
    def one(item: tuple[str, str]) -> tuple[str, int, int, int]:
        name, path = item
        raw = read_source(spark, name, path)
        read = raw.count()
        written, quarantined = ingest_table(spark, name, raw, out_dir, read)
        return name, read, written, quarantined

    items = list(sources.items())
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        report = list(pool.map(one, items))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def read_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """A raw table: CSV where the path ends in ``.csv``, else Parquet."""
    return read_csv_table(spark, path, name) if path.rstrip("/").endswith(".csv") else spark.read.parquet(path)


def _part(spark: SparkSession, out_dir: str, name: str, status: str) -> DataFrame:
    """Rows of one outcome; a folder that is not there raises, it is not an empty table."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("ingest_outcome", T.StringType())])
    rows = spark.read.schema(schema).parquet(os.path.join(out_dir, name))
    return rows.where(F.col("ingest_outcome") == status).drop("ingest_outcome")


def typed_tables(spark: SparkSession, out_dir: str, names=None) -> dict[str, DataFrame]:
    """The typed tables written by :func:`ingest_credit_history`."""
    return {n: _part(spark, out_dir, n, "written") for n in (names or SCHEMAS)}


def quarantine_tables(spark: SparkSession, out_dir: str, names=None) -> dict[str, DataFrame]:
    """The rows :func:`ingest_credit_history` set aside for a missing linking key."""
    return {n: _part(spark, out_dir, n, "quarantined") for n in (names or SCHEMAS)}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a credit table exported as CSV with a header, with its declared types.

    Columns are found by header name, in any order; those that are not declared are left
    out, and a declared one that no file has is an error.
    """
    fields = csv_fields(spark, path)
    if absent := [f.name for f in SCHEMAS[name].fields if f.name not in fields.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    return fields.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
