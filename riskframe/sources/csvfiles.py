"""CSV files as people export them: columns found by header name, types found from the values.

The files of one table may list their columns in different orders and have columns that others
lack.  Fields may be quoted (inner quotes doubled) and may span lines.  The fields
empty, NA, N/A, NaN, null and NULL are missing; any other text is kept exactly as written.
"""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

MISSING = ["", "NA", "N/A", "NaN", "null", "NULL"]
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf)$"
REPORT = "table_name string, column_name string, type string, rows bigint, missing bigint, distinct_values bigint"


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        header=True, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        nullValue="\u0000", emptyValue="", mode="FAILFAST",
    )


def csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """All records of a CSV file or folder as strings, missing fields as null, with every column that some file has.

    Only the first record of each file is read to learn its columns; files with the same
    header are then read together.
    """
    files = [r.path for r in spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect()]
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda file: tuple(_reader(spark).csv(file).columns), files))
    alike = defaultdict(list)
    for file, header in zip(files, headers, strict=True):
        alike[header].append(file)
    if not alike:
        raise ValueError(f"{path} holds no CSV records")
    whole = None
    for header, members in sorted(alike.items()):
        schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in header)
        part = _reader(spark).schema(schema).csv(members)
        whole = part if whole is None else whole.unionByName(part, allowMissingColumns=True)
    return whole.select(*[F.when(~_named(c).isin(MISSING), _named(c)).alias(c) for c in whole.columns])


def _named(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def infer_types(fields: DataFrame) -> dict[str, str]:
    """The type of every column, from all its values in one pass.

    bigint if all are whole numbers of 64 bits, else double if all are numbers, inf or -inf, else string;
    a column without values is double.
    """
    def all_are(c: Column, test: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(c.isNotNull(), test)), F.lit(True))

    tests = []
    for i, name in enumerate(fields.columns):
        c = _named(name)
        whole = c.rlike(_WHOLE) & c.try_cast("bigint").isNotNull()
        tests += [F.count(c).alias(f"n{i}"), all_are(c, whole).alias(f"w{i}"), all_are(c, c.rlike(_DECIMAL)).alias(f"d{i}")]
    found = fields.agg(*tests).first()
    return {
        name: "bigint" if found[f"n{i}"] and found[f"w{i}"] else "double" if found[f"d{i}"] else "string"
        for i, name in enumerate(fields.columns)
    }


def read_undeclared_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV table that nobody declared, with its inferred types."""
    fields = csv_fields(spark, path)
    return fields.select(*[_named(name).cast(kind).alias(name) for name, kind in infer_types(fields).items()])


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: type, rows, missing values and different other ones (0.0 and -0.0 are one).

    Columns of one type are counted together, so that numbers need not become text.
    """
    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))

    def counts(kind: str) -> DataFrame:
        values = [F.struct(F.lit(i).alias("at"), _named(c).alias("value")) for i, (c, k) in enumerate(table.dtypes) if k == kind]
        counted = table.select(F.inline(F.array(*values))).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
        return counted.groupBy("at").agg(F.sum("n").alias("rows"), missing.alias("missing"), F.count("value").alias("different"))

    found = {r["at"]: r for r in reduce(DataFrame.union, map(counts, sorted({k for _, k in table.dtypes}))).collect()}
    rows = [(name, c, kind, *(found[i][1:] if i in found else (0, 0, 0))) for i, (c, kind) in enumerate(table.dtypes)]
    return table.sparkSession.createDataFrame(rows, REPORT)


def ingest_undeclared_csv(spark: SparkSession, sources: dict[str, str], out_dir: str) -> DataFrame:
    """Write one typed Parquet table per CSV source to ``<out_dir>/<name>`` and report on their columns.

    The sources are independent, so their jobs run side by side.
    """
    def one(item: tuple[str, str]) -> DataFrame:
        name, path = item
        target = os.path.join(out_dir, name)
        read_undeclared_csv(spark, path).write.mode("overwrite").parquet(target)
        return column_report(spark.read.parquet(target), name)

    with ThreadPoolExecutor(max_workers=max(1, len(sources))) as pool:
        reports = list(pool.map(one, sources.items()))
    whole = spark.createDataFrame([], REPORT)
    for report in reports:
        whole = whole.union(report)
    return whole
