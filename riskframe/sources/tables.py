"""Declared schemas of the seven credit-history tables and typed readers.

Every reader casts the declared columns to their declared types, keeps any
extra columns as they are, and turns NaN in double columns into NULL, so that
missing values behave the same way in every later aggregate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APPLICATION = _schema(
    ("SK_ID_CURR", L), ("TARGET", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
    ("FLAG_OWN_CAR", S), ("CNT_CHILDREN", L), ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D),
    ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D), ("NAME_INCOME_TYPE", S),
    ("NAME_EDUCATION_TYPE", S), ("NAME_FAMILY_STATUS", S), ("OCCUPATION_TYPE", S),
    ("ORGANIZATION_TYPE", S), ("DAYS_BIRTH", L), ("DAYS_EMPLOYED", L),
    ("REGION_RATING_CLIENT", L), ("EXT_SOURCE_1", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
)

BUREAU = _schema(
    ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_TYPE", S),
    ("DAYS_CREDIT", L), ("CREDIT_DAY_OVERDUE", L), ("CNT_CREDIT_PROLONG", L),
    ("DAYS_CREDIT_ENDDATE", D), ("AMT_CREDIT_MAX_OVERDUE", D), ("AMT_CREDIT_SUM", D),
    ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D), ("AMT_CREDIT_SUM_OVERDUE", D),
    ("AMT_ANNUITY", D),
)

BUREAU_BALANCE = _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", L), ("STATUS", S))

PREVIOUS_APPLICATION = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S),
    ("NAME_CONTRACT_STATUS", S), ("NAME_YIELD_GROUP", S), ("DAYS_DECISION", L),
    ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_ANNUITY", D), ("CNT_PAYMENT", D),
)

INSTALLMENTS_PAYMENTS = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", D),
    ("NUM_INSTALMENT_NUMBER", L), ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D),
    ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D),
)

POS_CASH_BALANCE = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("CNT_INSTALMENT", D),
    ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
)

CREDIT_CARD_BALANCE = _schema(
    ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", L), ("AMT_BALANCE", D),
    ("AMT_CREDIT_LIMIT_ACTUAL", L), ("AMT_TOTAL_RECEIVABLE", D), ("AMT_PAYMENT_CURRENT", D),
    ("NAME_CONTRACT_STATUS", S), ("SK_DPD", L), ("SK_DPD_DEF", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "application": APPLICATION,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "pos_cash_balance": POS_CASH_BALANCE,
    "credit_card_balance": CREDIT_CARD_BALANCE,
}

# Keys a row needs to be linked to its parent; a null in any of them makes the row unusable.
LINK_KEYS: dict[str, list[str]] = {
    "application": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_CURR", "SK_ID_PREV"],
    "installments_payments": ["SK_ID_CURR", "SK_ID_PREV"],
    "pos_cash_balance": ["SK_ID_CURR", "SK_ID_PREV"],
    "credit_card_balance": ["SK_ID_CURR", "SK_ID_PREV"],
}


def conform(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Cast declared columns to their types and keep extra columns; NaN becomes NULL unless told otherwise."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if nan_as_null and isinstance(f.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


def table_path(base: str, name: str) -> str:
    """Path of a table stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one credit table from ``base`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), SCHEMAS[name])


def read_tables(spark: SparkSession, base: str, names=None) -> dict[str, DataFrame]:
    """Read several credit tables (all seven by default) keyed by name."""
    return {n: read_table(spark, base, n) for n in (names or SCHEMAS)}
