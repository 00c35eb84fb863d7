"""Helpers that several test modules share: test folders, DuckDB views and comparison of results."""

import os

import duckdb
import pandas as pd

TABLES = [
    "application", "bureau", "bureau_balance", "previous_application",
    "installments_payments", "pos_cash_balance", "credit_card_balance",
]


def data_dir(scale: str) -> str:
    """Folder of one test scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``base`` registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base, t + '.parquet')}'")
    return con


def _one_null_form(df: pd.DataFrame) -> pd.DataFrame:
    """Numbers and flags as float64 with NaN for null, everything else as objects with None.

    Spark and DuckDB hand nulls to pandas as NaN, None or <NA> depending on the
    column type, so both sides are brought to one form before comparing.
    """
    out = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_numeric_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return pd.DataFrame(out, index=df.index)


def frames_equal(left: pd.DataFrame, right: pd.DataFrame, key, rtol=1e-9):
    """Same rows (compared after sorting by ``key``) and values, floats within ``rtol``."""
    key = [key] if isinstance(key, str) else key
    cols = list(right.columns)
    a = _one_null_form(left[cols].sort_values(key, na_position="first").reset_index(drop=True))
    b = _one_null_form(right[cols].sort_values(key, na_position="first").reset_index(drop=True))
    assert len(a) == len(b), (len(a), len(b))
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=rtol, atol=1e-12)
