"""Column expressions used by the credit features.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push no rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_double() -> Column:
    """A NULL of type double."""
    return F.lit(None).cast("double")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den with IEEE semantics for a zero divisor.

    x/0 is +infinity for x > 0 and -infinity for x < 0; 0/0 and any NULL
    operand give NULL.  Safe under ANSI mode, which would raise on x/0.
    """
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), null_double())
        .when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
        .otherwise(null_double())
    )


def difference(a, b) -> Column:
    """a - b; NULL when either is NULL (amount still owed when a is due, b paid)."""
    return _col(a).cast("double") - _col(b).cast("double")


def days_late(due, paid) -> Column:
    """Days paid after the due day; 0 when paid on time, early, or when a day is missing."""
    return F.coalesce(F.greatest(_col(paid) - _col(due), F.lit(0.0)), F.lit(0.0)).cast("double")


def days_early(due, paid) -> Column:
    """Days paid before the due day; 0 when late, on time, or when a day is missing."""
    return F.coalesce(F.greatest(_col(due) - _col(paid), F.lit(0.0)), F.lit(0.0)).cast("double")


def flag_above(c, threshold=0) -> Column:
    """1 when the value exceeds ``threshold``, else 0 (also when it is missing)."""
    return F.when(_col(c) > threshold, F.lit(1)).otherwise(F.lit(0))


def nan_to_null(c) -> Column:
    """Turn a NaN result (such as a variance over an infinity) into NULL."""
    return F.nanvl(_col(c), null_double())


def finite_or_null(c) -> Column:
    """Keep finite values; NaN and both infinities become NULL."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), null_double()).otherwise(x)
