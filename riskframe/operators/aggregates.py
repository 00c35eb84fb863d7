"""Grouped aggregates that Spark lacks as a single call.

Category counts and shares are produced inside the main ``groupBy().agg()`` of
a table, as one conditional count per level, so each input table is scanned
and shuffled once.  The levels come from a cheap distinct job over the
category column alone.  When a column has more levels than a wide aggregate
should carry, the counts fall back to a two-step grouped form that needs no
level list at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import ratio

# Above this many levels a column's counts are computed by grouping on (key, level).
MAX_INLINE_LEVELS = 256


def distinct_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each string column, from one small job.

    Only the named columns are read; partial aggregation collapses repeats on
    every executor before the shuffle, so what reaches the driver is bounded by
    the number of distinct levels, not by the number of rows.
    """
    if not cols:
        return {}
    entries = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    )
    rows = (
        df.select(entries.alias("e"))
        .select("e.c", "e.v")
        .where(F.col("v").isNotNull())
        .distinct()
        .collect()
    )
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def level_count_columns(col: str, levels: list[str], prefix: str) -> list[Column]:
    """One ``count_if(col = level)`` aggregate per level, named ``<prefix><i>``."""
    return [
        F.count_if(F.col(col) == F.lit(v)).alias(f"{prefix}{i}") for i, v in enumerate(levels)
    ]


def count_map_from_columns(col: str, levels: list[str], prefix: str, present: str) -> Column:
    """Map level -> count over levels with a non-zero count; NULL when ``present`` is 0."""
    if not levels:
        return F.lit(None).cast("map<string,bigint>")
    m = F.map_from_arrays(
        F.array(*[F.lit(v) for v in levels]),
        F.array(*[F.col(f"{prefix}{i}") for i in range(len(levels))]),
    )
    return F.when(F.col(present) > 0, F.map_filter(m, lambda k, v: v > 0))


def grouped_count_map(df: DataFrame, key: str, col: str, name: str) -> DataFrame:
    """(key, map level -> count) for keys with at least one non-null level.

    The form used for columns with very many levels: counts per (key, level)
    are partially aggregated before the shuffle, and each key's map holds at
    most one entry per distinct level.
    """
    counts = df.where(F.col(key).isNotNull() & F.col(col).isNotNull()).groupBy(key, col).count()
    return counts.groupBy(key).agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col(col).cast("string"), F.col("count"))))
        ).alias(name)
    )


def share_columns(levels: list[str], prefix: str, denominator: str) -> list[Column]:
    """Each level's count divided by ``denominator`` with IEEE x/0 rules."""
    return [ratio(F.col(f"{prefix}{i}"), F.col(denominator)) for i in range(len(levels))]


def means_and_deviations(df: DataFrame, cols: list[str]) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation of each non-null double column.

    One MLlib ``Summarizer`` pass over the columns assembled into a vector: a
    single compact aggregation however many columns there are.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Summarizer

    if not cols:
        return [], []
    vec = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="error").transform(
        df.select(*[F.col(c).cast("double") for c in cols])
    )
    s = vec.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s")).first()["s"]
    n = float(s["count"])
    if n == 0:
        return [float("nan")] * len(cols), [float("nan")] * len(cols)
    means = [float(x) for x in s["mean"].toArray()]
    scale = (n - 1) / n
    stds = [max(float(v) * scale, 0.0) ** 0.5 if n > 1 else 0.0 for v in s["variance"].toArray()]
    return means, stds
