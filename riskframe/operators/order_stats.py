"""Exact order statistics (k-th smallest values) of large columns.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer, which does not hold at billions of rows.  Here an exact
k-th value is found in three bounded steps:

1. ``percentile_approx`` brackets each wanted rank between two of the column's
   own values, with a guaranteed rank error of at most ``n / accuracy``;
2. one scan counts, per wanted rank, the values below the bracket and pulls
   out only the values inside it (about ``4 n / accuracy`` of them);
3. a window over the bracket values, ordered and partitioned by (column,
   rank), walks the running count to the exact position, so a task never sees
   more than one bracket.

Every step is a DataFrame aggregation or window; nothing but one value per
wanted rank reaches the driver.  If a bracket ever misses its rank (it cannot
under the documented error bound, but floating ties are checked anyway), the
bracket is widened and that rank is searched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def _probabilities(k: int, n: int, eps: float) -> tuple[float | None, float | None]:
    lo = k / n - 2 * eps
    hi = (k + 1) / n + 2 * eps
    return (lo if lo > 0 else None), (hi if hi < 1 else None)


def kth_values(
    df: DataFrame,
    ranks: dict[str, list[int]],
    accuracy: int = DEFAULT_ACCURACY,
    counts: dict[str, int] | None = None,
) -> dict[tuple[str, int], float]:
    """The k-th smallest non-null value (0-based, repeats counted) of each column.

    ``ranks`` maps a numeric column of ``df`` to the ranks wanted from it.  NULL
    entries are not values.  ``counts`` may give the non-null count per column
    when the caller already has it.  Returns {(column, k): value}.
    """
    cols = [c for c, ks in ranks.items() if ks]
    if not cols:
        return {}
    if counts is None:
        row = df.agg(*[F.count(c).alias(c) for c in cols]).collect()[0]
        counts = {c: int(row[c]) for c in cols}
    for c in cols:
        for k in ranks[c]:
            if not 0 <= k < counts[c]:
                raise ValueError(f"rank {k} outside 0..{counts[c] - 1} of column {c}")

    pending = [(c, k) for c in cols for k in ranks[c]]
    found: dict[tuple[str, int], float] = {}
    eps = 1.0 / accuracy
    while pending:
        bounds = _brackets(df, pending, counts, eps, accuracy)
        resolved = _resolve(df, pending, bounds)
        found.update(resolved)
        pending = [t for t in pending if t not in resolved]
        eps *= 8
        if eps > 1:
            # Open brackets on both sides hold every value, so this cannot repeat.
            eps = 1.0
    return found


def _brackets(df, pending, counts, eps, accuracy):
    """(lo, hi) per pending (column, rank); None stands for an open side."""
    probs: dict[str, list[float]] = {}
    wanted = {}
    for c, k in pending:
        lo, hi = _probabilities(k, counts[c], eps) if eps < 1 else (None, None)
        wanted[(c, k)] = (lo, hi)
        for p in (lo, hi):
            if p is not None:
                probs.setdefault(c, []).append(p)
    if probs:
        row = df.agg(
            *[
                F.percentile_approx(F.col(c).cast("double"), ps, accuracy).alias(c)
                for c, ps in probs.items()
            ]
        ).collect()[0]
        approx = {c: dict(zip(ps, row[c])) for c, ps in probs.items()}
    else:
        approx = {}
    return {
        t: (
            None if lo is None else approx[t[0]][lo],
            None if hi is None else approx[t[0]][hi],
        )
        for t, (lo, hi) in wanted.items()
    }


def bracket_values(df: DataFrame, pending, bounds) -> DataFrame:
    """(slot, v) for every value inside the bracket of the ``slot``-th pending rank."""
    inside = []
    for slot, (c, k) in enumerate(pending):
        lo, hi = bounds[(c, k)]
        v = F.col(c).cast("double")
        within = v.isNotNull()
        if lo is not None:
            within = within & (v >= F.lit(lo))
        if hi is not None:
            within = within & (v <= F.lit(hi))
        inside.append(F.when(within, F.struct(F.lit(slot).alias("slot"), v.alias("v"))))
    return df.select(F.explode(F.filter(F.array(*inside), lambda s: s.isNotNull())).alias("s")).select("s.slot", "s.v")


def _resolve(df, pending, bounds):
    """Exact values for the ranks whose bracket contains them.

    One aggregation counts the values below each bracket.  The values inside
    are counted per distinct value and walked in order, each bracket by itself.
    """
    starts = {slot: bounds[t][0] for slot, t in enumerate(pending) if bounds[t][0] is not None}
    offsets = dict.fromkeys(range(len(pending)), 0)
    if starts:
        below = [F.count_if(F.col(pending[s][0]).cast("double") < F.lit(lo)).alias(f"b{s}") for s, lo in starts.items()]
        row = df.agg(*below).collect()[0]
        offsets.update({s: int(row[f"b{s}"]) for s in starts})

    counts = bracket_values(df, pending, bounds).groupBy("slot", "v").count()
    w = Window.partitionBy("slot").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # How many more values of the bracket each rank needs.
    wanted = df.sparkSession.createDataFrame(
        [(s, int(k) - offsets[s]) for s, (_, k) in enumerate(pending)], "slot int, k bigint"
    )
    hits = (
        counts.withColumn("upto", F.sum("count").over(w))
        .join(F.broadcast(wanted), "slot")
        .where((F.col("upto") > F.col("k")) & (F.col("upto") - F.col("count") <= F.col("k")))
        .select("slot", "v")
        .collect()
    )
    return {pending[r["slot"]]: r["v"] for r in hits}


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = DEFAULT_ACCURACY):
    """Exact median and non-null count of each column: {column: (count, median or None)}.

    The median is the middle value of an odd count and the mean of the two
    middle values of an even count.

    Columns are turned into rows first, so two small plans serve any number of them: one finds a
    range around each median, the other counts the values below it and walks those inside.  A column
    with no more than ``accuracy`` values is walked whole.
    """
    if not cols:
        return {}
    cells = [F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("v")) for i, c in enumerate(cols)]
    values = df.select(F.inline(F.array(*cells))).where("v IS NOT NULL")
    near = [0.5 - 4 / accuracy, 0.5 + 4 / accuracy]
    ranges = values.groupBy("slot").agg(F.count("v").alias("n"), F.percentile_approx("v", near, accuracy).alias("near")).collect()  # one row per column
    if not ranges:
        return dict.fromkeys(cols, (0, None))
    bounds = df.sparkSession.createDataFrame(
        [(r["slot"], r["n"], *(r["near"] if r["n"] > accuracy else (None, None))) for r in ranges], "slot int, n bigint, low double, high double"
    )
    placed = values.join(F.broadcast(bounds), "slot").where("high IS NULL OR v <= high")
    inside = F.when(F.col("low").isNull() | (F.col("v") >= F.col("low")), F.col("v"))
    counts = placed.groupBy("slot", "n", inside.alias("v")).agg(F.count(F.lit(1)).alias("times"))
    upto = F.sum("times").over(Window.partitionBy("slot").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    holds = lambda k: (F.col("upto") > k) & (F.col("upto") - F.col("times") <= k)
    middle = [F.max(F.when(holds(k), F.col("v"))) for k in (F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))]
    found = counts.withColumn("upto", upto).groupBy("slot").agg(((middle[0] + middle[1]) / 2).alias("median")).collect()
    medians, sizes = {r["slot"]: r["median"] for r in found}, {r["slot"]: r["n"] for r in ranges}
    return {c: (int(sizes.get(i, 0)), medians.get(i)) for i, c in enumerate(cols)}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000):
    """Approximate median (one of the column's values) and exact count: {column: (count, value)}."""
    if not cols:
        return {}
    row = df.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[
            F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{i}")
            for i, c in enumerate(cols)
        ],
    ).collect()[0]
    return {
        c: (int(row[f"n_{i}"]), row[f"m_{i}"] if row[f"n_{i}"] else None)
        for i, c in enumerate(cols)
    }
