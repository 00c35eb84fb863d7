"""Reproducible exact-size draws without a global sort.

Each row gets a pseudo-random rank from a hash of its key and a seed, so the
draw depends only on (seed, key): not on row order, partitioning or reruns.
Taking exactly ``k`` rows means finding the ``k``-th smallest rank, which is an
order statistic; :func:`kth_values` finds it with bounded aggregations, and
the choice itself is then a plain filter that runs where the rows are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.order_stats import kth_values

# Ranks keep 53 bits of the hash so that they are exact in a double.
_RANK_BITS = 1 << 53


def seeded_rank(key: str, seed: int, stream: int = 0) -> Column:
    """A pseudo-random rank in [0, 2**53) from the key, the seed and a stream number.

    Different streams give independent draws for the same seed.
    """
    h = F.xxhash64(F.col(key).cast("long"), F.lit(int(seed)), F.lit(int(stream)))
    return F.pmod(h, F.lit(_RANK_BITS)).cast("double")


def choose_exactly(df: DataFrame, key: str, k: int, seed: int, stream: int = 0) -> Column:
    """A boolean column that is true for exactly ``k`` rows of ``df``.

    The chosen rows are those with the ``k`` smallest (rank, key) pairs; keys
    must be distinct and non-null.  Returns a column expression to use on
    ``df`` itself.
    """
    rank = seeded_rank(key, seed, stream)
    if k <= 0:
        return F.lit(False)
    ranked = df.select(F.col(key).cast("double").alias("key"), rank.alias("r"))
    t = kth_values(ranked, {"r": [k - 1]})[("r", k - 1)]
    row = ranked.agg(
        F.count_if(F.col("r") < t).alias("below"), F.count_if(F.col("r") == t).alias("tied")
    ).collect()[0]
    take_tied = k - int(row["below"])
    if take_tied >= int(row["tied"]):
        return rank <= F.lit(t)
    # Several keys share the threshold rank: break the tie by the smaller key.
    tied = ranked.where(F.col("r") == t)
    cut = kth_values(tied, {"key": [take_tied - 1]})[("key", take_tied - 1)]
    return (rank < F.lit(t)) | ((rank == F.lit(t)) & (F.col(key).cast("double") <= F.lit(cut)))


def holdout_split(
    applicants: DataFrame, test_fraction: float = 0.2, seed: int = 42, key: str = "SK_ID_CURR"
) -> DataFrame:
    """(key, TARGET, split) with exactly ceil(test_fraction * n) rows marked 'test'."""
    n = applicants.count()
    k = math.ceil(test_fraction * n - 1e-9)
    chosen = choose_exactly(applicants, key, k, seed, stream=0)
    return applicants.select(
        key, "TARGET", F.when(chosen, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )


def balanced_training_set(
    split: DataFrame, seed: int = 42, negatives: int | None = None, key: str = "SK_ID_CURR"
) -> DataFrame:
    """Every training positive and exactly ``negatives`` seeded training negatives.

    ``negatives`` defaults to the number of training positives.  The draw uses
    its own stream, independent of the split's.
    """
    train = split.where(F.col("split") == "train").select(key, "TARGET")
    row = train.agg(
        F.count_if(F.col("TARGET") == 1).alias("pos"), F.count_if(F.col("TARGET") == 0).alias("neg")
    ).collect()[0]
    m = int(row["pos"]) if negatives is None else int(negatives)
    if m > int(row["neg"]):
        raise ValueError(f"asked for {m} training negatives but only {row['neg']} exist")
    neg = train.where(F.col("TARGET") == 0)
    chosen = choose_exactly(neg, key, m, seed, stream=1)
    return train.where((F.col("TARGET") == 1) | ((F.col("TARGET") == 0) & chosen))
