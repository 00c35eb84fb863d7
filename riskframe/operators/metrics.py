"""Test-set metrics of several classifiers' predictions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL = "TARGET"


def labelled(predictions: dict[str, DataFrame], *more: str) -> DataFrame:
    """All models' (TARGET, prediction) rows, with any ``more`` columns, in one DataFrame with a ``Model`` column."""
    parts = [
        df.select(*more, F.lit(name).alias("Model"), F.col(LABEL).cast("int").alias(LABEL),
                  F.col("prediction").cast("int").alias("prediction"))
        for name, df in predictions.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def model_comparison(predictions: dict[str, DataFrame]) -> DataFrame:
    """Accuracy (4 decimals, half to even), MAE, MSE and RMSE per model, in one aggregation."""
    err = (F.col(LABEL) - F.col("prediction")).cast("double")
    stats = labelled(predictions).groupBy("Model").agg(
        F.avg(F.when(F.col(LABEL) == F.col("prediction"), 1.0).otherwise(0.0)).alias("acc"),
        F.avg(F.abs(err)).alias("MAE"),
        F.avg(err * err).alias("MSE"),
    )
    return stats.select(
        "Model", F.bround("acc", 4).alias("Accuracy"), "MAE", "MSE", F.sqrt("MSE").alias("RMSE")
    )


def confusion_matrices(predictions: dict[str, DataFrame]) -> DataFrame:
    """Rows per (Model, actual, predicted) with all four cells of every model present."""
    rows = labelled(predictions)
    spark = rows.sparkSession
    cells = spark.createDataFrame(
        [(m, a, p) for m in predictions for a in (0, 1) for p in (0, 1)],
        "Model string, actual int, predicted int",
    )
    counts = rows.groupBy(
        "Model", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return cells.join(counts, ["Model", "actual", "predicted"], "left").select(
        "Model", "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def cutoff_table(predictions: DataFrame) -> DataFrame:
    """What each probability cutoff of 0, 1, ..., 100 percent flags, catches and wrongly flags.

    Rows are counted by the highest cutoff they reach, so one small aggregation serves all cutoffs.
    """
    cutoffs = F.sequence(F.lit(0), F.lit(100))
    reached = F.array_max(F.filter(cutoffs, lambda c: F.col("probability") >= c / F.lit(100.0)))
    counts = predictions.groupBy(reached.alias("cutoff_pct")).agg(
        F.count_if(F.col(LABEL) == 1).alias("ones"), F.count_if(F.col(LABEL) == 0).alias("zeros")
    )
    every = predictions.sparkSession.range(101).select(F.col("id").cast("int").alias("cutoff_pct"))
    from_here = Window.orderBy(F.desc("cutoff_pct"))  # 101 rows
    everything = Window.partitionBy()
    above = every.join(counts, "cutoff_pct", "left").select(
        "cutoff_pct",
        *[F.coalesce(F.sum(c).over(from_here), F.lit(0)).alias(n) for c, n in (("ones", "true_positives"), ("zeros", "false_positives"))],
        *[F.coalesce(F.sum(c).over(everything), F.lit(0)).alias(c) for c in ("ones", "zeros")],
    ).withColumn("flagged", F.col("true_positives") + F.col("false_positives"))
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b))
    return above.select(
        "cutoff_pct", "flagged", "true_positives", "false_positives",
        share("true_positives", "flagged").alias("precision"),
        share("true_positives", "ones").alias("recall"),
        share("false_positives", "zeros").alias("false_positive_rate"),
    )


def auc_table(scores: DataFrame, by: str) -> DataFrame:
    """(``by``, auc) of (``by``, TARGET, probability): the share of all pairs of a positive and a negative row in which
    the positive one scores higher, equal scores counting half; null without such pairs.

    Rows are first counted per score.  The scores are then cut into ranges of about equally
    many, so the negatives below each score come from the totals of lower ranges and a
    window over its own one.
    """
    counts = scores.groupBy(by, "probability").agg(
        F.count_if(F.col(LABEL) == 1).alias("ones"), F.count_if(F.col(LABEL) == 0).alias("zeros"))
    ranks = F.array(*[F.lit(i / 256) for i in range(1, 256)])
    bounds = counts.groupBy(by).agg(F.percentile_approx("probability", ranks, 10_000).alias("bounds"))
    placed = counts.join(bounds, by).withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col("probability")))).drop("bounds")
    lower = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # at most 256 rows
    totals = placed.groupBy(by, "range").agg(F.sum("zeros").alias("n")).select(by, "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"))
    inside = Window.partitionBy(by, "range").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce(F.col("inside"), F.lit(0)) + F.col("zeros") / 2
    wins = placed.withColumn("inside", F.sum("zeros").over(inside)).join(totals, [by, "range"]).withColumn("wins", F.col("ones") * below)
    sums = wins.groupBy(by).agg(F.sum("wins").alias("wins"), (F.sum("ones").cast("double") * F.sum("zeros")).alias("pairs"))
    return sums.select(by, F.when(F.col("pairs") > 0, F.col("wins") / F.col("pairs")).alias("auc"))
