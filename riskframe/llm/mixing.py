"""Mixing sources to target weights by hierarchical token budgets.

Weights run down a tree, by default domain, language, source.  A node shares
its budget among its children by weight; a child that cannot fill its share is
given all it holds, and what it leaves goes to its siblings first, to the rest
of the tree only when all of them are full.  Each leaf then reads its texts in a
seeded order, in whole epochs and a last partial one, up to its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

# How often a text may be repeated.
MAX_EPOCHS = 4
# Below 1, small groups get more than their natural share, as is usual for mixtures of languages.
TEMPERATURE = 0.7
# A leaf's seeded order is cut into this many ranges; only the range that holds the cut is sorted.
RANGES = 4096
LONG_TEXT_TOKENS = 1000
LEVELS = ("domain", "lang", "source")


def _tokens(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def text_domain(tokens: Column) -> Column:
    """Long-form or short-form text: the top level of the default tree."""
    return F.when(tokens >= LONG_TEXT_TOKENS, "long").otherwise("short")


def share_budget(leaves: DataFrame, budget: float, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Add ``budget`` to a table with one row per leaf: the level columns, capacity and weight.

    At each node, with children in the order of capacity per weight, a child is
    full if the children from it on could not take up the rest without it
    exceeding its capacity; all others share by weight.  Null levels are values of their own.
    """
    out = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(len(levels)):
        parent, child = list(levels[:depth]), list(levels[: depth + 1])
        nodes = out.groupBy(*child).agg(F.sum("capacity").alias("cap"), F.sum("weight").alias("w"), F.first("budget").alias("b"))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        ordered = siblings.orderBy(F.col("cap") / F.col("w"), *levels[depth : depth + 1])
        before = F.coalesce(F.sum("cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weights = F.sum("w").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumns({"before": before, "rest": weights})
        nodes = nodes.withColumn("full", F.col("cap") * F.col("rest") <= F.col("w") * (F.col("b") - F.col("before")))
        taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(siblings), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("w"))).over(siblings)
        share = F.when(F.col("full"), F.col("cap")).otherwise(F.col("w") * (F.col("b") - taken) / open_weight)
        nodes = nodes.select(*[F.col(c).alias(f"_{c}") for c in child], share.alias("_budget"))
        same = F.lit(True)
        for c in child:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        out = out.join(nodes, same).withColumn("budget", F.col("_budget")).drop("_budget", *[f"_{c}" for c in child])
    return out


def _order(epoch: Column, key: Column, seed: int) -> Column:
    """Place of a text in an epoch of its leaf, from 0 to 1."""
    return F.xxhash64(F.lit(seed), epoch, key) / F.lit(2.0**64) + 0.5


def _leaf(levels: tuple[str, ...]) -> Column:
    """A leaf's path as one string that keeps null apart from every text."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in levels]))


def plan_mixture(
    texts: DataFrame, total: float = 1.0, weights: DataFrame | None = None, levels: tuple[str, ...] = LEVELS,
    seed: int = 7, max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """One row per leaf: how many whole epochs it gives, and how far it goes into the next one.

    ``texts`` has the levels, tokens and key (a hash of the row); it is read
    several times, so hand over a written table.  ``total`` is the mixture's
    size as a share of all tokens.  ``weights`` has the levels and weight;
    without it, a leaf weighs its tokens to the power of ``TEMPERATURE``.
    """
    leaf = _leaf(levels)
    leaves = texts.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
    if weights is None:
        leaves = leaves.withColumn("weight", F.pow("tokens", F.lit(TEMPERATURE)))
    else:
        own = weights.select(leaf.alias("leaf"), F.col("weight").cast("double").alias("weight")).where("weight > 0")
        leaves = leaves.withColumn("leaf", leaf).join(own, "leaf").drop("leaf")
    leaves = materialize(leaves.withColumn("capacity", F.col("tokens") * max_epochs), "mixture-leaves")
    everything = texts.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    plan = share_budget(leaves, everything * total, levels).select(
        leaf.alias("leaf"), "tokens", "budget", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("epochs")
    )
    plan = materialize(plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "mixture-plan")

    # Tokens per range of the seeded order show in which range the cut falls; rows are sorted there only.
    placed = (
        texts.select(leaf.alias("leaf"), "tokens", "key").join(plan.select("leaf", "epochs", "rest"), "leaf")
        .withColumn("at", _order(F.col("epochs"), F.col("key"), seed))
        .withColumn("range", F.floor(F.col("at") * RANGES))
    )
    running = Window.partitionBy("leaf").orderBy("range")
    ranges = placed.groupBy("leaf", "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    ranges = ranges.withColumn("upto", F.sum("n").over(running)).withColumn("before", F.col("upto") - F.col("n"))
    cut = ranges.where((F.col("before") <= F.col("rest")) & (F.col("upto") > F.col("rest"))).select("leaf", "range", "before")
    inside = Window.partitionBy("leaf", "range").orderBy("at")
    last = (
        placed.join(cut, ["leaf", "range"])
        .withColumn("upto", F.col("before") + F.sum("tokens").over(inside))
        .groupBy("leaf", "range").agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("at"))).alias("last"))
        .select("leaf", F.coalesce("last", F.col("range") / RANGES - 1e-12).alias("last"))
    )
    return materialize(plan.join(last, "leaf", "left").select("leaf", "epochs", "budget", F.coalesce("last", F.lit(-1.0)).alias("last")), "mixture-cuts")


def with_copies(texts: DataFrame, plan: DataFrame, levels: tuple[str, ...] = LEVELS, seed: int = 7) -> DataFrame:
    """Add ``copies``, how often the mixture holds each row, and its leaf's ``budget``; drops rows it does not hold."""
    in_part = (_order(F.col("epochs"), F.col("key"), seed) <= F.col("last")).cast("int")
    return (
        texts.withColumn("leaf", _leaf(levels)).join(plan, "leaf")
        .withColumn("copies", F.col("epochs") + in_part).where("copies > 0").drop("leaf", "epochs", "last")
    )


def _leveled(docs: DataFrame) -> DataFrame:
    """Rows with their tokens, domain and key; equal rows share a key and are taken together."""
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    return docs.withColumn("tokens", _tokens(F.col("text"))).withColumns({"domain": text_domain(F.col("tokens")), "key": key})


def mixture_report(docs: DataFrame) -> DataFrame:
    """Every text of the mixture: doc_id, its leaf, tokens, copies, and the leaf's token budget.

    Texts without tokens are in no leaf's budget and are left out.
    """
    texts = materialize(_leveled(docs.select("doc_id", "text", "lang", "source")).drop("text"), "mixture-texts")
    return with_copies(texts, plan_mixture(texts)).drop("key")


def mix(docs: DataFrame, total: float = 1.0) -> DataFrame:
    """The mixture itself: the rows of ``docs``, a row standing there once for each of its copies."""
    slim = materialize(_leveled(docs.select("doc_id", "text", "lang", "source")).drop("text", "doc_id"), "mixture-texts")
    rows = _leveled(docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "doc_id", "text", "lang", "source"))
    chosen = with_copies(rows, plan_mixture(slim, total))
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
