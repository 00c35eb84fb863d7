"""A random forest whose trees grow until their leaves are pure.

A node with many rows is split by distributed aggregations, for all trees at once and level by
level: each node draws its features, and the best of their quantiles splits it.  As soon
as a node's rows fit into one task, the task grows all that is below it, trying every
distinct value.  So neither the depth nor the number of thresholds is limited.

A fitted forest is a table of parts, one row each.  A part is a small tree in
arrays: inner nodes have a feature, a threshold and two children, leaves have the share of defaults
or name the part that goes on.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize, ship_with_tasks

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Nodes with at most this many rows are finished by one task; predictions are made for as many rows at a time.
ROWS_PER_TASK = 200_000
# Quantiles tried per feature in larger nodes.
QUANTILES = 64
PARTS = (
    "tree int, node long, level int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
    "share array<double>, next array<long>"
)
# Chance of being drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_TIMES = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(10)]).tolist()


def best_split(x: np.ndarray, ones: np.ndarray, weight: np.ndarray, m: int, rng: np.random.Generator) -> tuple[int, float] | None:
    """(feature, threshold) with the least Gini impurity among ``m`` features that differ between the rows."""
    varying = np.flatnonzero(x.min(0) < x.max(0))
    best = (-math.inf, 0, 0.0)
    for feature in rng.permutation(varying)[:m].tolist():
        order = np.argsort(x[:, feature])
        values, n, p = x[order, feature], np.cumsum(weight[order]), np.cumsum(ones[order])
        at = np.flatnonzero(values[:-1] < values[1:])
        left, left_ones, right, right_ones = n[at], p[at], n[-1] - n[at], p[-1] - p[at]
        purity = (left_ones**2 + (left - left_ones) ** 2) / left + (right_ones**2 + (right - right_ones) ** 2) / right
        i = int(purity.argmax())
        if purity[i] > best[0]:
            low, high = values[at[i]], values[at[i] + 1]
            middle = low + (high - low) / 2
            best = (float(purity[i]), feature, float(middle if middle < high else low))
    return best[1:] if len(varying) else None


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, m: int, rng: np.random.Generator) -> dict[str, list]:
    """A whole tree over the rows; its leaves are pure or hold rows that no feature tells apart."""
    tree: dict[str, list] = {name: [] for name in ("feature", "threshold", "left", "right", "share")}
    ones = label * weight

    def add(rows: np.ndarray) -> int:
        for name, value in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1), ("share", float(ones[rows].sum() / weight[rows].sum()))):
            tree[name].append(value)
        return len(tree["share"]) - 1

    todo = [(add(np.arange(len(x))), np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if tree["share"][node] in (0.0, 1.0) or not (split := best_split(x[rows], ones[rows], weight[rows], m, rng)):
            continue
        below = x[rows, split[0]] <= split[1]
        tree["feature"][node], tree["threshold"][node] = split
        for side, part in (("left", rows[below]), ("right", rows[~below])):
            tree[side][node] = add(part)
            todo.append((tree[side][node], part))
    return tree


def points_of(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The features ``x`` of the rows as a matrix."""
    return pc.list_flatten(rows["x"]).to_numpy().reshape(rows.num_rows, -1)


def _finish(m: int, seed: int, level: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        tree, node = rows["tree"][0].as_py(), rows["node"][0].as_py()
        rng = np.random.default_rng([seed, tree, node & (1 << 63) - 1])
        grown = grow(points_of(rows), rows["label"].to_numpy().astype(float), rows["weight"].to_numpy().astype(float), m, rng)
        part = {"tree": tree, "node": node, "level": level, **grown, "next": [None] * len(grown["share"])}
        types = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int64())]
        return pa.table({name: pa.array([value], kind) for (name, value), kind in zip(part.items(), types, strict=True)})

    return run


def _child(side: int) -> Column:
    return F.xxhash64("tree", "node", F.lit(side))


def _splits(rows: DataFrame, m: int, seed: int) -> DataFrame:
    """(tree, node, feature, threshold, share) for every node of ``rows``; feature is null where all rows are alike."""
    node = ["tree", "node"]
    p = F.size("x")
    seen = rows.select(*node, "weight", "label", F.posexplode("x").alias("feature", "v"))
    spans = seen.groupBy(*node, "feature").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low < high")
    order = F.struct(F.xxhash64(*node, "feature", F.lit(seed)).alias("rank"), "feature", "low", "high")
    drawn = spans.groupBy(*node).agg(F.slice(F.sort_array(F.collect_list(order)), 1, m).alias("drawn"))
    drawn = materialize(drawn.select(*node, F.inline("drawn")).drop("rank"), "drawn-features")

    values = rows.join(drawn, node).select(*node, "feature", "low", "high", "weight", "label", F.get("x", F.col("feature")).alias("v"))
    ranks = F.array(*[F.lit(i / QUANTILES) for i in range(1, QUANTILES)])
    cuts = values.groupBy(*node, "feature").agg(F.percentile_approx("v", ranks, 10_000).alias("cuts"), F.first("low").alias("low"), F.first("high").alias("high"))
    cuts = cuts.select(*node, "feature", F.array_sort(F.array_distinct(F.filter(F.concat(F.array("low"), "cuts"), lambda c: c < F.col("high")))).alias("cuts"))
    binned = values.drop("low", "high").join(cuts, [*node, "feature"]).withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("v"))))
    sums = binned.groupBy(*node, "feature", "bin").agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("p"), F.first("cuts").alias("cuts"))
    # At most QUANTILES + 1 bins of a feature meet in one row.
    bins = sums.groupBy(*node, "feature").agg(F.collect_list(F.struct("bin", "n", "p")).alias("bins"), F.first("cuts").alias("cuts"))
    total = lambda name, keep: F.aggregate(F.filter("bins", keep), F.lit(0.0), lambda a, b: a + b[name])
    scored = bins.select(*node, "feature", "bins", F.posexplode("cuts").alias("at", "threshold")).select(
        *node, "feature", "threshold",
        *[total(c, lambda b: b["bin"] <= F.col("at")).alias(f"{c}_left") for c in "np"], *[total(c, lambda b: b["bin"] > F.col("at")).alias(f"{c}_right") for c in "np"])
    purity = sum((F.pow(f"p_{s}", F.lit(2)) + F.pow(F.col(f"n_{s}") - F.col(f"p_{s}"), F.lit(2))) / F.col(f"n_{s}") for s in ("left", "right"))
    best = scored.groupBy(*node).agg(F.max_by(F.struct("feature", "threshold"), F.struct(purity, -F.col("feature"), "threshold")).alias("best"))
    shares = rows.groupBy(*node).agg((F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("share"))
    return shares.join(best, node, "left").select(*node, "share", "best.feature", "best.threshold")


def fit_forest(train: DataFrame, trees: int = 12, seed: int = 42) -> DataFrame:
    """The parts of a forest over (SK_ID_CURR, TARGET, x), written once.

    Each tree sees a bootstrap sample: a row is drawn 0, 1, 2, ... times, decided by its key.  A
    split considers the square root of the number of features, taken from those
    that differ between the node's rows.
    """
    ship_with_tasks()
    features = train.agg(F.max(F.size("x"))).first()[0] or 1
    m = max(1, int(math.sqrt(features)))
    chance = F.pmod(F.xxhash64(KEY, "tree", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    weight = sum(F.when(chance > bound, 1).otherwise(0) for bound in _TIMES)
    bags = train.select(F.col(KEY).alias("key"), KEY, F.col(LABEL).alias("label"), "x", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    rows = bags.select("key", "label", "x", "tree", F.lit(0).cast("long").alias("node"), weight.alias("weight")).where("weight > 0")
    parts, node, level = [], ["tree", "node"], 0
    while True:
        sizes = materialize(rows.groupBy(*node).count(), "node-sizes")
        small = sizes.where(F.col("count") <= ROWS_PER_TASK).select(*node)
        parts.append(materialize(rows.join(small, node).groupBy(*node).applyInArrow(_finish(m, seed, level), PARTS), "forest-parts"))
        if (large := sizes.where(F.col("count") > ROWS_PER_TASK).select(*node)).isEmpty():
            break
        rows = materialize(rows.join(large, node), "large-nodes")
        splits = materialize(_splits(rows, m, seed), "node-splits")
        parts.append(splits.select(*node, F.lit(level).alias("level"), *_split_arrays()))
        # Rows that no feature tells apart stay behind in a leaf.
        moved = rows.join(splits.where("feature IS NOT NULL").drop("share"), node)
        side = F.when(F.get("x", F.col("feature")) <= F.col("threshold"), _child(0)).otherwise(_child(1))
        rows = materialize(moved.withColumn("node", side).drop("feature", "threshold"), "tree-level")
        level += 1
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _split_arrays() -> list[Column]:
    """A split of a large node as a part of three nodes, or of a leaf alone."""
    inner = F.col("feature").isNotNull()
    both = lambda split, leaf, kind: F.when(inner, F.array(*split)).otherwise(F.array(leaf)).cast(f"array<{kind}>")
    none = F.lit(None)
    return [
        both((F.col("feature"), F.lit(-1), F.lit(-1)), F.lit(-1), "int").alias("feature"),
        both((F.col("threshold"), F.lit(0.0), F.lit(0.0)), F.lit(0.0), "double").alias("threshold"),
        both((F.lit(1), F.lit(-1), F.lit(-1)), F.lit(-1), "int").alias("left"),
        both((F.lit(2), F.lit(-1), F.lit(-1)), F.lit(-1), "int").alias("right"),
        both((F.col("share"),) * 3, F.col("share"), "double").alias("share"),
        both((none, _child(0), _child(1)), none, "bigint").alias("next"),
    ]


def leaves(part: dict[str, list], x: np.ndarray) -> np.ndarray:
    """The leaf of a part that each row reaches."""
    feature, threshold, left, right = (np.array(part[n]) for n in ("feature", "threshold", "left", "right"))
    at, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[feature[at[moving]] >= 0]):
        here = at[moving]
        at[moving] = np.where(x[moving, feature[here]] <= threshold[here], left[here], right[here])
    return at


def _walk(parts: pa.Table, rows: pa.Table) -> pa.Table:
    if not parts.num_rows or not rows.num_rows:
        return pa.table({"key": rows["key"][:0], "share": pa.array([], pa.float64())})
    part = parts.to_pylist()[0]
    return pa.table({"key": rows["key"], "share": pa.array(part["share"], pa.float64()).take(pa.array(leaves(part, points_of(rows)), pa.int64()))})


def _tops(parts: DataFrame) -> dict[int, tuple[dict[str, list], np.ndarray]]:
    """Per tree, the splits of its large nodes as one small tree, and the part at each of its nodes.

    Only nodes of more than ROWS_PER_TASK training rows are collected, a few for every so many rows.
    """
    at = lambda name, i: F.get(name, F.lit(i))
    trees = [r["tree"] for r in parts.where("level = 0").select("tree").distinct().collect()]
    inner = parts.where(at("next", 1).isNotNull()).select("tree", "node", at("feature", 0), at("threshold", 0), at("next", 1), at("next", 2))
    splits = {(tree, node): split for tree, node, *split in inner.collect()}
    tops = {}
    for tree in trees:
        top: dict[str, list] = {"feature": [], "threshold": [], "left": [], "right": []}
        nodes = [0]
        for node in nodes:  # goes on with the children added here
            feature, threshold, *children = splits.get((tree, node), (-1, 0.0))
            first = len(nodes) if children else -1
            for name, value in (("feature", feature), ("threshold", threshold), ("left", first), ("right", first + 1)):
                top[name].append(value)
            nodes += children
        tops[tree] = (top, np.array(nodes, np.int64))
    return tops


def predict_forest(parts: DataFrame, rows: DataFrame) -> DataFrame:
    """(SK_ID_CURR, TARGET, prediction): the class with the higher mean share over all trees; equal means give 0.

    A row passes all large nodes of all trees at once and then meets one finished part per tree, so rows
    are shuffled once, however deep the trees are.
    """
    ship_with_tasks()
    node = ["tree", "node"]
    out = rows.select(KEY, F.col(LABEL).cast("int").alias(LABEL))
    if not (tops := _tops(parts)):
        return out.withColumn("prediction", F.lit(0))

    def reached(batches):
        for batch in batches:
            x = points_of(batch) if batch.num_rows else np.empty((0, 1))
            for tree, (top, nodes) in tops.items():
                yield batch, tree, nodes[leaves(top, x)]

    def count(batches):
        for _, tree, at in reached(batches):
            found, times = np.unique(at, return_counts=True)
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree] * len(found), pa.int32()), "node": found, "times": times})

    def place(batches):
        for batch, tree, at in reached(batches):
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "x": batch["x"], "tree": pa.array(np.full(len(at), tree), pa.int32()), "node": at})

    given = rows.select(F.col(KEY).cast("long").alias("key"), "x")
    # Many rows may reach one part, so each part goes to as many groups as it needs.
    counted = given.mapInArrow(count, "tree int, node long, times long").groupBy(*node)
    groups = materialize(counted.agg(F.ceil(F.sum("times") / ROWS_PER_TASK).cast("int").alias("groups")), "forest-groups")
    here = given.mapInArrow(place, "key long, x array<double>, tree int, node long").join(F.broadcast(groups), node)  # one row per part
    dealt = here.withColumn("group", F.pmod(F.xxhash64("key"), F.col("groups")).cast("int")).drop("groups")
    copies = parts.join(F.broadcast(groups), node).withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    dealt = dealt.toDF(*dealt.columns)  # both sides know the group counts
    shares = copies.groupBy(*node, "group").cogroup(dealt.groupBy(*node, "group")).applyInArrow(_walk, "key long, share double")
    means = shares.groupBy(F.col("key").alias(KEY)).agg(F.round(F.avg("share"), 12).alias("mean"))
    return out.join(means, KEY, "left").select(KEY, LABEL, F.when(F.col("mean") > 0.5, 1).otherwise(0).alias("prediction"))
