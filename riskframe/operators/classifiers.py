"""The six binary classifiers, trained on a balanced set and applied to test rows.

Rows come in as (key, TARGET, x) where ``x`` is an array<double> of the kept
features.  The single tree, logistic regression and the linear SVM are MLlib
estimators, whose training is distributed by design; the forest has a module of its own.  Gaussian naive Bayes
is one grouped aggregation plus a scoring expression.  Exact k-nearest
neighbours keeps the training rows in cells and compares a row only with
cells that can hold a nearer one, many rows at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.forest import leaves, points_of
from riskframe.operators.sampling import seeded_rank
from riskframe.session import materialize, ship_with_tasks

KEY = "SK_ID_CURR"
LABEL = "TARGET"
# Probability at or above which logistic regression predicts a default.
DEFAULT_THRESHOLD = 0.65


def _ml_input(df: DataFrame) -> DataFrame:
    return df.select(
        KEY, LABEL, array_to_vector("x").alias("features"), F.col(LABEL).cast("double").alias("label")
    )


def predict(model, test: DataFrame) -> DataFrame:
    """(key, TARGET, prediction) of a fitted tree or SVM."""
    out = model.transform(_ml_input(test))
    return out.select(KEY, F.col(LABEL).cast("int").alias(LABEL), F.col("prediction").cast("int").alias("prediction"))


def decision_tree(train: DataFrame, max_depth: int = 20, seed: int = 42, max_bins: int = 128) -> DecisionTreeClassificationModel:
    """Gini classification tree; each leaf predicts its majority class."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, seed=seed, maxBins=max_bins
    ).fit(_ml_input(train))


def logistic_regression(train: DataFrame, c: float = 1.0, max_iter: int = 200):
    """L2-penalised logistic regression minimising 0.5 |w|^2 + C * sum of log-losses.

    MLlib minimises mean log-loss + (regParam / 2) |w|^2, which is the same
    objective divided by C * n, so regParam = 1 / (C * n).  The intercept is
    not penalised.
    """
    data = _ml_input(train)
    n = data.count()
    return LogisticRegression(
        regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0, maxIter=max_iter,
        standardization=False, fitIntercept=True, family="binomial",
    ).fit(data)


def logistic_scores(model, rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """(key, [TARGET], prediction, probability) with prediction = probability >= threshold."""
    data = rows.select(KEY, *([LABEL] if LABEL in rows.columns else []), array_to_vector("x").alias("features"))
    out = model.transform(data)
    prob = vector_to_array("probability")[1]
    head = [KEY] + ([F.col(LABEL).cast("int").alias(LABEL)] if LABEL in rows.columns else [])
    return out.select(
        *head,
        F.when(prob >= F.lit(threshold), 1).otherwise(0).cast("int").alias("prediction"),
        prob.alias("probability"),
    )


def linear_svm(train: DataFrame, c: float = 1.0, max_iter: int = 200) -> LinearSVCModel:
    """Hinge-loss linear SVM minimising 0.5 |w|^2 + C * sum of hinge losses (regParam = 1 / (C n))."""
    data = _ml_input(train)
    n = data.count()
    return LinearSVC(
        regParam=1.0 / (c * max(n, 1)), maxIter=max_iter, standardization=False, fitIntercept=True
    ).fit(data)


# ------------------------------------------------------------------ naive Bayes

def naive_bayes_parameters(train: DataFrame, names: list[str], smoothing: float = 1e-3) -> DataFrame:
    """(class, feature, prior, mean, variance) of Gaussian naive Bayes.

    Variances are per-class population variances plus ``smoothing`` times the
    largest population variance of any feature over all training rows.  Two
    aggregations over the training rows; the result has 2 * features rows.
    """
    p = len(names)
    x = [F.col("x")[i] for i in range(p)]
    overall = train.agg(*[F.var_pop(v).alias(f"v{i}") for i, v in enumerate(x)]).collect()[0]
    top = max([float(overall[f"v{i}"] or 0.0) for i in range(p)], default=0.0)
    eps = smoothing * top
    per_class = train.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)],
        *[F.var_pop(v).alias(f"s{i}") for i, v in enumerate(x)],
    )
    total = Window.partitionBy()
    with_prior = per_class.withColumn("prior", F.col("n") / F.sum("n").over(total))
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("feature"), F.lit(i).alias("position"),
                    F.col(f"m{i}").alias("mean"), (F.col(f"s{i}") + F.lit(eps)).alias("variance"),
                )
                for i, name in enumerate(names)
            ]
        )
    )
    return with_prior.select(F.col(LABEL).cast("int").alias("class"), "prior", rows.alias("r")).select(
        "class", "r.feature", "prior", "r.mean", "r.variance", "r.position"
    )


def naive_bayes_predict(params: DataFrame, test: DataFrame) -> DataFrame:
    """Highest log-posterior class per test row; a tie predicts 0.

    The fitted parameters (two classes by the kept features) are collected
    and folded into one scoring expression per class, so scoring runs as a
    code-generated projection over the test rows.
    """
    rows = params.collect()
    scores = {}
    for cls in (0, 1):
        mine = sorted((r for r in rows if r["class"] == cls), key=lambda r: r["position"])
        if not mine:
            scores[cls] = F.lit(float("-inf"))
            continue
        expr = F.lit(math.log(mine[0]["prior"]))
        for r in mine:
            d = F.col("x")[r["position"]] - F.lit(r["mean"])
            expr = expr - F.lit(0.5 * math.log(2 * math.pi * r["variance"])) - d * d / F.lit(2 * r["variance"])
        scores[cls] = expr
    return test.select(
        KEY, F.col(LABEL).cast("int").alias(LABEL),
        F.when(scores[1] > scores[0], 1).otherwise(0).cast("int").alias("prediction"),
    )


# ------------------------------------------------------------ nearest neighbours

# A cell holds about this many training rows, and a task compares at most as many rows with one cell.
CELL_ROWS = 50_000
# Training rows drawn per cell to place the borders of the cells.
DRAWN_PER_CELL = 500
# Rows of each side whose distances a task holds at once.
BLOCK = (500, 1_000)
_FOUND = f"{KEY} bigint, neighbour bigint, neighbour_target int, distance double"


def cell_tree(points: np.ndarray, size: int) -> dict[str, list]:
    """Splits at the median of the most varied feature until at most ``size`` points, or equal ones, share a leaf."""
    tree: dict[str, list] = {"feature": [-1], "threshold": [0.0], "left": [-1], "right": [-1]}
    todo = [(0, points)]
    while todo:
        node, mine = todo.pop()
        if len(mine) <= size:
            continue
        feature = int(np.where(mine.min(0) < mine.max(0), mine.var(0), -1.0).argmax())
        if (top := mine[:, feature].max()) == mine[:, feature].min():
            continue
        threshold = np.partition(mine[:, feature], len(mine) // 2)[len(mine) // 2]
        if threshold == top:
            threshold = mine[mine[:, feature] < top, feature].max()
        tree["feature"][node], tree["threshold"][node] = feature, float(threshold)
        below = mine[:, feature] <= threshold
        for side, part in (("left", mine[below]), ("right", mine[~below])):
            tree[side][node] = len(tree["feature"])
            for name, value in (("feature", -1), ("threshold", 0.0), ("left", -1), ("right", -1)):
                tree[name].append(value)
            todo.append((tree[side][node], part))
    return tree


def cell_borders(tree: dict[str, list], dims: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The lowest and highest values of every feature in each leaf."""
    borders, todo = {}, [(0, np.full(dims, -np.inf), np.full(dims, np.inf))]
    while todo:
        node, low, high = todo.pop()
        if (feature := tree["feature"][node]) < 0:
            borders[node] = (low, high)
            continue
        upper, lower = high.copy(), low.copy()
        upper[feature] = lower[feature] = tree["threshold"][node]
        todo += [(tree["left"][node], low, upper), (tree["right"][node], lower, high)]
    return borders


def _gap(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """The least distance between two boxes, a little less for rounding."""
    return np.sqrt((np.maximum(0.0, np.maximum(low - other_high, other_low - high)) ** 2).sum(-1)) * (1 - 1e-9)


def _close_together(x: np.ndarray, size: int) -> list[np.ndarray]:
    """The row numbers of ``x`` in groups of at most ``size`` rows that lie close together."""
    at = leaves(cell_tree(x, size), x)
    order = np.argsort(at, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(at[order])) + 1)
    return [g[i:i + size] for g in groups for i in range(0, len(g), size)]


def nearest_points(x: np.ndarray, reach: np.ndarray, points: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, point, distance) of the ``k`` nearest points of every row, none further than its ``reach``.

    Equal distances go to the smaller key.  Blocks of points are visited from the nearest outwards,
    without those that cannot hold a closer point.  A matrix product finds
    the few pairs worth comparing; their distances are then computed exactly.
    """
    blocks = _close_together(points, BLOCK[1])
    low, high = (np.array([f(points[b], 0) for b in blocks]) for f in (np.min, np.max))
    middles, centre = np.array([points[b].mean(0) for b in blocks]), points.mean(0)
    sides = [np.column_stack([p, (p**2).sum(1)]).T for p in (points[b] - centre for b in blocks)]
    longest = [side[-1].max() for side in sides]
    products, close = np.empty(BLOCK[0] * BLOCK[1], x.dtype), np.empty(BLOCK[0] * BLOCK[1], bool)  # used again for every block
    found = []
    for rows in _close_together(x, BLOCK[0]):
        mine, limit = x[rows], reach[rows].copy()
        length = ((mine - centre) ** 2).sum(1)
        factors = np.column_stack([-2.0 * (mine - centre), np.ones(len(rows))])
        apart = _gap(low, high, mine.min(0), mine.max(0))
        row, point, distance = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for b in ((middles - mine.mean(0)) ** 2).sum(1).argsort():
            if apart[b] > limit.max():
                continue
            shape, size = (len(rows), len(blocks[b])), len(rows) * len(blocks[b])
            # Squared distances less the row's own length.
            squares = np.matmul(factors, sides[b], out=products[:size].reshape(shape))
            slack = 1e-12 * (length + longest[b])
            most = limit**2 * (1 + 1e-12) - length
            if not len(row) and shape[1] >= k:
                most = np.minimum(most, np.partition(squares, k - 1, axis=1)[:, k - 1] + slack)
            near = np.less_equal(squares, (most + slack)[:, None], out=close[:size].reshape(shape))
            r, c = np.divmod(np.flatnonzero(near), shape[1])
            if not len(r):
                continue
            c = blocks[b][c]
            total = np.cumsum((mine[r] - points[c]) ** 2, axis=1)[:, -1]  # in the order of the features, so that ties are exact
            row, point, distance = np.append(row, r), np.append(point, c), np.append(distance, np.sqrt(total))
            order = np.lexsort((keys[point], distance, row))
            rank = np.arange(len(order)) - np.searchsorted(row[order], row[order])
            last = order[rank == k - 1]
            limit[row[last]] = np.minimum(limit[row[last]], distance[last])
            row, point, distance = (a[order[rank < k]] for a in (row, point, distance))
        found.append((rows[row], point, distance))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` closest rows per test row, ranked; Spark limits each group before the shuffle."""
    order = Window.partitionBy(KEY).orderBy(F.col("distance").asc(), F.col("neighbour").asc())
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class NeighbourSearch:
    """Training rows in cells of like rows, searched first in a row's own cell and then in those within reach.

    The borders of the cells come from a seeded draw of training rows, a few hundred per cell; only they are
    sent to every task.  Of equal training rows only the ``k`` with the smallest keys can be
    neighbours, so no others are kept and no cell is crowded by copies.
    """

    def __init__(self, train: DataFrame, k: int, seed: int, cell_rows: int = CELL_ROWS):
        ship_with_tasks()
        self.k, self.cell_rows = k, cell_rows
        copies = Window.partitionBy("x").orderBy(KEY)
        kept = train.select(KEY, LABEL, "x", F.row_number().over(copies).alias("copy")).where(F.col("copy") <= k)
        kept = materialize(kept.select(F.col(KEY).alias("neighbour"), F.col(LABEL).cast("int").alias("neighbour_target"), "x"), "training-points")
        n, self.dims = kept.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
        share = min(1.0, DRAWN_PER_CELL / cell_rows)
        drawn = kept.where(seeded_rank("neighbour", seed, stream=3) < share * float(1 << 53)) if n > cell_rows else kept.limit(0)
        points = np.array([r["x"] for r in drawn.select("x").collect()], dtype=float).reshape(-1, self.dims)
        self.tree = cell_tree(points, max(1, int(share * cell_rows))) if len(points) else cell_tree(np.zeros((1, self.dims)), 1)
        self.points = self._in_own_cell(kept)

    def _in_own_cell(self, rows: DataFrame) -> DataFrame:
        tree = self.tree

        def place(batches):
            for batch in batches:
                yield batch.append_column("cell", pa.array(leaves(tree, points_of(batch)), pa.int64()))

        return rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("cell", T.LongType())]))

    def _in_other_cells(self, rows: DataFrame) -> DataFrame:
        """Each row once for every other cell that its reach touches."""
        tree, borders = self.tree, cell_borders(self.tree, self.dims)

        def place(batches):
            for batch in batches:
                x, reach = points_of(batch), batch["reach"].to_numpy()
                own = leaves(tree, x)
                for cell, (low, high) in borders.items():
                    near = np.flatnonzero((own != cell) & (_gap(low, high, x, x) <= reach))
                    yield batch.take(pa.array(near)).append_column("cell", pa.array(np.full(len(near), cell), pa.int64()))

        return rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("cell", T.LongType())]))

    def _compare(self, rows: DataFrame) -> DataFrame:
        """The nearest training rows in the cell that each row (key, x, reach, cell) was sent to."""
        k = self.k
        sizes = rows.groupBy("cell").count()
        # Many rows may meet one cell, so each cell goes to as many groups as it needs, and every core gets some.
        total = sizes.agg(F.sum("count")).first()[0] or 0
        most = min(self.cell_rows, max(1_000, total // (2 * rows.sparkSession.sparkContext.defaultParallelism)))
        sizes = sizes.select("cell", F.ceil(F.col("count") / most).cast("int").alias("groups"))
        parts = 2 * (total // most + 1)
        dealt = rows.join(F.broadcast(sizes), "cell").withColumn("group", F.pmod(F.xxhash64(KEY), F.col("groups")).cast("int")).drop("groups")
        copies = self.points.join(F.broadcast(sizes), "cell").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).drop("groups")
        dealt, copies = (df.toDF(*df.columns).repartition(parts, "cell", "group") for df in (dealt, copies))

        def search(mine: pa.Table, points: pa.Table) -> pa.Table:
            if not mine.num_rows or not points.num_rows:
                return pa.table({KEY: mine[KEY][:0], "neighbour": points["neighbour"][:0], "neighbour_target": points["neighbour_target"][:0], "distance": pa.array([], pa.float64())})
            row, point, distance = nearest_points(points_of(mine), mine["reach"].to_numpy(), points_of(points), points["neighbour"].to_numpy(), k)
            of = points.select(["neighbour", "neighbour_target"]).take(pa.array(point))
            return pa.table({KEY: mine[KEY].take(pa.array(row)), "neighbour": of["neighbour"], "neighbour_target": of["neighbour_target"], "distance": distance})

        return dealt.groupBy("cell", "group").cogroup(copies.groupBy("cell", "group")).applyInArrow(search, _FOUND)

    def candidates(self, test: DataFrame) -> DataFrame:
        """(key, neighbour, neighbour_target, distance) for all rows that may be among the ``k`` nearest."""
        rows = test.select(F.col(KEY).cast("long").alias(KEY), "x")
        near = self._compare(self._in_own_cell(rows.withColumn("reach", F.lit(math.inf))))
        if len(self.tree["feature"]) == 1:
            return near
        near = materialize(near, "near-in-own-cell")
        # A row with fewer than k neighbours so far may have them anywhere.
        reach = near.groupBy(KEY).agg(F.when(F.count(F.lit(1)) >= self.k, F.max("distance")).alias("reach"))
        reaching = rows.join(reach, KEY, "left").select(KEY, "x", F.coalesce("reach", F.lit(math.inf)).alias("reach"))
        return near.union(self._compare(self._in_other_cells(materialize(reaching, "reaches"))))


def nearest_neighbours(train: DataFrame, test: DataFrame, k: int = 3, seed: int = 42, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Exact k nearest training rows of every test row: (key, rank, neighbour, distance, neighbour_target).

    Equal distances go to the smaller training key.
    """
    if train.isEmpty():
        return test.sparkSession.createDataFrame(
            [], "SK_ID_CURR bigint, rank int, neighbour bigint, distance double, neighbour_target int"
        )
    return _ranked(NeighbourSearch(train, k, seed, cell_rows).candidates(test), k).select(
        KEY, F.col("rank").cast("int").alias("rank"), "neighbour", "distance",
        F.col("neighbour_target").cast("int").alias("neighbour_target"),
    )


def knn_predict(neighbours: DataFrame, test: DataFrame) -> DataFrame:
    """Majority label of each test row's listed neighbours (a tie predicts 0)."""
    votes = neighbours.groupBy(KEY).agg(
        F.sum("neighbour_target").alias("ones"), F.count(F.lit(1)).alias("n")
    )
    return test.select(KEY, LABEL).join(votes, KEY, "left").select(
        KEY, F.col(LABEL).cast("int").alias(LABEL),
        F.when(2 * F.col("ones") > F.col("n"), 1).otherwise(0).cast("int").alias("prediction"),
    )
