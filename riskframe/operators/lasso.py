"""Cross-validated lasso (L1-penalised least squares) from sufficient statistics.

The squared-error objective of a linear model depends on the rows only
through their count, sums, cross-products and label moments.  These are
computed for every fold in one distributed pass (a Gram block per task and
fold, summed per fold), and every fit of the 100-penalty by 5-fold path then
runs by coordinate descent on p-by-p matrices.  The work per fit is independent of
the number of rows, so the path costs the same at any scale.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.order_stats import kth_values
from riskframe.operators.sampling import seeded_rank
from riskframe.session import ship_with_tasks


@dataclass
class Moments:
    """Row count, sums and cross-products of one set of rows (features x, label y)."""

    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def __add__(self, o: "Moments") -> "Moments":
        return Moments(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.sxx + o.sxx,
                       self.sxy + o.sxy, self.syy + o.syy)

    def __sub__(self, o: "Moments") -> "Moments":
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.sxx - o.sxx,
                       self.sxy - o.sxy, self.syy - o.syy)

    def of(self, features: list[int]) -> "Moments":
        """The moments of some of the features, without another look at the rows."""
        return Moments(self.n, self.sx[features], self.sy, self.sxx[np.ix_(features, features)], self.sxy[features], self.syy)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """(mean x, mean y, covariance C, cross-covariance c), divisor n."""
        mx, my = self.sx / self.n, self.sy / self.n
        cov = self.sxx / self.n - np.outer(mx, mx)
        cross = self.sxy / self.n - mx * my
        return mx, cov, cross, my

    def mse(self, w: np.ndarray, b: float) -> float:
        """Mean squared error of y - (b + w.x) over these rows."""
        total = (self.syy - 2 * b * self.sy - 2 * w @ self.sxy + self.n * b * b
                 + 2 * b * (w @ self.sx) + w @ self.sxx @ w)
        return float(max(total, 0.0) / self.n)


def _sweep(w: list, grad: np.ndarray, cols: list, diag: list, alpha: float, coords) -> None:
    """One coordinate-descent pass over ``coords``, updating ``w`` and ``grad`` in place."""
    for j in coords:
        d = diag[j]
        wj = w[j]
        if d <= 1e-12:
            if wj != 0.0:
                grad += wj * cols[j]
                w[j] = 0.0
            continue
        z = grad.item(j) + d * wj
        new = (z - alpha if z > alpha else z + alpha if z < -alpha else 0.0) / d
        if new != wj:
            grad -= (new - wj) * cols[j]
            w[j] = new


def fold_moments(df: DataFrame, features: list[str], label: str, fold: str, folds: int) -> list[Moments]:
    """Moments of every fold from one pass over ``df``.

    Each task turns its rows into one augmented Gram matrix per fold (rows
    [1, x, y]) with numpy, and ``Summarizer.sum`` adds the matrices of all
    tasks per fold.  What is shuffled is one (p + 2)^2 block per task and
    fold, whatever the number of rows.
    """
    from pyspark.ml.functions import array_to_vector

    ship_with_tasks()
    p = len(features)
    width = p + 2

    def gram(batches):
        import pandas as pd

        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.empty((len(pdf), width))
            a[:, 0] = 1.0
            a[:, 1:p + 1] = pdf[features].to_numpy(dtype=float)
            a[:, p + 1] = pdf[label].to_numpy(dtype=float)
            for f in np.unique(pdf[fold].to_numpy()):
                block = a[pdf[fold].to_numpy() == f]
                g = block.T @ block
                acc[int(f)] = acc[int(f)] + g if int(f) in acc else g
        yield pd.DataFrame({"fold": list(acc), "g": [m.ravel().tolist() for m in acc.values()]})

    parts = df.select(fold, *features, label).mapInPandas(gram, "fold int, g array<double>")
    sums = parts.groupBy("fold").agg(Summarizer.sum(array_to_vector("g")).alias("g")).collect()
    by_fold = {r["fold"]: r["g"].toArray().reshape(width, width) for r in sums}
    out = []
    for f in range(folds):
        g = by_fold.get(f, np.zeros((width, width)))
        out.append(Moments(g[0, 0], g[0, 1:p + 1].copy(), g[0, p + 1], g[1:p + 1, 1:p + 1].copy(),
                           g[1:p + 1, p + 1].copy(), g[p + 1, p + 1]))
    return out


# Sweeps between attempts to solve for the current non-zero weights exactly.
SOLVE_EVERY = 20
MAX_SWEEPS = 200_000


def _solve_support(w: np.ndarray, cov: np.ndarray, cross: np.ndarray, alpha: float) -> np.ndarray | None:
    """The optimum among weights with the signs of ``w``, if it has these signs."""
    on = np.flatnonzero(w)
    signs = np.sign(w[on])
    out = np.zeros_like(w)
    out[on] = np.linalg.lstsq(cov[np.ix_(on, on)], cross[on] - alpha * signs, rcond=None)[0]
    return out if (out[on] * signs >= 0).all() else None


def _search_signs(w: np.ndarray, cov: np.ndarray, cross: np.ndarray, alpha: float, converged: Callable) -> np.ndarray:
    """Feature-sign search: guess which weights are non-zero and their signs, and solve for them.

    Each step goes from the last weights towards the optimum for the guessed signs, as far
    as the true objective falls; weights that reach zero on the way leave.  Once the guess is solved, the
    zero weight that would help most joins.  It stops early when a step no longer helps, as
    can happen among features that depend on each other; the weights are near the optimum then.
    """
    w = w.copy()
    signs = np.sign(w)
    for _ in range(4 * len(w) + 20):
        grad = cross - cov @ w
        if converged(w, grad):
            return w
        on = signs != 0
        if not on.any() or np.max(np.abs(grad[on] - alpha * signs[on])) <= 1e-5 * alpha:
            gain = np.where(on, 0.0, np.abs(grad))
            best = int(gain.argmax())
            if gain[best] <= alpha:
                return w
            signs[best] = np.sign(grad[best])
            on[best] = True
        block = cov[np.ix_(on, on)]
        ridge = 1e-8 * float(np.trace(block)) / len(block) + 1e-300
        step = np.linalg.solve(block + ridge * np.eye(len(block)), cross[on] - alpha * signs[on]) - w[on]
        with np.errstate(divide="ignore", invalid="ignore"):
            zero_at = -w[on] / step
        stops = np.append(zero_at[(zero_at > 0) & (zero_at < 1)], 1.0)
        slope, bend = -float(grad[on] @ step), float(step @ block @ step)
        value = stops * slope + stops**2 * bend / 2 + alpha * np.abs(w[on] + stops[:, None] * step).sum(1)
        chosen = int(value.argmin())
        if not value[chosen] < alpha * np.abs(w[on]).sum():
            return w
        moved = w[on] + stops[chosen] * step
        moved[zero_at == stops[chosen]] = 0.0
        w[on] = moved
        signs = np.sign(w)
    return w


def lasso_fit(m: Moments, alpha: float, w0: np.ndarray | None = None, tol: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise (1/2n)|y - b - Xw|^2 + alpha |w|_1 by coordinate descent; returns (w, b).

    A fit ends once the duality gap falls below ``tol`` times the label's
    variance, the usual stopping rule for lasso coordinate descent.  A search for
    the signs of the weights mostly gets there in a few steps.  Where it gives up,
    coordinates are swept; with more features than rows the sweeps creep, so now and then
    the equations of the non-zero weights are solved directly, and the solution is taken if it
    meets the same rule.  Raises RuntimeError for a fit that never meets it.
    """
    mx, cov, cross, my = m.centred()
    yy = m.syy / m.n - my * my
    p = len(cross)
    w = [0.0] * p if w0 is None else [float(v) for v in w0]
    diag = [float(v) for v in np.diag(cov)]
    cols = [np.ascontiguousarray(cov[:, j]) for j in range(p)]

    def converged(wa: np.ndarray, grad: np.ndarray) -> bool:
        r2 = max(yy - 2 * cross @ wa + wa @ cov @ wa, 0.0)
        top = float(np.max(np.abs(grad))) if p else 0.0
        scale = alpha / top if top > alpha else 1.0
        gap = 0.5 * r2 * (1 + scale * scale) + alpha * float(np.abs(wa).sum()) - scale * (yy - cross @ wa)
        return gap <= tol * max(yy, 1e-300)

    found = _search_signs(np.array(w), cov, cross, alpha, converged)
    grad = cross - cov @ found  # X'r / n for the centred residual r
    if converged(found, grad):
        return found, float(my - mx @ found)
    w = found.tolist()
    for sweep in range(1, MAX_SWEEPS + 1):
        _sweep(w, grad, cols, diag, alpha, range(p))
        wa = np.array(w)
        if converged(wa, grad):
            return wa, float(my - mx @ wa)
        if sweep % SOLVE_EVERY == 0:
            exact = _solve_support(wa, cov, cross, alpha)
            if exact is not None and converged(exact, cross - cov @ exact):
                return exact, float(my - mx @ exact)
    raise RuntimeError(f"the lasso fit for penalty {alpha} did not converge in {MAX_SWEEPS} sweeps")


def alpha_grid(m: Moments, count: int = 100, ratio: float = 1e-3) -> np.ndarray:
    """``count`` penalties from the smallest all-zero one down to ``ratio`` of it, log-spaced."""
    _, _, cross, _ = m.centred()
    top = float(np.max(np.abs(cross))) if len(cross) else 0.0
    if top <= 0:
        top = 1.0
    return np.logspace(np.log10(top), np.log10(top * ratio), count)


def assign_folds(df: DataFrame, key: str, folds: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..folds-1: disjoint folds whose sizes differ by at most one.

    Rows are ordered by a seeded rank of their key; the fold boundaries are
    exact order statistics of that rank, so no global sort is needed.
    """
    n = df.count()
    rank = seeded_rank(key, seed, stream=2)
    ranked = df.withColumn("_r", rank)
    cuts_at = [-(-i * n // folds) for i in range(1, folds)]  # ceil(i * n / folds)
    cuts_at = [k for k in cuts_at if 0 <= k < n]
    cuts = kth_values(ranked, {"_r": cuts_at}) if cuts_at else {}
    fold = F.lit(0)
    for k in cuts_at:
        fold = fold + F.when(F.col("_r") >= F.lit(cuts[("_r", k)]), 1).otherwise(0)
    return ranked.withColumn("fold", fold.cast("int")).drop("_r")


@dataclass
class LassoCV:
    alphas: np.ndarray
    path: list[tuple[float, int, float, int]]
    """(alpha, fold, validation mse, non-zero weights) per penalty and fold."""
    alpha: float
    coef: np.ndarray
    intercept: float


def _paths(spark, per_fold: list[Moments], total: Moments, alphas: np.ndarray) -> list[tuple]:
    """Every fold's validation path and the full-data path, one Spark task each.

    A task receives only p-by-p moments, so the six warm-started paths run in
    parallel wherever executors are free.
    """
    folds = len(per_fold)

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for f in pdf["fold"].tolist():
                train = total if f < 0 else total - per_fold[f]
                w = None
                for a in alphas:
                    w, b = lasso_fit(train, float(a), w)
                    err = per_fold[f].mse(w, b) if f >= 0 and per_fold[f].n > 0 else float("nan")
                    out.append((float(a), int(f), err, int(np.count_nonzero(w)), w.tolist(), b))
            yield pd.DataFrame(out, columns=["alpha", "fold", "validation_mse", "nonzero", "coef", "intercept"])

    ship_with_tasks()
    # A range split into as many partitions as it has values puts exactly one
    # path in each task; a round-robin repartition of so few rows can stack two.
    tasks = spark.range(-1, folds, 1, folds + 1).select(F.col("id").cast("int").alias("fold"))
    schema = "alpha double, fold int, validation_mse double, nonzero bigint, coef array<double>, intercept double"
    return tasks.mapInPandas(run, schema).collect()


def lasso_cv(
    df: DataFrame, features: list[str], label: str, key: str,
    folds: int = 5, n_alphas: int = 100, seed: int = 42,
) -> LassoCV:
    """Choose the penalty by the lowest mean validation error over ``folds`` folds, then refit."""
    with_folds = assign_folds(df.select(key, label, *features), key, folds, seed)
    return lasso_from_moments(df.sparkSession, fold_moments(with_folds, features, label, "fold", folds), n_alphas)


def lasso_from_moments(spark: SparkSession, per_fold: list[Moments], n_alphas: int = 100) -> LassoCV:
    """The same choice and refit, from the moments of every fold."""
    folds = len(per_fold)
    total = per_fold[0]
    for m in per_fold[1:]:
        total = total + m
    alphas = alpha_grid(total, n_alphas)
    rows = _paths(spark, per_fold, total, alphas)
    path = sorted(
        [(r["alpha"], r["fold"], r["validation_mse"], r["nonzero"]) for r in rows if r["fold"] >= 0],
        key=lambda t: (t[1], -t[0]),
    )
    mean_err = np.zeros(len(alphas))
    index = {float(a): i for i, a in enumerate(alphas)}
    for a, f, err, _ in path:
        mean_err[index[a]] += err / folds
    best = int(np.nanargmin(mean_err))
    full = {r["alpha"]: r for r in rows if r["fold"] < 0}
    chosen = full[float(alphas[best])]
    return LassoCV(alphas, path, float(alphas[best]), np.array(chosen["coef"]), float(chosen["intercept"]))
