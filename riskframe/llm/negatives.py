"""Hard negatives: rows of another label that come close to an anchor's nearest rows of its own label.

Every vector has a one-bit code, the signs of its components after a random rotation,
and stored beside it its alignment, the length of its part along the code.  For an anchor
the product with the code follows from popcounts over the anchor's rotated components,
rounded to four bits.  What the code leaves out of both vectors is bounded by the
Cauchy-Schwarz inequality.  So each pair has an interval that surely holds its score.
Rows whose intervals miss what the anchors still look for are passed over; the
others are scored exactly, in integers.

Anchors and rows are dealt out in blocks, and every block of anchors meets every block of
rows in one small group.  A group returns only its best rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize, ship_with_tasks

ANCHORS_PER_BLOCK = 16384
ROWS_PER_BLOCK = 8192
# Anchors and rows compared at a time within a block; they bound the temporary arrays.
ANCHOR_STEP, ROW_STEP = 64, 4096
LEVELS = 15
_NONE = np.iinfo(np.int64).min


def rotation(dimensions: int) -> np.ndarray:
    """The same random orthogonal matrix for everyone."""
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, alignments) of vectors."""
    turned = vectors @ turn
    return _packed(turned >= 0), np.abs(turned).sum(1) / np.sqrt(len(turn))


def score_intervals(anchors: np.ndarray, turn: np.ndarray, codes: np.ndarray, alignments: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible inner product of every anchor with every coded vector."""
    turned, root = anchors @ turn, np.sqrt(len(turn))
    low = turned.min(1, keepdims=True)
    step = np.maximum((turned.max(1, keepdims=True) - low) / LEVELS, 1e-300)
    level = np.rint((turned - low) / step).astype(np.uint8)
    rounded = low + step * level
    off = np.abs(turned - rounded).sum(1, keepdims=True) / root
    counts = np.zeros((len(anchors), len(codes)))
    for bit in range(LEVELS.bit_length()):
        plane = _packed((level >> bit) & 1 == 1)
        for word in range(codes.shape[1]):
            counts += np.bitwise_count(plane[:, word, None] & codes[None, :, word]) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(1)
    along = (2 * (low * ones + step * counts) - rounded.sum(1, keepdims=True)) / root
    lengths = np.linalg.norm(anchors, axis=1, keepdims=True)
    beside = np.sqrt(np.maximum(lengths**2 - np.maximum(np.abs(along) - off, 0) ** 2, 0))
    missing = np.sqrt(np.maximum(norms**2 - alignments**2, 0))
    reach = alignments * off + missing * beside + 1e-9 * (lengths * norms + 1)
    return alignments * along - reach, alignments * along + reach


def best_in_bands(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, rows: np.ndarray,
    codes: np.ndarray, alignments: np.ndarray, turn: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows for each anchor and score band, as (anchor, band, row, score).

    ``low`` and ``high`` hold one column per band.  Of equal scores the earlier row wins.
    ``own`` is the place of the anchor itself among the rows, or -1.
    """
    n, norms = len(rows), np.linalg.norm(rows, axis=1)
    found = []
    for a in range(0, len(anchors), ANCHOR_STEP):
        part = slice(a, a + ANCHOR_STEP)
        here = anchors[part]
        # A score and the row's place in one number, so that no two are equal.
        best = np.full((len(here), low.shape[1], k), _NONE)
        for r in range(0, n, ROW_STEP):
            step = slice(r, r + ROW_STEP)
            least, most = score_intervals(here, turn, codes[step], alignments[step], norms[step])
            worst = best[:, :, 0]
            bar = np.maximum(low[part], np.where(worst == _NONE, _NONE, worst // n)).min(1)
            useful = (most >= bar[:, None]) & (least <= high[part].max(1)[:, None])
            at = r + np.flatnonzero(useful.any(0))
            scores = np.rint(here @ rows[at].T).astype(np.int64)
            keys = scores * n + (n - 1 - at)
            keys[own[part, None] == at] = _NONE
            for band in range(low.shape[1]):
                inside = (scores >= low[part, band, None]) & (scores <= high[part, band, None])
                pool = np.concatenate([best[:, band], np.where(inside, keys, _NONE)], axis=1)
                best[:, band] = np.sort(np.partition(pool, -k, axis=1)[:, -k:], axis=1)
        i, band, rank = np.nonzero(best != _NONE)
        key = best[i, band, rank]
        found.append((i + a, band, n - 1 - key % n, key // n))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _search(turn: np.ndarray, same: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compare one block of anchors with one block of rows; labels are equal if ``same``, else different."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors, alignments = _matrix(rows["vector"], float), rows["alignment"].to_numpy()
            codes = _matrix(rows["code"], np.int64).view(np.uint64)
            for label in anchors["label"].unique():
                mine = anchors.filter(pc.equal(anchors["label"], label))
                among = np.flatnonzero((labels == label.as_py()) == same)
                names = mine["vec_id"].to_numpy()
                at = np.minimum(np.searchsorted(ids[among], names), max(len(among) - 1, 0))
                own = np.where(ids[among][at] == names, at, -1) if len(among) else np.full(len(names), -1)
                low, high = _matrix(mine["low"], np.int64), _matrix(mine["high"], np.int64)
                i, band, j, score = best_in_bands(
                    _matrix(mine["vector"], float), low, high, own, vectors[among], codes[among], alignments[among], turn, k
                )
                found.append(pa.table({"anchor_id": names[i], "band": band, "other_id": ids[among][j], "score": score}))
        none = pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "band", "other_id", "score")})
        return pa.concat_tables([none, *found])

    return compare


def _best_rows(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], turn: np.ndarray, same: bool, k: int) -> DataFrame:
    """(anchor_id, band, other_id, score, rank) of the ``k`` best rows for every anchor and band."""
    shares = [max(1, -(-n // size)) for n, size in zip(sizes, (ANCHORS_PER_BLOCK, ROWS_PER_BLOCK), strict=True)]

    def dealt(df: DataFrame, own: str, all_of: str, own_share: int, other_share: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_share))
        df = df.toDF(*df.columns)  # both sides may stem from one table
        return df.withColumns({own: block, all_of: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_share - 1).cast("long")))})

    left = dealt(anchors, "anchor_block", "row_block", *shares).groupBy("anchor_block", "row_block")
    right = dealt(rows, "row_block", "anchor_block", *shares[::-1]).groupBy("anchor_block", "row_block")
    found = left.cogroup(right).applyInArrow(_search(turn, same, k), "anchor_id long, band long, other_id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def encoded_vectors(vectors: DataFrame, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Usable rows with their scaled integer vectors, codes and alignments, written once; and the rotation."""
    given = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"),
    ).where("finite AND vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").drop("finite")
    dimensions = given.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(dimensions)
    one_each = given.where(F.size("vector") == dimensions).groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row"))

    def add_codes(batches):
        for batch in batches:
            if batch.num_rows:
                codes, alignments = encode(_matrix(pa.chunked_array([batch["vector"]]), float), turn)
                lists = pa.array(list(codes.view(np.int64)), pa.list_(pa.int64()))
                yield pa.record_batch([*batch.columns, lists, pa.array(alignments)], names=[*batch.schema.names, "code", "alignment"])

    schema = "vec_id long, label long, vector array<long>, code array<long>, alignment double"
    return materialize(one_each.select("vec_id", "row.label", "row.vector").mapInArrow(add_codes, schema), "vector-codes"), turn


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels within a band.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  A
    score is the inner product of vectors scaled by 256 and rounded down.  A negative
    scores between the two percentages of ``band`` of the positive's score.  Higher scores come first,
    and of equal ones the smaller vec_id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part, nor do
    vectors shorter than the longest.  Rows repeated under one vec_id count once (the
    largest of them, if they differ).  Anchors without positives, and positives without negatives,
    have no rows in the result; other columns are ignored.  Scores are exact up to 2**45.
    """
    ship_with_tasks()
    rows, turn = encoded_vectors(vectors)
    anchors = rows.where(is_anchor)
    sizes = (anchors.count(), rows.count())
    widest = {"low": F.array(F.lit(-(1 << 49))), "high": F.array(F.lit(1 << 49))}
    positives = materialize(_best_rows(anchors.withColumns(widest), rows, sizes, turn, True, n_positives), "positives")
    lists = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("positives"))
    # All anchors need as many bands; those that are missing are empty.
    at = F.sequence(F.lit(0), F.lit(n_positives - 1))
    bands = {
        "low": F.transform(at, lambda i: F.coalesce(F.ceil(F.get("positives.score", i) * band[0] / 100), F.lit(1 << 49))),
        "high": F.transform(at, lambda i: F.coalesce(F.floor(F.get("positives.score", i) * band[1] / 100), F.lit(0))),
    }
    judged = anchors.join(lists.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns(bands).drop("positives")
    negatives = _best_rows(judged, rows, sizes, turn, False, n_negatives)
    named = positives.select("anchor_id", (F.col("rank") - 1).cast("long").alias("band"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(named, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
