"""Hard negatives against a search of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, band int"


def brute(rows, is_anchor):
    """All (anchor, positive, rank, negative, scores), worked out in plain Python."""
    usable = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = set()
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        ranked = sorted(((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in usable.items() if i != a))
        for p_score, p in [x for x in ranked if usable[x[1]][0] == label][:5]:
            others = [(s, i) for s, i in ranked if usable[i][0] != label and 50 * -p_score <= 100 * -s <= 95 * -p_score]
            found |= {(a, p, rank + 1, i, -p_score, -s) for rank, (s, i) in enumerate(others[:3])}
    return found


def made_up_vectors(n, dimensions, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))
    rows = []
    for i in range(n):
        vector = centres[i % 6] + rng.normal(size=dimensions) * 0.8
        rows.append((i, int(rng.integers(3)), [float(x) for x in vector / np.linalg.norm(vector)], "x", 1))
    return rows


def test_equals_brute_force_with_ties_and_unusable_rows(spark):
    rows = made_up_vectors(400, 24, 1)
    rows += [(1000 + i, i % 3, rows[0][2], "x", 1) for i in range(60)]  # many equal vectors
    rows += [(2000, None, rows[1][2], "x", 1), (2010, 1, None, "x", 1), (2020, 1, [math.nan] * 24, "x", 1),
             (2030, 1, [None, *rows[1][2][1:]], "x", 1), (None, 1, rows[1][2], "x", 1), (2040, 2, [0.0] * 24, "x", 1)]
    frame = spark.createDataFrame(rows + rows[:30], SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(rows, lambda i: i % 10 == 0)


def test_many_blocks_give_the_same(spark, monkeypatch):
    rows = made_up_vectors(300, 70, 2)
    for name, size in (("ANCHORS_PER_BLOCK", 20), ("ROWS_PER_BLOCK", 60), ("ANCHOR_STEP", 7), ("ROW_STEP", 16)):
        monkeypatch.setattr(negatives, name, size)
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0).collect()
    assert {tuple(r) for r in got} == brute(rows, lambda i: i % 3 == 0)


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") > 0).count() == 0


def test_intervals_hold_every_score():
    rng = np.random.default_rng(3)
    for dimensions in (1, 5, 64, 100):
        anchors, rows = np.floor(rng.normal(size=(20, dimensions)) * 50), np.floor(rng.normal(size=(200, dimensions)) * 50)
        turn = negatives.rotation(dimensions)
        least, most = negatives.score_intervals(anchors, turn, *negatives.encode(rows, turn), np.linalg.norm(rows, axis=1))
        scores = anchors @ rows.T
        assert (least <= scores).all() and (scores <= most).all()


def test_intervals_pass_over_most_rows_of_other_clusters():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 64))
    rows = np.repeat(centres, 50, axis=0) + rng.normal(size=(400, 64)) * 0.2
    rows = np.floor(256 * rows / np.linalg.norm(rows, axis=1, keepdims=True))
    turn = negatives.rotation(64)
    _, most = negatives.score_intervals(rows[:1], turn, *negatives.encode(rows, turn), np.linalg.norm(rows, axis=1))
    assert (most[0] >= 0.9 * 256**2).mean() < 0.3
