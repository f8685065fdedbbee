"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiocusto.llm import hard_negatives as module
from regiocusto.llm.hard_negatives import hard_negatives, scores_between, span

ROWS = "vec_id long, embedding array<float>, label int"


def near_copies(seed, rows, width=8):
    """Random directions, most of them in tight groups."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(rows // 10 + 1, width))
    vectors = centres[rng.integers(len(centres), size=rows)] + rng.normal(size=(rows, width)) * rng.choice([0.02, 0.3], (rows, 1))
    return (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)


def plain_search(rows, step):
    rows = [(i, np.floor(np.array(v, np.float64) * 256), y) for i, v, y in rows]
    out = set()
    for anchor, vector, label in rows:
        if anchor % step == 0:
            scored = sorted((-int(v @ vector), i, y) for i, v, y in rows if i != anchor)
            for s, positive, _ in [r for r in scored if r[2] == label][:5]:
                fits = [r for r in scored if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s]
                out |= {(anchor, positive, k, i, -s, -n) for k, (n, i, _) in enumerate(fits[:3], 1)}
    return out


def test_bounds_lose_no_score():
    vectors = np.floor(near_copies(1, 400) * 256)
    tree = span(np.arange(60), np.zeros(60), vectors[:60])
    assert (tree.parents >= 0).sum() > 20 and (tree.parents < np.arange(60)).all()
    scores = tree.vectors @ vectors.T
    low, high = np.full(60, 20_000.0), np.full(60, 50_000.0)
    for node, at, own in scores_between(tree, vectors, np.linalg.norm(vectors, axis=1), low, high):
        assert at.tolist() == np.flatnonzero((scores[node] >= 20_000) & (scores[node] <= 50_000)).tolist()
        assert (own == scores[node][at]).all()


@pytest.mark.parametrize("small", [False, True])
def test_same_as_comparing_all(spark, monkeypatch, small):
    if small:
        for name, size in {"ANCHORS": 7, "TREES": 2, "ROWS": 50}.items():
            monkeypatch.setattr(module, name, size)
    rows = [(i, v.tolist(), i * i % 3) for i, v in enumerate(near_copies(2, 600))]
    # Ties: some rows have the same vector under other ids and labels.
    rows += [(1000 + i, v, (y + i) % 3) for i, v, y in rows[:80]]
    found = hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 20 == 0)
    expected = plain_search(rows, 20)
    assert len(expected) > 100 and {tuple(r) for r in found.collect()} == expected


def test_odd_rows_take_no_part(spark):
    one = [1.0, 0.0]
    rows = [(0, one, 1), (1, one, 1), (1, one, 1), (2, [0.8, 0.1], 2), (3, None, 2), (4, [0.8, None], 2), (5, [0.8, float("nan")], 2),
            (6, [float("inf"), 0.0], 2), (7, [0.8, 0.1], None), (None, [0.8, 0.1], 2), (8, [0.8], 3), (9, [], 3)]
    table = spark.createDataFrame(rows, ROWS).selectExpr("*", "1 as score", "'a' as vector")
    assert [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [
        (0, 1, 1, 2, 65536, 52224), (0, 1, 2, 8, 65536, 52224)]
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 2).count() == 0
