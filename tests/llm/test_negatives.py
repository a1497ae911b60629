"""Hard negatives against a plain search, on made-up vectors with ties, near copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from moodlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, block string"


def plain(rows, anchors, k=5, n=10):
    found = set()
    for a, label, v, *_ in anchors:
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w, *_ in rows if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:k]:
            window = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus]
            found |= {(a, positive, rank + 1, i, -minus, -s) for rank, (s, i, _) in enumerate(window[:n])}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    centres = rng.integers(-90, 90, (6, 8))
    vectors = centres[rng.integers(0, 6, 400)] + rng.integers(-9, 9, (400, 8))
    vectors[50:80] = vectors[50]
    vectors[90] = 0
    return [(i, int(rng.integers(0, 4)), v.astype(float).tolist(), "x", "y") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("anchors_per_tree", [1024, 8])
def test_equals_a_plain_search(spark, rows, monkeypatch, anchors_per_tree):
    monkeypatch.setattr(negatives, "TREE_ANCHORS", anchors_per_tree)
    nan, odd = float("nan"), [(900, None, [1.0] * 8, None, None), (901, 1, None, None, None), (None, 1, [1.0] * 8, None, None)]
    odd += [(902, 1, [None] + [1.0] * 7, None, None), (903, 1, [nan] * 8, None, None), (904, 1, [float("inf")] * 8, None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = negatives.mine_hard_negatives(table, table.where("vec_id % 9 = 0 or vec_id > 899"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, [r for r in rows if r[0] % 9 == 0])


def test_nothing_to_find(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert negatives.mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
    assert negatives.mine_hard_negatives(table.limit(0), table.where("vec_id < 3")).count() == 0
    alone = spark.createDataFrame([(1, 7, [1.0, 2.0], "", "")], SCHEMA)
    assert negatives.mine_hard_negatives(alone, alone).count() == 0


def test_repeated_anchors_and_rows(spark):
    table = spark.createDataFrame([(1, 0, [9.0], "", ""), (1, 0, [8.0], "", ""), (2, 0, [4.0], "", ""), (3, 1, [2.0], "", ""),
                                   (3, 1, [2.0], "", "")], SCHEMA)
    found = negatives.mine_hard_negatives(table, table.where("vec_id = 1"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 3, 32, 16), (1, 2, 2, 3, 32, 16)]


def test_bounds_spare_most_rows_of_near_anchors():
    rng = np.random.default_rng(2)
    centre = rng.normal(size=64)
    anchors = centre + 1e-3 * rng.normal(size=(40, 64))
    vectors = np.concatenate([rng.normal(size=(5000, 64)), centre + 0.1 * rng.normal(size=(50, 64))])
    order, parents, edges = negatives.spanning_tree(anchors)
    anchors, parents, edges = anchors[order], parents[order], edges[order]
    scored = 0
    for i, scores, rows in negatives.sweep(anchors, parents, edges, vectors, lambda i, low, high: high >= 50):
        assert np.allclose(scores[rows], vectors[rows] @ anchors[i])
        assert set(np.flatnonzero(vectors @ anchors[i] >= 50)) <= set(rows)
        scored += len(rows)
    assert scored < 0.05 * 40 * len(vectors)
