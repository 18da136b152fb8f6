"""Hard negatives against scoring every row, and the bounds that save scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailydiff.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def plain(rows, asked):
    """The same result from all scores."""
    rows = {i: (label, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, label, v in rows}
    out = []
    for anchor in filter(asked, rows):
        label, vector = rows[anchor]
        scored = sorted((-int(v @ vector), i) for i, (_, v) in rows.items() if i != anchor)
        for positive, i in [(-s, i) for s, i in scored if rows[i][0] == label][:5]:
            hits = [(-s, j) for s, j in scored if rows[j][0] != label and 50 * positive <= -100 * s <= 95 * positive][:3]
            out += [(anchor, i, rank + 1, j, positive, s) for rank, (s, j) in enumerate(hits)]
    return sorted(out)


@pytest.mark.parametrize("size", [2048, 50])
def test_equal_to_scoring_all_rows(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROWS", size)
    monkeypatch.setattr(hard_negatives, "ANCHORS", size // 5)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    vectors = (centres[rng.integers(0, 6, 300)] + 0.3 * rng.normal(size=(300, 12))).astype(np.float32)
    vectors[50:90] = vectors[50]  # a vector that many rows share
    vectors[91] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, [1.0] * 12), (910, 1, None), (920, 1, [float("nan")] * 12), (930, 1, [None] + [1.0] * 11), (940, 1, [1.0]),
           (950, 1, [1e30] * 12), (None, 1, [1.0] * 12), (960, 2, []), rows[10], (20, rows[20][1] + 1, rows[21][2])]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 100 and sorted(tuple(r) for r in got.collect()) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_save_scores_where_anchors_lie_close():
    rng = np.random.default_rng(2)
    anchors = rng.normal(size=(1, 16)) + 0.01 * rng.normal(size=(40, 16))
    rows = rng.normal(size=(500, 16))
    order, parent, distance = hard_negatives.spanning_tree(anchors)
    assert parent[order[0]] == -1 and sorted(order) == list(range(40))
    assert np.allclose(distance[order[1:]], [np.linalg.norm(anchors[i] - anchors[parent[i]]) for i in order[1:]])
    scored = 0
    for at, chosen, score in hard_negatives.bounded_scores(anchors, rows, lambda at, low, high: high >= 5):
        exact = rows @ anchors[at]
        assert set(np.flatnonzero(exact >= 5)) <= set(chosen) and np.allclose(score, exact[chosen])
        scored += len(chosen)
    assert scored < 40 * 500 / 4
