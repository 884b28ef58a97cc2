"""Hard negatives against brute force on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import hard_negatives, vectors

SCHEMA = "vec_id long, embedding array<long>, label int, rank string, row int"


def brute_force(rows, is_anchor):
    rows = [r for r in rows if r[0] is not None and r[1] and None not in r[1] and r[2] is not None]
    found = []
    for a in filter(is_anchor, rows):
        scored = sorted((-int(np.dot(a[1], b[1])), b[0], b[2]) for b in rows if b is not a and len(b[1]) == len(a[1]))
        for p, positive, _ in [s for s in scored if s[2] == a[2]][:5]:
            fitting = [s for s in scored if s[2] != a[2] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found += [(a[0], positive, i + 1, n, -p, -s) for i, (s, n, _) in enumerate(fitting)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(65_536, 2_048), (30, 4)])
def test_equals_brute_force(spark, blocks, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", blocks[1])
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 40, (6, 5))
    near = centres[rng.integers(0, 6, 200)] + rng.integers(-3, 4, (200, 5))
    rows = [(i, v.tolist(), int(i % 3), "x", 0) for i, v in enumerate(near)]
    odd = [None, [], [None] * 5, [1, 2], [0] * 5, near[0].tolist(), near[0].tolist()]
    rows += [(200 + 10 * i, v, 0, "x", 0) for i, v in enumerate(odd)]
    rows += [(None, near[1].tolist(), 1, "x", 0), (301, near[1].tolist(), None, "x", 0)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda r: r[0] % 10 == 0)


def test_no_anchor_or_no_row(spark):
    rows = spark.createDataFrame([(1, [1, 2], 0, "x", 0), (2, [1, 2], 1, "x", 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(True)).count() == 0  # no positives
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_bounds_spare_scores_without_losing_any():
    """Anchors in tight groups: most candidates are ruled out by a neighbour's scores."""
    rng = np.random.default_rng(2)
    anchors = np.repeat(rng.normal(size=(4, 16)), 10, axis=0) * 256 + rng.normal(size=(40, 16))
    candidates = rng.normal(size=(2000, 16)) * 256
    anchors, candidates = np.floor(anchors), np.floor(candidates)
    windows = [np.array([[150_000, 200_000], [300_000, 310_000]])] * 40
    scored = 0
    for anchor, which, scores in hard_negatives.overlapping_scores(anchors, candidates, windows):
        exact = candidates @ anchors[anchor]
        fitting = ((exact >= windows[0][:, :1]) & (exact <= windows[0][:, 1:])).any(0)
        assert set(np.flatnonzero(fitting)) <= set(which) and (scores == exact[which]).all()
        scored += len(which)
    assert scored < 40 * 2000 / 3
