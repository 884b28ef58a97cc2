"""Embedding operators against brute force on small made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstar.llm import components, embedding_dedup, topk
from tripstar.llm import vectors as vectors_module

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    near = base[rng.integers(0, 40, 300)] + rng.normal(scale=0.07, size=(300, 8))
    rows = [(i, v.tolist(), int(i % 2), "in the way") for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf] * 8, [None] * 8, [1.0, 2.0], near[0].tolist()]
    return rows + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, near[0].tolist(), None, "x")]


def _close(a, b):
    if a[2] is None or a[2] != b[2] or any(v is None or not v or None in v or not np.isfinite(v).all() or not any(v) for v in (a[1], b[1])):
        return False
    return len(a[1]) == len(b[1]) and np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.98


@pytest.mark.parametrize("block", [2048, 16])
def test_embedding_duplicates(spark, rows, block, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block)
    found = {r["vec_id"]: r for r in embedding_dedup.embedding_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    links = {a[0]: [b[0] for b in rows if a is not b and _close(a, b)] for a in rows}
    assert sum(map(len, links.values())) > 100 and len(found) == len(rows)
    for start in links:
        group, todo = {start}, [start]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        assert tuple(found[start]) == (start, len(links[start]), min(group), start == min(group))


@pytest.mark.parametrize("bins", [1024, 7])
def test_top_k(spark, bins, monkeypatch):
    monkeypatch.setattr(vectors_module, "BLOCK_ROWS", 3)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (200, 4)).tolist()
    df = spark.createDataFrame([*enumerate(vectors), (500, None), (550, [None, 1]), (600, [1])], "vec_id long, embedding array<long>")
    found = topk.top_k(df, F.col("vec_id") % 50 == 0, bins=bins).collect()
    expected = []
    for q in range(0, 200, 50):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_fewer_than_k_and_none(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, [-5])], "vec_id long, embedding array<long>")
    found = topk.top_k(df, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2), (0, 2, 2, -5)]
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert embedding_dedup.embedding_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(50, i) for i in range(20)] + [(None, 3), (7, 7), (900, 900)]
    found = dict(components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {i: 0 for i in [50, *range(20)]}
