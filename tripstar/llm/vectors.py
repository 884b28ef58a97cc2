"""Checks, shapes and products shared by the embedding operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of either side that one task compares with each other.
BLOCK_ROWS = 65_536
# Rows of either side whose scores are held at a time.
TILE = (256, 8_192)
# Whole numbers up to this are exact in floating point, where products are fast.
_EXACT = 2**53
LOWEST = np.iinfo(np.int64).min


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def blocks(rows: int, block_rows: int) -> int:
    """How many blocks of about ``block_rows`` hold ``rows`` rows; one at least."""
    return max(1, math.ceil(rows / block_rows))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(vectors.to_list()) if len(vectors) else np.empty((0, 0))


def whole_matrices(left: pd.Series, right: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of whole numbers as matrices, of floats if their products are exact in them."""
    q, x = matrix(left), matrix(right)
    if float(abs(q).max()) * float(abs(x).max()) * q.shape[1] < _EXACT:
        return q.astype(float), x.astype(float)
    return q, x


def score_tiles(queries: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple[slice, Iterator[tuple[slice, np.ndarray]]]]:
    """Inner products of ``vector`` of both sides, tile by tile: for some queries, those with some others.

    A query gets the lowest possible number where it meets itself, the same ``row``.
    """
    q, x = whole_matrices(queries["vector"], others["vector"])
    own, row = queries["row"].to_numpy(), others["row"].to_numpy()

    def scores(these: slice) -> Iterator[tuple[slice, np.ndarray]]:
        for at in range(0, len(x), TILE[1]):
            those = slice(at, at + TILE[1])
            products = (q[these] @ x[those].T).astype(np.int64)
            products[own[these, None] == row[those]] = LOWEST
            yield those, products

    for at in range(0, len(q), TILE[0]):
        these = slice(at, at + TILE[0])
        yield these, scores(these)


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores of each row above ``LOWEST``; of equal ones, the first columns."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > least
        equal = scores == least
        chosen = above | (equal & (equal.cumsum(1) <= k - above.sum(1, keepdims=True)))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores > LOWEST))


def compare_in_blocks(
    queries: DataFrame,
    others: DataFrame,
    groups: list[str],
    counts: tuple[int, int],
    work: Callable,
    schema: str,
    query_rows: int | None = None,
) -> DataFrame:
    """``work(queries, others)`` on every block of one side with every block of the other.

    Rows meet if they are alike in ``groups``; both sides have a ``row`` number, which
    deals them over blocks. ``counts`` are about how many rows each side has. Queries are
    copied for every block of the others, and the others for every block of ``query_rows``
    queries. Small tables are cut into as many blocks as there are cores, so that all take part.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    sides = blocks(counts[0], query_rows or BLOCK_ROWS), max(cores, blocks(counts[1], BLOCK_ROWS))
    names = ["query_block", "other_block"]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        every = F.sequence(F.lit(0).cast("bigint"), F.lit(sides[1 - own] - 1).cast("bigint"))
        df = df.withColumn(names[own], F.pmod(F.xxhash64("row"), F.lit(sides[own])))
        df = df.withColumn(names[1 - own], F.explode(every))
        return df.toDF(*df.columns).groupBy(*groups, *names)  # new columns, as both sides may be one table

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])
        return work(left, right)

    return dealt(queries, 0).cogroup(dealt(others, 1)).applyInPandas(run, schema)
