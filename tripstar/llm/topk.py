"""Exact top-k search by inner product, by selecting on score histograms.

Every query is scored against every vector, block by block, and no score is
stored. Instead a query's k-th best score is narrowed down: blocks count scores
per interval, the counts are added up, and the interval that holds the k-th best
is divided again until it is one integer wide. A last pass collects the few
vectors above that score and, of those that reach it exactly, the smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stage
from tripstar.llm.vectors import compare_in_blocks, score_tiles, usable

# Intervals into which a range of scores is divided at a time.
BINS = 1_024


def _numbers(rows: pd.DataFrame, *columns: str) -> tuple[np.ndarray, ...]:
    return tuple(rows[c].to_numpy(np.int64)[:, None] for c in columns)


def _count_scores(bins: int) -> Callable:
    def count(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """Scores per interval of each query's range, from the top down to the k-th best here."""
        found = []
        for these, tiles in score_tiles(queries, others):
            asking = queries.iloc[these]
            low, span, need = _numbers(asking, "low", "span", "need")
            width = -(-span // bins)
            first = np.arange(len(asking))[:, None] * (bins + 1)
            counts = np.zeros((len(asking), bins + 1), np.int64)
            for _, scores in tiles:
                place = np.where((scores >= low) & (scores < low + span), (scores - low) // width, bins)
                counts += np.bincount((place + first).ravel(), minlength=counts.size).reshape(counts.shape)
            counts = counts[:, :bins]
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            at, bin_ = np.nonzero((counts > 0) & (above < need))
            found.append(pd.DataFrame({"row": asking["row"].to_numpy()[at], "bin": bin_, "n": counts[at, bin_]}))
        return pd.concat(found)

    return count


def _collect_best(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Vectors above each query's k-th best score, and the first ids that equal it."""
    others = others.sort_values(["id", "row"])
    found = []
    for these, tiles in score_tiles(queries, others):
        asking = queries.iloc[these]
        low, need = _numbers(asking, "low", "need")
        for those, scores in tiles:
            equal = scores == low
            at, other = np.nonzero((scores > low) | (equal & (equal.cumsum(1) <= need)))
            need = need - equal.sum(1, keepdims=True)
            other_rows = others.iloc[those]
            found.append(
                pd.DataFrame(
                    {
                        "row": asking["row"].to_numpy()[at],
                        "other": other_rows["row"].to_numpy()[other],
                        "id": other_rows["id"].to_numpy()[other],
                        "score": scores[at, other],
                    }
                )
            )
    return pd.concat(found)


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    bins: int = BINS,
) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` best other rows for every query row.

    ``vector`` is an array of whole numbers; scores are exact inner products. Ties
    go to the smaller key. A query finds every row but its own, also one with the
    same key or vector, and all of them if there are fewer than ``k``. Vectors that
    are NULL, empty or hold a NULL take no part, nor do rows without a key; vectors
    of another length than the query's are not compared with it.
    """
    rows = stage(
        vectors.where(usable(vector) & F.col(key).isNotNull()).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).cast("bigint").alias("id"),
            F.transform(vector, lambda x: x.cast("bigint")).alias("vector"),
            F.size(vector).alias("length"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "top-k-vectors",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    norms = rows.select("row", "asks", F.sqrt(squares).alias("norm"))
    count, queries, longest = norms.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max("norm"), F.lit(0.0))
    ).first()

    def per_block(state: DataFrame, work: Callable, schema: str) -> DataFrame:
        # Vectors of other lengths have no inner product with a query.
        return compare_in_blocks(rows.join(state, "row"), rows, ["length"], (queries, count), work, schema)

    # No score lies further from zero than the product of the lengths.
    reach = F.ceil(F.col("norm") * (longest * 1.000001)) + 1
    state = norms.where("asks").select(
        "row", (-reach).alias("low"), (2 * reach + 1).alias("span"), F.lit(k).cast("bigint").alias("need")
    )
    rows = rows.drop("asks")
    widest = 2 * (longest * longest * 1.000001 + 2) + 1
    while widest > 1:
        widest = -(-int(widest) // bins)
        counts = per_block(state, _count_scores(bins), "row long, bin long, n long")
        state = stage(_narrowed(state, counts, bins), "top-k-ranges")
    found = per_block(state, _collect_best, "row long, other long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id", "other")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .join(rows.select("row", F.col("id").alias("query_id")), "row")
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def _narrowed(state: DataFrame, counts: DataFrame, bins: int) -> DataFrame:
    """Each query's range cut down to the interval that holds its k-th best score.

    A query with fewer than k others keeps the bottom of its range, which all
    scores exceed.
    """
    totals = counts.groupBy("row", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("row").orderBy(F.desc("bin"))
    chosen = (
        totals.withColumn("above", F.sum("n").over(down) - F.col("n"))
        .join(state, "row")
        .where((F.col("above") < F.col("need")) & (F.col("above") + F.col("n") >= F.col("need")))
        .select("row", "bin", "above")
    )
    width = F.ceil(F.col("span") / bins)
    return state.join(chosen, "row", "left").select(
        "row",
        (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"),
        width.alias("span"),
        (F.col("need") - F.coalesce("above", F.lit(0))).alias("need"),
    )
