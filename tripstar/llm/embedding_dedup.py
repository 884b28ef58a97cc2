"""Near-duplicate embeddings: spherical k-means cells and exact cosines within them.

Unit vectors with a cosine of at least t lie at most sqrt(2 - 2t) apart. Each
vector lives in the cell of its nearest centre. Two close vectors with different
homes both lie near the border between them, so a vector also visits every cell of
a lower number whose border is within that distance. Each linked pair then meets
in exactly one cell, where cosines are computed in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stage
from tripstar.llm.components import connected_components
from tripstar.llm.vectors import matrix, usable
from tripstar.plans.joins import sized_broadcast

# Vectors the centres are fitted on, at most. All vectors are compared.
SAMPLE_ROWS = 10_000
# Vectors of a cell that one side of a block holds.
BLOCK_ROWS = 2_048
_ROUNDS = 10
_ROUNDING = 1e-9


def _unit(vectors: pd.Series, length: int | None = None) -> np.ndarray:
    """Vectors of norm 1 as rows, cut or filled with zeros to ``length`` afterwards."""
    if length is None:
        rows = matrix(vectors).astype(float)
        rows /= abs(rows).max(1, keepdims=True)  # squares of very small or large numbers
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)
    result = np.zeros((len(vectors), length))
    for size, same in vectors.groupby(vectors.map(len)):
        at = vectors.index.get_indexer(same.index)
        result[at, : min(size, length)] = _unit(same)[:, :length]
    return result


def fit_centres(vectors: pd.Series, cells: int) -> np.ndarray:
    """Spherical k-means: centres of norm 1, starting from the first vectors."""
    rows = _unit(vectors, max(vectors.map(len)))
    centres = rows[:cells]
    for _ in range(_ROUNDS):
        home = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > _ROUNDING, sums / np.maximum(norms, _ROUNDING), centres)
    return centres


def _assign(vectors: DataFrame, centres: np.ndarray, reach: float) -> DataFrame:
    """A row for each cell that a vector lives in (``home``) or visits."""
    apart = np.linalg.norm(centres[:, None] - centres, axis=2)

    @F.pandas_udf("array<int>")
    def cells(batch: pd.Series) -> pd.Series:
        near = _unit(batch.reset_index(drop=True), centres.shape[1]) @ centres.T
        home = near.argmax(1)
        gap = near[np.arange(len(near)), home][:, None] - near
        visits = (gap <= reach * apart[home] + _ROUNDING) & (np.arange(len(centres)) < home[:, None])
        return pd.Series([np.append(h, np.flatnonzero(v)) for h, v in zip(home, visits)], dtype=object)

    return vectors.select("*", F.posexplode(cells("vector")).alias("visit", "cell")).withColumn(
        "home", F.col("visit") == 0
    )


def _compare(threshold: float):
    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Per linked vector: how many vectors it links to, and one end of its local group."""
        low, high = key[-2:]
        group = group.reset_index(drop=True)
        left, right = group[group["block"] == low], group[group["block"] == high]
        if left.empty or right.empty:
            return pd.DataFrame(columns=["node", "links", "root"])
        rows = _unit(group["vector"])
        links = rows[left.index] @ rows[right.index].T >= threshold
        if low == high:
            np.fill_diagonal(links, False)
        has_left, has_right = links.any(1), links.any(0)
        links, left, right = links[has_left][:, has_right], left[has_left], right[has_right]
        counts = [links @ right["copies"].to_numpy(np.int64)]
        nodes = [left["node"].to_numpy()]
        if low != high:
            counts.append(left["copies"].to_numpy(np.int64) @ links)
            nodes.append(right["node"].to_numpy())
        root_left, root_right = left["node"].to_numpy(), right["node"].to_numpy()
        none = np.iinfo(np.int64).max
        while len(root_left):
            new_right = np.minimum(root_right, np.where(links, root_left[:, None], none).min(0))
            new_left = np.minimum(root_left, np.where(links, new_right, none).min(1))
            if (new_left == root_left).all() and (new_right == root_right).all():
                break
            root_left, root_right = new_left, new_right
        roots = [root_left] if low == high else [root_left, root_right]
        return pd.DataFrame({"node": np.concatenate(nodes), "links": np.concatenate(counts), "root": np.concatenate(roots)})

    return compare


def embedding_near_duplicates(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Rows link when their labels and lengths are equal and the cosine of their
    vectors is at least ``threshold``. ``n_links`` counts the other rows that a row
    links to, ``component_id`` is the smallest key that links lead to, and the row
    that has it is kept. Rows without a label, and vectors that are NULL, empty, all
    zero or not finite, link with nothing. Equal vectors are compared once. Rows with
    equal keys are kept alike; a row without a key is kept only if its group has none.
    """
    nonzero = F.exists(vector, lambda x: x != 0)
    classes = stage(
        vectors.where(F.col(label).isNotNull() & usable(vector) & nonzero)
        .groupBy(F.col(label).alias("label"), F.col(vector).alias("vector"))
        .agg(F.min(key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toPandas()["vector"]
    count = classes.count()
    groups = ["label", "length", "cell"]
    pairs = classes.select("node", F.lit(0).cast("bigint").alias("links"), F.col("node").alias("root"))
    if count:
        centres = fit_centres(sample, math.ceil(math.sqrt(count) / 16))
        placed = stage(
            _assign(classes.withColumn("length", F.size("vector")), centres, math.sqrt(2 - 2 * threshold)), "vector-cells"
        )
        pairs = stage(_compared(placed, groups, threshold), "vector-links")
    totals = pairs.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(pairs.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = stage(
        classes.join(totals, "node", "left").join(components, "node", "left").select(
            "label", "vector", "first",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        ),
        "vector-groups",
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), "n_links", "component_id"
    )
    own = F.col("_vector").isNull()
    same = (F.col(label) == F.col("_label")) & (F.col(vector) == F.col("_vector"))
    return (
        vectors.select(key, label, vector).join(named, same, "left")
        .select(
            key,
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.when(own, F.col(key)).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def _compared(placed: DataFrame, groups: list[str], threshold: float) -> DataFrame:
    """Links of all vectors of a cell with those that live there, from pairs of blocks.

    Blocks of residents come first and visitors' after them; a pair of blocks has a
    resident one on its lower side.
    """
    sizes = placed.groupBy(*groups).agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("resident_blocks"),
        F.ceil(F.count_if(~F.col("home")) / BLOCK_ROWS).alias("visitor_blocks"),
    ).where("resident_blocks > 0")
    spread = F.xxhash64("node")
    block = F.when(F.col("home"), F.pmod(spread, "resident_blocks")).otherwise(
        F.col("resident_blocks") + F.pmod(spread, F.greatest("visitor_blocks", F.lit(1)))
    )
    partners = F.when(F.col("home"), F.col("resident_blocks") + F.col("visitor_blocks")).otherwise(F.col("resident_blocks"))
    return (
        placed.join(sized_broadcast(sizes), groups)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), partners - 1)))
        .select(
            *groups, F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"),
            "block", "node", "copies", "vector",
        )
        .groupBy(*groups, "low", "high")
        .applyInPandas(_compare(threshold), "node long, links long, root long")
    )
