"""Connected components of a graph held as a table of links.

Links are rewritten until every node points straight at the smallest node it
can reach. A pass alternates two moves: each node hands its larger neighbours
to the smallest node it knows, then its smaller ones. The number of links never
grows, a node with a large share of all links only ever contributes minima
(aggregated before the shuffle) and one side of a join with unique keys, and
long chains shrink by a constant factor per pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats,
    self-links and NULLs do not matter. ``component`` is the smallest node
    reachable. A node without links has no row.
    """
    current = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = _fingerprint(current)
    while before[0]:
        current = stage(_small_star(_large_star(current)), "links")
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(nearest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(nearest.select("a", F.col("low").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
