"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents are the leaves of one tree per source, in the order of their keys, and the
tops of those trees are the leaves of one more tree. A node is the SHA-256 of its up
to three children. Digests are lower-case hex text.

Proofs are made per tile, a run of neighbouring leaves. A tile works out which nodes
its leaves need beyond those that they give themselves, and fetches only these, once.
It then derives the nodes its leaves share, and cuts every leaf's own proof from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstar.llm.common import stage
from tripstar.operators.fact import PART, POSITION, with_positions
from tripstar.plans.joins import sized_broadcast

# Children of a node.
FAN_OUT = 3
# Levels of a tree within a tile, which then has up to 3**8 = 6,561 leaves.
TILE_LEVELS = 8
# Leaves that one task numbers.
ROWS_PER_RANGE = 2_000_000
# In a proof, levels are parted by LEVEL and the digest to be proved stands at OWN.
LEVEL = "/"
OWN = "*"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its size in bytes, a colon and its text, or ``-`` for NULL."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(c) for c in columns]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof of :func:`build_manifest`."""
    levels = F.filter(F.split(proof, LEVEL), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(OWN), digest), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof in a row, from the leaf's level up and from left to right."""
    return F.translate(proof, LEVEL + OWN, "")


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """``nodes`` and up to ``height`` levels above them, for a run that starts at a tile's border.

    ``size`` is the number of nodes on the same level of the whole tree, which ends at one node.
    """
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        nodes = [_digest(nodes[i : i + FAN_OUT]) for i in range(0, len(nodes), FAN_OUT)]
        levels.append(nodes)
        size = -(-size // FAN_OUT)
    return levels


def _way_up(place: int, size: int) -> Iterator[tuple[int, range, range]]:
    """(level, places before, places after) of the siblings from a node to the top of its tree."""
    level = 0
    while size > 1:
        first = place - place % FAN_OUT
        yield level, range(first, place), range(place + 1, min(first + FAN_OUT, size))
        place, size, level = place // FAN_OUT, -(-size // FAN_OUT), level + 1


def _tile_top(size: int, height: int) -> tuple[int, int]:
    """The level of a tile's top in a tree of ``size`` leaves, and the number of nodes there."""
    level = 0
    while size > 1 and level < height:
        size, level = -(-size // FAN_OUT), level + 1
    return level, size


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Stored ``rows`` with their ``row`` number, from 0, in the order of some columns.

    Ranges of rows are sorted side by side; only their sizes, one number each, meet
    in one task.
    """
    ranges = max(1, -(-rows.count() // ROWS_PER_RANGE))
    stored = stage(with_positions(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)), name)
    sizes = stored.groupBy(PART).agg(F.count("*").alias("n"))
    before = sizes.select(PART, (F.sum("n").over(Window.orderBy(PART)) - F.col("n")).alias("before"))
    numbered = stored.join(sized_broadcast(before), PART).withColumn("row", F.col("before") + F.col(POSITION))
    return numbered.drop(PART, POSITION, "before")


_NODE = "tree long, level int, place long, digest string, size long, top boolean"


def _tile(height: int) -> Column:
    return F.floor(F.col("place") / FAN_OUT**height).alias("tile")


def _climb(nodes: DataFrame, height: int, name: str, only_tops: bool = False) -> DataFrame:
    """The levels within every tile of ``nodes``, or only the tiles' tops, stored."""

    def climb(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        tree, number = key
        tile = tile.sort_values("place")
        level, size = int(tile["level"].iloc[0]), int(tile["size"].iloc[0])
        levels = _levels(tile["digest"].to_list(), size, height)
        rows = []
        for up, digests in enumerate(levels):
            first = number * FAN_OUT**height // FAN_OUT**up
            top = up == len(levels) - 1
            if top or not only_tops:
                rows += [(tree, level + up, first + i, d, size, top) for i, d in enumerate(digests)]
            size = -(-size // FAN_OUT)
        return pd.DataFrame(rows, columns=["tree", "level", "place", "digest", "size", "top"])

    return stage(nodes.groupBy("tree", _tile(height)).applyInPandas(climb, _NODE), name)


def _inner_nodes(nodes: DataFrame, height: int) -> DataFrame:
    """All nodes from ``nodes`` up to the tops of their trees; each pass leaves one node of a tile."""
    levels = []
    while True:
        nodes = _climb(nodes, height, "manifest-nodes")
        # The top of a tile is the lowest node of the next pass, if there is one.
        levels.append(nodes.where("NOT top OR size = 1"))
        nodes = nodes.where("top AND size > 1")
        if nodes.isEmpty():
            return reduce(DataFrame.unionByName, levels)


# The tree over the tops of all sources' trees; theirs count from 0.
_ALL = -1


def _missing(tiles: DataFrame, height: int) -> DataFrame:
    """The nodes that each tile has to fetch: the siblings on the way from its top to the root."""

    def missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, tile, size, trees in batch.itertuples(index=False):
                base, tops = _tile_top(size, height)
                for tree, base, place, count in ((own, base, tile, tops), (_ALL, 0, own, trees)):
                    for level, before, after in _way_up(place, count):
                        rows += [(own, tile, tree, base + level, p) for p in (*before, *after)]
            yield pd.DataFrame(rows, columns=["own", "tile", "tree", "level", "place"])

    return tiles.mapInPandas(missing, "own long, tile long, tree long, level int, place long")


def _prove(height: int) -> Callable:
    def prove(key: tuple, leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        """The proofs of a tile's leaves, with the tops they lead to."""
        own, tile = key
        leaves = leaves.sort_values("place")
        size, trees = int(leaves["size"].iloc[0]), int(leaves["trees"].iloc[0])
        known = dict(zip(zip(fetched["tree"], fetched["level"], fetched["place"]), fetched["digest"]))
        levels = _levels(leaves["digest"].to_list(), size, height)
        base, tops = _tile_top(size, height)
        digest, shared, reached = levels[-1][0], "", []
        for tree, base, place, count in ((own, base, tile, tops), (_ALL, 0, own, trees)):
            for level, before, after in _way_up(place, count):
                left, right = ("".join(known[tree, base + level, p] for p in side) for side in (before, after))
                digest = _digest([left, digest, right])
                shared += left + OWN + right + LEVEL
            reached.append(digest)
        proofs = [shared]
        for nodes in levels[-2::-1]:
            runs = [nodes[i : i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
            proofs = [
                "".join(run[:i]) + OWN + "".join(run[i + 1 :]) + LEVEL + above
                for run, above in zip(runs, proofs)
                for i in range(len(run))
            ]
        return leaves.assign(subroot=reached[0], root=reached[1], proof=proofs)

    return prove


def build_manifest(
    docs: DataFrame,
    leaf: Column,
    *,
    key: str = "doc_id",
    source: str = "source",
    keep: tuple[str, ...] = (),
    tile_levels: int = TILE_LEVELS,
) -> DataFrame:
    """(key, leaf, subroot, root, proof) of every row, and the columns to ``keep``.

    ``leaf`` is a row's digest, as of :func:`leaf_digest`. ``subroot`` is the top of the
    source's tree and ``root`` that of all. :func:`folded_root` checks a digest against
    ``proof``; :func:`siblings` gives the digests in it. Rows of a source stand in the order
    of ``key``, those with equal keys in that of their digests, NULL first; NULL is a source
    of its own and the first. A lone leaf is its source's top. An empty table has no rows.
    """
    names = {f"keep_{i}": F.col(c) for i, c in enumerate(keep)}
    leaves = stage(
        docs.select(F.col(source).alias("source"), F.col(key).alias("id"), leaf.alias("digest"), *[c.alias(n) for n, c in names.items()]),
        "manifest-leaves",
    )
    ordered = _numbered(leaves, ["source", "id", "digest"], "manifest-order")
    sources = ordered.groupBy("source").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    trees = stage(_numbered(stage(sources, "manifest-sources"), ["first"], "manifest-trees"), "manifest-trees")
    placed = ordered.join(
        sized_broadcast(trees.select(F.col("source").alias("_source"), "first", "size", F.col("row").alias("tree"))),
        F.col("source").eqNullSafe(F.col("_source")),
    ).select("tree", (F.col("row") - F.col("first")).alias("place"), "size", "id", "digest", *names)
    tops = _climb(placed.select("tree", F.lit(0).alias("level"), "place", "digest", "size"), tile_levels, "manifest-tiles", True)
    of_sources = _inner_nodes(tops, tile_levels)
    count = trees.count()
    subroots = of_sources.where("size = 1").select(
        F.lit(_ALL).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest",
        F.lit(count).cast("bigint").alias("size"),
    )
    nodes = of_sources.unionByName(_inner_nodes(subroots, tile_levels))
    every = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("size") - 1) / FAN_OUT**tile_levels))
    tiles = trees.select(F.col("row").alias("own"), F.explode(every).alias("tile"), "size", F.lit(count).cast("bigint").alias("trees"))
    fetched = _missing(tiles, tile_levels).join(nodes, ["tree", "level", "place"]).select("own", "tile", "tree", "level", "place", "digest")
    given = placed.withColumn("trees", F.lit(count))
    schema = StructType(given.schema.fields + [StructField(c, StringType()) for c in ("subroot", "root", "proof")])
    proved = given.groupBy("tree", _tile(tile_levels)).cogroup(fetched.groupBy("own", "tile")).applyInPandas(_prove(tile_levels), schema)
    return proved.select(
        F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col(n).alias(c) for n, c in zip(names, keep)],
    )
