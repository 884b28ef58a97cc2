"""Hard negatives: rows of another label that score close to an anchor's own kind.

Anchors are linked into a spanning tree of short edges. For the root, every candidate
is scored. For the others, the scores at the parent already bound the child's: they
differ by at most the length of the edge times the candidate's norm. Only candidates
whose bounds overlap a score window of the anchor are scored again.

Short edges give tight bounds. Anchors that all lie far apart rule nothing out, and
then every candidate is scored for every anchor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stage
from tripstar.llm.vectors import LOWEST, best_columns, compare_in_blocks, score_tiles, usable, whole_matrices

# Candidates whose bounds are held at a time.
CANDIDATES = 8_192
# Anchors in one spanning tree.
TREE_ANCHORS = 2_048


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (point, parent, length of the edge); the first point is the root.

    Parents come before their children. Of several children, the one with the most points
    below it comes last, after all that lie below the others.
    """
    parent, length = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
    free = np.ones(len(points), bool)
    joined = [0]
    while len(joined) < len(points):
        newest = joined[-1]
        free[newest] = False
        apart = np.linalg.norm(points - points[newest], axis=1)
        nearer = free & (apart < length)
        parent[nearer], length[nearer] = newest, apart[nearer]
        joined.append(int(np.where(free, length, np.inf).argmin()))
    below = np.ones(len(points), np.int64)
    children = [[] for _ in points]
    for point in joined[:0:-1]:
        below[parent[point]] += below[point]
        children[parent[point]].append(point)
    tree, open_ = [], [0]
    while open_:
        point = open_.pop()
        tree.append((point, int(parent[point]), float(length[point])))
        open_ += sorted(children[point], key=lambda child: -below[child])
    return tree


def overlapping_scores(
    anchors: np.ndarray, candidates: np.ndarray, windows: list[np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates, scores) for every anchor with a window, from its tree neighbours' scores.

    ``windows`` has a row (lowest, highest score) for each window of an anchor. The
    candidates include all that score within one.
    """
    norms = np.linalg.norm(candidates.astype(float), axis=1)
    tree = spanning_tree(anchors.astype(float))
    waiting = Counter(parent for _, parent, _ in tree[1:])
    bounds = {}
    for anchor, parent, edge in tree:
        if anchor == parent:
            scored = np.arange(len(candidates))
            low = high = (candidates @ anchors[anchor]).astype(float)
        else:
            slack = edge * norms * (1 + 1e-9) + 1e-3
            low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            waiting[parent] -= 1
            if not waiting[parent]:
                del bounds[parent]
            least, most = windows[anchor].T[:, :, None]
            scored = np.flatnonzero(((high >= least) & (low <= most)).any(0))
            low[scored] = high[scored] = candidates[scored] @ anchors[anchor]
        if waiting[anchor]:
            bounds[anchor] = low, high
        if len(windows[anchor]):
            yield anchor, scored, low[scored].astype(np.int64)


def _positives(k: int) -> Callable:
    def positives(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The best rows of an anchor's own label among these."""
        others = others.sort_values(["id", "row"])
        found = []
        for these, tiles in score_tiles(anchors, others):
            for those, scores in tiles:
                at, other = best_columns(scores, k)
                rows = others.iloc[those]
                found.append(
                    pd.DataFrame(
                        {
                            "row": anchors["row"].to_numpy()[these][at],
                            "positive": rows["row"].to_numpy()[other],
                            "positive_id": rows["id"].to_numpy()[other],
                            "positive_score": scores[at, other],
                        }
                    )
                )
        return pd.concat(found)

    return positives


def _negatives(k: int) -> Callable:
    def negatives(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """The best rows of other labels within each window of an anchor among these."""
        others = others.sort_values(["id", "row"])
        points, candidates = whole_matrices(anchors["vector"], others["vector"])
        labels, ids, rows = (others[c].to_numpy() for c in ("label", "id", "row"))
        windows = [np.array([(w["low"], w["high"]) for w in ws], np.int64).reshape(-1, 2) for ws in anchors["windows"]]
        found = []
        for at in range(0, len(others), CANDIDATES):
            here = slice(at, at + CANDIDATES)
            for anchor, scored, scores in overlapping_scores(points, candidates[here], windows):
                own = anchors.iloc[anchor]
                other = labels[here][scored] != own["label"]
                scored, scores = scored[other] + at, scores[other]
                least, most = windows[anchor].T[:, :, None]
                window, place = best_columns(np.where((scores >= least) & (scores <= most), scores, LOWEST), k)
                found.append(
                    pd.DataFrame(
                        {
                            "row": own["row"],
                            "positive": np.array([w["positive"] for w in own["windows"]], np.int64)[window],
                            "negative": rows[scored[place]],
                            "negative_id": ids[scored[place]],
                            "negative_score": scores[place],
                        }
                    )
                )
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in _NEGATIVE.split(", ")])

    return negatives


_POSITIVE = "row long, positive long, positive_id long, positive_score long"
_NEGATIVE = "row long, positive long, negative long, negative_id long, negative_score long"


def _first(rows: DataFrame, by: list[str], score: str, ties: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), *ties)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the best other rows of its label, by inner product. For
    each of them, its negatives are the best rows of other labels that score from
    ``percent[0]`` to ``percent[1]`` percent of the positive's score. Equal scores go by
    key. ``vector`` holds whole numbers and scores are exact. Rows without key or label,
    and vectors that are NULL, empty or hold a NULL, take no part; vectors of different
    lengths never meet. A positive with a negative score has no negatives.
    """
    rows = stage(
        vectors.where(usable(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).cast("bigint").alias("id"),
            F.col(label).alias("label"),
            F.transform(vector, lambda x: x.cast("bigint")).alias("vector"),
            F.size(vector).alias("length"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        ),
        "hard-negative-vectors",
    )
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    counts = anchors.count(), rows.count()
    near = compare_in_blocks(anchors, rows, ["label", "length"], counts, _positives(positives), _POSITIVE)
    chosen = stage(_first(near, ["row"], "positive_score", ["positive_id", "positive"], positives), "hard-negative-positives")
    # 100 times the score lies between whole multiples of the positive's.
    low = F.ceil(F.col("positive_score") * percent[0] / 100)
    high = F.floor(F.col("positive_score") * percent[1] / 100)
    windows = (
        chosen.select("row", F.struct("positive", low.alias("low"), high.alias("high")).alias("window"))
        .where("window.low <= window.high").groupBy("row").agg(F.collect_list("window").alias("windows"))
    )
    found = compare_in_blocks(
        anchors.join(windows, "row"), rows, ["length"], counts, _negatives(negatives), _NEGATIVE, query_rows=TREE_ANCHORS
    )
    return (
        _first(found, ["row", "positive"], "negative_score", ["negative_id", "negative"], negatives)
        .join(chosen.drop("rank"), ["row", "positive"])
        .join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
