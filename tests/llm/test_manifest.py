"""The dataset manifest against a plain recursive tree over small made-up rows."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tripstar.llm import manifest

COLUMNS = "doc_id long, text string, source string, tree string, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The top of a tree, and per leaf the digests beside its way up."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for at in runs:
            for i, leaves in enumerate(below[at : at + 3]):
                run = nodes[at : at + 3]
                for leaf in leaves:
                    beside[leaf] += run[:i] + run[i + 1 :]
        nodes, below = [digest(*nodes[at : at + 3]) for at in runs], [sum(below[at : at + 3], []) for at in runs]
    return nodes[0], beside


def build(docs, **options):
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    proved = manifest.build_manifest(docs, leaf, **options)
    return proved.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "beside", manifest.siblings(F.col("proof"))
    )


def test_equals_a_plain_tree(documents):
    sources = [None, "", "a", "é", "big", *"cdefgh"]
    rows = [(i, f"text {i}" if i % 9 else None, sources[i % 5] if i < 20 else "big", "x", 1) for i in range(150)]
    rows += [(200 + i, "", source, "x", 1) for i, source in enumerate("cdefgh")]
    groups = defaultdict(list)
    for doc, text, source, *_ in rows:
        groups[source].append((doc, digest(framed(doc), framed(text))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: plain_tree([leaf for _, leaf in sorted(groups[s])]) for s in order}
    root, above = plain_tree([tops[s][0] for s in order])
    expected = {
        doc: (leaf, tops[s][0], root, "".join(beside + over))
        for s, over in zip(order, above)
        for (doc, leaf), beside in zip(sorted(groups[s]), tops[s][1])
    }
    for height in (1, 2, 8):
        got = build(documents(rows, COLUMNS), tile_levels=height).collect()
        assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["beside"]) for r in got} == expected
        assert all(r["folded"] == root for r in got)


def test_changed_rows_lead_to_another_root(documents):
    docs = documents([(i, f"text {i}", "s", "x", 1) for i in range(10)], COLUMNS)
    received = docs.withColumn("received", manifest.leaf_digest(F.col("doc_id"), F.when(F.col("doc_id") != 4, F.col("text"))))
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    proved = manifest.build_manifest(received, leaf, keep=("received", "tree"))
    wrong = proved.where(manifest.folded_root(F.col("received"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in wrong.collect()] == [4] and proved.columns[-2:] == ["received", "tree"]


def test_repeated_missing_and_lone_rows(documents):
    rows = [(1, "same", "s", "x", 1)] * 5 + [(None, None, "s", "x", 1), (None, "text", None, None, None)]
    got = build(documents(rows, COLUMNS)).collect()
    assert len(got) == 7 and all(r["folded"] == r["root"] for r in got)
    lone = build(documents(rows[:1], COLUMNS)).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] == lone["folded"] and lone["proof"] == ""
    assert build(documents([], COLUMNS)).count() == 0
