"""Near-duplicate documents by SimHash fingerprints and a Golay code.

Two fingerprints are linked when few of their 64 bits differ. To find such
pairs without comparing all of them, a fingerprint is cut into three segments.
If at most two bits differ, some segment has no difference at all, and the one
after it at most two. So each pair meets in a table keyed by one exact segment
and a fuzzy key of the next.

The fuzzy keys come from the perfect binary Golay code, which assigns every
23-bit word to the one codeword within three bits of it. A segment's keys are
the codewords of the segment itself and of every word one bit away: one to six
different ones. Two segments that differ in up to two bits have a word within one
bit of both, and hence a key in common.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import small_python_batches, stage
from tripstar.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
# First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code of length 23.
GOLAY_POLYNOMIAL = 0b101011100011
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in the hashes of over half the word shingles.

    Words are separated by ASCII white space, and only A-Z are lower-cased. A
    text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


@lru_cache(maxsize=1)
def _golay_corrections() -> np.ndarray:
    """The error pattern of up to three bits behind each of the 2048 remainders."""
    table = np.zeros(2048, np.int64)
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table[_remainder(errors)] = errors
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word divided by the code's polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << bit - 11, 0)
    return words


def golay_keys(segments: np.ndarray, width: int) -> np.ndarray:
    """Codeword numbers (12 bits) of each segment and of all words one bit away.

    One row per segment, with repeats.
    """
    near = segments[:, None] ^ np.array([0, *(1 << i for i in range(width))])
    return (near ^ _golay_corrections()[_remainder(near)]) >> 11


def segment_keys(fingerprints: np.ndarray) -> np.ndarray:
    """A row of keys for each fingerprint: a segment's number, its bits and a fuzzy key of the next."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    cut = [(bits >> np.uint64(at)).astype(np.int64) & (1 << width) - 1 for at, width in SEGMENTS]
    keys = []
    for i in range(3):
        following = (i + 1) % 3
        fuzzy = golay_keys(cut[following], SEGMENTS[following][1])
        keys.append((i << 34 | cut[i] << 12)[:, None] | fuzzy)
    return np.concatenate(keys, axis=1)


def with_fingerprint(docs: DataFrame, *, text: str = "text", fingerprint: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a bigint."""
    small_python_batches(docs.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t) for t in texts], dtype="int64")

    return docs.withColumn(fingerprint, simhash(F.col(text)))


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """(simhash, component) for fingerprints that link to a different one.

    ``fingerprints`` has a column ``simhash``; equal ones are compared once, so a
    text copied a million times costs as much as one copy. ``component`` is one
    fingerprint of the group.
    """

    @F.pandas_udf("array<bigint>")
    def keys(batch: pd.Series) -> pd.Series:
        return pd.Series([np.unique(row) for row in segment_keys(batch.to_numpy())], dtype=object)

    keyed = fingerprints.select("simhash").distinct().withColumn("key", F.explode(keys("simhash")))
    other = keyed.select("key", F.col("simhash").alias("other"))
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))) <= MAX_BITS
    links = keyed.join(other, "key").where((F.col("simhash") < F.col("other")) & near)
    return connected_components(links.select(F.col("simhash").alias("a"), F.col("other").alias("b"))).select(
        F.col("node").alias("simhash"), "component"
    )


def _hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most two bits;
    ``component_id`` is the smallest key that links lead to, the document's own
    included. NULL and empty texts have fingerprint zero and link like any other.
    A repeated row gives a repeated row. NULL keys are never a component's id
    unless it has no other.
    """
    marked = stage(with_fingerprint(docs.select(key, text), text=text).select(key, "simhash"), "simhash")
    classes = (
        marked.groupBy("simhash").agg(F.min(key).alias("first"))
        .join(fingerprint_groups(marked), "simhash", "left")
        .withColumn("component", F.coalesce("component", "simhash"))
    )
    classes = stage(classes, "simhash-classes")
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("simhash", "component_id")
    return marked.join(named, "simhash").select(key, _hex("simhash").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The one with the smallest key stays; NULL keys come last, and of rows with
    equal keys exactly one stays.
    """
    rows = stage(
        with_fingerprint(docs, text=text, fingerprint="_simhash").withColumn("_row", F.monotonically_increasing_id()),
        "simhash-documents",
    )
    marked = rows.select(F.col("_simhash").alias("simhash"), F.col(key).alias("key"), F.col("_row").alias("row"))
    rank = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    classes = (
        marked.groupBy("simhash").agg(F.min(rank).alias("first"))
        .join(fingerprint_groups(marked), "simhash", "left")
        .groupBy(F.coalesce("component", "simhash")).agg(F.min("first").alias("first"))
    )
    kept = classes.select(F.col("first.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row", "_simhash")
