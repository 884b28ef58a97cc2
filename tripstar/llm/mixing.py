"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stage, text_or_empty
from tripstar.plans.joins import sized_broadcast

# Sources up to which the table of repetition rates is sent to every executor.
BROADCAST_SOURCES = 10_000


def poisson_cdf(rate: float) -> np.ndarray:
    """P(count <= 0), P(count <= 1), ... for a mean above 0, up to rounding error."""
    counts = np.arange(int(rate + 12 * np.sqrt(rate)) + 20)
    log_factorials = np.cumsum(np.log(np.maximum(counts, 1)))
    return np.cumsum(np.exp(counts * np.log(rate) - rate - log_factorials))


def repetition_rates(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    passes: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """(source, size, rate): how often each source's documents should appear.

    A source's size is its number of characters plus one per document. The mix
    is ``passes`` times as large as ``docs``, and each source's expected share
    of it is its weight's share of all weights. Without ``weights`` a source
    weighs its size to the power ``exponent``, so that below 1 small sources
    gain on large ones. Sources missing from ``weights`` get rate 0. Documents
    without a source are one source, named None in ``weights``.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.length(text_or_empty(text)).cast("double") + 1).alias("size")
    )
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        named = {k: float(v) for k, v in weights.items() if k is not None}
        listed = F.lit(0.0)
        for name, value in named.items():
            listed = F.when(F.col("source") == name, value).otherwise(listed)
        weight = F.when(F.col("source").isNull(), float(weights.get(None, 0.0))).otherwise(listed)
    weighed = stage(sizes.withColumn("weight", weight), "source-sizes")
    total, all_weights = weighed.agg(F.sum("size"), F.sum("weight")).first()
    scale = passes * total / all_weights if all_weights else 0.0
    return weighed.select("source", "size", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    passes: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` repeated to the target weights and globally shuffled.

    Each document's number of copies is a Poisson draw with its source's
    repetition rate (see :func:`repetition_rates`) as the mean: a uniform
    number from a hash of the seed, the document's key and its text, put
    through the inverse distribution. The same input and seed give the same
    mix on any cluster. Copies are dealt to partitions and ordered within them
    by another hash, so neighbours in the output are unrelated.

    Returns the input's columns and ``copy`` (int, from 1). Equal rows get
    equal numbers of copies; NULL keys and texts are hashed as such; an empty
    table gives an empty mix.
    """
    rates = repetition_rates(docs, weights, exponent=exponent, passes=passes, source=source, text=text)

    @F.pandas_udf("array<double>")
    def distribution(batch: pd.Series) -> pd.Series:
        return batch.map(poisson_cdf)

    steps = rates.where("rate > 0").select(
        F.col("source").alias("_mix_source"), distribution("rate").alias("_mix_cdf")
    )
    drawn = docs.drop("copy").withColumn("_mix_hash", F.xxhash64(F.lit(seed), F.col(key), F.col(text)))
    uniform = F.shiftrightunsigned("_mix_hash", 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("_mix_cdf", lambda p: p <= uniform))
    return (
        drawn.join(sized_broadcast(steps, BROADCAST_SOURCES), F.col(source).eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_copies", copies)
        .where("_mix_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "_mix_copies")))
        .withColumn("_mix_order", F.xxhash64("_mix_hash", "copy"))
        .repartition("_mix_order")
        .sortWithinPartitions("_mix_order")
        .drop("_mix_source", "_mix_cdf", "_mix_hash", "_mix_copies", "_mix_order")
    )
