"""Distinct trips, corridors and zones over any number of trip files.

Each file is read once. What is stored of it are sketches (HyperLogLog), a few
kilobytes per subject, which can be merged: the union of two files' sketches is that of
both files together, with values found in both counted once.

    <root>/file-<name>/     (source, subject, sketch), one row per subject

A file takes part from the moment its folder exists. Neither the order in which files are
added nor adding one again changes any count.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from tripstar.functions.expressions import nan_to_null
from tripstar.schemas import RAW_TRIP_SCHEMA
from tripstar.session import remove_folder, rename_to_new

SUBJECTS = {
    "trip": RAW_TRIP_SCHEMA.fieldNames(),
    "corridor": ["PULocationID", "DOLocationID"],
    "PULocationID": ["PULocationID"],
    "DOLocationID": ["DOLocationID"],
}
# 2^14 registers: a standard error of about 0.8 %.
SKETCH_BITS = 14
# Sketches of all tasks are merged in this many groups first, so that no task merges them all.
FIRST_MERGES = 200
# Name of the rows that cover all files together.
ALL = "all"


def _value_hash(columns: list[str]) -> Column:
    """Equal for equal values, whichever numeric type a file gives them; missing values are equal."""
    parts = []
    for name in columns:
        value = F.col(name)
        if isinstance(RAW_TRIP_SCHEMA[name].dataType, DoubleType):
            number = nan_to_null(value.cast("double"))
            value = F.when(number == 0, F.lit(0.0)).otherwise(number)
        elif isinstance(RAW_TRIP_SCHEMA[name].dataType, NumericType):
            value = value.cast("bigint")
        # A hash skips NULLs, so it must also see where they are.
        parts += [value, value.isNull()]
    return F.xxhash64(*parts)


def summarise_file(trips: DataFrame, source: str) -> DataFrame:
    """(source, subject, sketch) of one file's rows, from one pass over them."""
    hashes = trips.select(
        F.pmod(F.spark_partition_id(), F.lit(FIRST_MERGES)).alias("part"),
        *[_value_hash(columns).alias(subject) for subject, columns in SUBJECTS.items()],
    )
    parts = hashes.groupBy("part").agg(*[F.hll_sketch_agg(s, F.lit(SKETCH_BITS)).alias(s) for s in SUBJECTS])
    # Without groups, an empty file has sketches too.
    whole = parts.agg(*[F.hll_union_agg(s).alias(s) for s in SUBJECTS]).withColumn("source", F.lit(source))
    return whole.unpivot("source", list(SUBJECTS), "subject", "sketch")


def add_file(trips: DataFrame, source: str, root: str) -> bool:
    """Store the summary of the file named ``source``; False, with nothing read, if it is there already.

    A summary appears as a whole or not at all, also if two runs add the same file at once.
    """
    if source == ALL:
        raise ValueError(f"a file cannot be named {ALL!r}, which stands for all files")
    spark = trips.sparkSession
    root = root.rstrip("/")
    target = f"{root}/file-{quote(source, safe='')}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(target)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return False
    aside = f"{root}-adding-{uuid.uuid4().hex}"
    try:
        summarise_file(trips, source).coalesce(1).write.parquet(aside)
        return rename_to_new(spark, aside, target)
    finally:
        remove_folder(spark, aside)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """(source, subject, distinct_values) per stored file, and for all of them as source ``all``.

    Counts are approximate, see ``SKETCH_BITS``. Only the summaries are read. A missing
    value counts as one value.
    """
    stored = spark.read.parquet(f"{root.rstrip('/')}/file-*")
    together = stored.groupBy("subject").agg(F.hll_union_agg("sketch").alias("sketch")).withColumn("source", F.lit(ALL))
    return stored.unionByName(together).select(
        "source", "subject", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_values")
    )
