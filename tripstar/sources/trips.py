"""Reading raw trip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripstar.functions.expressions import nan_to_null
from tripstar.schemas import RAW_TRIP_SCHEMA


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating point column; NaN means missing."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def read_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw trip Parquet with the declared raw schema, NaN as NULL.

    ``path`` may be a file, a directory or a list of them. The declared schema
    means only the twenty known columns are read (column pruning continues from
    there), and the NaN rewrite is a projection that keeps filters pushed down.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return normalize_missing(spark.read.schema(RAW_TRIP_SCHEMA).parquet(*paths))


def delivered_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All rows of raw files as they come, NaN as NULL; ids are bigint, since files differ in their types."""
    ids = {c: F.col(c).cast("bigint") for c in ("VendorID", "PULocationID", "DOLocationID", "payment_type")}
    paths = [path] if isinstance(path, str) else list(path)
    return reduce(DataFrame.unionByName, [normalize_missing(spark.read.parquet(p)).withColumns(ids) for p in paths])


def read_trips_raw(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw trips exactly as stored, NaN kept; for profiling what was delivered."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(*paths)
