"""Conforming cleaned trips to the fact table and assigning trip ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import to_measure
from tripstar.plans.joins import sized_broadcast
from tripstar.schemas import FACT_FIELDS, FACT_RENAMES, MEASURE_TYPE

# Low bits of monotonically_increasing_id() that hold the record number within
# a partition; the partition index sits above them (documented Spark layout).
_RECORD_BITS = 33

# Columns of staged trips: the task that wrote a row, and the row's place in its output.
PART = "_part"
POSITION = "_position"


class MissingColumnsError(ValueError):
    """Raised before a load when cleaned trips lack columns the fact needs."""


def required_source_columns() -> list[str]:
    """The cleaned-trip columns (pre-rename names) that the fact is built from."""
    back = {v: k for k, v in FACT_RENAMES.items()}
    return [back.get(f.name, f.name) for f in FACT_FIELDS]


def require_columns(df: DataFrame, columns: list[str] | None = None) -> None:
    """Raise naming every absent column, before any job is started."""
    columns = required_source_columns() if columns is None else columns
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def conform_fact(cleaned: DataFrame) -> DataFrame:
    """The fact columns (all but ``trip_id``) from cleaned trips.

    Renames eight columns, keeps the 31 load columns in table order, turns NaN
    into NULL and coerces measures to ``decimal(18,6)`` (half up). Other
    columns, such as ``store_and_fwd_flag``, are dropped. One projection; no shuffle.
    """
    require_columns(cleaned)
    back = {v: k for k, v in FACT_RENAMES.items()}
    exprs = []
    for field in FACT_FIELDS:
        source = F.col(back.get(field.name, field.name))
        if field.dataType == MEASURE_TYPE:
            expr = to_measure(source)
        else:
            expr = source.cast(field.dataType)
        exprs.append(expr.alias(field.name))
    return cleaned.select(*exprs)


def with_positions(df: DataFrame) -> DataFrame:
    """``df`` with each row's partition and its place there, counted from 0.

    Write the result before numbering it: stored positions stay what they are,
    however the files are split when they are read.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    return df.withColumns({PART: F.spark_partition_id(), POSITION: place})


def count_parts(df: DataFrame, *by: str) -> DataFrame:
    """The rows of each part that :func:`with_positions` stored, also told apart by the columns ``by``."""
    return df.groupBy(PART, *by).agg(F.count(F.lit(1)).alias("_n"))


def assign_trip_ids(
    df: DataFrame, id_col: str = "trip_id", after: int = 0, counts: DataFrame | None = None
) -> DataFrame:
    """Dense ids in front, from ``after`` + 1 on, from the positions that :func:`with_positions` stored.

    The rows of each part are counted (one small row per part), and the running
    total before a part is added to the positions in it. That table is
    broadcast after a size check, so the trips are neither sorted nor shuffled.
    ``counts`` is what :func:`count_parts` returned for ``df``, where it is at hand.
    """
    sizes = count_parts(df) if counts is None else counts.groupBy(PART).agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(PART)) - F.col("_n")
    joined = df.join(sized_broadcast(sizes.select(PART, before.alias("_before"))), PART)
    ids = (F.col("_before") + F.col(POSITION) + 1 + after).cast("bigint").alias(id_col)
    return joined.select(ids, *[F.col(c) for c in df.columns if c not in (PART, POSITION)])
