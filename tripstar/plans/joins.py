"""Joining trips to dimensions.

Dimensions are small (hundreds of rows) but come from files, so their size is
checked before they are broadcast; a broadcast dimension lets the trip side
stream through a hash join with no shuffle at all, which is what keeps a hot
pickup zone from overloading one task. Above the limit Spark picks the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.
DIMENSION_BROADCAST_MAX_ROWS = 1_000_000

def sized_broadcast(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``.

    The check reads at most ``max_rows + 1`` rows of the dimension, never the
    trips, so it stays cheap even for a dimension that turns out to be large.
    """
    return F.broadcast(dim) if dim.limit(max_rows + 1).count() <= max_rows else dim


def location_role(dim_location: DataFrame, role: str, columns=("borough", "zone")) -> DataFrame:
    """The location dimension renamed for one role (pickup or dropoff)."""
    return dim_location.select(
        F.col("location_id").alias(f"{role}_location_id"),
        *[F.col(c).alias(f"{role}_{c}") for c in columns],
    )


def with_pickup_location(fact: DataFrame, dim_location: DataFrame, how: str = "inner") -> DataFrame:
    """Trips with the pickup zone's borough and zone as ``borough``/``zone``."""
    dim = dim_location.select(F.col("location_id").alias("pickup_location_id"), "borough", "zone")
    return fact.join(sized_broadcast(dim), "pickup_location_id", how)


def with_both_locations(fact: DataFrame, dim_location: DataFrame, columns=("borough", "zone")) -> DataFrame:
    """Trips joined to the location dimension as pickup and as dropoff."""
    pu = sized_broadcast(location_role(dim_location, "pickup", columns))
    do = sized_broadcast(location_role(dim_location, "dropoff", columns))
    return fact.join(pu, "pickup_location_id", "inner").join(do, "dropoff_location_id", "inner")


def with_payment(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Trips with ``payment_type_name``; NULL or unknown payment ids drop out."""
    return fact.join(sized_broadcast(dim_payment), "payment_type_id", "inner")
