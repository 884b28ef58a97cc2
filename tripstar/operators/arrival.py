"""Late arrivals: trips that reach the feed after their pickup hour was closed.

An hourly report closes hour [h, h+1) once the feed has delivered a trip picked
up at or after h+1 (plus an allowed lateness). A trip that arrives after that
point is late: the report for its hour had already gone out without it. How
late it was is measured against the *frontier*, the latest pickup delivered
before it.

Arrival order is file order: files by modification time and path, rows by their
index in the file. The frontier is a running maximum over that order. Computing
it with one window over all rows would put the whole feed in one task, so it is
done in two levels instead: a running maximum inside fixed-size chunks of rows
(each chunk is one bounded window partition) and a running maximum over the
per-chunk maxima (one small row per chunk), joined back on the chunk key that
the rows are already partitioned by.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import ntz

# Rows per chunk of the two-level running maximum; bounds one window task.
CHUNK_ROWS = 1_000_000

PICKUP = "tpep_pickup_datetime"


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add ``_file_time``, ``_file``, ``_row``: a file-based arrival position.

    Must be applied directly on a file scan (the columns come from the scan's
    hidden ``_metadata``).
    """
    return df.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def late_arrivals(
    df: DataFrame,
    prior_frontier: _dt.datetime | None = None,
    allowed_lateness_minutes: float = 0.0,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Trips whose pickup hour was already closed when they arrived.

    ``df`` has ``tpep_pickup_datetime`` and the arrival columns of
    ``with_arrival_order``. ``prior_frontier`` is the latest pickup delivered
    before these rows (earlier micro-batches of a stream), if any.

    Output: the trip's columns (without arrival helpers) plus ``hour_start``,
    ``arrival_file``, ``arrival_row``, ``frontier`` (latest pickup delivered
    before the trip) and ``minutes_late`` = frontier - pickup in minutes.
    """
    pickup = F.col(PICKUP)
    chunk = F.floor(F.col("_row") / F.lit(chunk_rows))
    keyed = df.withColumn("_chunk", chunk)
    key = ["_file_time", "_file", "_chunk"]

    within = keyed.withColumn(
        "_run",
        F.max(pickup).over(Window.partitionBy(*key).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)),
    )
    chunk_max = keyed.groupBy(*key).agg(F.max(pickup).alias("_chunk_max"))
    before_chunk = chunk_max.select(
        *key,
        F.max("_chunk_max")
        .over(Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    prior: Column = ntz(prior_frontier) if prior_frontier else F.lit(None).cast("timestamp_ntz")
    frontier = F.greatest(prior, F.col("_before"), F.col("_run"))
    hour_start = F.date_trunc("hour", pickup).cast("timestamp_ntz")
    closes_at = hour_start + F.make_dt_interval(hours=F.lit(1)) + F.make_dt_interval(
        secs=F.lit(float(allowed_lateness_minutes) * 60.0)
    )
    out = within.join(before_chunk, key, "left").withColumn("frontier", frontier)
    helpers = {"_file_time", "_file", "_row", "_chunk", "_run", "_before", "frontier"}
    trip_cols = [c for c in df.columns if c not in helpers]
    return out.where(pickup.isNotNull() & (F.col("frontier") >= closes_at)).select(
        *trip_cols,
        hour_start.alias("hour_start"),
        F.col("_file").alias("arrival_file"),
        F.col("_row").alias("arrival_row"),
        "frontier",
        (F.timestamp_diff("SECOND", pickup, F.col("frontier")) / F.lit(60.0)).alias("minutes_late"),
    )


def max_pickup(df: DataFrame) -> DataFrame:
    return df.agg(F.max(PICKUP).alias("max_pickup"))
