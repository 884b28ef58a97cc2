"""Cleaning: flag anomalies, keep them, drop out-of-period and non-positive
duration rows, and derive time and efficiency features.

Every step is a projection or a filter, so cleaning runs as one narrow stage
per input split with no shuffle, and the period filter reaches the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.expressions import (
    day_name,
    duration_minutes,
    flag,
    is_weekend,
    ntz,
    positive_ratio,
    time_period,
)

DEFAULT_START = "2025-01-01 00:00:00"
DEFAULT_END = "2025-02-01 00:00:00"

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Reasons a raw row is removed, in the order they are tested.
REMOVAL_REASONS = ["missing_pickup", "before_period", "after_period", "duration_not_positive"]


def _bound(value: str | _dt.datetime) -> Column:
    return ntz(value)


def period_filter(start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """start <= pickup < end as plain comparisons; a missing pickup fails both,
    as a filter treats NULL as false. Spark reads every row group for it: Parquet
    statistics are not used for times without a zone."""
    pickup = F.col(PICKUP)
    return (pickup >= _bound(start)) & (pickup < _bound(end))


def in_period(start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """start <= pickup < end as a never-NULL flag, for counting."""
    return flag(period_filter(start, end))


def not_positive_duration() -> Column:
    """dropoff - pickup <= 0; false when either time is missing."""
    return flag(duration_minutes(PICKUP, DROPOFF) <= 0)


def keep_condition(start=DEFAULT_START, end=DEFAULT_END) -> Column:
    return in_period(start, end) & ~not_positive_duration()


def quality_flags() -> dict[str, Column]:
    """Refund, zero-distance and zero-passenger flags; a missing input gives false."""
    return {
        "is_negative_transaction": flag(F.col("fare_amount") < 0),
        "is_zero_distance": flag(F.col("trip_distance") == 0),
        "is_zero_passenger": flag(F.col("passenger_count") == 0),
    }


def duration_columns() -> dict[str, Column]:
    """Fractional minutes from pickup to dropoff and the non-positive flag."""
    minutes = duration_minutes(PICKUP, DROPOFF)
    return {"trip_duration_minutes": minutes, "is_invalid_duration": flag(minutes <= 0)}


def calendar_columns() -> dict[str, Column]:
    pickup = F.col(PICKUP)
    return {
        "pickup_date": F.to_date(pickup),
        "pickup_hour": F.hour(pickup),
        "day_of_week": day_name(pickup),
        "is_weekend": is_weekend(pickup),
        "time_period": time_period(F.hour(pickup)),
    }


def efficiency_columns() -> dict[str, Column]:
    """Ratios with a guarded denominator; reads ``trip_duration_minutes``."""
    distance = F.col("trip_distance")
    minutes = F.col("trip_duration_minutes")
    return {
        "revenue_per_mile": positive_ratio(F.col("total_amount"), distance),
        "tip_percentage": positive_ratio(F.col("tip_amount"), F.col("fare_amount")) * 100,
        "average_speed_mph": F.when(minutes > 0, distance / (minutes / 60)),
    }


def _with(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select("*", *[c.alias(name) for name, c in columns.items()])


def clean_trips(raw: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cleaned trips for ``[start, end)`` from raw trips whose NaN is already NULL.

    Output: the raw columns unchanged (and any extra input columns), followed
    by the three quality flags, ``trip_duration_minutes``,
    ``is_invalid_duration`` (false on every kept row), the calendar parts,
    ``time_period`` and the three ratios. Repeated raw rows are all kept.
    Anomalies stay flagged rather than removed. Two projections around one
    filter, so the plan stays small and fuses into one generated stage.
    """
    flagged = _with(raw, {**quality_flags(), **duration_columns()})
    kept = flagged.where(period_filter(start, end) & ~F.col("is_invalid_duration"))
    return _with(kept, {**calendar_columns(), **efficiency_columns()})


def audit_counts(raw: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row: original_rows, cleaned_rows, removed_rows, in one scan."""
    kept = F.count_if(keep_condition(start, end))
    return raw.agg(F.count(F.lit(1)).alias("original_rows"), kept.alias("cleaned_rows")).select(
        "original_rows", "cleaned_rows", (F.col("original_rows") - F.col("cleaned_rows")).alias("removed_rows")
    )


def removal_reason(start=DEFAULT_START, end=DEFAULT_END) -> Column:
    """The first reason that removes a raw row, NULL when the row is kept."""
    pickup = F.col(PICKUP)
    return (
        F.when(pickup.isNull(), F.lit("missing_pickup"))
        .when(pickup < _bound(start), F.lit("before_period"))
        .when(pickup >= _bound(end), F.lit("after_period"))
        .when(not_positive_duration(), F.lit("duration_not_positive"))
    )


def removed_by_reason(raw: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per removal reason (all present) with its raw row count.

    Counted as conditional sums in a single global aggregate, so the scan is
    reduced on the executors and only four numbers cross the shuffle.
    """
    reason = removal_reason(start, end)
    counts = raw.agg(*[F.count_if(reason == r).alias(r) for r in REMOVAL_REASONS])
    pairs = F.array(
        *[F.struct(F.lit(r).alias("reason"), F.col(r).alias("removed_rows")) for r in REMOVAL_REASONS]
    )
    return counts.select(F.inline(pairs))
