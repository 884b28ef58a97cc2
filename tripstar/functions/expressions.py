"""Column expressions shared by cleaning, profiling and reporting.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions compile into whole-stage generated code and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.schemas import MEASURE_TYPE

# Right-closed hour bins of the day: upper hour of each bin and its label.
TIME_PERIOD_BINS = [
    (5, "Night"),
    (11, "Morning"),
    (16, "Afternoon"),
    (20, "Evening"),
    (23, "Late Night"),
]

# English day names, Monday first, as used for ordering weekday reports.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Distance bands: exclusive upper bound in miles and label; the first match wins,
# an exact zero has its own band and everything else falls into the last one.
DISTANCE_BANDS = [
    (2, "<2 miles"),
    (5, "2-5 miles"),
    (10, "5-10 miles"),
    (20, "10-20 miles"),
]
ZERO_DISTANCE_BAND = "Zero"
LAST_DISTANCE_BAND = "20+ miles"
DISTANCE_BAND_ORDER = [ZERO_DISTANCE_BAND] + [label for _, label in DISTANCE_BANDS] + [LAST_DISTANCE_BAND]

MICROS_PER_MINUTE = 60_000_000.0
EPOCH_NTZ = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL; NaN means a missing value in the feed."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, is_double: bool) -> Column:
    """True when a value is NULL, or NaN for floating point columns."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def flag(predicate: Column) -> Column:
    """A quality flag: the predicate, false when an input is missing."""
    return F.coalesce(predicate, F.lit(False))


def ntz(value: str | _dt.datetime) -> Column:
    """A timestamp literal without time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Dropoff minus pickup in fractional minutes (exact microsecond difference)."""
    return F.timestamp_diff("MICROSECOND", col(pickup), col(dropoff)) / F.lit(MICROS_PER_MINUTE)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a timestamp without time zone."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH_NTZ), col(ts)) / F.lit(1_000_000.0)


def time_period(hour: str | Column) -> Column:
    hour = col(hour)
    expr = None
    for upper, label in TIME_PERIOD_BINS:
        expr = (F.when if expr is None else expr.when)(hour <= upper, F.lit(label))
    return expr


def day_name(ts: str | Column) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(col(ts), "EEEE")


def month_name(ts: str | Column) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(col(ts), "MMMM")


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday; ``weekday`` counts Monday as 0."""
    return F.weekday(col(ts)) >= 5


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is above zero, else NULL."""
    return F.when(denominator > 0, numerator / denominator)


def distance_band(distance: str | Column) -> Column:
    d = col(distance)
    expr = F.when(d == 0, F.lit(ZERO_DISTANCE_BAND))
    for upper, label in DISTANCE_BANDS:
        expr = expr.when(d < upper, F.lit(label))
    return expr.otherwise(F.lit(LAST_DISTANCE_BAND))


def order_index(c: str | Column, values: list[str]) -> Column:
    """1-based position of a label in a fixed list, for custom sort orders."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), col(c))


# Amounts from here on do not fit a stored measure.
MEASURE_LIMIT = 1e12
# Below this, a double times a million is off by less than a thousandth.
MILLIONTHS_LIMIT = 1e6


def to_measure(c: str | Column) -> Column:
    """A double column as an exact six-place decimal (half up); NaN becomes NULL.

    An amount too large to store raises an error that names the column.

    Spark casts a double to a decimal by way of its text, which is slow. An interval of
    that many seconds is a whole number of millionths and becomes the same decimal at
    once, unless the amount is large or nearly halfway between two millionths.
    """
    value = nan_to_null(c)
    millionths = col(c) * 1e6
    plain = (F.abs(col(c)) < MILLIONTHS_LIMIT) & (F.abs(millionths - F.floor(millionths) - 0.5) > 0.001)
    seconds = F.expr("INTERVAL '1' SECOND") * col(c)
    problem = F.concat(F.lit(f"{c} is too large for a measure: "), value.cast("string"))
    return (
        F.when(plain, seconds.cast("interval second").cast(MEASURE_TYPE))
        .when(F.abs(value) >= MEASURE_LIMIT, F.raise_error(problem))
        .otherwise(value.try_cast(MEASURE_TYPE))
    )


def round2(c: Column) -> Column:
    """Round to two places, halves away from zero, returned as a double.

    Measures are exact decimals, so rounding happens on the exact value.
    """
    return F.round(c, 2).cast("double")


def as_double(c: Column) -> Column:
    return c.cast("double")


def exact_share(part: Column, whole: Column) -> Column:
    """part * 100 / whole for counts, as an exact decimal; NULL when whole is 0."""
    return F.try_divide((part * 100).cast("decimal(20,0)"), whole.cast("decimal(20,0)"))


def decimal_share(part: Column, whole: Column) -> Column:
    """part / whole * 100 for decimal sums, NULL when whole is 0 or NULL.

    The quotient keeps ten places before it is scaled, so two-place rounding
    afterwards sees the exact value for any realistic input.
    """
    quotient = F.try_divide(part.cast("decimal(28,6)"), whole.cast("decimal(28,6)"))
    return quotient.cast("decimal(22,10)") * 100
