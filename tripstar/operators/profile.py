"""Profiling raw tables before cleaning.

Statistics that need only one pass are computed as conditional aggregates in
a single ``agg`` (one scan, partial aggregation on every executor, one row
shuffled per task) and reshaped into long tables with ``inline``. Only exact
duplicate detection needs all columns to meet, which is one grouped shuffle.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripstar.functions.expressions import duration_minutes, epoch_seconds, flag, is_missing, ntz
from tripstar.operators.clean import DEFAULT_END, DEFAULT_START

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Raw-data anomaly rules: name and condition; missing inputs never count.
ANOMALY_RULES = {
    "fare_negative": lambda: F.col("fare_amount") < 0,
    "distance_zero": lambda: F.col("trip_distance") == 0,
    "distance_negative": lambda: F.col("trip_distance") < 0,
    "passengers_zero": lambda: F.col("passenger_count") == 0,
    "duration_negative": lambda: duration_minutes(PICKUP, DROPOFF) < 0,
    "duration_zero": lambda: duration_minutes(PICKUP, DROPOFF) == 0,
}


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _missing(df: DataFrame, c: str) -> Column:
    return is_missing(c, _is_double(df, c))


def profile_counts(df: DataFrame, distinct_columns=("PULocationID", "DOLocationID")) -> DataFrame:
    """Row count, column count, missing values per column, anomaly counts and
    exact distinct counts, as (check, subject, value) rows.

    Missing means NULL, or NaN in floating point columns. One scan gives all but
    the distinct counts, which read their own column only.
    """
    aggs = {"rows": F.count(F.lit(1))}
    for c in df.columns:
        aggs[f"missing:{c}"] = F.count_if(_missing(df, c))
    for name, rule in ANOMALY_RULES.items():
        if all(x in df.columns for x in ("fare_amount", "trip_distance", "passenger_count", PICKUP, DROPOFF)):
            aggs[f"anomaly:{name}"] = F.count_if(flag(rule()))
    keys = list(aggs)
    agg_row = df.agg(*[v.alias(f"_{i}") for i, v in enumerate(aggs.values())])
    structs = []
    for i, key in enumerate(keys):
        check, _, subject = key.partition(":")
        structs.append(
            F.struct(
                F.lit(check).alias("check"),
                F.lit(subject or "*").alias("subject"),
                F.col(f"_{i}").cast("bigint").alias("value"),
            )
        )
    structs.append(
        F.struct(F.lit("columns").alias("check"), F.lit("*").alias("subject"), F.lit(len(df.columns)).cast("bigint").alias("value"))
    )
    counts = agg_row.select(F.inline(F.array(*structs)))
    for c in distinct_columns:
        if c in df.columns:
            values = df.select(c).where(F.col(c).isNotNull()).distinct()
            counts = counts.unionByName(
                values.agg(F.count(F.lit(1)).alias("value")).select(
                    F.lit("distinct").alias("check"), F.lit(c).alias("subject"), "value"
                )
            )
    return counts


def value_counts(df: DataFrame, column: str, check: str | None = None) -> DataFrame:
    """(check, subject, value): rows per distinct value, missing as NULL subject."""
    c = F.col(column)
    key = F.when(~_missing(df, column), c.cast("string"))
    return df.groupBy(key.alias("subject")).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(check or column).alias("check"), "subject", "value"
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies`` = occurrences.

    Missing values compare equal (NaN should already be NULL). Grouping by all
    columns co-locates equal rows, with partial counts per task first.
    """
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select(*cols, "copies")


def duplicate_count(df: DataFrame) -> DataFrame:
    """(check='duplicates', subject='*', value = rows minus distinct rows)."""
    return duplicate_groups(df).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("value")).select(
        F.lit("duplicates").alias("check"), F.lit("*").alias("subject"), F.col("value").cast("bigint")
    )


def profile_raw_trips(raw: DataFrame) -> DataFrame:
    """The whole raw-file profile as one (check, subject, value) count table.

    ``raw`` has NaN already turned into NULL, so missing values compare equal
    in duplicate detection and count once as missing.
    """
    return profile_counts(raw).unionByName(duplicate_count(raw)).unionByName(value_counts(raw, "payment_type"))


def profile_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns in file order with Spark's simple type names; metadata only."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = StructType(
        [
            StructField("position", IntegerType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _describable(df: DataFrame) -> list[tuple[str, bool]]:
    """(column, is_timestamp) for numeric and timestamp columns."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            out.append((f.name, True))
        elif isinstance(f.dataType, NumericType):
            out.append((f.name, False))
    return out


QUARTILES = (0.25, 0.5, 0.75)
# Sketches are exact to 1 / BRACKET_ACCURACY of the rows; brackets reach BRACKET_REACH to either side.
BRACKET_ACCURACY = 10_000
BRACKET_REACH = 0.0005

STATISTICS_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


def describe(df: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Summary statistics of every numeric and timestamp column, one row each.

    count, mean, sample std (NULL for timestamps and for fewer than two values),
    min, quartiles and max, skipping NULL and NaN. Timestamps are seconds since
    1970-01-01 00:00:00. Quartiles interpolate between order statistics (see
    :func:`exact_quartiles`), or come from sketches when ``approx_accuracy`` is set.
    All columns are summarised by one aggregate over one scan.
    """
    values, aggs = {}, []
    reach = 0.0 if approx_accuracy else BRACKET_REACH
    ranks = [q + side for q in QUARTILES for side in (-reach, reach)]
    for i, (name, is_ts) in enumerate(_describable(df)):
        x = epoch_seconds(F.col(name)).cast("double") if is_ts else F.col(name).cast("double")
        values[name] = F.when(~F.isnan(x), x)
        x = F.col(name)
        std = F.lit(None).cast("double") if is_ts else F.stddev_samp(x)
        sketch = F.percentile_approx(x, ranks, approx_accuracy or BRACKET_ACCURACY)
        row = {"count": F.count(x), "mean": F.avg(x), "std": std, "min": F.min(x), "max": F.max(x), "sketch": sketch}
        aggs.append(F.struct(*[v.alias(k) for k, v in row.items()]).alias(f"_{i}"))
    numbers = df.select(*[x.alias(name) for name, x in values.items()])
    found = dict(zip(values, numbers.agg(*aggs).first())) if values else {}
    if approx_accuracy:
        quartiles = {name: (s["sketch"] or [None] * 6)[::2] for name, s in found.items()}
    else:
        quartiles = exact_quartiles(numbers, found)
    rows = [
        (name, s["count"], s["mean"], s["std"], s["min"], *quartiles[name], s["max"]) for name, s in found.items()
    ]
    return df.sparkSession.createDataFrame(rows, STATISTICS_SCHEMA)


def exact_quartiles(numbers: DataFrame, found: dict[str, Row]) -> dict[str, list[float | None]]:
    """Each column's quartiles, interpolated between its exact order statistics.

    ``found`` holds each column's count, min, max and a sketch with a value below
    and one above every quartile. Only values between such a pair are told
    apart; all others are just counted, so what is grouped stays a small share of
    the distinct values. Where a pair misses the rank it was to enclose, as happens
    with a handful of rows, it is widened to all values and the column counted again.
    """
    ranks = {name: [q * (s["count"] - 1) for q in QUARTILES] for name, s in found.items() if s["count"]}
    brackets = {name: list(zip(found[name]["sketch"][::2], found[name]["sketch"][1::2])) for name in ranks}
    at: dict[str, dict[int, float]] = {}
    while open_ := [name for name in ranks if name not in at]:
        order_statistics = _order_statistics(
            numbers,
            {name: brackets[name] for name in open_},
            {name: sorted({f(r) for r in ranks[name] for f in (math.floor, math.ceil)}) for name in open_},
        )
        for name, known in order_statistics.items():
            if known is None:
                brackets[name] = [(found[name]["min"], found[name]["max"])]
            else:
                at[name] = known
    out: dict[str, list[float | None]] = {name: [None] * len(QUARTILES) for name in found}
    for name, places in ranks.items():
        for i, r in enumerate(places):
            low, high = at[name][math.floor(r)], at[name][math.ceil(r)]
            out[name][i] = low if low == high else low * (math.floor(r) + 1 - r) + high * (r - math.floor(r))
    return out


def _order_statistics(
    numbers: DataFrame, brackets: dict[str, list[tuple[float, float]]], wanted: dict[str, list[int]]
) -> dict[str, dict[int, float] | None]:
    """For each column the values at the wanted places (from 0) of its sorted values.

    A column is None if one of its places lies outside all brackets. One aggregate counts the
    values up to each bracket's ends. Only values within brackets that hold several are then
    grouped, which few rows have.
    """
    ends = [
        F.array(*[F.count_if(test) for low, high in pairs for test in (F.col(name) < low, F.col(name) <= high)])
        for name, pairs in brackets.items()
    ]
    counted = dict(zip(brackets, numbers.agg(*[e.alias(f"_{i}") for i, e in enumerate(ends)]).first()))
    out: dict[str, dict[int, float]] = {name: {} for name in brackets}
    within, tests = [], []
    for name, pairs in brackets.items():
        x, until, above = F.col(name), 0, F.lit(True)
        for (low, high), below, up_to in zip(pairs, counted[name][::2], counted[name][1::2]):
            start, until = max(below, until), max(up_to, until)
            places = [p for p in wanted[name] if start <= p < until]
            if low == high:
                out[name] |= {p: low + 0.0 for p in places}  # never -0.0, as in groups
            elif places:
                value = F.struct(F.lit(name).alias("name"), F.lit(start).cast("bigint").alias("start"), x.alias("value"))
                tests.append(above & (x >= low) & (x <= high))
                within.append(F.when(tests[-1], value))
            above = x > high
    if within:
        counts = (
            numbers.where(reduce(or_, tests))
            .select(F.array_compact(F.array(*within)).alias("found"))
            .select(F.inline("found"))
            .groupBy("name", "start", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        until = F.col("start") + F.sum("n").over(Window.partitionBy("name", "start").orderBy("value"))
        places = F.create_map(*[x for name, p in wanted.items() for x in (F.lit(name), F.array(*[F.lit(i).cast("bigint") for i in p]))])
        hits = (
            counts.withColumn("until", until)
            .withColumn("place", F.explode(places[F.col("name")]))
            .where((F.col("place") < F.col("until")) & (F.col("place") >= F.col("until") - F.col("n")))
        )
        for row in hits.select("name", "place", "value").collect():
            out[row["name"]][row["place"]] = row["value"]
    return {name: known if len(known) == len(wanted[name]) else None for name, known in out.items()}


def date_range(df: DataFrame, columns=(PICKUP, DROPOFF)) -> DataFrame:
    """Earliest and latest value of each timestamp column, one row per column."""
    aggs = []
    rows = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        rows.append(
            F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def lookup_preview(zones: DataFrame, n: int = 5) -> DataFrame:
    """The lookup's first n zones by id, with the lookup's shape on each row."""
    shaped = zones.select(
        *zones.columns,
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("lookup_rows"),
        F.lit(len(zones.columns)).alias("lookup_columns"),
    )
    return shaped.orderBy(F.asc_nulls_last("LocationID")).limit(n)


def anomaly_rates_by_vendor(raw: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Raw anomaly counts per meter vendor; counts overlap. NaN must be NULL."""
    pickup = F.col(PICKUP)
    outside = flag((pickup < ntz(start)) | (pickup >= ntz(end)))
    return raw.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag(F.col("fare_amount") < 0)).alias("fare_negative"),
        F.count_if(flag(F.col("trip_distance") == 0)).alias("distance_zero"),
        F.count_if(flag(F.col("trip_distance") < 0)).alias("distance_negative"),
        F.count_if(flag(F.col("passenger_count") == 0)).alias("passengers_zero"),
        F.count_if(F.col("passenger_count").isNull()).alias("passengers_missing"),
        F.count_if(flag(duration_minutes(PICKUP, DROPOFF) <= 0)).alias("duration_not_positive"),
        F.count_if(outside).alias("outside_period"),
    )
