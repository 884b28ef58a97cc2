"""Dimension tables of the star schema and the insert-only location merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.expressions import day_name, month_name
from tripstar.schemas import DIM_PAYMENT_SCHEMA, PAYMENT_TYPES, ZONE_LOOKUP_SCHEMA
from tripstar.sources.zones import null_tokens

LOCATION_RENAMES = {"LocationID": "location_id", "Borough": "borough", "Zone": "zone"}
LOCATION_COLUMNS = ["location_id", "borough", "zone", "service_zone"]
LOCATION_TEXT = ["borough", "zone", "service_zone"]


def build_dim_location(zones: DataFrame) -> DataFrame:
    """Location dimension from a lookup whose tokens are already NULL."""
    return zones.withColumnsRenamed(LOCATION_RENAMES).select(*LOCATION_COLUMNS)


def build_dim_location_delivery(delivery: DataFrame, line_col: str = "line_no") -> DataFrame:
    """A later lookup delivery as dimension rows plus its delivered line number.

    Tokens become NULL and columns are renamed as for the stored dimension.
    """
    typed = delivery.select(
        *[F.col(f.name).cast(f.dataType) for f in ZONE_LOOKUP_SCHEMA.fields],
        F.col(line_col).cast("int").alias(line_col),
    )
    return null_tokens(typed).withColumnsRenamed(LOCATION_RENAMES).select(*LOCATION_COLUMNS, line_col)


def build_dim_payment(spark: SparkSession) -> DataFrame:
    """The seven payment codes of the meter feed."""
    return spark.createDataFrame(PAYMENT_TYPES, DIM_PAYMENT_SCHEMA)


def build_dim_datetime(cleaned: DataFrame) -> DataFrame:
    """One row per pickup date present in cleaned trips; no gap filling.

    ``distinct`` is pre-aggregated on every executor, so only one row per date
    and task is shuffled however large the trip table is.
    """
    d = F.col("date_id")
    return (
        cleaned.select(F.col("pickup_date").alias("date_id"))
        .where(d.isNotNull())
        .distinct()
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            month_name(d).alias("month_name"),
            F.dayofmonth(d).alias("day"),
            F.weekday(d).alias("day_of_week"),
            day_name(d).alias("day_name"),
            (F.weekday(d) >= 5).alias("is_weekend"),
        )
    )


def first_row_per_key(incoming: DataFrame, key: str, order_col: str) -> DataFrame:
    """For each key, the row with the smallest ``order_col`` (delivery order).

    An aggregate with ``min_by`` rather than a window: partial aggregation keeps
    one candidate per key and task, so a key repeated many times costs no more
    shuffle than a key seen once.
    """
    others = [c for c in incoming.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_best")
    return incoming.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def merge_dim_location(existing: DataFrame, incoming: DataFrame, line_col: str = "line_no") -> DataFrame:
    """Insert-only merge of a later lookup delivery into the location dimension.

    ``incoming`` has the dimension's columns plus ``line_col``, the delivered
    row order. Stored rows never change; of the incoming rows whose id is not
    stored, the first delivered row per id is added. Merging the same delivery
    again adds nothing, since every id it carries is then stored.
    """
    firsts = first_row_per_key(incoming.select(*LOCATION_COLUMNS, line_col), "location_id", line_col)
    new_rows = firsts.join(existing.select("location_id"), "location_id", "left_anti")
    return existing.select(*LOCATION_COLUMNS).unionByName(new_rows.select(*LOCATION_COLUMNS))


def location_changes(stored: DataFrame, incoming: DataFrame, line_col: str = "line_no") -> DataFrame:
    """Per incoming row of a stored id, each text column whose value differs.

    NULL equals NULL; case and blanks matter. Rows for new ids are not reported.
    """
    s = stored.select("location_id", *[F.col(c).alias(f"stored_{c}") for c in LOCATION_TEXT])
    joined = incoming.join(s, "location_id", "inner")
    diffs = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"stored_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"stored_{c}").alias("stored_value"),
                    F.col(c).alias("incoming_value"),
                ),
            )
            for c in LOCATION_TEXT
        ]
    )
    return (
        joined.select("location_id", F.col(line_col).alias("line_no"), F.explode(diffs).alias("d"))
        .where(F.col("d").isNotNull())
        .select("location_id", "line_no", "d.column_name", "d.stored_value", "d.incoming_value")
    )


def zone_name_conflicts(dim_location: DataFrame) -> DataFrame:
    """Zone names held by two or more location ids, with their ids and boroughs.

    Grouped per name, so each group is bounded by the dimension, never by trips.
    """
    return (
        dim_location.where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(
            F.array_sort(F.collect_set("location_id")).alias("location_ids"),
            F.array_sort(F.collect_set("borough")).alias("boroughs"),
        )
        .where(F.size("location_ids") >= 2)
    )
