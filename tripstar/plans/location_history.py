"""Zone names over time: which ones were valid when a trip began.

Every lookup delivery is stored with the moment from which it holds. The history follows
from all of them, so deliveries may be added in any order, and adding one again changes
nothing.

    <root>/delivery=<n>/     (location_id, borough, zone, service_zone, effective)
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import ntz
from tripstar.operators.dimensions import LOCATION_COLUMNS, LOCATION_TEXT, first_row_per_key
from tripstar.plans.joins import sized_broadcast
from tripstar.session import remove_folder, rename_to_new


def _stored_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def add_delivery(delivery: DataFrame, root: str, effective=None, line_col: str = "line_no") -> None:
    """Store a lookup delivery that holds from ``effective`` on (None: since ever).

    ``delivery`` has the location dimension's columns and ``line_col``; the first
    delivered row of an id counts. Of deliveries for the same moment the last one added
    counts, id by id.
    """
    spark = delivery.sparkSession
    root = root.rstrip("/")
    since = F.lit(None).cast("timestamp_ntz") if effective is None else ntz(effective)
    rows = first_row_per_key(delivery.select(*LOCATION_COLUMNS, line_col), "location_id", line_col)
    aside = f"{root}-adding-{uuid.uuid4().hex}"
    try:
        rows.select(*LOCATION_COLUMNS, since.alias("effective")).coalesce(1).write.parquet(aside)
        while True:
            stored = _stored_deliveries(spark, root)
            number = 1 if stored is None else stored.agg(F.max("delivery")).first()[0] + 1
            if rename_to_new(spark, aside, f"{root}/delivery={number}"):
                return
    finally:
        remove_folder(spark, aside)


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """(location_id, version, valid_from, valid_to, borough, zone, service_zone), one row per version.

    A version begins where a delivery changes a name of the zone, NULL being equal to NULL. Its
    end is excluded. The first version also covers all time before it (valid_from NULL), and
    the last one has no end (valid_to NULL). Zones that a later delivery lacks stay valid.
    """
    stored = _stored_deliveries(spark, root)
    if stored is None:
        raise ValueError(f"no lookup deliveries are stored at {root}")
    # A zone has as many rows here as there are deliveries.
    zone = Window.partitionBy("location_id").orderBy("effective")
    names = F.struct(*LOCATION_TEXT)
    return (
        stored.groupBy("location_id", "effective").agg(F.max_by(names, "delivery").alias("names"))
        .withColumn("place", F.row_number().over(zone))
        .withColumn("before", F.lag("names").over(zone))
        .where((F.col("place") == 1) | ~F.col("names").eqNullSafe(F.col("before")))
        .select(
            "location_id",
            F.row_number().over(zone).alias("version"),
            F.when(F.col("place") > 1, F.col("effective")).alias("valid_from"),
            F.lead("effective").over(zone).alias("valid_to"),
            "names.*",
        )
    )


def with_names_at_pickup(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Trips with the version, borough, zone and service zone valid at their pickup.

    The columns are named ``pickup_version``, ``pickup_borough`` and so on. They are NULL for a
    zone without history; trips without a pickup time get the first version. The history is
    broadcast behind a size check, so trips are not shuffled and a busy zone burdens no task.
    """
    versions = history.select(
        F.col("location_id").alias("_zone"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *[F.col(c).alias(f"pickup_{c}") for c in ["version", *LOCATION_TEXT]],
    )
    time = F.col("pickup_datetime")
    valid = (F.col("_from").isNull() | (time >= F.col("_from"))) & (
        F.col("_to").isNull() | (time < F.col("_to")) | (time.isNull() & F.col("_from").isNull())
    )
    here = F.col("pickup_location_id") == F.col("_zone")
    return fact.join(sized_broadcast(versions), here & valid, "left").drop("_zone", "_from", "_to")


def trips_per_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    """``history`` with ``trips``: valid trips picked up in the zone while the version held."""
    trips = (
        with_names_at_pickup(fact.where(~F.col("is_negative_transaction")), history)
        .groupBy(F.col("pickup_location_id").alias("location_id"), F.col("pickup_version").alias("version"))
        .agg(F.count("*").alias("trips"))
    )
    return history.join(trips, ["location_id", "version"], "left").select(
        "location_id", "version", "valid_from", "valid_to", *LOCATION_TEXT, F.coalesce("trips", F.lit(0)).alias("trips")
    )
