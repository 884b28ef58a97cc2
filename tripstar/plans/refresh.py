"""Dashboard datasets that stay current when some dates are delivered again.

What is stored are sums per date: for every group of every dataset, the trips, and the sum
and count of each measure. A refresh adds up the trips of the delivered dates only, puts
their sums in place of the stored ones and publishes the result as the next version. All
columns of the datasets, means included, follow from the stored sums.

    <root>/version=<n>/     the sums of all dates as of refresh n

Readers take the highest version. A refresh that fails leaves it as it is, and running one
again gives the same sums.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.expressions import ntz
from tripstar.plans.dashboard import DASHBOARD_VIEWS
from tripstar.plans.joins import sized_broadcast
from tripstar.plans.measures import valid_trips
from tripstar.plans.reports import MIN_CORRIDOR_TRIPS, airport_trip_type
from tripstar.session import remove_folder, rename_to_new

MEASURES = ["total_amount", "trip_distance", "trip_duration_minutes", "revenue_per_mile", "tip_percentage"]
# The columns of a trip that place it in a group of each dataset.
KEYS: dict[str, Callable[[], list[Column]]] = {
    "dashboard_kpis": lambda: [],
    "dashboard_hourly": lambda: [F.col("pickup_hour")],
    "dashboard_zones": lambda: [F.col("pickup_location_id")],
    "dashboard_payment": lambda: [F.col("payment_type_id")],
    "dashboard_airport": lambda: [airport_trip_type()],
    "dashboard_corridors": lambda: [F.col("pickup_location_id"), F.col("dropoff_location_id")],
}


def dashboard_sums(fact: DataFrame) -> DataFrame:
    """(pickup_date, dashboard, key_1, key_2, trips, sums, counts) from one pass over trips.

    A trip counts in one group of each dataset. Groups are added up before the shuffle.
    """
    groups = []
    for name, keys in KEYS.items():
        first, second = [*[k.cast("string") for k in keys()], *[F.lit(None).cast("string")] * 2][:2]
        groups.append(F.struct(F.lit(name).alias("dashboard"), first.alias("key_1"), second.alias("key_2")))
    return (
        valid_trips(fact).select("pickup_date", *MEASURES, F.explode(F.array(*groups)).alias("group"))
        .groupBy("pickup_date", "group.dashboard", "group.key_1", "group.key_2")
        .agg(
            F.count("*").alias("trips"),
            *[F.sum(m).cast("decimal(38,6)").alias(f"{m}_sum") for m in MEASURES],
            *[F.count(m).alias(f"{m}_count") for m in MEASURES],
        )
    )


def stored_sums(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """The newest version and its sums (0 and None if nothing is stored)."""
    try:
        sums = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0, None
    newest = sums.agg(F.max("version")).first()[0]
    return newest, sums.where(F.col("version") == newest).drop("version")


def refresh_dashboards(fact: DataFrame, root: str, start, end) -> None:
    """Replace the stored sums of the dates from ``start`` up to ``end`` by those of ``fact``.

    ``fact`` holds all trips now in force for these dates; trips of other dates are ignored.
    If another refresh publishes first, this one is merged with its result.
    """
    spark = fact.sparkSession
    date = F.col("pickup_date")
    delivered = (date >= F.to_date(ntz(start))) & (date < F.to_date(ntz(end)))
    # Beside the versions' folder, so that no reader meets it.
    aside = f"{root.rstrip('/')}-refresh-{uuid.uuid4().hex}"
    new, merged = f"{aside}/new", f"{aside}/merged"
    try:
        dashboard_sums(fact.where(delivered)).write.parquet(new)
        while True:
            version, stored = stored_sums(spark, root)
            sums = spark.read.parquet(new)
            if stored is not None:
                sums = stored.where(~delivered).unionByName(sums)
            sums.write.mode("overwrite").parquet(merged)
            if rename_to_new(spark, merged, f"{root.rstrip('/')}/version={version + 1}"):
                return
    finally:
        remove_folder(spark, aside)


def _mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"{measure}_sum").cast("decimal(38,6)"), F.sum(f"{measure}_count")).cast("double")


def current_dashboards(
    spark: SparkSession, root: str, dim_location: DataFrame, dim_payment: DataFrame, min_trips: int = MIN_CORRIDOR_TRIPS
) -> dict[str, DataFrame]:
    """The six datasets from the stored sums, with the columns that a full run gives them."""
    _, stored = stored_sums(spark, root)
    if stored is None:
        raise ValueError(f"no dashboard sums are stored at {root}")

    def of(name: str, **keys: str) -> DataFrame:
        columns = [F.col(f"key_{i + 1}").cast(kind).alias(key) for i, (key, kind) in enumerate(keys.items())]
        return stored.where(F.col("dashboard") == name).select(*columns, "trips", *[c for c in stored.columns if c.endswith(("_sum", "_count"))])

    def zones(role: str) -> DataFrame:
        return sized_broadcast(dim_location.select(F.col("location_id").alias(role), F.col("zone").alias(f"{role}_zone"), "borough"))

    trips, revenue = F.sum("trips").alias("trips"), F.sum("total_amount_sum").cast("double").alias("revenue")
    fare, distance, duration, per_mile, tips = (_mean(m) for m in MEASURES)
    corridors = of("dashboard_corridors", pickup="int", dropoff="int")
    result = {
        "dashboard_kpis": of("dashboard_kpis").agg(
            F.coalesce(trips, F.lit(0)).alias("total_trips"), revenue.alias("total_revenue"), fare.alias("avg_trip_revenue"),
            distance.alias("avg_distance"), duration.alias("avg_duration"), per_mile.alias("avg_revenue_per_mile"),
            tips.alias("avg_tip_percentage"),
        ),
        "dashboard_hourly": of("dashboard_hourly", pickup_hour="int").groupBy("pickup_hour").agg(
            trips, revenue, fare.alias("avg_revenue"), duration.alias("avg_duration"), per_mile.alias("revenue_per_mile")
        ),
        "dashboard_zones": of("dashboard_zones", pickup="int").join(zones("pickup"), "pickup")
        .groupBy("borough", F.col("pickup_zone").alias("zone")).agg(trips, revenue, fare.alias("avg_revenue")),
        "dashboard_payment": of("dashboard_payment", payment_type_id="int").join(sized_broadcast(dim_payment), "payment_type_id")
        .groupBy("payment_type_name").agg(trips, revenue, tips.alias("avg_tip_percentage")),
        "dashboard_airport": of("dashboard_airport", trip_type="string").groupBy("trip_type").agg(
            trips, revenue, fare.alias("avg_revenue"), distance.alias("avg_distance"), duration.alias("avg_duration")
        ),
        "dashboard_corridors": corridors.join(zones("pickup").drop("borough"), "pickup").join(zones("dropoff").drop("borough"), "dropoff")
        .groupBy("pickup_zone", "dropoff_zone").agg(trips, revenue, fare.alias("avg_revenue"), duration.alias("avg_duration"))
        .where(F.col("trips") >= min_trips),
    }
    return {name: result[name] for name in DASHBOARD_VIEWS}
