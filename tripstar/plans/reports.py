"""The analytical reports over the trip fact.

Each function takes the fact (and dimensions where it needs names) and returns
a small DataFrame. Trip-sized work is always a scan, a broadcast dimension join
and a partially aggregated group-by, so only one row per group and task is
shuffled; the windows and sorts that follow run on the aggregated groups,
whose number is bounded by the dimensions, not by the trip count.

Sort orders spell out NULL placement and break ties on the group keys, so
limits and quartiles are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import (
    DISTANCE_BAND_ORDER,
    WEEKDAY_NAMES,
    as_double,
    decimal_share,
    distance_band,
    exact_share,
    order_index,
    round2,
)
from tripstar.plans.joins import with_both_locations, with_payment, with_pickup_location
from tripstar.plans.measures import measures, valid_trips

# Default report parameters.
TOP_ZONES = 20
MIN_ZONE_TRIPS = 100
TOP_CORRIDORS = 25
MIN_CORRIDOR_TRIPS = 100
TOP_PARETO_ZONES = 30


def overall_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures; 0 trips and NULL measures when empty."""
    return valid_trips(fact).agg(
        *measures(
            ("trips", "total_trips"),
            ("revenue", "total_revenue"),
            ("avg_revenue", "avg_revenue_per_trip"),
            "avg_distance",
            ("avg_duration", "avg_duration_minutes"),
            "avg_revenue_per_mile",
            ("avg_tip_percentage", "avg_tip_percentage"),
        )
    )


def demand_by_hour(fact: DataFrame) -> DataFrame:
    return (
        valid_trips(fact)
        .groupBy(F.col("pickup_hour").cast("int").alias("pickup_hour"))
        .agg(*measures("trips", "revenue", "avg_revenue"))
        .orderBy("pickup_hour")
    )


def demand_by_weekday(fact: DataFrame) -> DataFrame:
    return (
        valid_trips(fact)
        .groupBy("day_of_week")
        .agg(*measures("trips", "revenue", "avg_duration"))
        .orderBy(order_index("day_of_week", WEEKDAY_NAMES).asc_nulls_last(), "day_of_week")
    )


def demand_by_time_period(fact: DataFrame) -> DataFrame:
    return (
        valid_trips(fact)
        .groupBy("time_period")
        .agg(
            *measures(
                "trips", "revenue", ("avg_revenue", "avg_trip_revenue"), "avg_duration", "avg_revenue_per_mile"
            )
        )
        .orderBy(F.desc("trips"), F.asc_nulls_last("time_period"))
    )


def top_zones_by_trips(fact: DataFrame, dim_location: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """The k pickup (borough, zone) groups with most valid trips."""
    return (
        with_pickup_location(valid_trips(fact), dim_location)
        .groupBy("borough", "zone")
        .agg(*measures("trips", "revenue", "avg_revenue"))
        .orderBy(F.desc("trips"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone"))
        .limit(k)
    )


def top_zones_by_revenue(
    fact: DataFrame, dim_location: DataFrame, min_trips: int = MIN_ZONE_TRIPS, k: int = TOP_ZONES
) -> DataFrame:
    """Top k pickup groups by rounded revenue among groups with >= min_trips.

    ``revenue_per_trip`` divides the sum by all trips, including trips whose
    total is missing, unlike a mean.
    """
    grouped = (
        with_pickup_location(valid_trips(fact), dim_location)
        .groupBy("borough", "zone")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("_sum"))
        .where(F.col("trips") >= min_trips)
    )
    per_trip = F.try_divide(F.col("_sum"), F.col("trips").cast("decimal(20,0)")).cast("decimal(22,10)")
    return (
        grouped.select(
            "borough",
            "zone",
            "trips",
            round2(F.col("_sum")).alias("revenue"),
            round2(per_trip).alias("revenue_per_trip"),
        )
        .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("borough"), F.asc_nulls_last("zone"))
        .limit(k)
    )


def busy_low_revenue_zones(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Pickup (zone, borough) groups in the top demand quartile and the bottom
    average-revenue quartile, unrounded, most trips first.

    The quartile windows run over the aggregated groups (one row per zone), a
    set bounded by the location dimension, so a single window partition is safe.
    """
    zones = (
        with_pickup_location(valid_trips(fact), dim_location)
        .groupBy("zone", "borough")
        .agg(*measures("trips", "revenue", "avg_revenue", rounded=False))
    )
    ties = [F.asc_nulls_last("zone"), F.asc_nulls_last("borough")]
    by_demand = Window.orderBy(F.asc("trips"), *ties)
    by_revenue = Window.orderBy(F.asc_nulls_last("avg_revenue"), *ties)
    ranked = zones.select(
        "*",
        F.ntile(4).over(by_demand).alias("demand_quartile"),
        F.ntile(4).over(by_revenue).alias("revenue_quartile"),
    )
    return ranked.where((F.col("demand_quartile") == 4) & (F.col("revenue_quartile") == 1)).orderBy(
        F.desc("trips"), *ties
    )


def payment_mix(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Trips, share of joined trips, revenue and mean tip per payment name."""
    grouped = (
        with_payment(valid_trips(fact), dim_payment)
        .groupBy("payment_type_name")
        .agg(*measures("trips", "revenue", "avg_tip"))
    )
    total = F.sum("trips").over(Window.partitionBy())
    return grouped.select(
        "payment_type_name",
        "trips",
        round2(exact_share(F.col("trips"), total)).alias("trip_share_pct"),
        "revenue",
        "avg_tip",
    ).orderBy(F.desc("trips"), F.asc_nulls_last("payment_type_name"))


def tips_by_payment(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Mean tip percentage and the fare-weighted tip rate per payment name."""
    grouped = (
        with_payment(valid_trips(fact), dim_payment)
        .groupBy("payment_type_name")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            round2(F.avg("tip_percentage")).alias("avg_tip_pct"),
            F.sum("tip_amount").alias("_tips"),
            F.sum("fare_amount").alias("_fares"),
        )
    )
    return grouped.select(
        "payment_type_name",
        "trips",
        "avg_tip_pct",
        round2(decimal_share(F.col("_tips"), F.col("_fares"))).alias("weighted_tip_pct"),
    ).orderBy(F.desc_nulls_first("weighted_tip_pct"), F.asc_nulls_last("payment_type_name"))


def airport_trip_type():
    """Airport when an airport fee was charged; zero, negative or NULL is not."""
    return F.when(F.col("airport_fee") > 0, F.lit("Airport")).otherwise(F.lit("Non-Airport"))


def airport_split(fact: DataFrame, rounded: bool = True) -> DataFrame:
    return (
        valid_trips(fact)
        .groupBy(airport_trip_type().alias("trip_type"))
        .agg(*measures("trips", "revenue", "avg_revenue", "avg_distance", "avg_duration", rounded=rounded))
    )


def distance_bands(fact: DataFrame) -> DataFrame:
    """Trips by distance band; negative distances fall in the first band after
    zero and missing distances in the last, as the band rules read."""
    return (
        valid_trips(fact)
        .groupBy(distance_band("trip_distance").alias("distance_band"))
        .agg(*measures("trips", "avg_revenue", "avg_revenue_per_mile"))
        .orderBy(order_index("distance_band", DISTANCE_BAND_ORDER))
    )


def hourly_efficiency(fact: DataFrame) -> DataFrame:
    """Efficiency by hour over valid trips that moved (zero distance excluded)."""
    return (
        valid_trips(fact)
        .where(~F.col("is_zero_distance"))
        .groupBy(F.col("pickup_hour").cast("int").alias("pickup_hour"))
        .agg(*measures("trips", "avg_duration", "avg_distance", "avg_revenue_per_mile", "avg_speed_mph"))
        .orderBy("pickup_hour")
    )


def corridors(fact: DataFrame, dim_location: DataFrame, min_trips: int, rounded: bool) -> DataFrame:
    """Directed (pickup zone name, dropoff zone name) groups with >= min_trips.

    Ids that share a zone name merge into one group; boroughs play no part.
    """
    return (
        with_both_locations(valid_trips(fact), dim_location, columns=("zone",))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(*measures("trips", "revenue", "avg_revenue", "avg_duration", rounded=rounded))
        .where(F.col("trips") >= min_trips)
    )


def top_corridors(
    fact: DataFrame, dim_location: DataFrame, min_trips: int = MIN_CORRIDOR_TRIPS, k: int = TOP_CORRIDORS
) -> DataFrame:
    return (
        corridors(fact, dim_location, min_trips, rounded=True)
        .orderBy(F.desc("trips"), F.asc_nulls_last("pickup_zone"), F.asc_nulls_last("dropoff_zone"))
        .limit(k)
    )


def weekend_split(fact: DataFrame) -> DataFrame:
    period = F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (
        valid_trips(fact)
        .groupBy(period.alias("period"))
        .agg(*measures("trips", "revenue", "avg_revenue", "avg_duration"))
    )


def passenger_profile(fact: DataFrame) -> DataFrame:
    """By passenger count, ascending; zero and missing counts are left out."""
    return (
        valid_trips(fact)
        .where(F.col("passenger_count") > 0)
        .groupBy(as_double(F.col("passenger_count")).alias("passenger_count"))
        .agg(*measures("trips", "avg_revenue", "avg_distance"))
        .orderBy("passenger_count")
    )


def negative_transactions(fact: DataFrame) -> DataFrame:
    """Count, total and mean amount of refunds and disputes (negative fares)."""
    return (
        fact.where(F.col("is_negative_transaction"))
        .agg(*measures(("trips", "negative_transactions"), ("revenue", "negative_value"), ("avg_revenue", "avg_negative_value")))
    )


def zero_distance_trips(fact: DataFrame) -> DataFrame:
    return (
        valid_trips(fact)
        .where(F.col("is_zero_distance"))
        .agg(*measures(("trips", "zero_distance_trips"), ("revenue", "associated_revenue"), "avg_duration"))
    )


def period_validation(fact: DataFrame) -> DataFrame:
    """Earliest and latest pickup and the row count over all facts."""
    return fact.agg(
        F.min("pickup_datetime").alias("first_trip"),
        F.max("pickup_datetime").alias("last_trip"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def revenue_concentration(fact: DataFrame, dim_location: DataFrame, k: int = TOP_PARETO_ZONES) -> DataFrame:
    """Pareto table of revenue by pickup zone name, highest revenue first.

    Shares use unrounded revenue over all zones before the limit; the running
    share uses a ROWS frame so tied revenues still accumulate one row at a time.
    """
    zones = (
        with_pickup_location(valid_trips(fact), dim_location)
        .groupBy("zone")
        .agg(F.sum("total_amount").alias("_revenue"))
    )
    order = [F.desc_nulls_first("_revenue"), F.asc_nulls_last("zone")]
    total = F.sum("_revenue").over(Window.partitionBy())
    running = F.sum("_revenue").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        zones.select(
            "zone",
            round2(F.col("_revenue")).alias("revenue"),
            round2(decimal_share(F.col("_revenue"), total)).alias("revenue_share_pct"),
            round2(decimal_share(running, total)).alias("cumulative_revenue_share_pct"),
            "_revenue",
        )
        .orderBy(*order)
        .limit(k)
        .drop("_revenue")
    )
