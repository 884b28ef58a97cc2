"""Finer-grained demand, flow, payment and distribution views of the fact.

These extend the headline reports with the grains a trip analyst drills into:
weekday-by-hour cells, days, zone-days, borough flows, per-zone payment mix,
per-zone data quality and approximate distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import exact_share, round2
from tripstar.plans.joins import sized_broadcast, with_both_locations, with_payment
from tripstar.plans.measures import measures, valid_trips

# Relative rank error of approximate quantiles is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def hour_weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Valid trips and revenue per (day name, hour) cell that has a trip."""
    return (
        valid_trips(fact)
        .groupBy("day_of_week", F.col("pickup_hour").cast("int").alias("pickup_hour"))
        .agg(*measures("trips", "revenue", "avg_revenue"))
    )


def revenue_by_date(fact: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """Daily series with calendar attributes from the date dimension.

    Trips are aggregated per date first; only the per-date rows (a few per
    month of data) meet the dimension, so the join never sees trip rows.
    """
    daily = (
        valid_trips(fact)
        .groupBy("pickup_date")
        .agg(*measures("trips", "revenue", "avg_revenue"))
    )
    dates = dim_datetime.select(F.col("date_id").alias("pickup_date"), "day_name", "is_weekend")
    return daily.join(dates, "pickup_date", "inner").select(
        F.col("pickup_date").alias("date_id"), "day_name", "is_weekend", "trips", "revenue", "avg_revenue"
    )


def daily_zone_demand(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per (pickup date, pickup location id): trips and revenue, with names.

    Aggregated by id before names are attached (a left join, so ids missing
    from the dimension keep their rows with NULL names).
    """
    grouped = (
        valid_trips(fact)
        .groupBy("pickup_date", F.col("pickup_location_id").alias("location_id"))
        .agg(*measures("trips", "revenue", "avg_revenue"))
    )
    names = sized_broadcast(dim_location.select("location_id", "borough", "zone"))
    return grouped.join(names, "location_id", "left").select(
        "pickup_date", "location_id", "borough", "zone", "trips", "revenue", "avg_revenue"
    )


def borough_flow_matrix(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Origin-destination matrix of valid trips between boroughs."""
    return (
        with_both_locations(valid_trips(fact), dim_location, columns=("borough",))
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(*measures("trips", "revenue", "avg_revenue"))
    )


def payment_mix_by_zone(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Payment mix inside each pickup location: trips and share of the zone.

    The share window is partitioned by location over the aggregated rows (at
    most one per location and payment name), never over trips.
    """
    grouped = (
        with_payment(valid_trips(fact), dim_payment)
        .groupBy("pickup_location_id", "payment_type_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    zone_total = F.sum("trips").over(Window.partitionBy("pickup_location_id"))
    return grouped.select(
        "pickup_location_id",
        "payment_type_name",
        "trips",
        round2(exact_share(F.col("trips"), zone_total)).alias("zone_share_pct"),
    )


def anomaly_rates_by_zone(cleaned: DataFrame) -> DataFrame:
    """Per pickup zone: cleaned trips, flagged trips and the refund share."""
    return cleaned.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if("is_negative_transaction").alias("negative_trips"),
        F.count_if("is_zero_distance").alias("zero_distance_trips"),
        F.count_if("is_zero_passenger").alias("zero_passenger_trips"),
    ).withColumn("negative_share_pct", round2(exact_share(F.col("negative_trips"), F.col("trips"))))


def approx_quantiles_by(
    fact: DataFrame, key: str, value: str, names: tuple[str, str], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile per key.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges the
    sketches across tasks, so memory does not grow with the rows of a hot key.
    Each result is an actual value of the column.
    """
    q = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.9], accuracy)
    return (
        valid_trips(fact)
        .groupBy(F.col(key).cast("int").alias(key))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(key, "trips", F.col("_q")[0].alias(names[0]), F.col("_q")[1].alias(names[1]))
    )


def approx_fare_quantiles_by_zone(fact: DataFrame) -> DataFrame:
    return approx_quantiles_by(fact, "pickup_location_id", "total_amount", ("median_revenue", "p90_revenue"))


def approx_duration_quantiles_by_hour(fact: DataFrame) -> DataFrame:
    return approx_quantiles_by(fact, "pickup_hour", "trip_duration_minutes", ("median_minutes", "p90_minutes"))


__all__ = [
    "anomaly_rates_by_zone",
    "approx_duration_quantiles_by_hour",
    "approx_fare_quantiles_by_zone",
    "approx_quantiles_by",
    "borough_flow_matrix",
    "daily_zone_demand",
    "hour_weekday_heatmap",
    "payment_mix_by_zone",
    "revenue_by_date",
]
