"""Reports that read several monthly files as delivered, or compare a month's days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import to_measure

# What a trip's total should add up to.
CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]
# Doubles that add up to less than this many dollars in size are off by far less than a tenth
# of a cent, even after each is rounded to a millionth.
ROUGH_LIMIT = 1e6


def fare_reconciliation(trips: DataFrame) -> DataFrame:
    """How far totals differ from the sum of their charges, per vendor and payment type.

    A missing charge counts 0; a trip without a fare or a total is not checked.
    Amounts are added as decimals, so differences are exact to the cent. That is slow and
    left out where doubles already show that a trip's difference rounds to 0.
    """
    charges = sum((F.coalesce(to_measure(c), F.lit(0).cast("decimal(18,6)")) for c in CHARGES[1:]), to_measure(CHARGES[0]))
    exact = F.round(to_measure("total_amount") - charges, 2)

    others = [F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGES[1:]]
    rough = F.col("total_amount") - sum(others, F.col(CHARGES[0]))
    size = sum(map(F.abs, others), F.abs(CHARGES[0]))
    difference = F.when((F.abs(rough) < 0.004) & (size < ROUGH_LIMIT), F.lit(0).cast("decimal(2,2)")).otherwise(exact)

    def total(amount: Column) -> Column:
        return F.coalesce(amount, F.lit(0)).cast("double")

    return (
        trips.withColumn("difference", difference)
        .groupBy("VendorID", "payment_type")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("difference").isNull()).alias("unchecked_trips"),
            F.count_if(F.col("difference") != 0).alias("mismatched_trips"),
            total(F.sum(F.when(F.col("difference") > 0, F.col("difference")))).alias("excess"),
            total(F.sum(F.when(F.col("difference") < 0, -F.col("difference")))).alias("shortfall"),
            total(F.max(F.abs("difference"))).alias("largest_difference"),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Charges and refunds of the same trip and amount, and how many cancel out.

    Each refund reverses at most one charge, whichever file or order they come in.
    Counts are enough for that, so no rows are paired.
    """
    trip = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]
    return (
        trips.where("fare_amount != 0")
        .groupBy(*trip, F.abs("fare_amount").alias("fare"))
        .agg(F.count_if(F.col("fare_amount") > 0).alias("charges"), F.count_if(F.col("fare_amount") < 0).alias("refunds"))
        .where("refunds > 0")
        .withColumn("reversed", F.least("charges", "refunds"))
        .withColumn("unmatched_refunds", F.col("refunds") - F.col("reversed"))
    )


def period_days(start, end) -> int:
    """The dates from ``start`` up to ``end``, also those touched only in part."""
    first, end = (_dt.datetime.fromisoformat(str(x)) for x in (start, end))
    return max(1, ((end - _dt.timedelta(microseconds=1)).date() - first.date()).days + 1)


def compare_months(before: DataFrame, after: DataFrame, days_before: int, days_after: int) -> DataFrame:
    """Valid trips and mean revenue per pickup zone in two periods, and the change in trips a day.

    The change is in percent, and NULL for a zone without trips in the first period.
    """

    def per_zone(fact: DataFrame, period: str) -> DataFrame:
        return fact.where(~F.col("is_negative_transaction")).select("pickup_location_id", "total_amount", F.lit(period).alias("period"))

    def of(period: str, value: Column) -> Column:
        return F.when(F.col("period") == period, value)

    def mean(period: str) -> Column:
        revenue = of(period, F.col("total_amount"))
        return F.try_divide(F.sum(revenue).cast("double"), F.count(revenue)).alias(f"avg_revenue_{period}")

    daily_before, daily_after = F.col("trips_before") / days_before, F.col("trips_after") / days_after
    return (
        per_zone(before, "before").unionByName(per_zone(after, "after"))
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(*[F.count(of(p, F.lit(1))).alias(f"trips_{p}") for p in ("before", "after")], mean("before"), mean("after"))
        .select(
            "location_id", "trips_before", "trips_after",
            ((F.try_divide(daily_after, daily_before) - 1) * 100).alias("daily_trips_change_pct"),
            "avg_revenue_before", "avg_revenue_after",
        )
    )


def stored_months(fact: DataFrame, dim_datetime: DataFrame) -> DataFrame:
    """Per calendar month with facts: trips, dates in the calendar, first and last pickup, revenue."""
    month = F.trunc("pickup_date", "month").alias("month_start")
    valid = F.when(~F.col("is_negative_transaction"), F.col("total_amount"))
    months = fact.groupBy(month).agg(
        F.count("*").alias("trips"),
        F.min("pickup_datetime").alias("first_trip"),
        F.max("pickup_datetime").alias("last_trip"),
        F.sum(valid).cast("double").alias("revenue"),
    )
    days = dim_datetime.groupBy(F.trunc("date_id", "month").alias("month_start")).agg(F.count("*").alias("days"))
    return months.join(days, "month_start", "left").select(
        "month_start", "trips", F.coalesce("days", F.lit(0)).alias("days"), "first_trip", "last_trip", "revenue"
    )


def zone_hour_demand_percentiles(fact: DataFrame, start, end) -> DataFrame:
    """Valid trips a day per pickup zone and hour: 10th, 50th and 90th percentile.

    Days without trips count 0. Percentiles interpolate between neighbours, as the
    values of one hour are few: one per day of the period.
    """
    days = period_days(start, end)
    daily = (
        fact.where(~F.col("is_negative_transaction"))
        .groupBy(F.col("pickup_location_id").alias("location_id"), F.col("pickup_hour").cast("int").alias("pickup_hour"), "pickup_date")
        .agg(F.count("*").alias("n"))
    )
    hours = daily.groupBy("location_id", "pickup_hour").agg(F.sum("n").alias("trips"), F.collect_list("n").alias("counts"))
    zones = hours.select("location_id").distinct()
    every = zones.withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    none = F.array().cast("array<bigint>")
    counts = F.coalesce("counts", none)
    padded = F.array_sort(F.concat(counts, F.array_repeat(F.lit(0).cast("bigint"), F.lit(days) - F.size(counts))))

    def percentile(q: float) -> Column:
        at = q * (days - 1)
        low = int(at + 1e-9)
        below, above = F.col("counts")[low], F.col("counts")[min(low + 1, days - 1)]
        return (below + (above - below) * F.lit(max(at - low, 0.0))).cast("double")

    zone = Window.partitionBy("location_id")
    return (
        every.join(hours, ["location_id", "pickup_hour"], "left")
        .select("location_id", "pickup_hour", F.coalesce("trips", F.lit(0)).alias("trips"), padded.alias("counts"))
        .select(
            "location_id", "pickup_hour", "trips",
            percentile(0.1).alias("p10"), percentile(0.5).alias("p50"), percentile(0.9).alias("p90"),
            (F.col("trips") == F.max("trips").over(zone)).alias("is_busiest"),
            (F.col("trips") == F.min("trips").over(zone)).alias("is_quietest"),
        )
    )
