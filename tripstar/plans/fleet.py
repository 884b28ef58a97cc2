"""Planning the fleet: taxis in use at once, the fewest that suffice, and next week's demand.

Counting taxis means running totals over time. They are taken in two levels: changes are
first added up per moment, then within each date, and what earlier dates leave behind is
carried over. So no task sorts more than the distinct seconds of one date, however many
trips there are.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.functions.expressions import ntz
from tripstar.plans.joins import sized_broadcast
from tripstar.plans.measures import valid_trips

FORECAST_FROM = "2025-01-25 00:00:00"
FORECAST_HOURS = 168
# Trips that a weekday's hour must bring before its own pattern counts as much as the usual one.
PATTERN_TRIPS = 50
_DAY_SECONDS = 86_400


def running_totals(changes: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, date, moment, change, total): the sum of changes up to and with each moment, per key."""
    moments = changes.groupBy(*keys, F.to_date("moment").alias("date"), "moment").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    dates = moments.groupBy(*keys, "date").agg(F.sum("change").alias("of_date")).select(
        *keys, "date", F.coalesce(F.sum("of_date").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy(*keys, "date").orderBy("moment")
    running = moments.withColumn("within", F.sum("change").over(within))
    if not keys:  # a row per date: few enough to send everywhere
        dates = sized_broadcast(dates)
    return running.join(dates, [*keys, "date"]).select(
        *keys, "date", "moment", "change", (F.col("before") + F.col("within")).alias("total")
    )


def _dates(spark: SparkSession, start, end) -> DataFrame:
    """The dates from ``start`` up to ``end``."""
    last = F.to_date(ntz(end) - F.expr("INTERVAL 1 MICROSECOND"))
    return spark.range(1).select(F.explode(F.sequence(F.to_date(ntz(start)), last)).alias("trip_date"))


def taxis_in_use_by_date(fact: DataFrame, start, end) -> DataFrame:
    """Trips in progress at once, at the peak and on average, for every date of the period.

    A trip is in progress from its pickup up to its dropoff, on every date it touches.
    """
    trips = valid_trips(fact).where("dropoff_datetime IS NOT NULL")
    dates = _dates(fact.sparkSession, start, end)
    changes = (
        trips.select(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change"))
        .unionByName(trips.select(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))
        # Every date has its midnight, when trips of the day before may go on.
        .unionByName(dates.select(F.col("trip_date").cast("timestamp_ntz").alias("moment"), F.lit(0).alias("change")))
    )
    midnight = F.col("date").cast("timestamp_ntz")
    second = F.timestamp_diff("MICROSECOND", midnight, F.col("moment")) / 1e6
    # What a moment changes lasts until the end of its date.
    lasting = F.sum(F.when(second > 0, F.col("change") * (_DAY_SECONDS - second)).otherwise(F.col("total") * _DAY_SECONDS))
    daily = running_totals(changes, []).groupBy(F.col("date").alias("trip_date")).agg(
        F.max("total").alias("peak_trips"),
        F.max_by("moment", F.struct("total", -second)).alias("peak_at"),
        (lasting / _DAY_SECONDS).alias("mean_trips"),
    )
    return dates.join(daily, "trip_date").select("trip_date", "peak_trips", "peak_at", "mean_trips")


def smallest_fleet(fact: DataFrame) -> DataFrame:
    """The fewest taxis that carry all trips without driving empty between zones, by zone.

    After a dropoff a taxi waits in its zone for any later pickup there. A zone needs a
    fresh taxi whenever more trips have started there than ended, so its start fleet is the
    greatest such surplus; a dropoff serves a pickup of the same moment.
    """
    trips = valid_trips(fact).where("dropoff_datetime IS NOT NULL")

    def changes(kind: str, change: int) -> DataFrame:
        return trips.select(
            F.col(f"{kind}_location_id").alias("location_id"), F.col(f"{kind}_datetime").alias("moment"),
            F.lit(change).alias("change"), F.lit(int(change > 0)).alias("pickups"),
        ).where("location_id IS NOT NULL")

    both = changes("pickup", 1).unionByName(changes("dropoff", -1))
    ends = both.groupBy("location_id").agg(F.sum("pickups").alias("pickups"), F.sum(1 - F.col("pickups")).alias("dropoffs"))
    needed = running_totals(both, ["location_id"]).groupBy("location_id").agg(
        F.greatest(F.max("total"), F.lit(0)).alias("taxis_at_start")
    )
    return ends.join(needed, "location_id").select(
        "location_id", "pickups", "dropoffs", "taxis_at_start",
        (F.col("dropoffs") - F.col("pickups") + F.col("taxis_at_start")).alias("taxis_at_end"),
    )


def _hours_between(first: _dt.datetime, last: _dt.datetime) -> Counter:
    """How often each (weekday, hour) comes between two moments."""
    hours = int((last - first) / _dt.timedelta(hours=1))
    return Counter((t.weekday(), t.hour) for t in (first + _dt.timedelta(hours=i) for i in range(hours)))


def forecast_zone_demand(fact: DataFrame, start, moment=FORECAST_FROM, hours: int = FORECAST_HOURS) -> DataFrame:
    """Expected and actual pickups per zone for every hour from ``moment`` on.

    Learned from trips between ``start`` and ``moment``: a zone's mean for the hour of day,
    times how the whole city's weekday differs from its usual day at that hour. That factor
    stays near 1 where it rests on few trips. A row for each zone with an earlier trip.
    """
    spark = fact.sparkSession
    first, last = (_dt.datetime.fromisoformat(str(x)) for x in (start, moment))
    weekday, hour = F.weekday("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour")
    trips = valid_trips(fact).select(F.col("pickup_location_id").alias("location_id"), "pickup_datetime", weekday, hour)
    earlier = trips.where((F.col("pickup_datetime") >= ntz(start)) & (F.col("pickup_datetime") < ntz(moment)))
    seen = _hours_between(first, last)
    calendar = spark.createDataFrame(
        [(w, h, seen[w, h], sum(seen[d, h] for d in range(7))) for w in range(7) for h in range(24)],
        "weekday int, hour int, times int, all_times int",
    )
    by_hour = Window.partitionBy("hour")
    city = calendar.join(earlier.groupBy("weekday", "hour").agg(F.count("*").alias("n")), ["weekday", "hour"], "left").fillna(0, ["n"])
    usual = F.sum("n").over(by_hour) * F.col("times") / F.greatest("all_times", F.lit(1))
    patterns = city.select(
        "weekday", "hour", "all_times", ((F.col("n") + PATTERN_TRIPS) / (usual + PATTERN_TRIPS)).alias("factor")
    )
    zones = earlier.groupBy("location_id", "hour").agg(F.count("*").alias("n"))
    steps = F.sequence(ntz(moment), ntz(last + _dt.timedelta(hours=hours - 1)), F.expr("INTERVAL 1 HOUR"))
    ahead = earlier.select("location_id").distinct().withColumn("hour_start", F.explode(steps))
    end = ntz(last + _dt.timedelta(hours=hours))
    actual = (
        trips.where((F.col("pickup_datetime") >= ntz(moment)) & (F.col("pickup_datetime") < end))
        .groupBy("location_id", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count("*").alias("actual_trips"))
    )
    expected: Column = F.coalesce(F.col("n") / F.greatest("all_times", F.lit(1)) * F.col("factor"), F.lit(0.0))
    return (
        ahead.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
        .join(F.broadcast(patterns), ["weekday", "hour"])  # 168 rows
        .join(zones, ["location_id", "hour"], "left")
        .join(actual, ["location_id", "hour_start"], "left")
        .select("location_id", "hour_start", expected.alias("predicted_trips"), F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"))
    )
