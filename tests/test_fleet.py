"""Fleet planning against plain Python, on made-up and on stored trips."""

import datetime as dt
import heapq
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tripstar.operators.clean import clean_trips
from tripstar.operators.fact import conform_fact
from tripstar.plans import fleet
from tripstar.tables import TripTables
from trip_tables import raw_rows

PERIOD = ("2025-01-01 00:00:00", "2025-01-06 00:00:00")


def made_up_trips(count=400):
    """Whole minutes, so that many trips start and end together; some last for days."""
    draw = random.Random(4)
    trips = []
    for _ in range(count):
        first = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=draw.randrange(0, 3 * 1440, 7))
        last = first + dt.timedelta(minutes=7 * draw.choice([1, 2, 3, 10, 300]))
        trips.append((first, last, draw.randrange(4), draw.randrange(4)))
    return trips


def fact_of(spark, trips):
    rows = [
        {"tpep_pickup_datetime": a, "tpep_dropoff_datetime": b, "PULocationID": p, "DOLocationID": d, "fare_amount": 5.0}
        for a, b, p, d in trips
    ]
    rows.append(rows[0] | {"fare_amount": -5.0})  # refunds carry nobody
    return conform_fact(clean_trips(raw_rows(spark, rows), *PERIOD))


def test_taxis_in_use(spark):
    trips = made_up_trips()
    found = {r["trip_date"]: tuple(r)[1:] for r in fleet.taxis_in_use_by_date(fact_of(spark, trips), *PERIOD).collect()}
    assert len(found) == 5
    for date, (peak, at, mean) in found.items():
        midnight = dt.datetime.combine(date, dt.time())
        end = midnight + dt.timedelta(days=1)
        moments = [midnight, *sorted(a for a, *_ in trips if midnight <= a < end)]
        counts = [sum(a <= m < b for a, b, *_ in trips) for m in moments]
        assert (peak, at) == (max(counts), moments[counts.index(max(counts))])
        busy = sum((max(min(b, end) - max(a, midnight), dt.timedelta()) for a, b, *_ in trips), dt.timedelta())
        assert abs(mean - busy / dt.timedelta(days=1)) < 1e-9


def test_smallest_fleet(spark):
    """Against sending each trip the taxi that waits in its zone, if there is one."""
    trips = sorted(made_up_trips())
    starts, waiting, on_the_way = Counter(), Counter(), []
    for first, last, pickup, dropoff in trips:
        while on_the_way and on_the_way[0][0] <= first:
            waiting[heapq.heappop(on_the_way)[1]] += 1
        if waiting[pickup]:
            waiting[pickup] -= 1
        else:
            starts[pickup] += 1
        heapq.heappush(on_the_way, (last, dropoff))
    for _, zone in on_the_way:
        waiting[zone] += 1
    found = {r["location_id"]: r for r in fleet.smallest_fleet(fact_of(spark, trips)).collect()}
    assert {z: r["taxis_at_start"] for z, r in found.items()} == {z: starts[z] for z in range(4)}
    assert {z: r["taxis_at_end"] for z, r in found.items()} == {z: waiting[z] for z in range(4)}


def test_forecast(spark, sf001):
    fact = TripTables(spark, sf001).fact
    args = ("2025-01-01", "2025-01-25")
    rows = fleet.forecast_zone_demand(fact, *args).collect()
    counts, actual = defaultdict(Counter), Counter()
    for r in fact.where("NOT is_negative_transaction").select("pickup_location_id", "pickup_datetime").collect():
        if r[1] < dt.datetime(2025, 1, 25):
            counts[r[0]][r[1].hour] += 1
        else:
            actual[r[0], r[1].replace(minute=0, second=0)] += 1
    assert len(rows) == 168 * len(counts)
    assert all(r["actual_trips"] == actual[r["location_id"], r["hour_start"]] for r in rows)
    plain = [counts[r["location_id"]][r["hour_start"].hour] / 24 for r in rows]
    error = sum((r["predicted_trips"] - r["actual_trips"]) ** 2 for r in rows)
    assert error <= sum((p - r["actual_trips"]) ** 2 for p, r in zip(plain, rows))
    assert abs(sum(r["predicted_trips"] for r in rows) / sum(plain) - 1) < 0.2
    # Later trips do not matter.
    blind = fleet.forecast_zone_demand(fact.where(F.col("pickup_date") < "2025-01-25"), *args)
    found = {(r["location_id"], r["hour_start"]): r["predicted_trips"] for r in rows}
    assert {(r["location_id"], r["hour_start"]): r["predicted_trips"] for r in blind.collect()} == found
