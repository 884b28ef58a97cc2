"""Every measure of the grouped reports, worked out by hand on six trips."""

import datetime as dt

import pytest

from tripstar.operators.clean import clean_trips
from tripstar.operators.dimensions import build_dim_payment, zone_name_conflicts
from tripstar.operators.fact import conform_fact
from tripstar.operators.profile import anomaly_rates_by_vendor
from tripstar.plans import insights, reports
from tripstar.schemas import DIM_LOCATION_SCHEMA

from trip_tables import raw_rows

MONDAY, SATURDAY = dt.date(2025, 1, 6), dt.date(2025, 1, 11)


# The trips and zones are made up for the tests. Each trip takes ten minutes.
def trip(day, hour, pu, do, total, distance, passengers, fare=8.0, airport_fee=None):
    start = dt.datetime.combine(day, dt.time(hour))
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + dt.timedelta(minutes=10),
        "passenger_count": passengers,
        "trip_distance": distance,
        "PULocationID": pu,
        "DOLocationID": do,
        "payment_type": 1,
        "fare_amount": fare,
        "tip_amount": 0.0,
        "total_amount": total,
        "Airport_fee": airport_fee,
    }


TRIPS = [
    trip(MONDAY, 9, 1, 2, 10.0, 2.0, 1.0),
    trip(MONDAY, 9, 1, 2, 20.0, 4.0, 2.0, airport_fee=1.75),
    trip(MONDAY, 9, 2, 3, 7.0, 0.0, 0.0, airport_fee=0.0),
    trip(SATURDAY, 10, 1, 1, 30.01, 3.0, 2.0),
    # A refund.
    trip(MONDAY, 9, 1, 2, -10.0, 2.0, 1.0, fare=-8.0),
    # From the year before, with a stopped clock, a negative distance and no passenger count.
    trip(dt.date(2024, 1, 1), 9, 1, 2, 5.0, -1.0, None)
    | {"VendorID": 2, "tpep_dropoff_datetime": dt.datetime(2024, 1, 1, 9)},
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, TRIPS)


@pytest.fixture(scope="module")
def fact(raw):
    return conform_fact(clean_trips(raw))


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "North", "Park", "Core"), (2, "North", "Lake", "Core"), (3, "South", "Park", "Core")]
    return spark.createDataFrame(rows, DIM_LOCATION_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_by_hour(fact):
    # hour, trips, minutes, miles, dollars a mile, miles an hour; trips that moved only.
    assert rows(reports.hourly_efficiency(fact)) == [(9, 2, 10.0, 3.0, 5.0, 18.0), (10, 1, 10.0, 3.0, 10.0, 18.0)]
    assert rows(reports.demand_by_hour(fact)) == [(9, 3, 37.0, 12.33), (10, 1, 30.01, 30.01)]
    assert rows(insights.hour_weekday_heatmap(fact)) == [
        ("Monday", 9, 3, 37.0, 12.33), ("Saturday", 10, 1, 30.01, 30.01)
    ]


def test_by_day(fact):
    assert rows(reports.demand_by_weekday(fact)) == [("Monday", 3, 37.0, 10.0), ("Saturday", 1, 30.01, 10.0)]
    assert rows(reports.weekend_split(fact)) == [("Weekday", 3, 37.0, 12.33, 10.0), ("Weekend", 1, 30.01, 30.01, 10.0)]


def test_by_kind_of_trip(fact):
    assert rows(reports.airport_split(fact)) == [
        ("Airport", 1, 20.0, 20.0, 4.0, 10.0), ("Non-Airport", 3, 47.01, 15.67, 1.67, 10.0)
    ]
    # 50.01 / 2 = 25.005, and half a cent rounds up.
    assert rows(reports.passenger_profile(fact)) == [(1.0, 1, 10.0, 2.0), (2.0, 2, 25.01, 3.5)]
    assert rows(reports.distance_bands(fact)) == [("2-5 miles", 3, 20.0, 6.67), ("Zero", 1, 7.0, None)]


def test_by_place(spark, fact, zones):
    assert rows(insights.borough_flow_matrix(fact, zones)) == [
        ("North", "North", 3, 60.01, 20.0), ("North", "South", 1, 7.0, 7.0)
    ]
    # Zone 2 is missing from this lookup: its trips stay, without names.
    assert rows(insights.daily_zone_demand(fact, zones.where("location_id <> 2"))) == [
        (MONDAY, 1, "North", "Park", 2, 30.0, 15.0),
        (MONDAY, 2, None, None, 1, 7.0, 7.0),
        (SATURDAY, 1, "North", "Park", 1, 30.01, 30.01),
    ]
    assert rows(insights.payment_mix_by_zone(fact, build_dim_payment(spark))) == [
        (1, "Credit Card", 3, 100.0), (2, "Credit Card", 1, 100.0)
    ]
    assert rows(zone_name_conflicts(zones)) == [("Park", [1, 3], ["North", "South"])]


def test_anomalies(raw):
    # trips, refunds, zero distance, zero passengers, share of refunds
    assert rows(insights.anomaly_rates_by_zone(clean_trips(raw))) == [(1, 4, 1, 0, 0, 25.0), (2, 1, 0, 1, 1, 0.0)]
    # rows, negative fare, distance zero and negative, passengers zero and missing, duration, period
    assert rows(anomaly_rates_by_vendor(raw)) == [(1, 5, 1, 1, 0, 1, 0, 0, 0), (2, 1, 0, 0, 1, 0, 1, 1, 1)]


# Three trips whose measures all differ, and a refund that counts nowhere.
#            minutes, total, distance, fare, tip: revenue per mile, tip percentage
# morning         10,    12,        2,   10,   1:                6,             10
# to the airport  20,    40,        5,   20,   6:                8,             30
# evening         30,     8,        0,    8,   0:             none,              0
def timed(hour, minutes, pu, do, payment, tip, **rest):
    start = dt.datetime.combine(MONDAY, dt.time(hour))
    return trip(MONDAY, hour, pu, do, passengers=1.0, **rest) | {
        "tpep_dropoff_datetime": start + dt.timedelta(minutes=minutes), "payment_type": payment, "tip_amount": tip,
    }


DIFFERENT = [
    timed(8, 10, 1, 2, 1, 1.0, total=12.0, distance=2.0, fare=10.0),
    timed(8, 20, 1, 2, 1, 6.0, total=40.0, distance=5.0, fare=20.0, airport_fee=1.75),
    timed(20, 30, 2, 1, 2, 0.0, total=8.0, distance=0.0, fare=8.0),
    timed(8, 10, 1, 2, 1, 0.0, total=-99.0, distance=0.0, fare=-90.0),
]
