"""Cleaning on hand-written rows whose expected values are worked out by hand."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tripstar.operators.clean import REMOVAL_REASONS, audit_counts, clean_trips, removed_by_reason
from tripstar.functions.expressions import distance_band, to_measure
from tripstar.schemas import CLEANED_COLUMNS
from tripstar.sources.trips import normalize_missing

from trip_tables import raw_rows


def _row(n, pickup, secs, distance, fare, tip, total, passengers):
    start = None if pickup is None else dt.datetime.fromisoformat(pickup)
    stop = None if start is None or secs is None else start + dt.timedelta(seconds=secs)
    return {
        "VendorID": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": stop,
        "passenger_count": passengers,
        "trip_distance": distance,
        "RatecodeID": float(n),
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
    }


# Made-up trips for the test: number, pickup, seconds to dropoff, distance,
# fare, tip, total, passengers.
EDGE_ROWS = [
    (1, "2025-01-01 00:00:00", 900, 3.0, 10.0, 2.0, 15.0, 1.0),
    (2, "2024-12-31 23:59:59", 900, 3.0, 10.0, 2.0, 15.0, 1.0),
    (3, "2025-02-01 00:00:00", 900, 3.0, 10.0, 2.0, 15.0, 1.0),
    (4, "2025-01-31 23:59:45", 30, 2.0, 8.0, 2.0, 10.0, 1.0),
    (5, "2025-01-02 10:00:00", 0, 3.0, 10.0, 2.0, 15.0, 1.0),
    (6, "2025-01-02 10:00:00", -60, 3.0, 10.0, 2.0, 15.0, 1.0),
    (7, "2025-01-04 06:00:00", 1800, 5.0, -10.0, 0.0, -15.0, 2.0),
    (8, "2025-01-05 12:00:00", 600, 0.0, 0.0, 1.0, 4.0, 0.0),
    (9, "2025-01-06 17:00:00", 3600, -1.0, 10.0, 0.0, 12.0, 1.0),
    (10, "2025-01-07 21:00:00", 600, None, None, 0.0, None, None),
    (11, "2025-01-08 05:59:59", None, 10.0, 20.0, 5.0, 30.0, 1.0),
    (12, None, 900, 3.0, 10.0, 2.0, 15.0, 1.0),
    (13, "2025-01-09 20:59:59", 1800, 20.0, 10.0, 0.0, -5.0, 1.0),
]

# Number -> (flags set, minutes, day, period, revenue/mile, tip %, mph, band).
EXPECTED = {
    1: (set(), 15.0, "Wednesday", "Night", 5.0, 20.0, 12.0, "2-5 miles"),
    4: (set(), 0.5, "Friday", "Late Night", 5.0, 25.0, 240.0, "2-5 miles"),
    7: ({"neg"}, 30.0, "Saturday", "Morning", -3.0, None, 10.0, "5-10 miles"),
    8: ({"zero_dist", "zero_pass"}, 10.0, "Sunday", "Afternoon", None, None, 0.0, "Zero"),
    9: (set(), 60.0, "Monday", "Evening", None, 0.0, -1.0, "<2 miles"),
    10: (set(), 10.0, "Tuesday", "Late Night", None, None, None, "20+ miles"),
    11: (set(), None, "Wednesday", "Night", 3.0, 25.0, None, "10-20 miles"),
    13: (set(), 30.0, "Thursday", "Evening", -0.25, 0.0, 40.0, "20+ miles"),
}


@pytest.fixture()
def edge_raw(spark):
    return raw_rows(spark, [_row(*r) for r in EDGE_ROWS])


def test_kept_rows_and_features(edge_raw):
    cleaned = clean_trips(edge_raw).withColumn("band", distance_band("trip_distance"))
    assert cleaned.columns[: len(CLEANED_COLUMNS)] == CLEANED_COLUMNS
    got = {int(r["RatecodeID"]): r for r in cleaned.collect()}
    assert sorted(got) == sorted(EXPECTED)
    for n, (flags, minutes, day, period, rpm, tip, mph, band) in EXPECTED.items():
        r = got[n]
        assert r["is_negative_transaction"] == ("neg" in flags)
        assert r["is_zero_distance"] == ("zero_dist" in flags)
        assert r["is_zero_passenger"] == ("zero_pass" in flags)
        assert r["is_invalid_duration"] is False
        if minutes is None:
            assert r["trip_duration_minutes"] is None
        else:
            assert r["trip_duration_minutes"] == pytest.approx(minutes)
        assert r["day_of_week"] == day
        assert r["time_period"] == period
        for value, expected in ((r["revenue_per_mile"], rpm), (r["tip_percentage"], tip), (r["average_speed_mph"], mph)):
            assert (value is None) if expected is None else value == pytest.approx(expected)
        assert r["band"] == band
    assert got[1]["pickup_hour"] == 0 and got[4]["pickup_date"] == dt.date(2025, 1, 31)
    assert got[7]["is_weekend"] and got[8]["is_weekend"] and not got[9]["is_weekend"]


def test_audit_and_reasons_reconcile(edge_raw):
    audit = audit_counts(edge_raw).first()
    assert (audit["original_rows"], audit["cleaned_rows"], audit["removed_rows"]) == (13, 8, 5)
    reasons = {r["reason"]: r["removed_rows"] for r in removed_by_reason(edge_raw).collect()}
    assert list(reasons) == REMOVAL_REASONS
    assert reasons == {"missing_pickup": 1, "before_period": 1, "after_period": 1, "duration_not_positive": 2}


def test_period_is_a_parameter(edge_raw):
    kept = clean_trips(edge_raw, "2025-01-05 00:00:00", "2025-01-08 00:00:00")
    assert sorted(int(r["RatecodeID"]) for r in kept.collect()) == [8, 9, 10]


def test_nan_is_missing(spark):
    # Same trip twice: once with NULL measures, once with NaN in their place.
    base = _row(1, "2025-01-03 08:00:00", 600, None, None, 1.0, None, None)
    nan = dict(base, trip_distance=float("nan"), fare_amount=float("nan"), passenger_count=float("nan"))
    raw = normalize_missing(raw_rows(spark, [base, nan]))
    rows = clean_trips(raw).select(
        "trip_distance", "is_zero_distance", "is_negative_transaction", "is_zero_passenger", "revenue_per_mile"
    ).collect()
    assert rows[0] == rows[1]
    assert rows[0]["trip_distance"] is None and rows[0]["is_zero_distance"] is False


def test_repeats_are_kept(spark):
    row = _row(1, "2025-01-03 08:00:00", 600, 1.0, 5.0, 1.0, 7.0, 1.0)
    assert clean_trips(raw_rows(spark, [row, row, row])).count() == 3


def test_cleaning_never_shuffles(spark, edge_raw):
    plan = clean_trips(edge_raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_durations_ignore_the_session_time_zone(spark):
    # 01:30 to 03:30 on the night New York clocks jump forward: still two hours.
    row = _row(1, "2025-03-09 01:30:00", 7200, 4.0, 10.0, 1.0, 12.0, 1.0)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = clean_trips(raw_rows(spark, [row]), "2025-03-01 00:00:00", "2025-04-01 00:00:00").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r["trip_duration_minutes"] == 120.0
    assert r["average_speed_mph"] == 2.0


def test_measures_are_exact_also_halfway_between_two_millionths(spark):
    amounts = [0.0, 0.1, 1.005, -52.45, 0.0000005, -0.0000015, 2.5000005, -2.5000025, 1 / 3]
    amounts += [999999.9999995, 1e6, 123456789.1234565, 5e-324]
    rows = spark.createDataFrame([(a,) for a in [*amounts, float("nan"), None]], "amount double")
    measures = [r[0] for r in rows.select(to_measure("amount")).collect()]
    exact = [Decimal(repr(a)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for a in amounts]
    assert measures == [*exact, None, None]
