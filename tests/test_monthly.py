"""Reports over several monthly files, on small tables and against pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from trip_tables import raw_rows

from tripstar import jobs
from tripstar.functions.expressions import to_measure
from tripstar.plans import monthly

NOON = dt.datetime(2025, 1, 5, 12)


def _trip(**columns):
    """A trip made up for these tests."""
    return {"VendorID": 1, "tpep_pickup_datetime": NOON, "tpep_dropoff_datetime": NOON, "PULocationID": 1, "DOLocationID": 2} | columns


def test_fare_reconciliation(spark):
    rows = [
        _trip(payment_type=1, fare_amount=10.1, extra=0.2, total_amount=10.3),
        _trip(payment_type=1, fare_amount=10.0, tip_amount=2.0, total_amount=15.0),
        _trip(payment_type=1, fare_amount=-5.0, total_amount=-7.5),
        _trip(payment_type=1, fare_amount=None, total_amount=3.0),
        _trip(payment_type=None, fare_amount=1.0, total_amount=1.0),
    ]
    found = {tuple(r) for r in monthly.fare_reconciliation(raw_rows(spark, rows)).collect()}
    assert found == {(1, 1, 4, 1, 2, 3.0, 2.5, 3.0), (1, None, 1, 0, 0, 0.0, 0.0, 0.0)}


def test_fare_reconciliation_near_half_a_cent_and_of_odd_amounts(spark):
    """Trips that doubles settle and those that need decimals give the same as decimals alone."""
    nan = float("nan")
    amounts = [  # vendor, fare, extra, total
        (1, 10.0, 0.0, 10.003999), (2, 10.0, 0.0, 10.004999), (3, 10.0, 0.0, 10.005), (4, -10.0, None, -10.005),
        (5, 2e6, 0.01, 2e6), (6, 5e11, -5e11, 0.01), (7, 10.0, nan, 10.0), (8, nan, 0.0, 0.0), (9, 10.0, 0.0, None),
    ]
    names = ("VendorID", "fare_amount", "extra", "total_amount")
    result = monthly.fare_reconciliation(raw_rows(spark, [dict(zip(names, a, strict=True)) for a in amounts]))
    found = {r["VendorID"]: (r["unchecked_trips"], r["excess"], r["shortfall"]) for r in result.collect()}
    assert found == {
        1: (0, 0, 0), 2: (0, 0, 0), 3: (0, 0.01, 0), 4: (0, 0, 0.01),
        5: (0, 0, 0.01), 6: (0, 0.01, 0), 7: (0, 0, 0), 8: (1, 0, 0), 9: (1, 0, 0),
    }
    too_large = raw_rows(spark, [{"VendorID": 1, "fare_amount": 2e12, "extra": -2e12, "total_amount": 0.0}])
    with pytest.raises(Exception, match="too large for a measure"):
        monthly.fare_reconciliation(too_large).collect()


def test_fare_reconciliation_compares_doubles_before_it_adds_decimals(spark):
    plan = monthly.fare_reconciliation(raw_rows(spark, []))._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.find("< 0.004") < plan.find("as decimal(18,6)")


def test_match_refunds(spark):
    rows = [_trip(fare_amount=f) for f in (5.0, 5.0, -5.0, -6.0, 0.0, None, 7.0)]
    found = {tuple(r)[5:] for r in monthly.match_refunds(raw_rows(spark, rows)).collect()}
    assert found == {(5.0, 2, 1, 1, 0), (6.0, 0, 1, 0, 1)}


def test_refunds_are_all_negative_fares(spark, tiny):
    files = [pd.read_parquet(f"{tiny}/{t}.parquet") for t in ("trip_records", "trip_records_next")]
    refunds = jobs.match_refunds(spark, tiny).toPandas()["refunds"].sum()
    assert refunds == sum((f["fare_amount"] < 0).sum() for f in files)


def test_zone_hour_percentiles(spark, tiny):
    found = jobs.zone_hour_demand_percentiles(spark, tiny).toPandas()
    assert (found.groupby("location_id").size() == 24).all()
    assert found["trips"].sum() == jobs.overall_kpis(spark, tiny).first()["total_trips"]
    fact = jobs.build_fact_trips(spark, tiny).toPandas()
    fact = fact[~fact["is_negative_transaction"]]
    busiest = found.sort_values("trips").iloc[-1]
    of_hour = fact[(fact["pickup_location_id"] == busiest["location_id"]) & (fact["pickup_hour"] == busiest["pickup_hour"])]
    counts = of_hour.groupby("pickup_date").size().tolist()
    counts += [0] * (31 - len(counts))
    assert np.allclose(busiest[["p10", "p50", "p90"]].astype(float), np.quantile(counts, [0.1, 0.5, 0.9]))


def test_compare_months(spark, tiny):
    before = jobs.build_fact_trips(spark, tiny).toPandas()
    found = jobs.compare_months(spark, tiny).toPandas().set_index("location_id")
    before = before[~before["is_negative_transaction"]].groupby("pickup_location_id")["total_amount"]
    assert found["trips_before"].sum() == before.size().sum()
    means = before.apply(lambda amounts: amounts.dropna().astype(float).mean())
    assert np.allclose(found["avg_revenue_before"].reindex(means.index), means, equal_nan=True)
    expected = (found["trips_after"] / 28 / (found["trips_before"] / 31) - 1) * 100
    expected = expected.where(found["trips_before"] > 0)
    assert np.allclose(found["daily_trips_change_pct"].astype(float), expected, equal_nan=True)
    raw = pd.read_parquet(f"{tiny}/trip_records_next.parquet")
    start = raw["tpep_pickup_datetime"]
    kept = raw[(start >= "2025-02-01") & (start < "2025-03-01") & (raw["tpep_dropoff_datetime"] > start) & ~(raw["fare_amount"] < 0)]
    assert found["trips_after"].sum() == len(kept)


def test_too_large_amounts_raise(spark):
    df = raw_rows(spark, [_trip(fare_amount=5e12)])
    with pytest.raises(Exception, match="fare_amount is too large"):
        df.select(to_measure("fare_amount")).collect()


def test_a_job_takes_another_month(spark, tiny):
    january = jobs.cleaning_audit(spark, tiny).collect()
    february = jobs.cleaning_audit(spark, tiny, "2025-02-01 00:00:00", "2025-03-01 00:00:00").collect()
    assert january != february
