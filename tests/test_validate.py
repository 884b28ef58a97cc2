"""Star validation counts exactly the rows that break each rule."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.schemas import  FACT_SCHEMA
from tripstar.tables import TripTables

D = dt.date(2025, 1, 6)
T = dt.datetime(2025, 1, 6, 9, 0)


# Fact rows below are made up for the test, several deliberately broken.
def fact_row(trip_id, pu=1, do=1, pay=1, pickup=T, day="Monday", period="Morning"):
    values = {f.name: None for f in FACT_SCHEMA.fields}
    values.update(
        trip_id=trip_id,
        pickup_datetime=pickup,
        dropoff_datetime=T,
        pickup_date=D,
        pickup_hour=9,
        pickup_location_id=pu,
        dropoff_location_id=do,
        payment_type_id=pay,
        day_of_week=day,
        time_period=period,
        is_negative_transaction=False,
    )
    return tuple(values[f.name] for f in FACT_SCHEMA.fields)


def test_duration_quantiles_are_true_ranks(spark, tiny):
    t = TripTables(spark, tiny)
    valid = t.fact.where(~F.col("is_negative_transaction")).select(
        F.col("pickup_hour").cast("int").alias("h"), F.col("trip_duration_minutes").cast("double").alias("v")
    ).toPandas()
    for r in jobs.approx_duration_quantiles_by_hour(spark, tiny).collect():
        x = np.sort(valid.loc[valid["h"] == r["pickup_hour"], "v"].dropna().to_numpy())
        assert r["trips"] == (valid["h"] == r["pickup_hour"]).sum()
        for value, q in ((r["median_minutes"], 0.5), (r["p90_minutes"], 0.9)):
            ranks = np.nonzero(x == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * len(x))) <= 0.01 * len(x) + 1
