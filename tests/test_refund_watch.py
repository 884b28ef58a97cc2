"""Refunds reported as they arrive, against a loop over the whole feed."""

import collections
import datetime as dt
import os
import random
import shutil

import pandas as pd
from trip_tables import raw_rows

from tripstar import jobs
from tripstar.streaming import refunds

TRIP = refunds.TRIP[:-1]


def expected_outcomes(files):
    """(trip, fare, charge found) of every refund, from a walk over the rows in order."""
    open_charges, found = collections.Counter(), []
    for table in files:
        for *trip, fare in table[[*TRIP, "fare_amount"]].itertuples(index=False):
            key = (*trip, abs(fare))
            if fare > 0:
                open_charges[key] += 1
            elif fare < 0:
                found.append((*key, open_charges[key] > 0))
                open_charges[key] -= open_charges[key] > 0
    return collections.Counter(found)


def reported(df):
    return collections.Counter(df.toPandas()[[*refunds.TRIP, "charge_found"]].itertuples(index=False, name=None))


def test_both_months(spark, tiny, workdir):
    files = [pd.read_parquet(f"{tiny}/{name}.parquet") for name in ("trip_records", "trip_records_next")]
    found = reported(jobs.stream_refund_watch(spark, tiny, workdir))
    assert found == expected_outcomes(files)
    assert {outcome for *_, outcome in found} == {True, False}


def test_cut_into_batches_with_restarts(spark, workdir):
    """Fares are made up so that few trips have many charges and refunds."""
    draw = random.Random(3)
    noon = dt.datetime(2025, 1, 5, 12)
    rows = [
        {
            "VendorID": 1, "tpep_pickup_datetime": noon + dt.timedelta(days=draw.randrange(2)), "tpep_dropoff_datetime": noon,
            "PULocationID": draw.randrange(2), "DOLocationID": 1,
            "fare_amount": draw.choice([5.0, 5.0, -5.0, -5.0, 7.5, -7.5, 0.0, float("nan"), None]),
        }
        for _ in range(240)
    ]
    source = f"{workdir}/source"
    os.makedirs(source)
    parts = []
    for i in range(6):
        # The fourth file has no trips with a fare.
        part = [r | {"fare_amount": None} if i == 3 else r for r in rows[40 * i : 40 * i + 40]]
        raw_rows(spark, part).coalesce(1).write.parquet(f"{workdir}/part{i}")
        name = next(n for n in os.listdir(f"{workdir}/part{i}") if n.endswith(".parquet"))
        shutil.copy(f"{workdir}/part{i}/{name}", f"{source}/{i}.parquet")
        os.utime(f"{source}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        parts.append(pd.DataFrame(part).astype({"fare_amount": float}))
        if i in (1, 5):
            feed = refunds.charge_stream(spark, source, max_files_per_trigger=1)
            refunds.stream_refund_watch(feed, f"{workdir}/cut", f"{workdir}/cut-progress").awaitTermination()
    assert reported(refunds.refund_watch_result(spark, f"{workdir}/cut")) == expected_outcomes(parts)
    whole = refunds.charge_stream(spark, source)
    refunds.stream_refund_watch(whole, f"{workdir}/whole", f"{workdir}/whole-progress").awaitTermination()
    assert reported(refunds.refund_watch_result(spark, f"{workdir}/whole")) == expected_outcomes(parts)


def test_a_refund_without_a_zone_fits_no_charge(spark):
    columns = "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long, fare double, step int, _file string, _row long"
    noon = dt.datetime(2025, 1, 5, 12)
    rows = [(1, noon, noon, None, 2, 5.0, 1, "a", 0), (1, noon, noon, None, 2, 5.0, -1, "a", 1)]
    found = refunds.refund_outcomes(spark.createDataFrame(rows, columns), spark.createDataFrame([], refunds.CHARGES_SCHEMA))
    assert [r["charge_found"] for r in found.collect()] == [False]
