"""Streaming jobs give the batch results, however the input is split and
however often the job is stopped and restarted."""

import datetime as dt
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.functions.expressions import round2
from tripstar.operators.arrival import late_arrivals, with_arrival_order
from tripstar.operators.clean import clean_trips
from tripstar.plans.measures import valid_trips
from tripstar.sources.trips import normalize_missing, read_trips_raw
from tripstar.streaming import trips as stream
from tripstar.tables import TripTables

from trip_tables import raw_rows

PARTS = 4


@pytest.fixture(scope="module")
def arrivals(sf001, tmp_path_factory):
    """The delivery cut into consecutive files, with increasing file times."""
    folder = tmp_path_factory.mktemp("arrivals")
    table = pq.read_table(f"{sf001}/trip_records.parquet")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(str(path))
    return paths


def _feed(paths, into):
    os.makedirs(into, exist_ok=True)
    for p in paths:
        dest = os.path.join(into, os.path.basename(p))
        shutil.copy2(p, dest)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run_in_two_sessions(spark, arrivals, workdir, start_query):
    """Feed half the files, run to completion, feed the rest, run again."""
    source = f"{workdir}/source"
    _feed(arrivals[:2], source)
    start_query(source).awaitTermination()
    _feed(arrivals[2:], source)
    start_query(source).awaitTermination()


def test_stream_cleaning_survives_restart(spark, sf001, arrivals, workdir):
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"

    def start(source):
        raw = stream.raw_trip_stream(spark, source, max_files_per_trigger=1)
        return stream.stream_clean_trips(raw, out, ckpt)

    _run_in_two_sessions(spark, arrivals, workdir, start)
    # A third run with nothing new must not write anything twice.
    start(f"{workdir}/source").awaitTermination()
    assert _same(spark.read.parquet(out), TripTables(spark, sf001).cleaned)


def test_stream_hourly_demand_counts_late_rows(spark, sf001, arrivals, workdir):
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"

    def start(source):
        raw = stream.raw_trip_stream(spark, source, max_files_per_trigger=1)
        return stream.stream_hourly_demand(raw, out, ckpt)

    _run_in_two_sessions(spark, arrivals, workdir, start)
    got = stream.hourly_demand_result(spark, out)
    fact = valid_trips(TripTables(spark, sf001).fact)
    expected = fact.groupBy(F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count("*").alias("trips"), round2(F.sum("total_amount")).alias("revenue")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "revenue")
    assert _same(got, expected)
    total = jobs.overall_kpis(spark, sf001).first()["total_trips"]
    assert got.agg(F.sum("trips")).first()[0] == total


def test_results_do_not_pile_up(spark, workdir):
    write = stream.whole_results(workdir)
    for batch in range(stream.KEPT_RESULTS + 3):
        write(spark.range(batch + 1), batch)
        assert stream.newest_result(spark, workdir).count() == batch + 1
    assert sum(name.startswith("batch_id=") for name in os.listdir(workdir)) == stream.KEPT_RESULTS


def test_stream_anomaly_monitor_matches_batch(spark, sf001, arrivals, workdir):
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"

    def start(source):
        raw = stream.raw_trip_stream(spark, source, max_files_per_trigger=1)
        return stream.stream_anomaly_monitor(raw, out, ckpt)

    _run_in_two_sessions(spark, arrivals, workdir, start)
    raw = TripTables(spark, sf001).raw
    minutes = F.timestamp_diff("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    expected = raw.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy(
        F.to_date("tpep_pickup_datetime").alias("pickup_date")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("fare_amount") < 0).alias("fare_negative"),
        F.count_if(F.col("trip_distance") == 0).alias("distance_zero"),
        F.count_if(minutes <= 0).alias("duration_not_positive"),
    )
    assert _same(stream.anomaly_monitor_result(spark, out), expected)


def test_stream_late_audit_matches_batch_order(spark, arrivals, workdir):
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"

    def start(source):
        raw = stream.raw_trip_stream(spark, source, max_files_per_trigger=1, arrival=True)
        return stream.stream_late_trip_audit(raw, out, ckpt)

    _run_in_two_sessions(spark, arrivals, workdir, start)
    got = stream.late_trip_audit_result(spark, out).drop("batch_id", "arrival_file")
    raw = normalize_missing(with_arrival_order(read_trips_raw(spark, arrivals)))
    batch = late_arrivals(valid_trips(clean_trips(raw))).drop("arrival_file")
    assert got.count() > 0
    assert _same(got, batch)


def test_late_audit_against_brute_force(spark, tiny):
    """Every reported trip, and only those, arrived after a later hour was seen."""
    late = jobs.late_trip_audit(spark, tiny).select("arrival_row", "minutes_late").toPandas()
    rows = (
        valid_trips(clean_trips(normalize_missing(with_arrival_order(read_trips_raw(spark, f"{tiny}/trip_records.parquet")))))
        .select("_row", "tpep_pickup_datetime")
        .orderBy("_row")
        .toPandas()
    )
    expected, frontier = {}, None
    for row, pickup in zip(rows["_row"], rows["tpep_pickup_datetime"]):
        hour_end = pickup.floor("h") + pd.Timedelta(hours=1)
        if frontier is not None and frontier >= hour_end:
            expected[row] = (frontier - pickup).total_seconds() / 60
        frontier = pickup if frontier is None else max(frontier, pickup)
    got = dict(zip(late["arrival_row"], late["minutes_late"]))
    assert got == pytest.approx(expected)


def test_chunk_size_does_not_change_the_audit(spark, sf001):
    raw = normalize_missing(with_arrival_order(read_trips_raw(spark, f"{sf001}/trip_records.parquet")))
    valid = valid_trips(clean_trips(raw))
    assert _same(late_arrivals(valid, chunk_rows=997), late_arrivals(valid))


@pytest.fixture(scope="module")
def foldered(spark, tmp_path_factory):
    """A delivery whose tables are folders of files: three trips, the last one late, and a refund the month after."""
    folder = str(tmp_path_factory.mktemp("foldered"))

    def deliver(table, pickup, fare):
        trip = {
            "VendorID": 1, "PULocationID": 4, "DOLocationID": 7, "payment_type": 1, "trip_distance": 2.0,
            "passenger_count": 1.0, "fare_amount": fare, "total_amount": fare,
            "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=9),
        }
        raw_rows(spark, [trip]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")

    deliver("trip_records", dt.datetime(2025, 1, 5, 8, 10), 10.0)
    deliver("trip_records", dt.datetime(2025, 1, 5, 10, 5), 11.0)
    deliver("trip_records", dt.datetime(2025, 1, 5, 8, 30), 12.0)
    deliver("trip_records_next", dt.datetime(2025, 1, 5, 8, 10), -10.0)
    return folder


FOLDERED_RESULTS = [
    ("stream_anomaly_monitor", ["pickup_date", "rows"], [(dt.date(2025, 1, 5), 3)]),
    ("stream_clean_trips", ["pickup_hour", "fare_amount"], [(8, 10.0), (8, 12.0), (10, 11.0)]),
    ("stream_hourly_demand", ["window_start", "trips"], [(dt.datetime(2025, 1, 5, 8), 2), (dt.datetime(2025, 1, 5, 10), 1)]),
    ("stream_refund_watch", ["fare", "charge_found"], [(10.0, True)]),
    ("stream_late_trip_audit", ["fare_amount", "minutes_late"], [(12.0, 95.0)]),
]


@pytest.mark.parametrize("job, columns, expected", FOLDERED_RESULTS)
def test_streams_read_tables_that_are_folders(spark, foldered, workdir, job, columns, expected):
    rows = getattr(jobs, job)(spark, foldered, workdir).select(*columns).collect()
    assert sorted(tuple(row) for row in rows) == expected


def test_late_audit_takes_files_of_one_time_by_name(spark, sf001, workdir):
    table = pq.read_table(f"{sf001}/trip_records.parquet")
    folder = f"{workdir}/delivery/trip_records.parquet"
    os.makedirs(folder)
    step = -(-table.num_rows // 20)
    for i in range(20):
        path = f"{folder}/part-{i:02}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    got = jobs.stream_late_trip_audit(spark, f"{workdir}/delivery", workdir).drop("batch_id")
    assert _same(got, jobs.late_trip_audit(spark, f"{workdir}/delivery"))
