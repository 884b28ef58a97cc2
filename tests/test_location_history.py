"""Zone names over time, on made-up deliveries and against a loop over all trips."""

import datetime as dt

import pandas as pd

from tripstar import jobs
from tripstar.plans import location_history as history
from tripstar.tables import TripTables

COLUMNS = "location_id int, borough string, zone string, service_zone string, line_no int"
MAY, JUNE = dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1)
# Made-up deliveries: zone 1 is renamed twice, 2 loses a name, 3 comes late, 4 never changes.
FIRST = [(1, "B", "Old", "S", 1), (2, "B", "Two", "S", 2), (4, None, "Four", None, 3)]
IN_MAY = [(1, "B", "New", "S", 2), (1, "B", "Never", "S", 3), (3, "B", "Three", "S", 4), (4, None, "Four", None, 5)]
IN_JUNE = [(1, "B", "Newer", "S", 2), (2, "B", None, "S", 3), (3, "B", "Three", "S", 4)]
EXPECTED = {
    (1, 1, None, MAY, "B", "Old", "S"), (1, 2, MAY, JUNE, "B", "New", "S"), (1, 3, JUNE, None, "B", "Newer", "S"),
    (2, 1, None, JUNE, "B", "Two", "S"), (2, 2, JUNE, None, "B", None, "S"),
    (3, 1, None, None, "B", "Three", "S"), (4, 1, None, None, None, "Four", None),
}


def test_deliveries_in_any_order(spark, workdir):
    deliveries = [(FIRST, None), (IN_MAY, MAY), (IN_JUNE, JUNE)]
    for name, order in {"forward": [0, 1, 2], "repeated": [0, 1, 2, 1, 0], "backward": [2, 1, 0]}.items():
        root = f"{workdir}/{name}"
        for i in order:
            rows, effective = deliveries[i]
            history.add_delivery(spark.createDataFrame(rows, COLUMNS), root, effective)
        assert {tuple(r) for r in history.location_history(spark, root).collect()} == EXPECTED, name


def test_a_correction_replaces_a_delivery(spark, workdir):
    root = f"{workdir}/corrected"
    history.add_delivery(spark.createDataFrame(FIRST, COLUMNS), root)
    history.add_delivery(spark.createDataFrame([(1, "B", "Typo", "S", 1)], COLUMNS), root, MAY)
    history.add_delivery(spark.createDataFrame([(1, "B", "Old", "S", 1)], COLUMNS), root, MAY)
    assert history.location_history(spark, root).count() == 3


def test_names_at_pickup(spark, workdir):
    root = f"{workdir}/names"
    history.add_delivery(spark.createDataFrame(FIRST, COLUMNS), root)
    history.add_delivery(spark.createDataFrame(IN_MAY, COLUMNS), root, MAY)
    second = dt.timedelta(seconds=1)
    trips = [(1, MAY - second, "Old"), (1, MAY, "New"), (1, None, "Old"), (2, JUNE, "Two"), (9, MAY, None), (None, MAY, None)]
    fact = spark.createDataFrame(trips, "pickup_location_id int, pickup_datetime timestamp_ntz, expected string")
    named = history.with_names_at_pickup(fact, history.location_history(spark, root)).collect()
    assert len(named) == len(trips) and all(r["pickup_zone"] == r["expected"] for r in named)


def test_trips_of_every_version(spark, tiny, workdir):
    for _ in range(2):
        found = jobs.location_history(spark, tiny, f"{workdir}/history").toPandas()
        fact = TripTables(spark, tiny).fact.where("NOT is_negative_transaction")
        fact = fact.select("pickup_location_id", "pickup_datetime").toPandas()
        assert found["trips"].sum() == len(fact) and found["version"].max() == 2
        for r in found.itertuples():
            here = fact[fact["pickup_location_id"] == r.location_id]["pickup_datetime"]
            after = here >= r.valid_from if pd.notna(r.valid_from) else here.notna()
            before = here < r.valid_to if pd.notna(r.valid_to) else here.notna()
            assert r.trips == (after & before).sum()
