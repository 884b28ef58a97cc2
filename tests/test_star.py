"""Loading the star: ids, re-runs, insert-only dimensions, validation failures."""

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.operators.dimensions import build_dim_location_delivery, location_changes, merge_dim_location
from tripstar.operators.fact import MissingColumnsError, assign_trip_ids, require_columns, with_positions
from tripstar.operators.clean import clean_trips
from tripstar.schemas import DIM_LOCATION_SCHEMA, FACT_SCHEMA
from tripstar.tables import TripTables


def test_trip_ids_are_dense_however_files_are_split(spark, sf001, workdir):
    with_positions(TripTables(spark, sf001).fact.repartition(5)).write.parquet(f"{workdir}/staged")
    numbered = []
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (default, "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            fact = assign_trip_ids(spark.read.parquet(f"{workdir}/staged"))
            numbered.append(fact.select("trip_id", "pickup_datetime", "total_amount").toPandas())
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    first, second = (n.sort_values("trip_id", ignore_index=True) for n in numbered)
    assert first["trip_id"].tolist() == list(range(1, len(first) + 1))
    assert first.equals(second)
    assert [(f.name, f.dataType) for f in fact.schema.fields] == [(f.name, f.dataType) for f in FACT_SCHEMA.fields]


def test_fact_schema_and_renames(spark, tiny):
    fact = jobs.build_fact_trips(spark, tiny)
    assert [f.name for f in fact.schema.fields] == FACT_SCHEMA.fieldNames()
    assert [f.dataType for f in fact.schema.fields] == [f.dataType for f in FACT_SCHEMA.fields]


def test_required_columns_are_named(spark, tiny):
    cleaned = TripTables(spark, tiny).cleaned.drop("Airport_fee", "pickup_hour")
    with pytest.raises(MissingColumnsError, match="pickup_hour, Airport_fee"):
        require_columns(cleaned)


def test_merge_keeps_stored_rows_and_first_new_line(spark):
    stored = spark.createDataFrame([(1, "A", "One", "Core Zone")], DIM_LOCATION_SCHEMA)
    delivery = spark.createDataFrame(
        [(1, "A", "Renamed", "Core Zone", 2), (9, "B", "Nine", "N/A", 4), (9, "B", "Nine later", "x", 3)],
        "LocationID int, Borough string, Zone string, service_zone string, line_no int",
    )
    incoming = build_dim_location_delivery(delivery)
    merged = merge_dim_location(stored, incoming)
    assert sorted(merged.collect()) == [(1, "A", "One", "Core Zone"), (9, "B", "Nine later", "x")]
    again = merge_dim_location(merged, incoming)
    assert sorted(again.collect()) == sorted(merged.collect())
    changes = location_changes(stored, incoming).collect()
    assert [(r["location_id"], r["column_name"], r["stored_value"], r["incoming_value"]) for r in changes] == [
        (1, "zone", "One", "Renamed")
    ]


def test_validation_reports_every_rule(spark, tiny):
    report = jobs.validate_star_schema(spark, tiny).collect()
    rules = {(r["rule"], r["table_name"], r["column_name"]) for r in report}
    assert len(rules) == len(report) == 32
    assert ("fk_missing", "fact_trips", "payment_type_id") in rules
    assert ("pk_duplicate", "fact_trips", None) in rules
    assert sum(r["violations"] for r in report) == 0


def test_dashboard_views_are_queryable_by_name(spark, tiny, workdir):
    counts = dict(jobs.publish_dashboard_views(spark, tiny, root=workdir).collect())
    assert set(counts) == {
        "dashboard_kpis",
        "dashboard_hourly",
        "dashboard_zones",
        "dashboard_payment",
        "dashboard_airport",
        "dashboard_corridors",
    }
    assert spark.sql("SELECT SUM(trips) FROM dashboard_hourly").first()[0] == spark.sql(
        "SELECT total_trips FROM dashboard_kpis"
    ).first()[0]


def test_reports_over_the_published_star_match_raw(spark, tiny, workdir):
    from tripstar.__main__ import STAR_REPORTS, star_report

    jobs.load_star_schema(spark, tiny, root=workdir)
    for name in STAR_REPORTS:
        from_star = star_report(spark, name, workdir)
        from_raw = getattr(jobs, name)(spark, tiny)
        assert from_star.columns == from_raw.columns, name
        assert sorted(map(repr, from_star.collect())) == sorted(map(repr, from_raw.collect())), name


def test_a_period_without_trips_loads_no_facts(spark, tiny, workdir):
    counts = dict(jobs.load_star_schema(spark, tiny, workdir, "2031-01-01", "2031-02-01").collect())
    assert (counts["fact_trips"], counts["dim_datetime"], counts["dim_payment"]) == (0, 0, 7)
