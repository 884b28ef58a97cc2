"""The raw inputs of one delivery folder and the tables derived from them.

A delivery folder holds ``trip_records.parquet`` (raw trips),
``zone_lookup.parquet`` (the zone lookup as delivered CSV text) and
``zone_lookup_revision.parquet`` (a later lookup delivery with line numbers).
Everything here is lazy: nothing is read until a job asks for a result, and
Catalyst prunes every derived table down to the columns that result needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.clean import DEFAULT_END, DEFAULT_START, clean_trips
from tripstar.operators.dimensions import (
    build_dim_datetime,
    build_dim_location,
    build_dim_location_delivery,
    build_dim_payment,
    merge_dim_location,
)
from tripstar.operators.fact import conform_fact
from tripstar.sources.trips import read_trips, read_trips_raw
from tripstar.sources.zones import read_zone_lookup_csv, read_zone_lookup_table

TRIPS = "trip_records"
ZONES = "zone_lookup"
ZONE_REVISION = "zone_lookup_revision"
LOOKUP_CSV_SETTING = "spark.tripstar.lookup.csv"


class TripTables:
    """Lazily derived tables for one delivery folder and cleaning period."""

    def __init__(self, spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.start = start
        self.end = end

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def raw(self) -> DataFrame:
        """Raw trips, declared schema, NaN as NULL."""
        return read_trips(self.spark, self.path(TRIPS))

    @cached_property
    def raw_as_delivered(self) -> DataFrame:
        """Raw trips, declared schema, NaN kept."""
        return read_trips_raw(self.spark, self.path(TRIPS))

    @cached_property
    def cleaned(self) -> DataFrame:
        return clean_trips(self.raw, self.start, self.end)

    @cached_property
    def fact(self) -> DataFrame:
        """Fact columns without ids; reports never read the id."""
        return conform_fact(self.cleaned)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup with missing-value tokens as NULL.

        The session setting ``spark.tripstar.lookup.csv`` may name a CSV file to
        read instead of the folder's table.
        """
        csv = self.spark.conf.get(LOOKUP_CSV_SETTING, None)
        if csv:
            return read_zone_lookup_csv(self.spark, csv)
        return read_zone_lookup_table(self.spark, self.path(ZONES))

    @cached_property
    def zone_revision(self) -> DataFrame:
        """The later lookup delivery, tokens as NULL, dimension column names."""
        return build_dim_location_delivery(self.spark.read.parquet(self.path(ZONE_REVISION)))

    @cached_property
    def stored_locations(self) -> DataFrame:
        return build_dim_location(self.zones)

    @cached_property
    def dim_location(self) -> DataFrame:
        """Location dimension after merging the later delivery, insert-only."""
        return merge_dim_location(self.stored_locations, self.zone_revision)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return build_dim_payment(self.spark)

    @cached_property
    def dim_datetime(self) -> DataFrame:
        return build_dim_datetime(self.cleaned)

