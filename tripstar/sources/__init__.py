"""Readers for raw inputs and writers for extracts, tables and databases."""

from tripstar.sources.trips import normalize_missing, read_trips, read_trips_raw
from tripstar.sources.zones import (
    null_tokens,
    read_zone_lookup_csv,
    read_zone_lookup_table,
    zone_lookup,
)

__all__ = [
    "normalize_missing",
    "null_tokens",
    "read_trips",
    "read_trips_raw",
    "read_zone_lookup_csv",
    "read_zone_lookup_table",
    "zone_lookup",
]
