"""Small trip tables for tests, and DuckDB views over the stored ones."""

import duckdb

from tripstar.schemas import RAW_TRIP_SCHEMA

TABLES = ["trip_records", "zone_lookup", "zone_lookup_revision"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def raw_rows(spark, rows):
    """A raw trip DataFrame from dicts; unnamed columns are NULL."""
    names = RAW_TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_TRIP_SCHEMA)
