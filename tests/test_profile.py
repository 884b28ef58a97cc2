"""Profiles checked against brute-force computations in pandas and numpy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.operators.profile import describe
from tripstar.schemas import RAW_TRIP_COLUMNS
from tripstar.tables import TripTables


@pytest.fixture(scope="module")
def frame(tiny):
    df = pd.read_parquet(f"{tiny}/trip_records.parquet")
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        df[c] = (df[c] - pd.Timestamp("1970-01-01")).dt.total_seconds()
    return df


def _numeric_columns():
    return [c for c in RAW_TRIP_COLUMNS if c != "store_and_fwd_flag"]


def test_exact_describe_matches_numpy(spark, tiny, frame):
    got = {r["column_name"]: r for r in jobs.profile_describe(spark, tiny).collect()}
    assert list(got) == _numeric_columns()
    for c in _numeric_columns():
        x = frame[c].astype("float64").dropna().to_numpy()
        r = got[c]
        assert r["count"] == len(x)
        assert r["mean"] == pytest.approx(x.mean(), rel=1e-12)
        assert r["min"] == x.min() and r["max"] == x.max()
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert r[name] == pytest.approx(np.quantile(x, q), rel=1e-12, abs=1e-9)
        if c.startswith("tpep_"):
            assert r["std"] is None
        else:
            assert r["std"] == pytest.approx(x.std(ddof=1), rel=1e-9)


def _rank_ok(values, v, q, n):
    """Some 1-based rank r of v among the sorted values has |r - q n| <= 0.01 n + 1."""
    ranks = np.nonzero(values == v)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_describe_ranks(spark, tiny, frame):
    got = {r["column_name"]: r for r in jobs.approx_profile_describe(spark, tiny).collect()}
    for c in _numeric_columns():
        x = np.sort(frame[c].astype("float64").dropna().to_numpy())
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(x, got[c][name], q, len(x)), (c, name)


def test_approx_fare_quantiles_by_zone(spark, tiny):
    t = TripTables(spark, tiny)
    valid = t.fact.where(~F.col("is_negative_transaction")).select(
        "pickup_location_id", F.col("total_amount").cast("double").alias("v")
    ).toPandas()
    got = jobs.approx_fare_quantiles_by_zone(spark, tiny).collect()
    assert len(got) == valid["pickup_location_id"].nunique()
    for r in got:
        x = np.sort(valid.loc[valid["pickup_location_id"] == r["pickup_location_id"], "v"].dropna().to_numpy())
        assert r["trips"] == (valid["pickup_location_id"] == r["pickup_location_id"]).sum()
        if len(x) == 0:
            assert r["median_revenue"] is None
            continue
        assert _rank_ok(x, r["median_revenue"], 0.5, len(x))
        assert _rank_ok(x, r["p90_revenue"], 0.9, len(x))


def test_raw_profile_counts(spark, tiny, frame):
    raw = pd.read_parquet(f"{tiny}/trip_records.parquet")
    got = {(r["check"], r["subject"]): r["value"] for r in jobs.profile_raw_trips(spark, tiny).collect()}
    assert got[("rows", "*")] == len(raw)
    assert got[("columns", "*")] == len(raw.columns)
    for c in raw.columns:
        assert got[("missing", c)] == raw[c].isna().sum()
    assert got[("duplicates", "*")] == raw.duplicated().sum()
    assert got[("anomaly", "fare_negative")] == (raw["fare_amount"] < 0).sum()
    assert got[("anomaly", "distance_zero")] == (raw["trip_distance"] == 0).sum()
    duration = raw["tpep_dropoff_datetime"] - raw["tpep_pickup_datetime"]
    assert got[("anomaly", "duration_negative")] == (duration.dt.total_seconds() < 0).sum()
    assert got[("distinct", "PULocationID")] == raw["PULocationID"].nunique()
    counts = raw["payment_type"].value_counts(dropna=False)
    for value, n in counts.items():
        key = None if pd.isna(value) else str(int(value))
        assert got[("payment_type", key)] == n


def test_schema_profile(spark, tiny):
    rows = jobs.profile_schema(spark, tiny).collect()
    assert [r["column_name"] for r in rows] == RAW_TRIP_COLUMNS
    assert rows[1]["data_type"] == "timestamp_ntz" and rows[9]["data_type"] == "bigint"
    assert [r["position"] for r in rows] == list(range(1, 21))


def test_exact_quartiles_of_odd_columns(spark):
    """Few rows, one value only, nothing at all, and many distinct values."""
    rng = np.random.default_rng(5)
    columns = {
        "few": [3.0, 1.0] + [None] * 19_998,
        "same": [2.5] * 20_000,
        "none": [None] * 20_000,
        "many": rng.lognormal(size=20_000).tolist(),
        "mostly": [1.0] * 14_999 + rng.normal(size=5_001).tolist(),
    }
    df = spark.createDataFrame(pd.DataFrame(columns, dtype="float64"))
    got = {r["column_name"]: r for r in describe(df).collect()}
    for name, values in columns.items():
        known = [v for v in values if v is not None]
        expected = np.quantile(known, [0.25, 0.5, 0.75]).tolist() if known else [None] * 3
        assert [got[name][q] for q in ("p25", "p50", "p75")] == pytest.approx(expected), name


def test_quartiles_among_equal_values_need_no_grouping(spark, monkeypatch):
    """Values whose neighbours are all equal are only counted, however many rows hold them."""
    frame = spark.range(40_000).select((F.floor(F.col("id") / 10_000)).cast("double").alias("level"))
    group = type(frame).groupBy
    # Without columns it is what agg() calls.
    monkeypatch.setattr(type(frame), "groupBy", lambda df, *by: pytest.fail("rows were grouped") if by else group(df))
    middle = describe(frame.where("level != 1 AND level != 2").unionByName(frame.where("level = 3"))).first()
    assert (middle["count"], middle["p25"], middle["p50"], middle["p75"]) == (30_000, 0.0, 3.0, 3.0)
