"""Stored sketches of trip files against exact distinct counts."""

import numpy as np
import pandas as pd
import pytest
from trip_tables import raw_rows

from tripstar import jobs
from tripstar.plans import distinct_counts as distinct
from tripstar.schemas import RAW_TRIP_COLUMNS

FILES = ("trip_records", "trip_records_next")


def counts(df):
    return {(r["source"], r["subject"]): r["distinct_values"] for r in df.collect()}


def test_against_exact_counts(spark, sf001):
    tables = {name: pd.read_parquet(f"{sf001}/{name}.parquet")[RAW_TRIP_COLUMNS] for name in FILES}
    tables["all"] = pd.concat(tables.values())
    found = counts(jobs.distinct_counts_over_months(spark, sf001))
    assert len(found) == 12
    for source, table in tables.items():
        for subject, columns in distinct.SUBJECTS.items():
            exact = len(table[columns].drop_duplicates())
            assert found[source, subject] == pytest.approx(exact, rel=0.03), (source, subject)


def test_files_are_read_once_and_in_any_order(spark, tiny, workdir):
    files = {name: spark.read.parquet(f"{tiny}/{name}.parquet") for name in FILES}
    assert all(distinct.add_file(files[name], name, f"{workdir}/a") for name in FILES)
    assert all(distinct.add_file(files[name], name, f"{workdir}/b") for name in reversed(FILES))
    before = counts(distinct.distinct_counts(spark, f"{workdir}/a"))
    assert before == pytest.approx(counts(distinct.distinct_counts(spark, f"{workdir}/b")))
    # Rows that cannot be read show that a stored file is left alone.
    unreadable = files[FILES[0]].selectExpr("*", "1 AS x").withColumn("VendorID", distinct.F.raise_error("read again"))
    assert not distinct.add_file(unreadable, FILES[0], f"{workdir}/a")
    with pytest.raises(Exception, match="read again"):
        distinct.add_file(unreadable, "another/month", f"{workdir}/a")
    assert counts(distinct.distinct_counts(spark, f"{workdir}/a")) == before
    with pytest.raises(ValueError, match="all files"):
        distinct.add_file(files[FILES[0]], "all", f"{workdir}/a")


def test_equal_values(spark, workdir):
    """Missing values are equal, wherever they stand they count; so do zeros of either sign."""
    rows = [{"PULocationID": 1}, {"DOLocationID": 1}, {"DOLocationID": 1, "extra": np.nan}]
    rows += [{"PULocationID": 2, "extra": 0.0}, {"PULocationID": 2, "extra": -0.0}, {"store_and_fwd_flag": "Y"}, {"store_and_fwd_flag": "y "}]
    trips = raw_rows(spark, rows)
    wider = trips.withColumn("PULocationID", distinct.F.col("PULocationID").cast("bigint"))
    distinct.add_file(trips, "one", workdir + "/counts")
    distinct.add_file(wider, "two", workdir + "/counts")
    found = counts(distinct.distinct_counts(spark, workdir + "/counts"))
    for source in ("one", "two", "all"):
        assert [round(found[source, s]) for s in distinct.SUBJECTS] == [5, 4, 3, 2], source


def test_an_empty_file(spark, workdir):
    distinct.add_file(raw_rows(spark, []), "empty", workdir + "/counts")
    found = counts(distinct.distinct_counts(spark, workdir + "/counts"))
    assert found == {(source, subject): 0.0 for source in ("empty", "all") for subject in distinct.SUBJECTS}
