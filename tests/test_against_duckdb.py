"""Every job that has a DuckDB restatement gives the same rows in both engines,
on a regular delivery and on one full of NULLs, repeats and repeated keys."""

import math

import pytest

from tripstar import jobs
from tripstar.plans.duckdb_sql import REPORT_SQL

from trip_tables import duck


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_job_matches_duckdb(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir).execute(REPORT_SQL[name]).fetchall()
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)
    # Column names are part of the result.
    assert df.columns == [d[0] for d in duck(data_dir).execute(REPORT_SQL[name]).description]
