"""The command line runs a job and saves its result."""

import csv

import pyarrow.parquet as pq
import pytest

from tripstar import jobs
from tripstar.__main__ import job_names, main
from tripstar.tables import LOOKUP_CSV_SETTING


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    for name in ("load_star_schema", "top_corridors", "stream_hourly_demand"):
        assert name in listed
    assert "staged_star" not in job_names()


def test_run_writes_the_job_result(spark, tiny, workdir):
    out = f"{workdir}/kpis"
    assert main(["run", "overall_kpis", tiny, "--out", out]) == 0
    assert spark.read.parquet(out).collect() == jobs.overall_kpis(spark, tiny).collect()


def test_loads_into_one_star_and_reports_from_it(spark, tiny, workdir):
    lookup, star, out = f"{workdir}/zones.csv", f"{workdir}/star", f"{workdir}/kpis"
    zones = pq.read_table(f"{tiny}/zone_lookup.parquet").to_pylist()
    with open(lookup, "w", newline="", encoding="utf-8") as f:
        writer = csv.DictWriter(f, zones[0].keys())
        writer.writeheader()
        writer.writerows(zones)
    period = ["--start", "2025-01-10", "--end", "2025-01-20"]
    try:
        for _ in range(2):
            assert main(["run", "load_star_schema", tiny, "--star", star, "--lookup-csv", lookup, *period]) == 0
    finally:
        spark.conf.unset(LOOKUP_CSV_SETTING)
    assert main(["report", "overall_kpis", star, "--out", out]) == 0
    assert spark.read.parquet(out).collect() == jobs.overall_kpis(spark, tiny, "2025-01-10", "2025-01-20").collect()


def test_options_that_a_job_cannot_use_are_refused(capsys):
    with pytest.raises(SystemExit):
        main(["run", "load_star_schema", "somewhere"])
    assert "needs --star" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "overall_kpis", "somewhere", "--star", "elsewhere"])
    assert "does not take root" in capsys.readouterr().err
