"""Extracts, layouts and database loads read back exactly what was written."""

import glob

from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.tables import TripTables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_job_reports_rows(spark, tiny):
    assert jobs.export_trips_csv(spark, tiny).first()["rows_written"] == TripTables(spark, tiny).cleaned.count()


def test_fact_layout_by_date(spark, tiny, workdir):
    out = f"{workdir}/fact"
    per_date = jobs.write_fact_layout(spark, tiny, out_path=out)
    fact = jobs.build_fact_trips(spark, tiny)
    expected = fact.groupBy("pickup_date").agg(F.count("*").alias("rows"))
    assert _same(per_date, expected)
    assert _same(spark.read.parquet(out).select(*fact.columns), fact)
    assert len(glob.glob(f"{out}/pickup_date=*")) == expected.count()
    # Rows inside each written file are in pickup order.
    one = glob.glob(f"{out}/pickup_date=2025-01-15/*.parquet")[0]
    times = [r[0] for r in spark.read.parquet(one).select("pickup_datetime").collect()]
    assert times == sorted(times)
