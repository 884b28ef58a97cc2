"""The physical plans keep the properties that make the jobs scale."""

import contextlib
import io

from pyspark.sql import functions as F

from tripstar import jobs
from tripstar.tables import TripTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_period_filter_and_columns_reach_the_scan(spark, tiny):
    text = plan(jobs.overall_kpis(spark, tiny))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for unused in ("store_and_fwd_flag", "VendorID", "PULocationID", "RatecodeID", "extra"):
        assert unused not in read_schema


def test_dimension_joins_are_broadcast(spark, tiny):
    for name in ("top_zones_by_trips", "top_corridors", "payment_mix", "revenue_concentration", "borough_flow_matrix"):
        text = plan(getattr(jobs, name)(spark, tiny))
        assert "BroadcastHashJoin" in text, name
        assert "SortMergeJoin" not in text, name


def test_group_bys_aggregate_before_the_shuffle(spark, tiny):
    text = plan(jobs.top_corridors(spark, tiny))
    assert "partial_count(1)" in text
    assert "hashpartitioning(pickup_zone" in text


def test_top_k_is_taken_without_a_full_sort(spark, tiny):
    assert "TakeOrderedAndProject" in plan(jobs.top_zones_by_trips(spark, tiny))


def test_reports_from_raw_shuffle_only_aggregates(spark, tiny):
    text = plan(jobs.demand_by_hour(spark, tiny))
    exchanges = [line for line in text.splitlines() if "Exchange" in line and "(" in line and "+-" in line]
    # One shuffle for the hourly groups (after partial aggregation) and one for the sort of 24 rows.
    assert len(exchanges) <= 2


def test_trip_ids_do_not_shuffle_the_trips(spark, tiny):
    fact = jobs.build_fact_trips(spark, tiny)
    text = plan(fact)
    assert "BroadcastHashJoin" in text
    # The only hash shuffle counts rows per staged part, not trips by a trip key.
    assert "hashpartitioning(_part" in text
    assert text.count("hashpartitioning(") == 1


def test_duplicate_search_groups_once(spark, tiny):
    text = plan(jobs.find_duplicate_trips(spark, tiny))
    assert "partial_count" in text
    assert text.count("hashpartitioning(") == 1


def test_cleaning_is_one_narrow_stage(spark, tiny):
    assert "Exchange" not in plan(TripTables(spark, tiny).cleaned)
