"""Job entry points: each takes a Spark session and a delivery folder.

These are what a scheduler or ``python -m tripstar`` runs. Each reads the
folder's raw tables, derives what it needs lazily (see ``tripstar.tables``)
and returns the result as a DataFrame; jobs that write data say where. Jobs
over trips take the period as ``start`` (included) and ``end`` (excluded).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripstar.operators import arrival as _arrival
from tripstar.operators import clean as _clean
from tripstar.operators import dimensions as _dims
from tripstar.operators import fact as _fact
from tripstar.operators import profile as _profile
from tripstar.operators import validate as _validate
from tripstar.operators.clean import DEFAULT_END, DEFAULT_START
from tripstar.plans import dashboard as _dash
from tripstar.plans import distinct_counts as _distinct
from tripstar.plans import fleet as _fleet
from tripstar.plans import insights as _ins
from tripstar.plans import location_history as _history
from tripstar.plans import monthly as _monthly
from tripstar.plans import relational as _relational
from tripstar.plans import reports as _rep
from tripstar.plans import star as _star
from tripstar.schemas import ZONE_LOOKUP_SCHEMA
from tripstar.session import scratch_path, working_path
from tripstar.sources import sinks as _sinks
from tripstar.sources.trips import delivered_trips as _delivered
from tripstar.sources.trips import normalize_missing as _normalize
from tripstar.sources.trips import read_trips_raw as _read_raw
from tripstar.streaming import refunds as _refunds
from tripstar.streaming import trips as _stream
from tripstar.tables import TripTables

_log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, start, end) -> TripTables:
    return TripTables(spark, data_dir, start, end)


# Profiling of the raw delivery.


def profile_raw_trips(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Size, missing values, repeats, payment codes, anomalies and zone cardinality."""
    return _profile.profile_raw_trips(_t(spark, data_dir, start, end).raw)


def profile_schema(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Columns of the raw trip file in order, with their types."""
    t = _t(spark, data_dir, start, end)
    return _profile.profile_schema(spark, spark.read.parquet(t.path("trip_records")))


def profile_describe(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Summary statistics with exact interpolated quartiles."""
    return _profile.describe(_t(spark, data_dir, start, end).raw)


def approx_profile_describe(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Summary statistics with sketch-based quartiles, for very large inputs."""
    return _profile.describe(_t(spark, data_dir, start, end).raw, approx_accuracy=_ins.APPROX_ACCURACY)


def profile_zone_lookup(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The lookup's shape and its first five zones."""
    return _profile.lookup_preview(_t(spark, data_dir, start, end).zones)


def profile_date_range(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Earliest and latest pickup and dropoff in the raw file."""
    return _profile.date_range(_t(spark, data_dir, start, end).raw)


def find_duplicate_trips(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Raw rows delivered more than once, with their number of copies."""
    return _profile.duplicate_groups(_t(spark, data_dir, start, end).raw)


def anomaly_rates_by_vendor(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Raw anomaly counts per meter vendor."""
    return _profile.anomaly_rates_by_vendor(_t(spark, data_dir, start, end).raw, start, end)


# Cleaning.


def cleaned_trips(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cleaned trips of the period, not written anywhere."""
    return _t(spark, data_dir, start, end).cleaned


def cleaning_audit(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Original, cleaned and removed row counts, from one scan."""
    return _clean.audit_counts(_t(spark, data_dir, start, end).raw, start, end)


def removed_trips_by_reason(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Rows cleaning removes, counted by the first reason that applies."""
    return _clean.removed_by_reason(_t(spark, data_dir, start, end).raw, start, end)


def anomaly_rates_by_zone(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Quality flags and refund share of cleaned trips per pickup zone."""
    return _ins.anomaly_rates_by_zone(_t(spark, data_dir, start, end).cleaned)


# Dimensions and fact.


def read_zone_lookup(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The zone lookup with missing-value tokens as NULL."""
    return _t(spark, data_dir, start, end).zones


def build_dim_location(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _t(spark, data_dir, start, end).stored_locations


def build_dim_datetime(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _t(spark, data_dir, start, end).dim_datetime


def merge_dim_location(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The stored lookup merged with the later delivery, insert-only."""
    return _t(spark, data_dir, start, end).dim_location


def dim_location_changes(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Where the later delivery disagrees with stored zones."""
    t = _t(spark, data_dir, start, end)
    return _dims.location_changes(t.stored_locations, t.zone_revision)


def zone_name_conflicts(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Zone names shared by several location ids after the merge."""
    return _dims.zone_name_conflicts(_t(spark, data_dir, start, end).dim_location)


def build_fact_trips(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fact rows with dense trip ids 1..n, over trips staged in the shared folder for this run."""
    staged = _star.stage_trips(_t(spark, data_dir, start, end).raw, working_path(spark, "fact_trips"), start, end)
    return _fact.assign_trip_ids(spark.read.parquet(staged))


# Reports.


def overall_kpis(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.overall_kpis(_t(spark, data_dir, start, end).fact)


def demand_by_hour(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.demand_by_hour(_t(spark, data_dir, start, end).fact)


def demand_by_weekday(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.demand_by_weekday(_t(spark, data_dir, start, end).fact)


def demand_by_time_period(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.demand_by_time_period(_t(spark, data_dir, start, end).fact)


def top_zones_by_trips(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.top_zones_by_trips(t.fact, t.dim_location)


def top_zones_by_revenue(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.top_zones_by_revenue(t.fact, t.dim_location)


def busy_low_revenue_zones(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.busy_low_revenue_zones(t.fact, t.dim_location)


def payment_mix(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.payment_mix(t.fact, t.dim_payment)


def tips_by_payment(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.tips_by_payment(t.fact, t.dim_payment)


def airport_split(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.airport_split(_t(spark, data_dir, start, end).fact)


def distance_bands(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.distance_bands(_t(spark, data_dir, start, end).fact)


def hourly_efficiency(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.hourly_efficiency(_t(spark, data_dir, start, end).fact)


def top_corridors(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.top_corridors(t.fact, t.dim_location)


def weekend_split(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.weekend_split(_t(spark, data_dir, start, end).fact)


def passenger_profile(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.passenger_profile(_t(spark, data_dir, start, end).fact)


def negative_transactions(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.negative_transactions(_t(spark, data_dir, start, end).fact)


def zero_distance_trips(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.zero_distance_trips(_t(spark, data_dir, start, end).fact)


def period_validation(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _rep.period_validation(_t(spark, data_dir, start, end).fact)


def revenue_concentration(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _rep.revenue_concentration(t.fact, t.dim_location)


# Dashboard datasets.


def dashboard_kpis(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _dash.dashboard_kpis(_t(spark, data_dir, start, end).fact)


def dashboard_hourly(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _dash.dashboard_hourly(_t(spark, data_dir, start, end).fact)


def dashboard_zones(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _dash.dashboard_zones(t.fact, t.dim_location)


def dashboard_payment(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _dash.dashboard_payment(t.fact, t.dim_payment)


def dashboard_airport(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _dash.dashboard_airport(_t(spark, data_dir, start, end).fact)


def dashboard_corridors(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _dash.dashboard_corridors(t.fact, t.dim_location)


# Drill-down views.


def hour_weekday_heatmap(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return _ins.hour_weekday_heatmap(_t(spark, data_dir, start, end).fact)


def revenue_by_date(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _ins.revenue_by_date(t.fact, t.dim_datetime)


def daily_zone_demand(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _ins.daily_zone_demand(t.fact, t.dim_location)


def borough_flow_matrix(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _ins.borough_flow_matrix(t.fact, t.dim_location)


def payment_mix_by_zone(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    t = _t(spark, data_dir, start, end)
    return _ins.payment_mix_by_zone(t.fact, t.dim_payment)


def approx_fare_quantiles_by_zone(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    return _ins.approx_fare_quantiles_by_zone(_t(spark, data_dir, start, end).fact)


def approx_duration_quantiles_by_hour(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    return _ins.approx_duration_quantiles_by_hour(_t(spark, data_dir, start, end).fact)


# Jobs that write. Output goes to a new folder under the session's shared
# checkpoint folder (``spark.checkpoint.dir``) unless a path is given.


def clean_trips(
    spark: SparkSession, data_dir: str, out_path: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Clean the period's trips into Parquet (replacing earlier output at that path)
    and return the cleaned rows as read back; counts are logged."""
    t = _t(spark, data_dir, start, end)
    out = out_path or scratch_path(spark, "cleaned_trips")
    result = _sinks.write_cleaned(t.raw, out, t.start, t.end)
    _log.info(
        "cleaned %s: original %d, cleaned %d, removed %d",
        out,
        result.original_rows,
        result.cleaned_rows,
        result.removed_rows,
    )
    return spark.read.parquet(out)


def _one_count(spark: SparkSession, name: str, n: int) -> DataFrame:
    return spark.createDataFrame([(n,)], StructType([StructField(name, LongType())]))


def export_trips_csv(
    spark: SparkSession, data_dir: str, out_path: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Write cleaned trips as a CSV extract; one row with rows_written."""
    out = out_path or scratch_path(spark, "trips_csv")
    n = _sinks.export_trips_csv(_t(spark, data_dir, start, end).cleaned, out)
    return _one_count(spark, "rows_written", n)


def export_zones_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the lookup as a CSV extract and return it as read back."""
    out = out_path or scratch_path(spark, "zones_csv")
    _sinks.export_zones_csv(_t(spark, data_dir, DEFAULT_START, DEFAULT_END).zones, out)
    return _sinks.read_csv(spark, out, ZONE_LOOKUP_SCHEMA)


def write_fact_layout(
    spark: SparkSession, data_dir: str, out_path: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Write the fact partitioned by pickup date; rows per date as read back."""
    out = out_path or scratch_path(spark, "fact_layout")
    with _star.staged_trips(_t(spark, data_dir, start, end).raw, scratch_path(spark, "staging"), start, end) as trips:
        _sinks.write_fact_layout(_fact.assign_trip_ids(trips), out)
    return _sinks.rows_per_date(spark, out)


# Embedded in-process database used when no JDBC target is configured.
DEFAULT_JDBC_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
JDBC_URL_SETTING = "spark.tripstar.jdbc.url"
JDBC_TABLE_SETTING = "spark.tripstar.jdbc.table"
JDBC_CONNECTIONS_SETTING = "spark.tripstar.jdbc.connections"


def _database(spark: SparkSession, url: str | None) -> tuple[str, dict[str, str]]:
    """The target's connection URL and properties."""
    url = url or spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        return url, {}
    return f"jdbc:derby:memory:tripstar_{uuid.uuid4().hex[:8]};create=true", {"driver": DEFAULT_JDBC_DRIVER}


def write_fact_jdbc(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Append fact rows to a relational table in batches of 10,000.

    The target comes from the arguments, else from the session settings
    ``spark.tripstar.jdbc.url`` and ``spark.tripstar.jdbc.table``, else an
    embedded in-memory database private to this process. At most
    ``spark.tripstar.jdbc.connections`` (32) connections are open at once.
    """
    url, props = _database(spark, url)
    table = table or spark.conf.get(JDBC_TABLE_SETTING, None) or "fact_trips"
    connections = int(spark.conf.get(JDBC_CONNECTIONS_SETTING, "32"))
    with _star.staged_trips(_t(spark, data_dir, start, end).raw, scratch_path(spark, "staging"), start, end) as trips:
        n = _sinks.write_jdbc(_fact.assign_trip_ids(trips), url, table, 10_000, connections, props)
    return _one_count(spark, "rows_written", n)


def load_relational_star(
    spark: SparkSession, data_dir: str, url: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Load the star's four tables into a relational database in one transaction; rows per table after it.

    The database comes from ``url``, else from ``spark.tripstar.jdbc.url``, else it is an
    embedded one private to this process.
    """
    t = _t(spark, data_dir, start, end)
    url, props = _database(spark, url)
    connections = int(spark.conf.get(JDBC_CONNECTIONS_SETTING, "32"))
    counts = _relational.load_star(
        spark, t.path("trip_records"), t.zones, [t.zone_revision], url, props, start, end, connections
    )
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def staged_star(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> dict[str, DataFrame]:
    """The star a first load of this folder would publish, stored in a new shared folder."""
    t = _t(spark, data_dir, start, end)
    folder = working_path(spark, "staged_star")
    with _star.staged_trips(t.raw, folder, start, end) as trips:
        star = _star.stage_dimensions(spark, trips, t.zones, [t.zone_revision], _star.read_tables(spark, {}))
        star["fact_trips"] = _fact.assign_trip_ids(trips)
        for name, table in star.items():
            table.write.parquet(f"{folder}/{name}")
    return _star.read_tables(spark, {name: f"{folder}/{name}" for name in star})


def validate_star_schema(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Key, NOT NULL, length and reference checks of the staged star."""
    return _validate.validate_star(staged_star(spark, data_dir, start, end))


def load_star_schema(
    spark: SparkSession, data_dir: str, root: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Load the star (validated, then published); rows per table after the load."""
    t = _t(spark, data_dir, start, end)
    root = root or scratch_path(spark, "star")
    return _star.load_star_schema(spark, t.path("trip_records"), t.zones, [t.zone_revision], root, t.start, t.end)


NEXT_MONTH = ("2025-02-01 00:00:00", "2025-03-01 00:00:00")


def add_month_to_star(
    spark: SparkSession, data_dir: str, root: str | None = None, start=NEXT_MONTH[0], end=NEXT_MONTH[1]
) -> DataFrame:
    """Add the following month's trip file to a star; trips, days and revenue of each month after it.

    The star is the one stored at ``root``; where none is, the delivery's first month is
    loaded into it first.
    """
    t = _t(spark, data_dir, start, end)
    root = root or scratch_path(spark, "star")
    if not isinstance(_star.published_paths(spark, root).get("fact_trips", ""), list):
        load_star_schema(spark, data_dir, root)
    _star.add_period_to_star(spark, t.path("trip_records_next"), t.zones, [t.zone_revision], root, start, end)
    star = _star.read_star(spark, root)
    return _monthly.stored_months(star["fact_trips"], star["dim_datetime"])


def publish_dashboard_views(
    spark: SparkSession, data_dir: str, root: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Load the star, register the six dashboard views over it, and report
    the rows a full read of each view returns."""
    root = root or scratch_path(spark, "star")
    load_star_schema(spark, data_dir, root, start, end)
    star = _star.register_star_views(spark, root)
    names = _dash.register_dashboard_views(spark, star["fact_trips"], star["dim_location"], star["dim_payment"])
    return _dash.view_row_counts(spark, names)


# Reports over both monthly files, and over the days of a month.


def _both_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir, DEFAULT_START, DEFAULT_END)
    return _delivered(spark, [t.path("trip_records"), t.path("trip_records_next")])


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose total is not the sum of their charges, per vendor and payment type."""
    return _monthly.fare_reconciliation(_both_months(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds matched to the charges they reverse, across both monthly files."""
    return _monthly.match_refunds(_both_months(spark, data_dir))


def compare_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean revenue per pickup zone in the delivery's month and in the following one."""
    t = _t(spark, data_dir, DEFAULT_START, DEFAULT_END)
    following = _clean.clean_trips(_delivered(spark, t.path("trip_records_next")), *NEXT_MONTH)
    days = [_monthly.period_days(*period) for period in ((DEFAULT_START, DEFAULT_END), NEXT_MONTH)]
    return _monthly.compare_months(t.fact, _fact.conform_fact(following), *days)


def distinct_counts_over_months(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Approximate distinct trips, corridors and zones per monthly file and over all of them.

    Summaries are kept at ``root``; a file whose summary is there is not read again.
    """
    t = _t(spark, data_dir, DEFAULT_START, DEFAULT_END)
    root = root or scratch_path(spark, "distinct_counts")
    for name in ("trip_records", "trip_records_next"):
        _distinct.add_file(spark.read.parquet(t.path(name)), name, root)
    return _distinct.distinct_counts(spark, root)


REVISION_EFFECTIVE = "2025-01-16 00:00:00"


def location_history(
    spark: SparkSession, data_dir: str, root: str | None = None, effective=REVISION_EFFECTIVE,
    start=DEFAULT_START, end=DEFAULT_END,
) -> DataFrame:
    """Every version of the zones' names, with the trips picked up while it was valid.

    Both lookup deliveries are added to the history at ``root``; the later one holds from
    ``effective`` on.
    """
    t = _t(spark, data_dir, start, end)
    root = root or scratch_path(spark, "location_history")
    _history.add_delivery(t.stored_locations.withColumn("line_no", F.monotonically_increasing_id()), root)
    _history.add_delivery(t.zone_revision, root, effective)
    return _history.trips_per_version(t.fact, _history.location_history(spark, root))


def zone_hour_demand_percentiles(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Trips a day for every pickup zone and hour, with the busiest and quietest hours."""
    return _monthly.zone_hour_demand_percentiles(_t(spark, data_dir, start, end).fact, start, end)


# Fleet planning.


def taxis_in_use_by_date(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Trips in progress at once on each date, at the peak and on average."""
    return _fleet.taxis_in_use_by_date(_t(spark, data_dir, start, end).fact, start, end)


def smallest_fleet(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The fewest taxis that could have carried all trips, and where they start and end."""
    return _fleet.smallest_fleet(_t(spark, data_dir, start, end).fact)


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, moment=_fleet.FORECAST_FROM, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Hourly pickups per zone for the week after ``moment``, learned from the trips before."""
    return _fleet.forecast_zone_demand(_t(spark, data_dir, start, end).fact, start, moment)


# Streaming jobs. Each treats the delivery folder as the arrival folder of raw
# trip files, runs until everything present is processed, and returns the
# result as read from its output.

# The month's trips as one file or a folder of files; not the following month's, trip_records_next.parquet.
RAW_FILE_GLOB = "trip_records[!_]*parquet"


def _raw_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return _stream.raw_trip_stream(spark, f"{data_dir}/{RAW_FILE_GLOB}", "*", **options)


def _stream_work(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    work = work_dir or scratch_path(spark, name)
    return f"{work}/output", f"{work}/checkpoint"


def stream_clean_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Clean raw files as they arrive, appending to a Parquet folder."""
    out, ckpt = _stream_work(spark, "stream_clean_trips", work_dir)
    raw = _raw_stream(spark, data_dir)
    _stream.stream_clean_trips(raw, out, ckpt, start=start, end=end).awaitTermination()
    return spark.read.parquet(out)


def stream_hourly_demand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Hourly valid trips and revenue, maintained as raw files arrive."""
    out, ckpt = _stream_work(spark, "stream_hourly_demand", work_dir)
    raw = _raw_stream(spark, data_dir)
    _stream.stream_hourly_demand(raw, out, ckpt, start=start, end=end).awaitTermination()
    return _stream.hourly_demand_result(spark, out)


def stream_anomaly_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Anomalous raw rows per pickup date, maintained as raw files arrive."""
    out, ckpt = _stream_work(spark, "stream_anomaly_monitor", work_dir)
    raw = _raw_stream(spark, data_dir)
    _stream.stream_anomaly_monitor(raw, out, ckpt).awaitTermination()
    return _stream.anomaly_monitor_result(spark, out)


def stream_late_trip_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Valid trips that arrived after their pickup hour was already closed."""
    out, ckpt = _stream_work(spark, "stream_late_trip_audit", work_dir)
    raw = _raw_stream(spark, data_dir, arrival=True)
    _stream.stream_late_trip_audit(raw, out, ckpt, start=start, end=end).awaitTermination()
    return _stream.late_trip_audit_result(spark, out)


def stream_refund_watch(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Refunds of both monthly files as they arrive, and whether each reverses an earlier charge."""
    out, ckpt = _stream_work(spark, "stream_refund_watch", work_dir)
    feed = _refunds.charge_stream(spark, f"{data_dir}/trip_records*parquet", "*")
    _refunds.stream_refund_watch(feed, out, ckpt).awaitTermination()
    return _refunds.refund_watch_result(spark, out)


def late_trip_audit(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The late-arrival audit of one delivery in batch, in file order."""
    t = _t(spark, data_dir, start, end)
    raw = _normalize(_arrival.with_arrival_order(_read_raw(spark, t.path("trip_records"))))
    valid = _clean.clean_trips(raw, t.start, t.end).where("NOT is_negative_transaction")
    return _arrival.late_arrivals(valid)
