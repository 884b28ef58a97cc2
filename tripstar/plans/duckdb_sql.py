"""The reports restated as DuckDB SQL over the raw tables, as a second,
independent implementation to test the Spark jobs against.

Each constant is one self-contained statement over three views named
``trip_records``, ``zone_lookup`` and ``zone_lookup_revision``. Cleaning, the
fact and the dimensions are spelled out again here as common table
expressions, so a misreading in one engine's code does not carry over.
Measures are exact decimals; means are taken to ten places before rounding,
which is what Spark's decimal average returns.
"""

from __future__ import annotations

_DOUBLES = [
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]
_RAW_ORDER = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]


def _raw_select() -> str:
    cols = []
    for c in _RAW_ORDER:
        if c in _DOUBLES:
            cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return ",\n    ".join(cols)


_MINUTES = "(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0::DOUBLE)"
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


_D = "DECIMAL(18,6)"

BASE_CTES = f"""
raw AS (
  SELECT
    {_raw_select()}
  FROM trip_records
),
flagged AS (
  SELECT *,
    COALESCE(fare_amount < 0, false) AS is_negative_transaction,
    COALESCE(trip_distance = 0, false) AS is_zero_distance,
    COALESCE(passenger_count = 0, false) AS is_zero_passenger,
    {_MINUTES} AS trip_duration_minutes,
    COALESCE({_MINUTES} <= 0, false) AS is_invalid_duration
  FROM raw
),
cleaned AS (
  SELECT *,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    dayname(tpep_pickup_datetime) AS day_of_week,
    isodow(tpep_pickup_datetime) >= 6 AS is_weekend,
    CASE WHEN hour(tpep_pickup_datetime) <= 5 THEN 'Night'
         WHEN hour(tpep_pickup_datetime) <= 11 THEN 'Morning'
         WHEN hour(tpep_pickup_datetime) <= 16 THEN 'Afternoon'
         WHEN hour(tpep_pickup_datetime) <= 20 THEN 'Evening'
         ELSE 'Late Night' END AS time_period,
    CASE WHEN trip_distance > 0 THEN total_amount / trip_distance END AS revenue_per_mile,
    CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END * 100 AS tip_percentage,
    CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60) END AS average_speed_mph
  FROM flagged
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND NOT is_invalid_duration
),
fact AS (
  SELECT
    VendorID AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    pickup_date,
    CAST(pickup_hour AS SMALLINT) AS pickup_hour,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    CAST(passenger_count AS {_D}) AS passenger_count,
    CAST(trip_distance AS {_D}) AS trip_distance,
    CAST(RatecodeID AS {_D}) AS rate_code_id,
    CAST(payment_type AS INTEGER) AS payment_type_id,
    CAST(fare_amount AS {_D}) AS fare_amount,
    CAST(extra AS {_D}) AS extra,
    CAST(mta_tax AS {_D}) AS mta_tax,
    CAST(tip_amount AS {_D}) AS tip_amount,
    CAST(tolls_amount AS {_D}) AS tolls_amount,
    CAST(improvement_surcharge AS {_D}) AS improvement_surcharge,
    CAST(total_amount AS {_D}) AS total_amount,
    CAST(congestion_surcharge AS {_D}) AS congestion_surcharge,
    CAST(Airport_fee AS {_D}) AS airport_fee,
    CAST(cbd_congestion_fee AS {_D}) AS cbd_congestion_fee,
    CAST(trip_duration_minutes AS {_D}) AS trip_duration_minutes,
    day_of_week, is_weekend, time_period,
    CAST(revenue_per_mile AS {_D}) AS revenue_per_mile,
    CAST(tip_percentage AS {_D}) AS tip_percentage,
    CAST(average_speed_mph AS {_D}) AS average_speed_mph,
    is_negative_transaction, is_zero_distance, is_zero_passenger
  FROM cleaned
),
valid AS (SELECT * FROM fact WHERE NOT is_negative_transaction),
zones AS (
  SELECT LocationID, {_tok('Borough')} AS Borough, {_tok('Zone')} AS Zone,
         {_tok('service_zone')} AS service_zone
  FROM zone_lookup
),
stored_location AS (
  SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zones
),
incoming_location AS (
  SELECT LocationID AS location_id, {_tok('Borough')} AS borough, {_tok('Zone')} AS zone,
         {_tok('service_zone')} AS service_zone, line_no
  FROM zone_lookup_revision
),
dim_location AS (
  SELECT location_id, borough, zone, service_zone FROM stored_location
  UNION ALL
  SELECT location_id, borough, zone, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY line_no) AS rn
    FROM incoming_location
    WHERE location_id NOT IN (SELECT location_id FROM stored_location)
  ) WHERE rn = 1
),
dim_payment AS (
  SELECT * FROM (VALUES (0, 'Unknown'), (1, 'Credit Card'), (2, 'Cash'), (3, 'No Charge'),
                        (4, 'Dispute'), (5, 'Voided Trip'), (6, 'Unknown/Other'))
         AS t(payment_type_id, payment_type_name)
)"""


def _with(body: str) -> str:
    return f"WITH {BASE_CTES}\n{body.strip()}\n"


def _r(expr: str) -> str:
    """Two-place rounding of an exact decimal, as a double."""
    return f"CAST(ROUND({expr}, 2) AS DOUBLE)"


def _avg(c: str) -> str:
    return f"CAST(AVG({c}) AS DECIMAL(22,10))"


def _ravg(c: str) -> str:
    return _r(_avg(c))


def _uavg(c: str) -> str:
    return f"CAST({_avg(c)} AS DOUBLE)"


def _usum(c: str) -> str:
    return f"CAST(SUM({c}) AS DOUBLE)"


OVERALL_KPIS_SQL = _with(f"""
SELECT COUNT(*) AS total_trips, {_r('SUM(total_amount)')} AS total_revenue,
  {_ravg('total_amount')} AS avg_revenue_per_trip, {_ravg('trip_distance')} AS avg_distance,
  {_ravg('trip_duration_minutes')} AS avg_duration_minutes,
  {_ravg('revenue_per_mile')} AS avg_revenue_per_mile, {_ravg('tip_percentage')} AS avg_tip_percentage
FROM valid
""")

DEMAND_BY_HOUR_SQL = _with(f"""
SELECT CAST(pickup_hour AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
  {_r('SUM(total_amount)')} AS revenue, {_ravg('total_amount')} AS avg_revenue
FROM valid GROUP BY pickup_hour ORDER BY pickup_hour
""")

DEMAND_BY_WEEKDAY_SQL = _with(f"""
SELECT day_of_week, COUNT(*) AS trips, {_r('SUM(total_amount)')} AS revenue,
  {_ravg('trip_duration_minutes')} AS avg_duration
FROM valid GROUP BY day_of_week
ORDER BY list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week)
""")

DEMAND_BY_TIME_PERIOD_SQL = _with(f"""
SELECT time_period, COUNT(*) AS trips, {_r('SUM(total_amount)')} AS revenue,
  {_ravg('total_amount')} AS avg_trip_revenue, {_ravg('trip_duration_minutes')} AS avg_duration,
  {_ravg('revenue_per_mile')} AS avg_revenue_per_mile
FROM valid GROUP BY time_period ORDER BY trips DESC, time_period
""")

TOP_ZONES_BY_TRIPS_SQL = _with(f"""
SELECT l.borough, l.zone, COUNT(*) AS trips, {_r('SUM(f.total_amount)')} AS revenue,
  {_ravg('f.total_amount')} AS avg_revenue
FROM valid f JOIN dim_location l ON f.pickup_location_id = l.location_id
GROUP BY l.borough, l.zone
ORDER BY trips DESC, l.borough ASC NULLS LAST, l.zone ASC NULLS LAST
LIMIT 20
""")

TOP_ZONES_BY_REVENUE_SQL = _with(f"""
SELECT borough, zone, trips, revenue, revenue_per_trip FROM (
  SELECT l.borough, l.zone, COUNT(*) AS trips, {_r('SUM(f.total_amount)')} AS revenue,
    {_r('CAST(SUM(f.total_amount) / COUNT(*) AS DECIMAL(22,10))')} AS revenue_per_trip
  FROM valid f JOIN dim_location l ON f.pickup_location_id = l.location_id
  GROUP BY l.borough, l.zone HAVING COUNT(*) >= 100
)
ORDER BY revenue DESC NULLS FIRST, borough ASC NULLS LAST, zone ASC NULLS LAST
LIMIT 20
""")

PAYMENT_MIX_SQL = _with(f"""
SELECT p.payment_type_name, COUNT(*) AS trips,
  CAST(ROUND(CAST(COUNT(*) * 100 AS DECIMAL(20,0)) / CAST(SUM(COUNT(*)) OVER () AS DECIMAL(20,0)), 2) AS DOUBLE)
    AS trip_share_pct,
  {_r('SUM(f.total_amount)')} AS revenue, {_ravg('f.tip_amount')} AS avg_tip
FROM valid f JOIN dim_payment p ON f.payment_type_id = p.payment_type_id
GROUP BY p.payment_type_name ORDER BY trips DESC, p.payment_type_name
""")

TIPS_BY_PAYMENT_SQL = _with(f"""
SELECT p.payment_type_name, COUNT(*) AS trips, {_ravg('f.tip_percentage')} AS avg_tip_pct,
  {_r('CAST(SUM(f.tip_amount) / NULLIF(SUM(f.fare_amount), 0) AS DECIMAL(22,10)) * 100')} AS weighted_tip_pct
FROM valid f JOIN dim_payment p ON f.payment_type_id = p.payment_type_id
GROUP BY p.payment_type_name ORDER BY weighted_tip_pct DESC NULLS FIRST, p.payment_type_name
""")


def _airport(rounded: bool) -> str:
    s = _r("SUM(total_amount)") if rounded else _usum("total_amount")
    a = _ravg if rounded else _uavg
    return _with(f"""
SELECT CASE WHEN airport_fee > 0 THEN 'Airport' ELSE 'Non-Airport' END AS trip_type, COUNT(*) AS trips,
  {s} AS revenue, {a('total_amount')} AS avg_revenue, {a('trip_distance')} AS avg_distance,
  {a('trip_duration_minutes')} AS avg_duration
FROM valid GROUP BY 1
""")


AIRPORT_SPLIT_SQL = _airport(True)

DISTANCE_BANDS_SQL = _with(f"""
SELECT distance_band, COUNT(*) AS trips, {_ravg('total_amount')} AS avg_revenue,
  {_ravg('revenue_per_mile')} AS avg_revenue_per_mile
FROM (
  SELECT *, CASE WHEN trip_distance = 0 THEN 'Zero' WHEN trip_distance < 2 THEN '<2 miles'
    WHEN trip_distance < 5 THEN '2-5 miles' WHEN trip_distance < 10 THEN '5-10 miles'
    WHEN trip_distance < 20 THEN '10-20 miles' ELSE '20+ miles' END AS distance_band
  FROM valid)
GROUP BY distance_band
ORDER BY list_position(['Zero','<2 miles','2-5 miles','5-10 miles','10-20 miles','20+ miles'], distance_band)
""")

HOURLY_EFFICIENCY_SQL = _with(f"""
SELECT CAST(pickup_hour AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
  {_ravg('trip_duration_minutes')} AS avg_duration, {_ravg('trip_distance')} AS avg_distance,
  {_ravg('revenue_per_mile')} AS avg_revenue_per_mile, {_ravg('average_speed_mph')} AS avg_speed_mph
FROM valid WHERE NOT is_zero_distance GROUP BY pickup_hour ORDER BY pickup_hour
""")


def _corridors(rounded: bool, limit: bool) -> str:
    s = _r("SUM(f.total_amount)") if rounded else _usum("f.total_amount")
    a = _ravg if rounded else _uavg
    tail = (
        "ORDER BY trips DESC, pickup_zone ASC NULLS LAST, dropoff_zone ASC NULLS LAST LIMIT 25" if limit else ""
    )
    return _with(f"""
SELECT pu.zone AS pickup_zone, dz.zone AS dropoff_zone, COUNT(*) AS trips, {s} AS revenue,
  {a('f.total_amount')} AS avg_revenue, {a('f.trip_duration_minutes')} AS avg_duration
FROM valid f
JOIN dim_location pu ON f.pickup_location_id = pu.location_id
JOIN dim_location dz ON f.dropoff_location_id = dz.location_id
GROUP BY pu.zone, dz.zone HAVING COUNT(*) >= 100
{tail}
""")


TOP_CORRIDORS_SQL = _corridors(True, True)

WEEKEND_SPLIT_SQL = _with(f"""
SELECT CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS period, COUNT(*) AS trips,
  {_r('SUM(total_amount)')} AS revenue, {_ravg('total_amount')} AS avg_revenue,
  {_ravg('trip_duration_minutes')} AS avg_duration
FROM valid GROUP BY 1
""")

PASSENGER_PROFILE_SQL = _with(f"""
SELECT CAST(passenger_count AS DOUBLE) AS passenger_count, COUNT(*) AS trips,
  {_ravg('total_amount')} AS avg_revenue, {_ravg('trip_distance')} AS avg_distance
FROM valid WHERE passenger_count > 0 GROUP BY passenger_count ORDER BY passenger_count
""")

NEGATIVE_TRANSACTIONS_SQL = _with(f"""
SELECT COUNT(*) AS negative_transactions, {_r('SUM(total_amount)')} AS negative_value,
  {_ravg('total_amount')} AS avg_negative_value
FROM fact WHERE is_negative_transaction
""")

ZERO_DISTANCE_TRIPS_SQL = _with(f"""
SELECT COUNT(*) AS zero_distance_trips, {_r('SUM(total_amount)')} AS associated_revenue,
  {_ravg('trip_duration_minutes')} AS avg_duration
FROM valid WHERE is_zero_distance
""")

PERIOD_VALIDATION_SQL = _with("""
SELECT MIN(pickup_datetime) AS first_trip, MAX(pickup_datetime) AS last_trip, COUNT(*) AS total_rows FROM fact
""")

DASHBOARD_KPIS_SQL = _with(f"""
SELECT COUNT(*) AS total_trips, {_usum('total_amount')} AS total_revenue,
  {_uavg('total_amount')} AS avg_trip_revenue, {_uavg('trip_distance')} AS avg_distance,
  {_uavg('trip_duration_minutes')} AS avg_duration, {_uavg('revenue_per_mile')} AS avg_revenue_per_mile,
  {_uavg('tip_percentage')} AS avg_tip_percentage
FROM valid
""")

DASHBOARD_HOURLY_SQL = _with(f"""
SELECT CAST(pickup_hour AS INTEGER) AS pickup_hour, COUNT(*) AS trips, {_usum('total_amount')} AS revenue,
  {_uavg('total_amount')} AS avg_revenue, {_uavg('trip_duration_minutes')} AS avg_duration,
  {_uavg('revenue_per_mile')} AS revenue_per_mile
FROM valid GROUP BY pickup_hour
""")

DASHBOARD_ZONES_SQL = _with(f"""
SELECT l.borough, l.zone, COUNT(*) AS trips, {_usum('f.total_amount')} AS revenue,
  {_uavg('f.total_amount')} AS avg_revenue
FROM valid f JOIN dim_location l ON f.pickup_location_id = l.location_id
GROUP BY l.borough, l.zone
""")

DASHBOARD_PAYMENT_SQL = _with(f"""
SELECT p.payment_type_name, COUNT(*) AS trips, {_usum('f.total_amount')} AS revenue,
  {_uavg('f.tip_percentage')} AS avg_tip_percentage
FROM valid f JOIN dim_payment p ON f.payment_type_id = p.payment_type_id
GROUP BY p.payment_type_name
""")

DASHBOARD_AIRPORT_SQL = _airport(False)

DASHBOARD_CORRIDORS_SQL = _corridors(False, False)

HOUR_WEEKDAY_HEATMAP_SQL = _with(f"""
SELECT day_of_week, CAST(pickup_hour AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
  {_r('SUM(total_amount)')} AS revenue, {_ravg('total_amount')} AS avg_revenue
FROM valid GROUP BY day_of_week, pickup_hour
""")

REVENUE_BY_DATE_SQL = _with(f"""
SELECT d.date_id, d.day_name, d.is_weekend, COUNT(*) AS trips, {_r('SUM(f.total_amount)')} AS revenue,
  {_ravg('f.total_amount')} AS avg_revenue
FROM valid f JOIN (
  SELECT DISTINCT pickup_date AS date_id, dayname(pickup_date) AS day_name, isodow(pickup_date) >= 6 AS is_weekend
  FROM cleaned) d ON f.pickup_date = d.date_id
GROUP BY d.date_id, d.day_name, d.is_weekend
""")

DAILY_ZONE_DEMAND_SQL = _with(f"""
SELECT f.pickup_date, f.pickup_location_id AS location_id, l.borough, l.zone, COUNT(*) AS trips,
  {_r('SUM(f.total_amount)')} AS revenue, {_ravg('f.total_amount')} AS avg_revenue
FROM valid f LEFT JOIN dim_location l ON f.pickup_location_id = l.location_id
GROUP BY f.pickup_date, f.pickup_location_id, l.borough, l.zone
""")

BOROUGH_FLOW_MATRIX_SQL = _with(f"""
SELECT pu.borough AS pickup_borough, dz.borough AS dropoff_borough, COUNT(*) AS trips,
  {_r('SUM(f.total_amount)')} AS revenue, {_ravg('f.total_amount')} AS avg_revenue
FROM valid f
JOIN dim_location pu ON f.pickup_location_id = pu.location_id
JOIN dim_location dz ON f.dropoff_location_id = dz.location_id
GROUP BY pu.borough, dz.borough
""")

PAYMENT_MIX_BY_ZONE_SQL = _with("""
SELECT f.pickup_location_id, p.payment_type_name, COUNT(*) AS trips,
  CAST(ROUND(CAST(COUNT(*) * 100 AS DECIMAL(20,0))
    / CAST(SUM(COUNT(*)) OVER (PARTITION BY f.pickup_location_id) AS DECIMAL(20,0)), 2) AS DOUBLE) AS zone_share_pct
FROM valid f JOIN dim_payment p ON f.payment_type_id = p.payment_type_id
GROUP BY f.pickup_location_id, p.payment_type_name
""")

ANOMALY_RATES_BY_ZONE_SQL = _with("""
SELECT PULocationID, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE is_negative_transaction) AS negative_trips,
  COUNT(*) FILTER (WHERE is_zero_distance) AS zero_distance_trips,
  COUNT(*) FILTER (WHERE is_zero_passenger) AS zero_passenger_trips,
  CAST(ROUND(CAST(COUNT(*) FILTER (WHERE is_negative_transaction) * 100 AS DECIMAL(20,0))
    / CAST(COUNT(*) AS DECIMAL(20,0)), 2) AS DOUBLE) AS negative_share_pct
FROM cleaned GROUP BY PULocationID
""")

ANOMALY_RATES_BY_VENDOR_SQL = _with(f"""
SELECT VendorID, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE fare_amount < 0) AS fare_negative,
  COUNT(*) FILTER (WHERE trip_distance = 0) AS distance_zero,
  COUNT(*) FILTER (WHERE trip_distance < 0) AS distance_negative,
  COUNT(*) FILTER (WHERE passenger_count = 0) AS passengers_zero,
  COUNT(*) FILTER (WHERE passenger_count IS NULL) AS passengers_missing,
  COUNT(*) FILTER (WHERE {_MINUTES} <= 0) AS duration_not_positive,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2025-01-01'
                      OR tpep_pickup_datetime >= TIMESTAMP '2025-02-01') AS outside_period
FROM raw GROUP BY VendorID
""")

CLEANING_AUDIT_SQL = _with("""
SELECT (SELECT COUNT(*) FROM raw) AS original_rows, (SELECT COUNT(*) FROM cleaned) AS cleaned_rows,
  (SELECT COUNT(*) FROM raw) - (SELECT COUNT(*) FROM cleaned) AS removed_rows
""")

REMOVED_TRIPS_BY_REASON_SQL = _with(f"""
, reasons AS (
  SELECT CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup'
    WHEN tpep_pickup_datetime < TIMESTAMP '2025-01-01' THEN 'before_period'
    WHEN tpep_pickup_datetime >= TIMESTAMP '2025-02-01' THEN 'after_period'
    WHEN {_MINUTES} <= 0 THEN 'duration_not_positive' END AS reason
  FROM raw
)
SELECT r.reason, COUNT(x.reason) AS removed_rows
FROM (VALUES ('missing_pickup'), ('before_period'), ('after_period'), ('duration_not_positive')) r(reason)
LEFT JOIN reasons x ON x.reason = r.reason
GROUP BY r.reason
""")

FIND_DUPLICATE_TRIPS_SQL = _with(f"""
SELECT {', '.join(_RAW_ORDER)}, COUNT(*) AS copies
FROM raw GROUP BY ALL HAVING COUNT(*) > 1
""")

READ_ZONE_LOOKUP_SQL = _with("SELECT * FROM zones")

BUILD_DIM_LOCATION_SQL = _with("SELECT * FROM stored_location")

MERGE_DIM_LOCATION_SQL = _with("SELECT * FROM dim_location")

BUILD_DIM_DATETIME_SQL = _with("""
SELECT DISTINCT pickup_date AS date_id, CAST(year(pickup_date) AS INTEGER) AS year,
  CAST(month(pickup_date) AS INTEGER) AS month, monthname(pickup_date) AS month_name,
  CAST(day(pickup_date) AS INTEGER) AS day, CAST(isodow(pickup_date) - 1 AS INTEGER) AS day_of_week,
  dayname(pickup_date) AS day_name, isodow(pickup_date) >= 6 AS is_weekend
FROM cleaned
""")

DIM_LOCATION_CHANGES_SQL = _with("""
SELECT * FROM (
  SELECT i.location_id, i.line_no, 'borough' AS column_name, s.borough AS stored_value, i.borough AS incoming_value
  FROM incoming_location i JOIN stored_location s USING (location_id) WHERE i.borough IS DISTINCT FROM s.borough
  UNION ALL
  SELECT i.location_id, i.line_no, 'zone', s.zone, i.zone
  FROM incoming_location i JOIN stored_location s USING (location_id) WHERE i.zone IS DISTINCT FROM s.zone
  UNION ALL
  SELECT i.location_id, i.line_no, 'service_zone', s.service_zone, i.service_zone
  FROM incoming_location i JOIN stored_location s USING (location_id)
  WHERE i.service_zone IS DISTINCT FROM s.service_zone
)
""")

ZONE_NAME_CONFLICTS_SQL = _with("""
SELECT zone, list_sort(list_distinct(list(location_id))) AS location_ids,
  list_sort(list_distinct(list(borough) FILTER (WHERE borough IS NOT NULL))) AS boroughs
FROM dim_location WHERE zone IS NOT NULL
GROUP BY zone HAVING COUNT(DISTINCT location_id) >= 2
""")

PROFILE_DATE_RANGE_SQL = _with("""
SELECT 'tpep_pickup_datetime' AS column_name, MIN(tpep_pickup_datetime) AS min_value,
  MAX(tpep_pickup_datetime) AS max_value FROM raw
UNION ALL
SELECT 'tpep_dropoff_datetime', MIN(tpep_dropoff_datetime), MAX(tpep_dropoff_datetime) FROM raw
""")

PROFILE_ZONE_LOOKUP_SQL = _with("""
SELECT *, (SELECT COUNT(*) FROM zones) AS lookup_rows, 4 AS lookup_columns
FROM zones ORDER BY LocationID LIMIT 5
""")

# Query name -> statement, for every report that has one.
REPORT_SQL = {
    "overall_kpis": OVERALL_KPIS_SQL,
    "demand_by_hour": DEMAND_BY_HOUR_SQL,
    "demand_by_weekday": DEMAND_BY_WEEKDAY_SQL,
    "demand_by_time_period": DEMAND_BY_TIME_PERIOD_SQL,
    "top_zones_by_trips": TOP_ZONES_BY_TRIPS_SQL,
    "top_zones_by_revenue": TOP_ZONES_BY_REVENUE_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "tips_by_payment": TIPS_BY_PAYMENT_SQL,
    "airport_split": AIRPORT_SPLIT_SQL,
    "distance_bands": DISTANCE_BANDS_SQL,
    "hourly_efficiency": HOURLY_EFFICIENCY_SQL,
    "top_corridors": TOP_CORRIDORS_SQL,
    "weekend_split": WEEKEND_SPLIT_SQL,
    "passenger_profile": PASSENGER_PROFILE_SQL,
    "negative_transactions": NEGATIVE_TRANSACTIONS_SQL,
    "zero_distance_trips": ZERO_DISTANCE_TRIPS_SQL,
    "period_validation": PERIOD_VALIDATION_SQL,
    "dashboard_kpis": DASHBOARD_KPIS_SQL,
    "dashboard_hourly": DASHBOARD_HOURLY_SQL,
    "dashboard_zones": DASHBOARD_ZONES_SQL,
    "dashboard_payment": DASHBOARD_PAYMENT_SQL,
    "dashboard_airport": DASHBOARD_AIRPORT_SQL,
    "dashboard_corridors": DASHBOARD_CORRIDORS_SQL,
    "hour_weekday_heatmap": HOUR_WEEKDAY_HEATMAP_SQL,
    "revenue_by_date": REVENUE_BY_DATE_SQL,
    "daily_zone_demand": DAILY_ZONE_DEMAND_SQL,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX_SQL,
    "payment_mix_by_zone": PAYMENT_MIX_BY_ZONE_SQL,
    "anomaly_rates_by_zone": ANOMALY_RATES_BY_ZONE_SQL,
    "anomaly_rates_by_vendor": ANOMALY_RATES_BY_VENDOR_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "removed_trips_by_reason": REMOVED_TRIPS_BY_REASON_SQL,
    "find_duplicate_trips": FIND_DUPLICATE_TRIPS_SQL,
    "read_zone_lookup": READ_ZONE_LOOKUP_SQL,
    "build_dim_location": BUILD_DIM_LOCATION_SQL,
    "merge_dim_location": MERGE_DIM_LOCATION_SQL,
    "build_dim_datetime": BUILD_DIM_DATETIME_SQL,
    "dim_location_changes": DIM_LOCATION_CHANGES_SQL,
    "zone_name_conflicts": ZONE_NAME_CONFLICTS_SQL,
    "profile_date_range": PROFILE_DATE_RANGE_SQL,
    "profile_zone_lookup": PROFILE_ZONE_LOOKUP_SQL,
}
