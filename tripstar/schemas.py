"""Declared schemas, column names and constraints of the trip data model.

Raw inputs are read with these schemas rather than inferred ones, so a file
with unexpected types fails fast instead of silently changing every report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money, distances and ratios are stored as exact decimals with six places.
MEASURE_TYPE = DecimalType(18, 6)

RAW_TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
    ]
)
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Columns that cleaning appends to the raw columns, in output order.
CLEANED_EXTRA_FIELDS = [
    StructField("is_negative_transaction", BooleanType(), False),
    StructField("is_zero_distance", BooleanType(), False),
    StructField("is_zero_passenger", BooleanType(), False),
    StructField("trip_duration_minutes", DoubleType()),
    StructField("is_invalid_duration", BooleanType(), False),
    StructField("pickup_date", DateType()),
    StructField("pickup_hour", IntegerType()),
    StructField("day_of_week", StringType()),
    StructField("is_weekend", BooleanType()),
    StructField("time_period", StringType()),
    StructField("revenue_per_mile", DoubleType()),
    StructField("tip_percentage", DoubleType()),
    StructField("average_speed_mph", DoubleType()),
]
CLEANED_COLUMNS = RAW_TRIP_COLUMNS + [f.name for f in CLEANED_EXTRA_FIELDS]

ZONE_LOOKUP_SCHEMA = StructType(
    [
        StructField("LocationID", IntegerType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)
ZONE_TEXT_COLUMNS = ["Borough", "Zone", "service_zone"]

# Text that the lookup delivers in place of a missing value; an exact match
# (case and blanks matter) becomes NULL. These are the standard CSV missing-
# value tokens of the pandas reader that produced the original lookup.
MISSING_VALUE_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Raw column name -> fact column name, for the eight columns the load renames.
FACT_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "RatecodeID": "rate_code_id",
    "payment_type": "payment_type_id",
    "Airport_fee": "airport_fee",
}

# Fact columns in table order (trip_id is assigned separately) with their types.
FACT_FIELDS = [
    StructField("vendor_id", IntegerType()),
    StructField("pickup_datetime", TimestampNTZType()),
    StructField("dropoff_datetime", TimestampNTZType()),
    StructField("pickup_date", DateType()),
    StructField("pickup_hour", ShortType()),
    StructField("pickup_location_id", IntegerType()),
    StructField("dropoff_location_id", IntegerType()),
    StructField("passenger_count", MEASURE_TYPE),
    StructField("trip_distance", MEASURE_TYPE),
    StructField("rate_code_id", MEASURE_TYPE),
    StructField("payment_type_id", IntegerType()),
    StructField("fare_amount", MEASURE_TYPE),
    StructField("extra", MEASURE_TYPE),
    StructField("mta_tax", MEASURE_TYPE),
    StructField("tip_amount", MEASURE_TYPE),
    StructField("tolls_amount", MEASURE_TYPE),
    StructField("improvement_surcharge", MEASURE_TYPE),
    StructField("total_amount", MEASURE_TYPE),
    StructField("congestion_surcharge", MEASURE_TYPE),
    StructField("airport_fee", MEASURE_TYPE),
    StructField("cbd_congestion_fee", MEASURE_TYPE),
    StructField("trip_duration_minutes", MEASURE_TYPE),
    StructField("day_of_week", StringType()),
    StructField("is_weekend", BooleanType()),
    StructField("time_period", StringType()),
    StructField("revenue_per_mile", MEASURE_TYPE),
    StructField("tip_percentage", MEASURE_TYPE),
    StructField("average_speed_mph", MEASURE_TYPE),
    StructField("is_negative_transaction", BooleanType()),
    StructField("is_zero_distance", BooleanType()),
    StructField("is_zero_passenger", BooleanType()),
]
FACT_COLUMNS = [f.name for f in FACT_FIELDS]
FACT_SCHEMA = StructType([StructField("trip_id", LongType(), False)] + FACT_FIELDS)

DIM_LOCATION_SCHEMA = StructType(
    [
        StructField("location_id", IntegerType()),
        StructField("borough", StringType()),
        StructField("zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)
DIM_PAYMENT_SCHEMA = StructType(
    [
        StructField("payment_type_id", IntegerType()),
        StructField("payment_type_name", StringType()),
    ]
)
DIM_DATETIME_SCHEMA = StructType(
    [
        StructField("date_id", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("day", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
    ]
)

# Payment codes of the meter feed and their names.
PAYMENT_TYPES = [
    (0, "Unknown"),
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Voided Trip"),
    (6, "Unknown/Other"),
]

# Star-schema constraints: primary keys, NOT NULL columns, text length limits
# and foreign keys, checked before a load is published.
PRIMARY_KEYS = {
    "fact_trips": "trip_id",
    "dim_location": "location_id",
    "dim_payment": "payment_type_id",
    "dim_datetime": "date_id",
}
NOT_NULL_COLUMNS = {
    "fact_trips": [
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_date",
        "pickup_hour",
        "pickup_location_id",
        "dropoff_location_id",
    ],
    "dim_datetime": [
        "year",
        "month",
        "month_name",
        "day",
        "day_of_week",
        "day_name",
        "is_weekend",
    ],
}
MAX_TEXT_LENGTHS = {
    "dim_location": {"borough": 50, "zone": 100, "service_zone": 50},
    "dim_payment": {"payment_type_name": 50},
    "dim_datetime": {"month_name": 20, "day_name": 20},
    "fact_trips": {"day_of_week": 15, "time_period": 20},
}
STAR_TABLES = ["fact_trips", "dim_location", "dim_payment", "dim_datetime"]
