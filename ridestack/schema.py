"""Declared schemas of every layer.

Input is never schema-inferred: landing files are read with ``RAW_TRIP_SCHEMA``
and stored layers are read back with their declared schema, so an empty or
partially written folder still has the right columns and types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fixed 18-column raw trip layout, in file order.
RAW_TRIP_SCHEMA = StructType(
    [
        StructField("trip_id", StringType(), True),
        StructField("vendor_id", StringType(), True),
        StructField("pickup_datetime", StringType(), True),
        StructField("dropoff_datetime", StringType(), True),
        StructField("passenger_count", IntegerType(), True),
        StructField("pickup_longitude", DoubleType(), True),
        StructField("pickup_latitude", DoubleType(), True),
        StructField("dropoff_longitude", DoubleType(), True),
        StructField("dropoff_latitude", DoubleType(), True),
        StructField("trip_distance", DoubleType(), True),
        StructField("fare_amount", DoubleType(), True),
        StructField("tip_amount", DoubleType(), True),
        StructField("tolls_amount", DoubleType(), True),
        StructField("total_amount", DoubleType(), True),
        StructField("payment_type", StringType(), True),
        StructField("pickup_borough", StringType(), True),
        StructField("dropoff_borough", StringType(), True),
        StructField("rate_code", StringType(), True),
    ]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Bronze written by the file ingest: raw columns plus two audit columns.
BRONZE_SCHEMA = StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        StructField("ingested_at", TimestampType(), True),
        StructField("source_file", StringType(), True),
    ]
)

# Trip records as received by the landing service: raw columns plus the
# landing file and its arrival time. This is the bronze layout the batch and
# streaming jobs read when trips arrive already typed.
TRIP_RECORD_SCHEMA = StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("arrived_at", TimestampType(), True),
    ]
)

# Columns the enrichment appends, in order, with their types.
ENRICHED_COLUMNS = [
    StructField("trip_duration_minutes", DoubleType(), True),
    StructField("fare_per_mile", DoubleType(), True),
    StructField("distance_category", StringType(), True),
    StructField("time_of_day", StringType(), True),
    StructField("pickup_hour", IntegerType(), True),
    StructField("day_type", StringType(), True),
    StructField("pickup_dow", IntegerType(), True),
    StructField("pickup_year", IntegerType(), True),
    StructField("pickup_month", IntegerType(), True),
    StructField("pickup_day", IntegerType(), True),
    StructField("pickup_date", DateType(), True),
]


def enriched_schema(bronze_schema: StructType) -> StructType:
    """Schema of enriched rows (silver and quarantine) for a bronze layout.

    The two datetime columns become timestamps in place; every other input
    column is carried unchanged and the derived columns follow.
    """
    fields = []
    for f in bronze_schema.fields:
        if f.name in ("pickup_datetime", "dropoff_datetime"):
            fields.append(StructField(f.name, TimestampType(), True))
        else:
            fields.append(f)
    return StructType(fields + ENRICHED_COLUMNS)


SILVER_SCHEMA = enriched_schema(TRIP_RECORD_SCHEMA)

HOURLY_DEMAND_SCHEMA = StructType(
    [
        StructField("pickup_date", DateType(), True),
        StructField("pickup_hour", IntegerType(), True),
        StructField("pickup_borough", StringType(), True),
        StructField("trip_count", LongType(), False),
        StructField("avg_fare", DoubleType(), True),
        StructField("avg_distance", DoubleType(), True),
        StructField("avg_duration_minutes", DoubleType(), True),
        StructField("total_revenue", DoubleType(), True),
    ]
)

DRIVER_PERFORMANCE_SCHEMA = StructType(
    [
        StructField("pickup_date", DateType(), True),
        StructField("vendor_id", StringType(), True),
        StructField("total_trips", LongType(), False),
        StructField("total_revenue", DoubleType(), True),
        StructField("avg_revenue_per_trip", DoubleType(), True),
        StructField("avg_trip_distance", DoubleType(), True),
        StructField("avg_tip_amount", DoubleType(), True),
        StructField("avg_passenger_count", DoubleType(), True),
    ]
)

SURGE_SCHEMA = StructType(
    [
        StructField("pickup_hour", IntegerType(), True),
        StructField("day_type", StringType(), True),
        StructField("time_of_day", StringType(), True),
        StructField("trip_count", LongType(), False),
        StructField("avg_fare", DoubleType(), True),
        StructField("median_fare_approx", DoubleType(), True),
        StructField("surge_multiplier", DoubleType(), True),
        StructField("is_peak_hour", BooleanType(), True),
    ]
)

PAYMENT_CODES_SCHEMA = StructType(
    [
        StructField("payment_code", StringType(), False),
        StructField("description", StringType(), False),
        StructField("method", StringType(), False),
    ]
)

RATE_CODES_SCHEMA = StructType(
    [
        StructField("rate_code", StringType(), False),
        StructField("description", StringType(), False),
        StructField("is_airport", BooleanType(), False),
    ]
)
