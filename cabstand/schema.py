"""Column names and schemas shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The six trip value columns, in table and CSV order. Timestamps are local time, distances miles, amounts dollars.
TRIP_VALUES_SCHEMA = StructType(
    [
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)
TRIPS_SCHEMA = StructType([StructField("id", LongType()), *TRIP_VALUES_SCHEMA])

VALUE_COLUMNS = tuple(TRIP_VALUES_SCHEMA.names)
TRIP_COLUMNS = tuple(TRIPS_SCHEMA.names)
MEASURES = ("trip_distance", "fare_amount", "total_amount")

# Raw trip files prefix the two timestamp columns; the other four names match the table.
RAW_COLUMN_MAPPING = {
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
}
RAW_COLUMNS = tuple(RAW_COLUMN_MAPPING.get(name, name) for name in VALUE_COLUMNS)
ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")

# Lineage columns that trace a stored row back to its source.
RECORD_NO = StructField("record_no", LongType())
LINE_NO = StructField("line_no", LongType())
SOURCE_FILE = StructField("source_file", StringType())

# Partition column for tables partitioned by pickup date.
DATE_PARTITION_COLUMN = "pickup_date"
