"""Schemas for readings, live lines and archive lines.

A reading is one sample from one host at one timestamp. All fields are nullable and uniqueness is
not enforced. Temperatures are in degrees Celsius, CPU loads in percent.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READING_KEY = ("host_id", "timestamp")
SENSORS = ("temp_c", "cpu_load", "voltage", "power_watts")
READING_COLUMNS = (*READING_KEY, *SENSORS)

# Map column that holds a reading's undeclared fields until they are promoted to columns.
EXTRAS = "extras"

READING = StructType(
    [
        StructField("host_id", StringType()),
        StructField("timestamp", TimestampType()),
        *(StructField(sensor, DoubleType()) for sensor in SENSORS),
    ]
)

NUMBERED_READING = StructType([StructField("line_no", LongType()), *READING])

LIVE_LINE = StructType(
    [
        StructField("line_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

ARCHIVE_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("run_folder", StringType()),
        StructField("line_text", StringType()),
    ]
)

# Inclusive range of values that a working sensor can report.
PLAUSIBLE_RANGES = {
    "temp_c": (0.0, 125.0),
    "cpu_load": (0.0, 100.0),
    "voltage": (0.0, float("inf")),
    "power_watts": (0.0, float("inf")),
}
