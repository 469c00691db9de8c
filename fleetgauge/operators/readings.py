"""Common filters and derived columns for reports on readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds, is_plausible
from fleetgauge.functions.hosts import classify_region
from fleetgauge.functions.numbers import finite_or_null, is_finite
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_date,
    utc_hour_of_day,
)
from fleetgauge.schema import READING_KEY, SENSORS


def with_finite_sensors(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite sensor values with null."""
    return readings.withColumns({sensor: finite_or_null(sensor) for sensor in SENSORS})


def with_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", classify_region("host_id"))


def with_reading_date(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    return df.withColumn("reading_date", utc_date(time_col))


def with_hour_start(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", time_bucket_start("timestamp", HOUR))


def filter_has_timestamp(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("timestamp").isNotNull())


def filter_has_host(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("host_id").isNotNull())


def filter_has_key(readings: DataFrame) -> DataFrame:
    """Return readings that have both a host ID and a timestamp."""
    return filter_has_host(filter_has_timestamp(readings))


def filter_missing_key(readings: DataFrame) -> DataFrame:
    """Return readings with a null host ID or timestamp, which :func:`filter_has_key` drops."""
    return readings.filter(F.col("host_id").isNull() | F.col("timestamp").isNull())


def filter_plausible(readings: DataFrame, *sensors: str) -> DataFrame:
    """Return readings where each of ``sensors`` has a value plausible for a working sensor."""
    for sensor in sensors:
        readings = readings.filter(is_plausible(sensor))
    return readings


def anomalies(readings: DataFrame, limits: Thresholds = ALERT_LIMITS) -> DataFrame:
    """Return overheating or overloaded readings, filtering first to allow predicate pushdown."""
    return with_finite_sensors(readings.filter(limits.anomalous()))


def sensor_points(readings: DataFrame, sensor: str) -> DataFrame:
    """Return the sensor's maximum finite value per host and timestamp."""
    valid_readings = filter_has_key(readings).filter(is_finite(sensor))
    return valid_readings.groupBy(*READING_KEY).agg(F.max(sensor).alias(sensor))


def reporting_hours(readings: DataFrame) -> DataFrame:
    """Return a bitmask of reporting ``hours`` and the reading count per host and epoch ``day``."""
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour_of_day("timestamp"))
    by_host_day = filter_has_key(readings).groupBy(
        "host_id", time_bucket_index("timestamp", DAY).alias("day")
    )
    return by_host_day.agg(
        F.bit_or(hour_bit).alias("hours"), F.count("*").alias("reading_count")
    )
