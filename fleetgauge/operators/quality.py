"""Data quality metrics for host readings: completeness, timeliness and schema consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.json_lines import json_type, variant_of_type
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import MINUTE, seconds_between
from fleetgauge.operators.decode import decode_live_lines, with_json_object
from fleetgauge.operators.readings import filter_has_key, with_reading_date, with_region
from fleetgauge.operators.series import order_statistics, with_preceding_max
from fleetgauge.schema import READING_COLUMNS, SENSORS
from fleetgauge.workspace import materialize

LATE_SECONDS = 10 * MINUTE

# Line numbers are unique, so bucketing by the higher bits caps a bucket at about 16 million rows.
_LINE_RANGE_BITS = 24


def daily_sensor_coverage(readings: DataFrame) -> DataFrame:
    """Count null, non-finite, zero and measured values per day, region and sensor."""

    def profile_sensor(sensor: str) -> Column:
        value = F.col(sensor)
        measured = F.when(is_finite(value) & (value != 0), value)
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.count("*").alias("reading_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(~is_finite(value)).alias("non_finite_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.count(measured).alias("measured_count"),
            (F.count(measured) / F.count("*")).alias("coverage"),
            F.min(measured).alias("min_value"),
            F.max(measured).alias("max_value"),
        )

    return (
        with_region(with_reading_date(readings))
        .groupBy("reading_date", "region")
        .agg(F.array(*map(profile_sensor, SENSORS)).alias("sensors"))
        .select("reading_date", "region", F.inline("sensors"))
    )


def arrival_delay() -> Column:
    """Return the delay in seconds from a reading's event time to its arrival time."""
    return seconds_between("timestamp", "received_at")


def ingest_delays(
    lines: DataFrame,
    late_seconds: int = LATE_SECONDS,
    clock_tolerance_seconds: int = MINUTE,
) -> DataFrame:
    """Compute ingestion delays and counts of late and out-of-order lines per host.

    A line is out of order if an earlier line from the same host has a later timestamp. A median
    delay beyond the tolerance, in either direction, suggests clock skew on the host.
    """
    arrivals = filter_has_key(decode_live_lines(lines)).select(
        "host_id", "line_no", "timestamp", arrival_delay().alias("delay")
    )
    arrivals = materialize(arrivals, "arrivals")

    host_stats = (
        with_preceding_max(
            arrivals,
            "newest_before",
            "timestamp",
            keys=["host_id"],
            order=["line_no"],
            piece=F.shiftright("line_no", _LINE_RANGE_BITS),
        )
        .groupBy("host_id")
        .agg(
            F.count("*").alias("line_count"),
            F.max("delay").alias("max_delay_seconds"),
            F.count_if(F.col("delay") > late_seconds).alias("late_count"),
            F.count_if(F.col("timestamp") < F.col("newest_before")).alias(
                "out_of_order_count"
            ),
        )
    )
    median_rank = (F.col("sample_count") + 1) / 2
    median_positions = {"lower": F.floor(median_rank), "upper": F.ceil(median_rank)}
    median_bounds = order_statistics(
        arrivals, "delay", median_positions, bucket_width=1.0
    )
    median = (F.col("lower") + F.col("upper")) / 2
    return host_stats.join(median_bounds, "host_id").select(
        "host_id",
        "line_count",
        median.alias("median_delay_seconds"),
        "max_delay_seconds",
        "late_count",
        "out_of_order_count",
        (F.abs(median) > clock_tolerance_seconds).alias("clock_suspect"),
    )


def payload_fields(lines: DataFrame) -> DataFrame:
    """Explode each JSON object payload into one row per top-level field, with its JSON type."""
    return (
        with_json_object(lines, "members", "payload")
        .withColumn("host_id", variant_of_type(F.col("members")["host_id"], "string"))
        .select(
            "received_at", "host_id", F.explode("members").alias("field_name", "value")
        )
        .withColumn("json_type", json_type("value"))
        .drop("value")
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report line count, host count and first and last arrival per payload field and JSON type."""
    is_declared = F.col("field_name").isin(*READING_COLUMNS).alias("is_declared")
    return (
        payload_fields(lines)
        .groupBy("field_name", "json_type", is_declared)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("host_id").alias("host_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
