"""Parse JSON lines into readings. Each line yields one row, and malformed lines never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.json_lines import (
    PARSED,
    line_status,
    parse_with_sentinel,
    variant_of_type,
    extract_complete_object,
)
from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.functions.times import (
    epoch_millis_to_timestamp,
    parse_iso_timestamp,
    parse_local_timestamp,
)
from fleetgauge.schema import SENSORS

# Schema of a live line, as declared by the host agent.
LIVE_FIELDS = "host_id string, timestamp string, temp_c int, cpu_load int, voltage double, power_watts double"
# Archived timestamps are strings in some runs and numbers in others.
ARCHIVE_FIELDS = (
    "host_id variant, timestamp variant, "
    "temp_c double, cpu_load double, voltage double, power_watts double"
)


def with_json_object(
    lines: DataFrame, output_col: str, json_col: str, schema: str | None = None
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the line is exactly one object.

    With a DDL ``schema``, the result is a struct in which only missing or mistyped fields are set
    to null. Without one, it is a map from each top-level key to its variant value.
    """
    # Predicate pushdown would inline a plain column's expression into each filter and re-parse the
    # line every time. Spark does not push these filters below a generator such as explode.
    parsed = lines.withColumn(
        output_col, F.explode(F.array(parse_with_sentinel(json_col, schema)))
    )
    return parsed.withColumn(output_col, extract_complete_object(F.col(output_col)))


def _sensor_columns() -> list[Column]:
    return [
        finite_or_null(F.col(f"fields.{name}").cast("double")).alias(name)
        for name in SENSORS
    ]


def decode_live_lines(lines: DataFrame, zone: str = "Z") -> DataFrame:
    """Add ``line_status`` and the six reading columns to a batch or stream with a ``payload``.

    Missing, mistyped or unparsable values become null. ``zone`` is the hosts' time zone.
    """
    return with_json_object(lines, "fields", "payload", LIVE_FIELDS).select(
        *lines.columns,
        line_status("payload", "fields").alias("line_status"),
        "fields.host_id",
        parse_local_timestamp("fields.timestamp", zone).alias("timestamp"),
        *_sensor_columns(),
    )


def decode_archive_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_status`` and the six reading columns to rows with a ``line_text``.

    Timestamps are either ISO-8601 strings or integer epoch milliseconds.
    """
    timestamp = F.coalesce(
        epoch_millis_to_timestamp(variant_of_type("fields.timestamp", "bigint")),
        parse_iso_timestamp(variant_of_type("fields.timestamp", "string")),
    )
    return with_json_object(lines, "fields", "line_text", ARCHIVE_FIELDS).select(
        *lines.columns,
        line_status("line_text", "fields").alias("line_status"),
        variant_of_type("fields.host_id", "string").alias("host_id"),
        timestamp.alias("timestamp"),
        *_sensor_columns(),
    )


def archived_readings(lines: DataFrame) -> DataFrame:
    """Decode archive lines into readings, dropping blank and corrupt lines."""
    decoded = decode_archive_lines(lines)
    return decoded.filter(F.col("line_status") == PARSED).drop(
        "line_text", "line_status"
    )
