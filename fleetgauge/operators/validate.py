"""Validate history rows and live lines. ``reason`` is the first failed check, or null if valid.

In order, the reasons are ``blank`` and ``corrupt`` (live lines only), ``no_host``, ``bad_time``,
``bad_number`` (an unparseable sensor value) and ``out_of_range``. Missing sensor values are valid.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import is_plausible
from fleetgauge.functions.json_lines import PARSED, is_blank
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.normalize import parse_numeric_field
from fleetgauge.schema import SENSORS
from fleetgauge.sources.feeds import Feed


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _rejection_reason(
    host: Column, timestamp: Column, bad_number: Column, out_of_range: Column
) -> Column:
    return (
        F.when(is_blank(host), "no_host")
        .when(timestamp.isNull(), "bad_time")
        .when(bad_number, "bad_number")
        .when(out_of_range, "out_of_range")
    )


def validate_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a rejection ``reason`` to a feed's rows. Range checks use the feed's source units."""
    parsed_values = {
        field: parse_numeric_field(df, field.name) for field in feed.sensors.values()
    }
    reason = _rejection_reason(
        F.col(feed.host_field),
        feed.parse_time(F.col(feed.time_field)),
        _any(
            F.col(field.name).isNotNull() & value.isNull()
            for field, value in parsed_values.items()
        ),
        _any(
            ~value.between(*field.valid_range) for field, value in parsed_values.items()
        ),
    )
    return df.withColumn("reason", reason)


def validate_live_lines(lines: DataFrame) -> DataFrame:
    """Decode a batch or stream of live lines and add a rejection ``reason``."""

    def is_unparseable(sensor: str) -> Column:
        # Only the few lines with a null sensor are re-parsed to check for a raw value.
        raw_value = F.from_json("payload", f"{sensor} string")[sensor]
        return F.col(sensor).isNull() & raw_value.isNotNull()

    field_error = _rejection_reason(
        F.col("host_id"),
        F.col("timestamp"),
        _any(is_unparseable(sensor) for sensor in SENSORS),
        _any(~is_plausible(sensor) for sensor in SENSORS),
    )
    reason = F.when(F.col("line_status") == PARSED, field_error).otherwise(
        F.col("line_status")
    )
    return decode_live_lines(lines).withColumn("reason", reason)
