"""Approximate aggregations using fixed-size sketches that are built per partition and merged."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, time_bucket_index
from fleetgauge.operators.readings import (
    filter_has_timestamp,
    filter_has_key,
    with_finite_sensors,
    with_hour_start,
    with_reading_date,
    with_region,
)
from fleetgauge.schema import SENSORS

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HOST_SKETCH_BITS = 14

# The sensors for which the live feed sends 0 when a host does not have them.
OPTIONAL_SENSORS = ("voltage", "power_watts")


def hourly_host_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of host IDs per region and hour."""
    # Hash host IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("host_id"), HOST_SKETCH_BITS)
    return (
        with_region(with_hour_start(filter_has_key(readings)))
        .groupBy("region", "hour_start")
        .agg(F.count("*").alias("reading_count"), sketch.alias("host_sketch"))
    )


def active_hosts_by_hour(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per region for each hour and its trailing 24-hour window."""
    hour = time_bucket_index("hour_start", HOUR)
    trailing_24h_window = (
        Window.partitionBy("region").orderBy(hour).rangeBetween(-23, 0)
    )
    trailing_24h_sketch = F.hll_union_agg("host_sketch").over(trailing_24h_window)
    return sketches.select(
        "region",
        "hour_start",
        "reading_count",
        F.hll_sketch_estimate("host_sketch").alias("active_hosts"),
        F.hll_sketch_estimate(trailing_24h_sketch).alias("active_hosts_24h"),
    )


def active_hosts_between(
    sketches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Estimate distinct hosts per region over the hours that start in ``[start, end)``."""
    sketches_in_range = sketches.filter(
        (F.col("hour_start") >= start) & (F.col("hour_start") < end)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("host_sketch"))
    return sketches_in_range.groupBy("region").agg(estimate.alias("active_hosts"))


def daily_sensor_quantiles(
    readings: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate sensor percentiles per region and day, within a relative ``rank_error``."""
    fractions = [percent / 100 for percent in percents]
    cleaned = with_finite_sensors(filter_has_timestamp(readings)).withColumns(
        {sensor: F.nullifzero(sensor) for sensor in OPTIONAL_SENSORS}
    )
    summaries = [
        F.struct(
            F.lit(sensor).alias("sensor"),
            F.count(sensor).alias("value_count"),
            F.percentile_approx(sensor, fractions, round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        for sensor in SENSORS
    ]
    return (
        with_region(with_reading_date(cleaned))
        .groupBy("region", "reading_date")
        .agg(F.array(*summaries).alias("sensors"))
        .select("region", "reading_date", F.inline("sensors"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {f"p{percent}": F.col("quantiles")[i] for i, percent in enumerate(percents)}
        )
        .drop("quantiles")
    )
