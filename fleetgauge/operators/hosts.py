"""Per-host reports. Each aggregates before shuffling to avoid skew from high-volume hosts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, NORMAL, Thresholds, status
from fleetgauge.functions.numbers import finite_or_null, is_finite
from fleetgauge.functions.times import HOUR, seconds_between
from fleetgauge.operators.readings import (
    filter_has_key,
    filter_has_host,
    with_finite_sensors,
    with_hour_start,
    with_reading_date,
    with_region,
)
from fleetgauge.operators.series import order_statistics
from fleetgauge.schema import SENSORS
from fleetgauge.workspace import materialize


def hourly_rollup(readings: DataFrame, limits: Thresholds = ALERT_LIMITS) -> DataFrame:
    """Aggregate readings to one row per host and hour, for charts over long time ranges."""
    return (
        with_hour_start(with_finite_sensors(filter_has_key(readings)))
        .groupBy("host_id", "hour_start")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(limits.anomalous()).alias("anomaly_count"),
            F.min("temp_c").alias("min_temp_c"),
            F.avg("temp_c").alias("avg_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            F.avg("cpu_load").alias("avg_cpu_load"),
            F.max("cpu_load").alias("max_cpu_load"),
            F.avg("voltage").alias("avg_voltage"),
            F.avg("power_watts").alias("avg_power_watts"),
        )
    )


def latest_state(
    readings: DataFrame, silent_seconds: int = HOUR, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Return each host's latest reading, its deviation from the host's mean, and the host's status.

    Timestamp ties are broken by the lowest sensor values, with nulls last. A host is ``silent`` if
    it lags the most recently seen host by more than ``silent_seconds``.
    """
    readings = with_finite_sensors(filter_has_key(readings))
    sort_key = F.struct(
        -F.unix_micros("timestamp"),
        *(F.coalesce(sensor, F.lit(math.inf)).alias(sensor) for sensor in SENSORS),
    )
    hosts = readings.groupBy("host_id").agg(
        F.max("timestamp").alias("last_seen"),
        F.min(sort_key).alias("newest"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("cpu_load").alias("avg_cpu_load"),
    )
    hosts = materialize(hosts, "host-states")
    latest_timestamp = hosts.select(F.max("last_seen")).scalar()
    is_silent = seconds_between("last_seen", latest_timestamp) > silent_seconds
    return hosts.withColumns(
        {sensor: finite_or_null(f"newest.{sensor}") for sensor in SENSORS}
    ).select(
        "host_id",
        "last_seen",
        *SENSORS,
        (F.col("temp_c") - F.col("avg_temp_c")).alias("temp_delta"),
        (F.col("cpu_load") - F.col("avg_cpu_load")).alias("cpu_delta"),
        F.when(is_silent, "silent")
        .otherwise(status(limits.anomalous()))
        .alias("status"),
    )


def daily_worst_hosts(
    readings: DataFrame, count: int = 10, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Return the top ``count`` hosts by anomaly count per day and region, hottest first on ties."""
    host_days = (
        with_reading_date(with_finite_sensors(filter_has_key(readings)))
        .groupBy("reading_date", "host_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(limits.anomalous()).alias("anomaly_count"),
            F.max("temp_c").alias("max_temp_c"),
            F.max("cpu_load").alias("max_cpu_load"),
        )
        .filter(F.col("anomaly_count") > 0)
    )
    rank_window = Window.partitionBy("reading_date", "region").orderBy(
        F.desc("anomaly_count"), F.desc_nulls_last("max_temp_c"), "host_id"
    )
    # Spark applies the rank limit within each task before the shuffle.
    return (
        with_region(host_days)
        .withColumn("host_rank", F.row_number().over(rank_window))
        .filter(F.col("host_rank") <= count)
        .select("reading_date", "region", "host_rank", *host_days.columns[1:])
    )


def capacity_percentiles(
    readings: DataFrame, idle_below: float = 20.0, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Compute exact CPU load percentiles per host and flag idle or overloaded hosts by p95."""

    def nearest_rank(percent: int) -> Column:
        return F.ceil(F.col("sample_count") * percent / 100)

    ranks = {f"p{percent}_cpu_load": nearest_rank(percent) for percent in (50, 95, 99)}
    valid_readings = filter_has_host(readings).filter(is_finite("cpu_load"))
    p95_load = F.col("p95_cpu_load")
    sizing = F.when(p95_load > limits.cpu_load, "overloaded").when(
        p95_load < idle_below, "idle"
    )
    percentiles = order_statistics(valid_readings, "cpu_load", ranks, bucket_width=1.0)
    return percentiles.withColumn("sizing", sizing.otherwise(NORMAL))
