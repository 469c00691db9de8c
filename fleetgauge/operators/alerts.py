"""Per-host alerts built from anomalous readings, with preceding events and recovery metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.times import HOUR, MINUTE, seconds_between, time_bucket_index
from fleetgauge.operators.readings import (
    anomalies,
    filter_has_key,
    with_finite_sensors,
    with_region,
)
from fleetgauge.operators.series import (
    lookback_max,
    lookback_sum,
    value_runs,
    with_lookback,
)
from fleetgauge.schema import READING_KEY
from fleetgauge.workspace import materialize


def anomaly_log(
    readings: DataFrame, limits: Thresholds = ALERT_LIMITS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return the anomalous readings in a batch or stream with their region and cause.

    Columns listed in ``keep`` are passed through and come first in the output.
    """
    return with_region(anomalies(readings, limits)).select(
        *keep,
        "timestamp",
        "host_id",
        "region",
        "temp_c",
        "cpu_load",
        limits.cause().alias("cause"),
    )


def episodes(readings: DataFrame, limits: Thresholds = ALERT_LIMITS) -> DataFrame:
    """Group each host's consecutive anomalous points into one alert, regardless of time gaps.

    A point aggregates all readings with the same host and timestamp. ``recovered_at`` is the
    timestamp of the host's first point after the alert.
    """
    points = (
        with_finite_sensors(filter_has_key(readings))
        .groupBy(*READING_KEY)
        .agg(
            F.bool_or(limits.anomalous()).alias("is_anomalous"),
            F.max("temp_c").alias("peak_temp_c"),
            F.max("cpu_load").alias("peak_cpu_load"),
        )
    )
    peak_measures = {"peak_temp_c": F.max, "peak_cpu_load": F.max}
    return value_runs(
        points, "is_anomalous", peak_measures, keep=F.col("is_anomalous")
    ).select(
        "host_id",
        "started_at",
        "ended_at",
        F.col("next_at").alias("recovered_at"),
        "point_count",
        *peak_measures,
    )


def recovery_by_region(alerts: DataFrame) -> DataFrame:
    """Summarize recovery time and healthy time between alerts per region from :func:`episodes`."""
    recovery_time = seconds_between("started_at", "recovered_at")
    host_stats = alerts.groupBy("host_id").agg(
        F.count("*").alias("alerts"),
        F.count("recovered_at").alias("recoveries"),
        F.sum(recovery_time).alias("recovering"),
        F.max(recovery_time).alias("slowest"),
        seconds_between(F.min("started_at"), F.max("started_at")).alias(
            "first_to_last"
        ),
        F.max_by(recovery_time, "started_at").alias("last_recovery"),
    )
    # Between the starts of its first and last alert, a host was either recovering or healthy.
    healthy_time = (
        F.col("first_to_last") - F.col("recovering") + F.zeroifnull("last_recovery")
    )
    return (
        with_region(host_stats)
        .groupBy("region")
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.sum(F.col("alerts") - F.col("recoveries")).alias("open_count"),
            F.try_divide(F.sum("recovering"), F.sum("recoveries")).alias(
                "avg_recovery_seconds"
            ),
            F.max("slowest").alias("max_recovery_seconds"),
            F.try_divide(F.sum(healthy_time), F.sum(F.col("alerts") - 1)).alias(
                "avg_healthy_seconds"
            ),
        )
    )


def _last_event_time_aggregates(limits: Thresholds) -> dict[str, Column]:
    """Return aggregates for the latest temperature measurement, overheating and overload times."""
    conditions = {
        "measured_at": F.col("temp_c").isNotNull(),
        "hot_at": limits.overheating(),
        "overload_at": limits.overloaded(),
    }
    return {
        name: F.max(F.when(cond, F.col("timestamp")))
        for name, cond in conditions.items()
    }


def outages(
    readings: DataFrame,
    gap_seconds: int = 30 * MINUTE,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Find per-host reporting gaps over ``gap_seconds`` and flag those right after overheating.

    Such a gap cannot fit within a ``gap_seconds`` time bucket, so only the first and last
    timestamps of each bucket are compared.
    """
    buckets = (
        filter_has_key(readings)
        .groupBy("host_id", time_bucket_index("timestamp", gap_seconds).alias("slot"))
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("gap_start"),
            _last_event_time_aggregates(limits)["hot_at"].alias("last_hot_at"),
        )
    )
    gap_end = F.lead("first_at").over(Window.partitionBy("host_id").orderBy("slot"))
    return buckets.select(
        "host_id",
        "gap_start",
        gap_end.alias("gap_end"),
        seconds_between("gap_start", gap_end).alias("gap_seconds"),
        F.col("last_hot_at").eqNullSafe(F.col("gap_start")).alias("overheated_before"),
    ).filter(F.col("gap_seconds") > gap_seconds)


def _overheating_context_hours(readings: DataFrame, limits: Thresholds) -> DataFrame:
    """Return each host's overheating hours and the reporting hour preceding each of them.

    The ``before`` struct holds the host's latest event timestamps prior to that hour.
    """
    event_aggs = _last_event_time_aggregates(limits)
    host_window = Window.partitionBy("host_id").orderBy("hour")
    preceding_window = host_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_times = (
        F.max(agg).over(preceding_window).alias(name)
        for name, agg in event_aggs.items()
    )
    is_context_hour = (
        F.count(event_aggs["hot_at"]).over(host_window.rowsBetween(0, 1)) > 0
    )
    return (
        readings.groupBy("host_id", "hour")
        .agg(F.struct(*prev_times).alias("before"), is_context_hour.alias("matters"))
        .filter("matters")
    )


def overheating_onsets(
    readings: DataFrame, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Return each overheating onset with the prior hour's mean load and the last overload time.

    Hourly aggregates carry forward event times from a host's full history, so individual points
    are only evaluated in the few hours around overheating.
    """
    readings = with_finite_sensors(filter_has_key(readings))
    hour = time_bucket_index("timestamp", HOUR)
    readings = readings.withColumn("hour", hour)
    context_hours = materialize(
        _overheating_context_hours(readings, limits), "hot-hours"
    )

    host_hour_window = Window.partitionBy("host_id", hour).orderBy("timestamp")
    preceding_window = host_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_times = (
        F.greatest(F.max(agg).over(preceding_window), f"before.{name}").alias(
            f"last_{name}"
        )
        for name, agg in _last_event_time_aggregates(limits).items()
    )
    # Spark only splits a skewed join if the next step does not rely on its join key partitioning.
    points = (
        readings.join(context_hours, ["host_id", "hour"])
        .groupBy(*READING_KEY, "before")
        .agg(
            F.max("temp_c").alias("temp_c"),
            F.count("cpu_load").alias("load_count"),
            F.sum("cpu_load").alias("load_sum"),
            *prev_times,
        )
    )

    was_within_limit = ~F.col("last_measured_at").eqNullSafe(F.col("last_hot_at"))
    load_measures = {"samples": (F.sum, "load_count"), "total": (F.sum, "load_sum")}
    sample_count = lookback_sum("samples")
    return (
        with_lookback(points, HOUR, load_measures)
        .filter(limits.overheating() & was_within_limit)
        .select(
            "host_id",
            F.col("timestamp").alias("onset_at"),
            "temp_c",
            sample_count.alias("load_samples"),
            F.try_divide(lookback_sum("total"), sample_count).alias(
                "avg_cpu_load_before"
            ),
            "last_overload_at",
        )
    )


def overheating_after_overload(
    readings: DataFrame,
    within_seconds: int = 10 * MINUTE,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Return overheating readings at most ``within_seconds`` after an overload on the same host.

    Adds the count, latest timestamp and peak load of those overloads. Overloads are aggregated per
    host and timestamp, which avoids a pairwise join of readings.
    """
    events = anomalies(filter_has_key(readings), limits)
    points = events.groupBy(*READING_KEY).agg(
        F.count_if(limits.overloaded()).alias("overloads"),
        _last_event_time_aggregates(limits)["overload_at"].alias("overload_at"),
        F.max(F.when(limits.overloaded(), F.col("cpu_load"))).alias("load"),
    )
    overload_measures = {
        "count": (F.sum, "overloads"),
        "at": (F.max, "overload_at"),
        "peak": (F.max, "load"),
    }
    points_after_overload = (
        with_lookback(points, within_seconds, overload_measures)
        .select(
            *READING_KEY,
            lookback_sum("count").alias("overload_count"),
            lookback_max("at").alias("last_overload_at"),
            lookback_max("peak").alias("peak_cpu_load"),
        )
        .filter(F.col("overload_count") > 0)
    )
    return events.filter(limits.overheating()).join(
        points_after_overload, list(READING_KEY)
    )
