"""Per-region reports over the full history.

Readings are aggregated before any sorting, so each window processes only a few rows per region
and time bucket, regardless of fleet size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.hosts import region_time_zone
from fleetgauge.functions.numbers import bin_index, is_finite
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    local_hour_of_day,
    time_bucket_start,
)
from fleetgauge.functions.units import watts_to_kilowatts
from fleetgauge.operators.readings import (
    filter_has_timestamp,
    reporting_hours,
    with_finite_sensors,
    with_reading_date,
    with_region,
)
from fleetgauge.operators.series import Measures, merge_measures

# Additive measures that can be rolled up to compute KPIs at any coarser grain.
KPI_TOTALS: Measures = dict.fromkeys(
    (
        "record_count",
        "anomaly_count",
        "temp_sum",
        "temp_count",
        "cpu_sum",
        "cpu_count",
        "watts",
    ),
    F.sum,
)


def kpi_total_aggregates(limits: Thresholds = ALERT_LIMITS) -> list[Column]:
    """Return the aggregates that compute ``KPI_TOTALS`` from finite readings."""
    return [
        F.count("*").alias("record_count"),
        F.count_if(limits.anomalous()).alias("anomaly_count"),
        F.sum("temp_c").alias("temp_sum"),
        F.count("temp_c").alias("temp_count"),
        F.sum("cpu_load").alias("cpu_sum"),
        F.count("cpu_load").alias("cpu_count"),
        F.sum("power_watts").alias("watts"),
    ]


def with_kpis(totals: DataFrame) -> DataFrame:
    """Add mean temperature, mean CPU load and total power from the ``KPI_TOTALS`` columns."""
    return totals.withColumns(
        {
            "avg_temp_c": F.try_divide("temp_sum", "temp_count"),
            "avg_cpu_load": F.try_divide("cpu_sum", "cpu_count"),
            "total_power_kw": watts_to_kilowatts(F.zeroifnull("watts")),
        }
    )


def kpis_with_subtotals(
    readings: DataFrame, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Compute KPIs and host counts per day and region, per day, per region and in total.

    Readings are pre-aggregated to one row per host and day. Each host has one region, so distinct
    host counts become plain row counts, and the grouping sets never duplicate raw readings.
    """
    rollup_aggs = merge_measures(KPI_TOTALS)
    host_days = (
        with_reading_date(with_finite_sensors(filter_has_timestamp(readings)))
        .groupBy("host_id", "reading_date")
        .agg(*kpi_total_aggregates(limits))
    )
    host_periods = host_days.groupingSets(
        [["host_id", "reading_date"], ["host_id"]], "host_id", "reading_date"
    ).agg(*rollup_aggs)
    totals = (
        with_region(host_periods)
        .groupingSets(
            [["reading_date", "region"], ["reading_date"]], "reading_date", "region"
        )
        .agg(
            *rollup_aggs,
            F.count("host_id").alias("host_count"),
            F.count(F.when(F.col("anomaly_count") > 0, F.col("host_id"))).alias(
                "anomalous_hosts"
            ),
        )
    )
    by_day = F.col("reading_date").isNotNull()
    by_region = F.col("region").isNotNull()
    grain = (
        F.when(by_day & by_region, "day_region")
        .when(by_day, "day")
        .when(by_region, "region")
    )
    return with_kpis(totals).select(
        grain.otherwise("total").alias("grain"),
        "reading_date",
        "region",
        "record_count",
        "host_count",
        "anomaly_count",
        "anomalous_hosts",
        "avg_temp_c",
        "avg_cpu_load",
        "total_power_kw",
    )


def bucketed_cpu_trend(
    readings: DataFrame, bucket_seconds: int = 5 * MINUTE, trailing_seconds: int = HOUR
) -> DataFrame:
    """Compute CPU load per region and time bucket, with a trailing average through each bucket."""
    buckets = (
        with_region(with_finite_sensors(filter_has_timestamp(readings)))
        .groupBy(
            "region",
            time_bucket_start("timestamp", bucket_seconds).alias("bucket_start"),
        )
        .agg(
            F.count("*").alias("reading_count"),
            F.sum("cpu_load").alias("cpu_sum"),
            F.count("cpu_load").alias("cpu_count"),
            F.max("cpu_load").alias("max_cpu_load"),
        )
    )
    window = (
        Window.partitionBy("region")
        .orderBy(F.unix_seconds("bucket_start"))
        .rangeBetween(bucket_seconds - trailing_seconds, 0)
    )
    trailing_mean = F.try_divide(
        F.sum("cpu_sum").over(window), F.sum("cpu_count").over(window)
    )
    return buckets.select(
        "region",
        "bucket_start",
        "reading_count",
        F.try_divide("cpu_sum", "cpu_count").alias("avg_cpu_load"),
        "max_cpu_load",
        trailing_mean.alias("trailing_avg_cpu_load"),
    )


def daily_rhythm(readings: DataFrame, limits: Thresholds = ALERT_LIMITS) -> DataFrame:
    """Compute mean CPU load, mean temperature and anomaly rate per region and local hour of day."""
    # Time zone offsets are multiples of 15 minutes, so convert once per bucket instead of per row.
    buckets = (
        with_region(with_finite_sensors(filter_has_timestamp(readings)))
        .groupBy("region", time_bucket_start("timestamp", 15 * MINUTE).alias("quarter"))
        .agg(*kpi_total_aggregates(limits))
    )
    local_hour = local_hour_of_day("quarter", region_time_zone("region")).alias(
        "local_hour"
    )
    hourly_totals = buckets.groupBy("region", local_hour).agg(
        *merge_measures(KPI_TOTALS)
    )
    return with_kpis(hourly_totals).select(
        "region",
        "local_hour",
        F.col("record_count").alias("reading_count"),
        "avg_cpu_load",
        "avg_temp_c",
        (F.col("anomaly_count") / F.col("record_count")).alias("anomaly_share"),
    )


def _daily_temperature_bins(readings: DataFrame, bin_width: int) -> DataFrame:
    valid_readings = filter_has_timestamp(readings).filter(is_finite("temp_c"))
    bin_start = bin_index("temp_c", lambda index: index * bin_width) * bin_width
    return (
        with_region(with_reading_date(valid_readings))
        .groupBy("region", "reading_date", bin_start.alias("bin_start"))
        .agg(F.count("*").alias("reading_count"))
    )


def daily_temperature_histogram(readings: DataFrame, bin_width: int = 5) -> DataFrame:
    """Count readings per region, day and fixed-width temperature bin, with the cumulative share."""
    day_window = Window.partitionBy("region", "reading_date")
    total = F.sum("reading_count")
    share = total.over(day_window.orderBy("bin_start")) / total.over(day_window)
    return _daily_temperature_bins(readings, bin_width).withColumn(
        "cumulative_share", share
    )


def daily_distribution_shift(readings: DataFrame, bin_width: int = 5) -> DataFrame:
    """Compute the day-over-day total variation distance of each region's temperature histogram.

    Increases and decreases in bin share cancel out, so the distance is the sum of the increases
    and only the current day's bins are needed. It is null if the region has no previous-day data.
    """
    epoch_day = F.unix_date("reading_date")

    def prev_day_window(*partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols).orderBy(epoch_day).rangeBetween(-1, -1)
        )

    day_total = F.sum("reading_count").over(
        Window.partitionBy("region", "reading_date")
    )
    mode_sort_key = F.struct("reading_count", -F.col("bin_start"))
    share_increase = F.greatest(
        F.col("share") - F.zeroifnull("share_before"), F.lit(0.0)
    )
    daily_shifts = (
        _daily_temperature_bins(readings, bin_width)
        .withColumn("share", F.col("reading_count") / day_total)
        .withColumn(
            "share_before", F.sum("share").over(prev_day_window("region", "bin_start"))
        )
        .groupBy("region", "reading_date")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.max_by("bin_start", mode_sort_key).alias("modal_bin_start"),
            F.sum(share_increase).alias("shift"),
        )
    )
    has_prev_day = F.count("*").over(prev_day_window("region")) > 0
    return daily_shifts.withColumn(
        "shift", F.when(has_prev_day, F.least("shift", F.lit(1.0)))
    )


def hourly_availability(readings: DataFrame) -> DataFrame:
    """Count the hosts in service, reporting, joining and leaving per region and hour.

    A host is in service from the hour of its first reading through the hour of its last. A running
    total of joins minus leaves gives that count without generating the hours in between. Only one
    row per host and day is shuffled.
    """
    host_window = Window.partitionBy("host_id")
    day = F.col("day")
    hour = F.col("hour")
    active_hours = F.filter(
        F.sequence(F.lit(0), F.lit(23)), lambda bit: F.bit_get("hours", bit) == 1
    )
    hourly_counts = (
        with_region(reporting_hours(readings))
        .withColumn("hours", active_hours)
        .withColumn(
            "first_hour",
            F.when(day == F.min(day).over(host_window), F.array_min("hours")),
        )
        .withColumn(
            "last_hour",
            F.when(day == F.max(day).over(host_window), F.array_max("hours")),
        )
        .withColumn("hour", F.explode("hours"))
        .groupBy(
            "region", F.timestamp_seconds(day * DAY + hour * HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("hosts_reporting"),
            F.count_if(hour == F.col("first_hour")).alias("hosts_joined"),
            F.count_if(hour == F.col("last_hour")).alias("hosts_left"),
        )
    )
    cumulative_window = Window.partitionBy("region").orderBy("hour_start")
    net_hosts = F.sum(F.col("hosts_joined") - F.col("hosts_left")).over(
        cumulative_window
    )
    return hourly_counts.withColumn(
        "hosts_in_service", net_hosts + F.col("hosts_left")
    ).select(
        "region",
        "hour_start",
        "hosts_in_service",
        "hosts_reporting",
        (F.col("hosts_reporting") / F.col("hosts_in_service")).alias("availability"),
        "hosts_joined",
        "hosts_left",
    )
