"""Dashboard snapshot: a window of the latest readings and the panels computed from it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import (
    ALERT_LIMITS,
    NO_DATA,
    Thresholds,
    kpi_aggregates,
    status,
)
from fleetgauge.functions.numbers import bin_index, format_with_unit
from fleetgauge.operators.readings import (
    anomalies,
    filter_has_timestamp,
    with_finite_sensors,
    with_region,
)
from fleetgauge.schema import READING_COLUMNS, SENSORS

# Dashboard defaults: readings in the window, rows in the feed and bins in the histogram.
WINDOW_SIZE = 2000
FEED_SIZE = 15
HISTOGRAM_BINS = 20

MAX_SCAN_TASKS = 8192


@dataclass(frozen=True)
class SnapshotSettings:
    window_size: int = WINDOW_SIZE
    feed_size: int = FEED_SIZE
    histogram_bins: int = HISTOGRAM_BINS
    limits: Thresholds = ALERT_LIMITS


DEFAULT_SNAPSHOT = SnapshotSettings()


def newest_first() -> list[Column]:
    """Return a newest-first sort order, with tiebreakers so results don't depend on partitioning."""
    tiebreakers = [F.asc_nulls_last(name) for name in ("host_id", *SENSORS)]
    return [F.desc_nulls_last("timestamp"), *tiebreakers]


def _limit_scan_tasks(df: DataFrame) -> DataFrame:
    """Cap the partition count, since every task in a top-N sends its rows to one final task."""
    return df.coalesce(MAX_SCAN_TASKS)


def filter_since_nth_latest(readings: DataFrame, count: int) -> DataFrame | None:
    """Return readings at or after the ``count``-th latest timestamp, or None if too few have one.

    Finding the cutoff reads a single column, and filtering on it lets the scan skip older row groups.
    """
    timestamps = _limit_scan_tasks(filter_has_timestamp(readings).select("timestamp"))
    latest = timestamps.orderBy(F.desc("timestamp")).limit(count)
    row_count, cutoff = latest.select(
        F.count("*"), F.unix_micros(F.min("timestamp"))
    ).first()
    if row_count < count:
        return None
    return readings.filter(F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff)))


def window_candidates(readings: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Prefilter a stored table to the rows that could be among the latest ``size`` readings."""
    latest = filter_since_nth_latest(readings, size)
    return readings if latest is None else latest


def recent_window(readings: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return the latest ``size`` readings with ``row_rank`` and ``region``, avoiding a full sort."""
    candidates = _limit_scan_tasks(
        with_finite_sensors(readings.select(*READING_COLUMNS))
    )
    latest = candidates.orderBy(*newest_first()).limit(size)
    row_rank = F.row_number().over(Window.orderBy(*newest_first()))
    return with_region(latest.select(row_rank.alias("row_rank"), *READING_COLUMNS))


def window_summary(
    window_df: DataFrame, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Return one row with the status, the KPIs and the latest reading's deltas from the mean."""

    def delta_from_mean(sensor: str) -> Column:
        return F.min_by(sensor, "row_rank") - F.avg(sensor)

    kpis = window_df.agg(
        *kpi_aggregates(limits),
        delta_from_mean("temp_c").alias("temp_delta"),
        delta_from_mean("cpu_load").alias("cpu_delta"),
    )
    health_status = status(F.col("anomaly_count") > 0)
    return kpis.select(
        F.when(F.col("record_count") == 0, NO_DATA)
        .otherwise(health_status)
        .alias("status"),
        *kpis.columns,
        format_with_unit("avg_temp_c", " °C").alias("temp_label"),
        format_with_unit("avg_cpu_load", "%").alias("cpu_label"),
        format_with_unit("total_power_kw", " kW").alias("power_label"),
    )


def alert_status(window_df: DataFrame, limits: Thresholds = ALERT_LIMITS) -> DataFrame:
    """Return the banner status and anomaly count. The count is of readings, not hosts."""
    return window_summary(window_df, limits).select("status", "anomaly_count")


def headline_kpis(window_df: DataFrame) -> DataFrame:
    """Return the headline KPIs and their deltas, with formatted display labels."""
    delta_labels = {
        f"{name}_label": format_with_unit(name, "")
        for name in ("temp_delta", "cpu_delta")
    }
    return (
        window_summary(window_df)
        .drop("status", "anomaly_count")
        .withColumns(delta_labels)
    )


def anomaly_details(
    window_df: DataFrame, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    columns = ("row_rank", "timestamp", "host_id", "region", "temp_c", "cpu_load")
    return anomalies(window_df, limits).select(*columns)


def cpu_trend(window_df: DataFrame) -> DataFrame:
    """Average CPU load by timestamp and region. All-null groups are kept with a null mean."""
    return (
        filter_has_timestamp(window_df)
        .groupBy("timestamp", "region")
        .agg(F.avg("cpu_load").alias("avg_cpu_load"))
    )


def region_health(window_df: DataFrame, limits: Thresholds = ALERT_LIMITS) -> DataFrame:
    """Compute KPIs per region and rank the regions by reading count."""
    kpis = window_df.groupBy("region").agg(*kpi_aggregates(limits))
    volume_rank = F.row_number().over(Window.orderBy(F.desc("record_count"), "region"))
    return kpis.select("region", volume_rank.alias("volume_rank"), *kpis.columns[1:])


def volume_by_region(window_df: DataFrame) -> DataFrame:
    return region_health(window_df).select("region", "volume_rank", "record_count")


def _times_power_of_ten(value: Column, exponent: Column) -> Column:
    """Scale by a power of ten. Negative exponents divide, as 3 / 10 == 0.3 but 3 * 0.1 != 0.3."""
    power = F.pow(10.0, F.abs(exponent))
    return F.when(exponent < 0, value / power).otherwise(value * power)


def _nice_bin_width(temperatures: DataFrame, bins: int) -> Column:
    """Return the smallest width (1, 2 or 5 times 10^n) at which ``bins`` bins span the range."""
    low, high = F.min("temp_c"), F.max("temp_c")
    # Use decimals so that 60.1 - 40.1 is exactly 20. Fall back to doubles on overflow or underflow.
    decimal_width = (
        high.try_cast("decimal(30,15)") - low.try_cast("decimal(30,15)")
    ) / bins
    min_width = F.coalesce(
        F.nullifzero(decimal_width.cast("double")), high / bins - low / bins
    )
    min_width_df = temperatures.agg(
        F.when(min_width > 0, min_width).otherwise(1.0).alias("needed")
    )

    exponent = F.floor(F.log10("needed")).alias("exponent")
    widths = F.array(
        *(F.struct(F.lit(step).alias("step"), exponent) for step in (1, 2, 5, 10))
    )
    valid_widths = F.filter(
        widths,
        lambda width: _times_power_of_ten(width.step, width.exponent)
        >= F.col("needed"),
    )
    return min_width_df.select(F.get(valid_widths, 0)).scalar()


def temperature_histogram(
    window_df: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count readings per region in about ``bins`` bins, with round edges shared by all regions."""

    def bin_edge(index: Column) -> Column:
        return _times_power_of_ten(index * F.col("width.step"), F.col("width.exponent"))

    temperatures = window_df.select("region", "temp_c").filter(
        F.col("temp_c").isNotNull()
    )
    return (
        temperatures.withColumn("width", _nice_bin_width(temperatures, bins))
        .withColumn("bin", bin_index("temp_c", bin_edge))
        .withColumns(
            {"bin_start": bin_edge(F.col("bin")), "bin_end": bin_edge(F.col("bin") + 1)}
        )
        .groupBy("region", "bin_start", "bin_end")
        .agg(F.count("*").alias("reading_count"))
    )


def snapshot_panels(
    window_df: DataFrame, settings: SnapshotSettings = DEFAULT_SNAPSHOT
) -> dict[str, DataFrame]:
    """Build the seven dashboard panels, keyed by name and each sorted in display order."""
    return {
        "status": alert_status(window_df, settings.limits),
        "headline": headline_kpis(window_df),
        "anomalies": anomaly_details(window_df, settings.limits).orderBy("row_rank"),
        "cpu_trend": cpu_trend(window_df).orderBy("timestamp", "region"),
        "volume": volume_by_region(window_df).orderBy("volume_rank"),
        "histogram": temperature_histogram(window_df, settings.histogram_bins).orderBy(
            "bin_start"
        ),
        "feed": window_df.filter(F.col("row_rank") <= settings.feed_size).orderBy(
            "row_rank"
        ),
    }
