"""Reconstruct the dashboard state as of the end of each past hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds, status
from fleetgauge.functions.times import HOUR, MINUTE, time_bucket_index
from fleetgauge.functions.units import watts_to_kilowatts
from fleetgauge.operators.readings import filter_has_timestamp, with_finite_sensors
from fleetgauge.operators.snapshot import WINDOW_SIZE, newest_first
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.workspace import materialize


def _count_newer_readings(*partition_cols: Column | str) -> Column:
    """Count the readings in the partition that precede this row in the dashboard's sort order."""
    recency_window = Window.partitionBy(*partition_cols).orderBy(*newest_first())
    return F.sum("copies").over(recency_window) - F.col("copies")


def _trailing_minutes_per_hour(readings: DataFrame, size: int) -> DataFrame:
    """Return the trailing minutes of each hour needed to cover its latest ``size`` readings."""
    hour_window = Window.partitionBy("hour")
    newer_count = F.sum("count").over(hour_window.orderBy(F.desc("minute"))) - F.col(
        "count"
    )
    return (
        readings.groupBy("minute")
        .count()
        .withColumn("hour", F.floor(F.col("minute") / (HOUR // MINUTE)))
        .withColumn("newer", newer_count)
        .filter(F.col("newer") < size)
        .select("minute", "hour", F.sum("count").over(hour_window).alias("candidates"))
    )


def _latest_readings_per_hour(
    readings: DataFrame, minutes: DataFrame, size: int
) -> DataFrame:
    """Return each hour's latest ``size`` readings with their ``copies`` and ``newer`` counts.

    A large fleet sends far more than ``size`` readings per minute, so candidates are first ranked
    within salted groups. The number of salts balances the partition sizes of the two stages.
    """
    num_salts = F.ceil(F.sqrt(F.col("candidates") / size))
    salt = F.pmod(F.xxhash64(*READING_COLUMNS), num_salts)
    return (
        readings.join(minutes, "minute")
        .groupBy("hour", "candidates", *READING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("newer", _count_newer_readings("hour", salt))
        .filter(F.col("newer") < size)
        .withColumn("newer", _count_newer_readings("hour"))
        .filter(F.col("newer") < size)
    )


def _map_hours_to_windows(minutes: DataFrame, size: int) -> DataFrame:
    """Map each hour to the windows that include it and their remaining capacity (``room``)."""
    hours = minutes.select("hour", "candidates").distinct()
    lookahead_window = Window.orderBy("through").rangeBetween(0, size - 1)
    return (
        hours.withColumn("through", F.sum("candidates").over(Window.orderBy("hour")))
        .withColumn(
            "later", F.collect_list(F.struct("hour", "through")).over(lookahead_window)
        )
        .withColumn("later", F.explode("later"))
        .select(
            "hour",
            F.timestamp_seconds((F.col("later.hour") + 1) * HOUR).alias("as_of"),
            (size - (F.col("later.through") - F.col("through"))).alias("room"),
        )
    )


def hourly_playback(
    readings: DataFrame, size: int = WINDOW_SIZE, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Compute status and summary metrics for the latest ``size`` readings at the end of each hour.

    A dashboard window contains the latest readings from one or more hours. Per-minute counts prune
    the candidates before ranking. The unpartitioned window functions process only one row per hour.
    """
    readings = with_finite_sensors(filter_has_timestamp(readings))
    readings = readings.withColumn("minute", time_bucket_index("timestamp", MINUTE))
    minutes = materialize(_trailing_minutes_per_hour(readings, size), "closing-minutes")

    shown_count = F.col("shown")

    def weighted_mean(sensor: str) -> Column:
        weight = F.when(F.col(sensor).isNotNull(), shown_count)
        return F.try_divide(F.sum(F.col(sensor) * shown_count), F.sum(weight))

    metrics = (
        _latest_readings_per_hour(readings, minutes, size)
        .join(_map_hours_to_windows(minutes, size), "hour")
        .withColumn("shown", F.least("copies", F.col("room") - F.col("newer")))
        .filter(shown_count > 0)
        .groupBy("as_of")
        .agg(
            F.sum(shown_count).alias("record_count"),
            F.sum(F.when(limits.anomalous(), shown_count).otherwise(0)).alias(
                "anomaly_count"
            ),
            weighted_mean("temp_c").alias("avg_temp_c"),
            weighted_mean("cpu_load").alias("avg_cpu_load"),
            watts_to_kilowatts(F.sum(F.zeroifnull("power_watts") * shown_count)).alias(
                "total_power_kw"
            ),
            F.min("timestamp").alias("oldest_timestamp"),
        )
    )
    health_status = status(F.col("anomaly_count") > 0)
    return metrics.select("as_of", health_status.alias("status"), *metrics.columns[1:])
