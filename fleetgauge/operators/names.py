"""Detect host names that do not map one-to-one to machines and so distort per-host reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.hosts import classify_region
from fleetgauge.functions.times import HOUR, seconds_between, time_bucket_index
from fleetgauge.operators.readings import (
    filter_has_key,
    filter_has_host,
    with_finite_sensors,
)
from fleetgauge.schema import READING_COLUMNS, READING_KEY
from fleetgauge.workspace import materialize


def name_variants(readings: DataFrame) -> DataFrame:
    """Find case or padding variants of a more common host name, with the region of each name."""
    name_counts = (
        filter_has_host(readings)
        .groupBy("host_id")
        .agg(
            F.count("*").alias("reading_count"),
            F.lower(F.trim("host_id")).alias("folded"),
        )
    )
    most_common = F.min(F.struct(-F.col("reading_count"), "host_id"))["host_id"]
    canonical_names = name_counts.groupBy("folded").agg(
        most_common.alias("usual_host_id")
    )
    return (
        name_counts.join(canonical_names, "folded")
        .filter(F.col("host_id") != F.col("usual_host_id"))
        .select(
            "host_id",
            classify_region("host_id").alias("region"),
            "reading_count",
            "usual_host_id",
            classify_region("usual_host_id").alias("usual_region"),
        )
    )


def shared_names(readings: DataFrame, min_rival_share: float = 0.3) -> DataFrame:
    """Find host names shared by multiple machines and estimate the number of machines.

    After exact duplicates are dropped, a single machine produces one reading per timestamp at even
    intervals, whatever its reporting rate. A reading counts as a conflict (``rivals``) if it shares
    a timestamp with another, follows an unusually short interval, or reverts to the temperature of
    two readings earlier. A name is flagged if its share of conflicts reaches ``min_rival_share``
    and it reports at least 1.5 times as often as is typical for the fleet.
    """
    hour_window = Window.partitionBy("host_id", "hour")
    ordered_window = hour_window.orderBy("timestamp")

    def temp_delta(offset: int) -> Column:
        return F.abs(F.col("temp_c") - F.lag("temp_c", offset).over(ordered_window))

    gap = seconds_between(F.lag("timestamp").over(ordered_window), "timestamp")
    is_conflict = (F.col("gap") < 0.75 * F.avg("gap").over(hour_window)) | (
        temp_delta(1) > 4 * temp_delta(2) + 5
    )
    rates = (
        with_finite_sensors(filter_has_key(readings))
        .select(*READING_COLUMNS)
        .distinct()
        .groupBy(*READING_KEY, time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(F.count("*").alias("readings"), F.max("temp_c").alias("temp_c"))
        .withColumn("gap", gap)
        .withColumn("rivals", F.col("readings") - F.when(is_conflict, 0).otherwise(1))
        .groupBy("host_id")
        .agg(
            (F.sum("readings") / F.count_if(F.col("gap").isNull())).alias(
                "readings_per_hour"
            ),
            (F.sum("rivals") / F.sum("readings")).alias("rival_share"),
        )
    )
    rates = materialize(rates, "reporting-rates")
    rate = F.col("readings_per_hour")
    has_conflicts = F.col("rival_share") >= min_rival_share
    typical_rate = (
        rates.filter(~has_conflicts)
        .select(F.mode(F.round(rate), deterministic=True))
        .scalar()
    )
    estimates = rates.withColumn(
        "estimated_machines", F.round(rate / typical_rate).cast("long")
    )
    return estimates.filter(
        has_conflicts & (F.coalesce("estimated_machines", F.lit(2)) >= 2)
    )
