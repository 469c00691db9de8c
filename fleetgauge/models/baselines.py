"""Per-host and per-region baselines, and anomaly scoring of readings against them.

The scoring functions accept both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import exceeds, is_finite, has_variation
from fleetgauge.models.regression import MIN_SAMPLES, load_temperature_covariance_stats
from fleetgauge.operators.normalize import union_by_name
from fleetgauge.operators.readings import filter_has_host, filter_plausible, with_region
from fleetgauge.session import session_settings
from fleetgauge.workspace import materialize

CLIP_DEVIATIONS = 3
CLIP_SLACK = 0.000001
MAX_CLIPS = 10

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
OUTLIER_SCORE = 13.8155

_SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def _host_statistics(value_counts: DataFrame, iteration: int) -> DataFrame:
    """Compute each host's temperature mean and standard deviation from its value counts."""
    value, weight = F.col("temp_c"), F.col("count")
    mean = F.sum(weight * value) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * value * value) / F.sum(weight) - mean * mean, F.lit(0.0)
    )
    return value_counts.groupBy("host_id").agg(
        F.lit(iteration).alias("rounds_used"),
        F.sum(weight).alias("kept_count"),
        mean.alias("baseline_mean"),
        F.when(has_variation(value), F.sqrt(variance))
        .otherwise(0.0)
        .alias("baseline_stddev"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )


def clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute each host's baseline temperature and alert limit by iterative three-sigma clipping.

    The readings are scanned once to build per-host value counts. Each iteration re-aggregates
    those counts for the hosts that still have outliers.
    """
    mean = F.col("baseline_mean")
    value = F.col("temp_c")
    cutoff = CLIP_DEVIATIONS * F.col("baseline_stddev") + CLIP_SLACK
    has_outliers = F.greatest(F.col("highest") - mean, mean - F.col("lowest")) > cutoff
    is_inlier = value.between(F.col("lowest"), F.col("highest")) & (
        F.abs(value - mean) <= cutoff
    )

    counts = (
        filter_has_host(readings)
        .filter(is_finite(value))
        .groupBy("host_id", "temp_c")
        .count()
    )
    counts = materialize(counts, "temperature-counts")
    round_stats, remaining = [], counts
    for iteration in range(MAX_CLIPS + 1):
        # The join feeds an aggregation by host, so AQE only splits skewed partitions when forced.
        with session_settings(readings.sparkSession, {_SPLIT_SKEWED_JOINS: "true"}):
            round_stats.append(
                materialize(_host_statistics(remaining, iteration), "clipping-step")
            )
        unconverged = round_stats[-1].filter(has_outliers)
        if unconverged.isEmpty():
            break
        remaining = counts.join(unconverged, "host_id").filter(is_inlier)

    final_stats = F.max(
        F.struct("rounds_used", "kept_count", "baseline_mean", "baseline_stddev")
    )
    return (
        union_by_name(round_stats)
        .groupBy("host_id")
        .agg(F.max("kept_count").alias("sample_count"), final_stats.alias("last"))
        .filter(F.col("sample_count") >= MIN_SAMPLES)
        .select("host_id", "sample_count", "last.*")
        .select(
            "host_id",
            "rounds_used",
            "kept_count",
            (F.col("sample_count") - F.col("kept_count")).alias("dropped_count"),
            "baseline_mean",
            "baseline_stddev",
            (mean + CLIP_DEVIATIONS * F.col("baseline_stddev")).alias("upper_limit"),
        )
    )


def host_baselines(history: DataFrame) -> DataFrame:
    """Compute the mean and sample stddev of plausible temperatures per host, where they vary."""
    return (
        filter_plausible(filter_has_host(history), "temp_c")
        .groupBy("host_id")
        .agg(
            ((F.count("*") >= MIN_SAMPLES) & has_variation("temp_c")).alias(
                "is_usable"
            ),
            F.avg("temp_c").alias("baseline_mean"),
            F.stddev_samp("temp_c").alias("baseline_stddev"),
        )
        .filter("is_usable")
        .drop("is_usable")
    )


def baseline_deviations(
    readings: DataFrame, baselines: DataFrame, min_z: float = 3.0
) -> DataFrame:
    """Return readings whose absolute ``z_score`` against their host's baseline exceeds ``min_z``.

    There is no broadcast hint because the baselines grow with the fleet. Spark can broadcast them
    if they are small, and otherwise split the skewed partition of a high-volume host.
    """
    z_score = F.try_divide(F.col("temp_c") - F.col("baseline_mean"), "baseline_stddev")
    scored = readings.join(baselines, "host_id").withColumn("z_score", z_score)
    return scored.filter(exceeds(F.abs("z_score"), min_z))


def fit_region_models(history: DataFrame) -> DataFrame:
    """Fit the mean and covariance of load and temperature per region, omitting singular fits."""
    return (
        with_region(filter_plausible(history, "temp_c", "cpu_load"))
        .groupBy("region")
        .agg(F.count("*").alias("sample_count"), *load_temperature_covariance_stats())
        .filter(
            (F.col("sample_count") >= MIN_SAMPLES) & F.col("determinant").isNotNull()
        )
    )


def find_outliers(
    readings: DataFrame, models: DataFrame, min_score: float = OUTLIER_SCORE
) -> DataFrame:
    """Return readings that are outliers in their region, scored by squared Mahalanobis distance."""
    load_diff = F.col("cpu_load") - F.col("load_mean")
    temp_diff = F.col("temp_c") - F.col("temp_mean")
    score = (
        load_diff * load_diff * F.col("temp_variance")
        + temp_diff * temp_diff * F.col("load_variance")
        - 2 * load_diff * temp_diff * F.col("covariance")
    ) / F.col("determinant")
    # Safe to broadcast: there is one model per region, and the set of regions is fixed.
    return (
        with_region(readings)
        .join(F.broadcast(models), "region")
        .select(*readings.columns, "region", score.alias("outlier_score"))
        .filter(F.col("outlier_score") > min_score)
    )
