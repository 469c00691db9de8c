"""Per-host temperature time series, using the maximum value for each host and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import exceeds, is_finite
from fleetgauge.functions.times import HOUR, MINUTE, seconds_between, time_bucket_index
from fleetgauge.operators.readings import filter_has_key, sensor_points
from fleetgauge.operators.series import lookback_sum, value_runs, with_lookback


def frozen_runs(readings: DataFrame, min_points: int = 12) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive identical temperatures for each host."""
    points = sensor_points(readings, "temp_c")
    runs = value_runs(
        points, "temp_c", measures={}, keep=F.col("point_count") >= min_points
    )
    return runs.select("host_id", "started_at", "ended_at", "temp_c", "point_count")


def spikes(
    readings: DataFrame,
    baseline_seconds: int = 2 * HOUR,
    min_points: int = 6,
    min_z: float = 4.0,
) -> DataFrame:
    """Find points more than ``min_z`` standard deviations from the host's rolling baseline."""
    baseline_aggs = {
        "size": (F.count, "temp_c"),
        "mean": (F.avg, "temp_c"),
        "variance": (F.var_pop, "temp_c"),
        "highest": (F.max, "temp_c"),
    }
    points = with_lookback(
        sensor_points(readings, "temp_c"), baseline_seconds, baseline_aggs
    )

    def weighted_sum(stat: str) -> Column:
        terms = (
            F.col(f"{segment}.size") * F.col(f"{segment}.{stat}")
            for segment in ("near", "far")
        )
        return sum(map(F.zeroifnull, terms))

    count = lookback_sum("size")
    delta = F.zeroifnull(F.col("near.mean") - F.col("far.mean"))
    sum_squares = (
        weighted_sum("variance")
        + delta * delta * F.col("near.size") * F.col("far.size") / count
    )
    # Means of identical values can differ in the last bit, so compare the two segments by maximum.
    has_variance = (weighted_sum("variance") > 0) | (
        F.col("near.highest") != F.col("far.highest")
    )
    mean = F.try_divide(weighted_sum("mean"), count)
    z_score = F.try_divide(
        F.col("temp_c") - mean, F.sqrt(F.try_divide(sum_squares, count - 1))
    )
    return (
        points.filter((count >= min_points) & has_variance)
        .withColumns(
            {"baseline_count": count, "baseline_mean": mean, "z_score": z_score}
        )
        .filter(exceeds(F.abs("z_score"), min_z))
        .drop("near", "far")
    )


def resample(
    readings: DataFrame,
    step_seconds: int = 10 * MINUTE,
    max_gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Resample host temperatures to a regular grid, interpolating gaps up to ``max_gap_seconds``.

    A grid value depends only on its adjacent points, so each time bucket is pre-aggregated to its
    first and last point before the per-host sort.
    """
    earliest_then_hottest = F.struct(-F.unix_micros("timestamp"), "temp_c", "timestamp")
    buckets = (
        filter_has_key(readings)
        .filter(is_finite("temp_c"))
        .groupBy("host_id", time_bucket_index("timestamp", step_seconds).alias("step"))
        .agg(
            F.max(earliest_then_hottest).alias("after"),
            F.max(F.struct("timestamp", "temp_c")).alias("last"),
        )
        .withColumn(
            "before", F.lag("last").over(Window.partitionBy("host_id").orderBy("step"))
        )
    )

    gap = seconds_between("before.timestamp", "after.timestamp")
    can_interpolate = gap <= max_gap_seconds
    first_step = F.when(
        can_interpolate, time_bucket_index("before.timestamp", step_seconds) + 1
    )
    is_exact = F.col("grid_time") == F.col("after.timestamp")
    temp_delta = F.col("after.temp_c") - F.col("before.temp_c")
    interpolated = (
        F.col("before.temp_c")
        + temp_delta * seconds_between("before.timestamp", "grid_time") / gap
    )
    return (
        buckets.withColumn(
            "step", F.explode(F.sequence(F.coalesce(first_step, "step"), "step"))
        )
        .withColumn("grid_time", F.timestamp_seconds(F.col("step") * step_seconds))
        .filter(is_exact | can_interpolate)
        .select(
            "host_id",
            "grid_time",
            F.when(is_exact, F.col("after.temp_c"))
            .otherwise(interpolated)
            .alias("temp_c"),
            (~is_exact).alias("is_interpolated"),
        )
    )
