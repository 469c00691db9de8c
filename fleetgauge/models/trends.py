"""Trend smoothing and change point detection for each host's hourly mean temperature.

Both methods process a host's series sequentially. Readings are aggregated to hourly means first,
so a series has at most 8,784 values per year, regardless of how often the host reports.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.numbers import exceeds
from fleetgauge.functions.times import HOUR, time_bucket_index
from fleetgauge.operators.readings import filter_has_key, filter_plausible
from fleetgauge.session import register_module_by_value

register_module_by_value(__name__)

_TIE_TOLERANCE = 0.000001
_BLOCK_SIZE = 64


def _hourly_series(readings: DataFrame) -> DataFrame:
    return (
        filter_plausible(filter_has_key(readings), "temp_c")
        .groupBy("host_id", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(F.avg("temp_c").alias("mean"))
        .groupBy("host_id")
        .agg(F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("series"))
    )


def _hour_start(hour_col: str) -> Column:
    return F.timestamp_seconds(F.col(hour_col) * HOUR)


def smoothed_trend(
    readings: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
    hours_ahead: int = 6,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Apply Holt's double exponential smoothing and flag forecasts above the temperature limit."""

    def smooth_point(states: Column, point: Column) -> Column:
        prev = F.element_at(states, -1)
        level = level_weight * point["mean"] + (1 - level_weight) * (
            prev.level + prev.trend
        )
        trend = trend_weight * (level - prev.level) + (1 - trend_weight) * prev.trend
        state = F.struct(
            point.alias("point"), level.alias("level"), trend.alias("trend")
        )
        return F.array_append(states, state)

    def smooth_block(states: Column, start: Column) -> Column:
        # Each append copies the array, so accumulate states in a small block and concatenate once.
        block = F.aggregate(
            F.slice("series", start + 1, _BLOCK_SIZE),
            F.slice(states, -1, 1),
            smooth_point,
        )
        return F.concat(states, F.slice(block, 2, _BLOCK_SIZE))

    first_point = F.get("series", 0)
    initial_states = F.array(
        F.struct(first_point, first_point["mean"], F.lit(0.0))
    ).cast(
        "array<struct<point struct<hour bigint, mean double>, level double, trend double>>"
    )
    block_starts = F.sequence(F.lit(1), F.size("series"), F.lit(_BLOCK_SIZE))
    return (
        _hourly_series(readings)
        .select(
            "host_id",
            F.inline_outer(F.aggregate(block_starts, initial_states, smooth_block)),
        )
        .select(
            "host_id",
            _hour_start("point.hour").alias("hour_start"),
            F.col("point.mean").alias("avg_temp_c"),
            F.col("level").alias("smoothed_temp_c"),
            (F.col("level") + hours_ahead * F.col("trend")).alias("projected_temp_c"),
        )
        .withColumn("warning", exceeds("projected_temp_c", limits.temp_c))
    )


def _find_change_points(
    means: np.ndarray, min_hours: int, min_shift: float
) -> Iterator[tuple[int, int, float, float]]:
    """Yield ``(index, depth, mean_before, mean_after)`` for each accepted split."""
    segments = [(0, len(means), 1)]
    while segments:
        start, end, depth = segments.pop()
        left_sizes = np.arange(min_hours, end - start - min_hours + 1)
        if len(left_sizes) == 0:
            continue
        # A split's reduction in squared error can be derived from the left side's centered sum.
        left_sums = np.cumsum(means[start:end] - means[start:end].mean())[
            left_sizes - 1
        ]
        gains = left_sums**2 * (1 / left_sizes + 1 / (end - start - left_sizes))
        split_index = (
            start + left_sizes[np.argmax(gains >= gains.max() - _TIE_TOLERANCE)]
        )
        mean_before = means[start:split_index].mean()
        mean_after = means[split_index:end].mean()
        if abs(mean_after - mean_before) > min_shift + _TIE_TOLERANCE:
            yield split_index, depth, mean_before, mean_after
            segments += [(start, split_index, depth + 1), (split_index, end, depth + 1)]


def _find_change_points_per_host(
    batches: Iterator[pd.DataFrame], min_hours: int, min_shift: float
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        change_point_rows = [
            (host_id, hours[split_index], *split_stats)
            for host_id, hours, means in batch.itertuples(index=False)
            for split_index, *split_stats in _find_change_points(
                means, min_hours, min_shift
            )
        ]
        if change_point_rows:
            yield pd.DataFrame(change_point_rows)


def change_points(
    readings: DataFrame, min_hours: int = 24, min_shift: float = 5.0
) -> DataFrame:
    """Detect sustained level shifts in each host's hourly temperature using binary segmentation.

    Each segment is split to minimize squared error, with at least ``min_hours`` on each side. If
    the two means differ by more than ``min_shift``, the split is accepted and both sides are
    searched for further splits.
    """
    detect_fn = partial(
        _find_change_points_per_host, min_hours=min_hours, min_shift=min_shift
    )
    output_schema = "host_id string, change_at bigint, split_depth int, mean_before double, mean_after double"
    return (
        _hourly_series(readings)
        .where(F.size("series") >= 2 * min_hours)
        .select("host_id", "series.hour", "series.mean")
        .mapInPandas(detect_fn, output_schema)
        .withColumn("change_at", _hour_start("change_at"))
    )
