"""Skew-resistant, order-dependent operations on series that may be too large for one task.

A window partitioned only by host sends the host's entire history to one task, and cloned machines
that share a name can account for a third of all rows. Each operation here first processes chunks of
a series that are bounded by time or value, and then combines only the per-chunk aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket_index,
)

Aggregate = Callable[[ColumnOrName], Column]

# Maps each column name to the aggregate that merges its partial results: sum, min or max.
Measures = Mapping[str, Aggregate]

_SPAN_MEASURES: Measures = {"started_at": F.min, "ended_at": F.max}


def merge_measures(measures: Measures) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in measures.items()]


def as_spans(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Convert each row to a zero-length span that starts and ends at ``time_col``."""
    return df.withColumns({"started_at": F.col(time_col), "ended_at": F.col(time_col)})


def sessionize(
    spans: DataFrame, gap_seconds: int, measures: Measures, key: str = "host_id"
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart.

    Spans that start in the same ``gap_seconds`` time bucket always merge, so they are
    pre-aggregated to at most one row per key and bucket, regardless of input size.
    """
    agg_exprs = merge_measures({**_SPAN_MEASURES, **measures})
    bucketed_spans = spans.groupBy(
        key, time_bucket_index("started_at", gap_seconds)
    ).agg(*agg_exprs)

    key_window = Window.partitionBy(key).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_spans.withColumn(
            "opens", seconds_between(prev_max_end, "started_at") > gap_seconds
        )
        .withColumn("session", F.count_if("opens").over(key_window))
        .groupBy(key, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def value_runs(
    points: DataFrame, value_col: str, measures: Measures, keep: Column
) -> DataFrame:
    """Find each host's maximal runs of consecutive points with the same non-null ``value_col``.

    ``points`` has one row per host and timestamp. A run has ``started_at``, ``ended_at``,
    ``point_count``, ``next_at`` (the host's next point), the value and the merged ``measures``.
    Only runs that satisfy ``keep`` are returned.

    Runs are first computed per day. Only the first and last run of a day can cross a day boundary,
    so only those are merged in a host-wide partition.
    """
    agg_exprs = merge_measures(
        {**_SPAN_MEASURES, "point_count": F.sum, "day": F.min, **measures}
    )
    chunk_window = Window.partitionBy("host_id", "piece").orderBy("started_at")
    value_changed = F.col(value_col) != F.lag(value_col).over(chunk_window)

    def merge_runs(spans: DataFrame, is_run_start: Column) -> DataFrame:
        next_at = F.coalesce("next_at", F.lead("started_at").over(chunk_window))
        return (
            spans.withColumns({"opens": is_run_start, "next_at": next_at})
            .withColumn("run", F.count_if("opens").over(chunk_window))
            .groupBy("host_id", "piece", "run", value_col)
            .agg(*agg_exprs, F.max_by("next_at", "started_at").alias("next_at"))
        )

    day = time_bucket_index("timestamp", DAY)
    null_timestamp = F.lit(None).cast("timestamp")
    point_spans = as_spans(points).withColumns(
        {"point_count": F.lit(1), "next_at": null_timestamp, "day": day, "piece": day}
    )
    is_boundary_run = (F.col("run") == 0) | F.col("next_at").isNull()
    daily_runs = merge_runs(point_spans, value_changed).filter(is_boundary_run | keep)
    merged_runs = merge_runs(
        daily_runs.withColumn("piece", F.when(~is_boundary_run, F.col("day"))),
        value_changed | (F.col("day") == F.lag("day").over(chunk_window)),
    )
    return merged_runs.filter(keep).drop("piece", "run", "day")


def with_lookback(
    points: DataFrame, seconds: int, aggregates: Mapping[str, tuple[Aggregate, str]]
) -> DataFrame:
    """Add rolling aggregates per host over the interval ``[timestamp - seconds, timestamp)``.

    ``aggregates`` maps a name to an aggregate and its input column. Time is split into blocks of
    ``seconds``, and the result is two structs for the caller to combine: ``near`` covers the
    earlier part of the point's own block, and ``far`` the later part of the previous block.

    Each part is a running aggregate, so the cost is linear. A sliding frame would be recomputed for
    each row, which takes quadratic time for a host that reports every second.
    """
    replicated = points.withColumn(
        "is_far", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "block": time_bucket_index("timestamp", seconds)
            + F.col("is_far").cast("int"),
            "offset": F.pmod(
                F.unix_micros("timestamp"), F.lit(seconds * MICROS_PER_SECOND)
            ),
        }
    )
    block_window = Window.partitionBy("host_id", "block")
    near_frame = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    far_frame = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def aggregate_frame(condition: Column, frame: Window) -> Column:
        return F.struct(
            *(
                aggregate(F.when(condition, F.col(input_col))).over(frame).alias(name)
                for name, (aggregate, input_col) in aggregates.items()
            )
        )

    is_far = F.col("is_far")
    partial_aggs = {
        "near": aggregate_frame(~is_far, near_frame),
        "far": aggregate_frame(is_far, far_frame),
    }
    return (
        replicated.withColumns(partial_aggs)
        .filter(~is_far)
        .drop("is_far", "block", "offset")
    )


def lookback_sum(name: str) -> Column:
    """Combine the partial counts or sums from :func:`with_lookback`, treating null as 0."""
    return F.zeroifnull(f"near.{name}") + F.zeroifnull(f"far.{name}")


def lookback_max(name: str) -> Column:
    """Combine the partial maxima from :func:`with_lookback`."""
    return F.greatest(f"near.{name}", f"far.{name}")


def _with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    piece: Column,
    order: Sequence[ColumnOrName],
    aggregate: Aggregate,
    value_col: ColumnOrName,
) -> DataFrame:
    """Add the two partial results of a running aggregate per key.

    ``earlier_pieces`` covers preceding chunks and ``earlier_rows`` preceding rows in this chunk.
    """

    def preceding_frame(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    chunked = df.withColumn("piece", piece)
    totals = chunked.groupBy(*keys, "piece").agg(aggregate(value_col).alias("total"))
    prefix_agg = aggregate("total").over(
        preceding_frame(Window.partitionBy(*keys).orderBy("piece"))
    )
    local_agg = aggregate(value_col).over(
        preceding_frame(Window.partitionBy(*keys, "piece").orderBy(*order))
    )
    return (
        chunked.withColumn("earlier_rows", local_agg)
        .join(
            totals.select(*keys, "piece", prefix_agg.alias("earlier_pieces")),
            [*keys, "piece"],
        )
        .drop("piece")
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    piece: Column,
) -> DataFrame:
    """Add the maximum over each key's preceding rows. ``piece`` must ascend with ``order``."""
    partials = _with_preceding_aggregates(df, keys, piece, order, F.max, value_col)
    return partials.select(
        *df.columns, F.greatest("earlier_pieces", "earlier_rows").alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    piece: Column,
) -> DataFrame:
    """Add the sum over each key's preceding rows. ``piece`` must ascend with ``order``."""
    partials = _with_preceding_aggregates(df, keys, piece, order, F.sum, value_col)
    total = F.zeroifnull("earlier_pieces") + F.zeroifnull("earlier_rows")
    return partials.select(*df.columns, total.alias(output_col))


def order_statistics(
    df: DataFrame, value_col: str, positions: Mapping[str, Column], bucket_width: float
) -> DataFrame:
    """Return each host's exact values at the given 1-based positions in ascending order.

    Each position is an expression over the host's ``sample_count``, which is also returned. A
    histogram locates the bucket containing each position, and only its distinct values are sorted.
    """
    value_counts = df.groupBy("host_id", value_col).agg(F.count("*").alias("copies"))
    # A nullable bucket would add a null filter to one branch of the plan, forcing a second scan.
    value_counts = value_counts.withColumn(
        "bucket", F.zeroifnull(F.floor(F.col(value_col) / bucket_width))
    )

    host_window = Window.partitionBy("host_id")
    cumulative_count = F.sum("size").over(host_window.orderBy("bucket"))
    contains_position = F.exists(
        F.array(*positions.values()),
        lambda position: position.between(
            F.col("below") + 1, F.col("below") + F.col("size")
        ),
    )
    buckets = (
        value_counts.groupBy("host_id", "bucket")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "below": cumulative_count - F.col("size"),
                "sample_count": F.sum("size").over(host_window),
            }
        )
        .filter(contains_position)
    )

    bucket_window = Window.partitionBy("host_id", "bucket").orderBy(value_col)
    return (
        value_counts.join(buckets, ["host_id", "bucket"])
        .withColumn("reached", F.col("below") + F.sum("copies").over(bucket_window))
        .groupBy("host_id", "sample_count")
        .agg(
            *(
                F.min(F.when(F.col("reached") >= position, F.col(value_col))).alias(
                    name
                )
                for name, position in positions.items()
            )
        )
    )
