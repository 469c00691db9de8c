"""Detect correlated anomalies among hosts in the same rack."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.graphs import local_component_roots
from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.hosts import rack_of
from fleetgauge.functions.times import (
    MINUTE,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
)
from fleetgauge.operators.readings import filter_has_key
from fleetgauge.session import register_module_by_value
from fleetgauge.workspace import materialize

register_module_by_value(__name__)


def co_overheating_pairs(
    readings: DataFrame,
    slot_seconds: int = 10 * MINUTE,
    min_shared: int = 2,
    limits: Thresholds = ALERT_LIMITS,
    block_size: int = 256,
) -> DataFrame:
    """Find pairs of hosts in a rack that overheated together in at least ``min_shared`` slots.

    Overheating hosts are self-joined on rack and slot, after filtering out those that overheat too
    rarely to qualify. Groups of more than ``block_size`` hosts are hashed into blocks, and each
    pair of blocks gets its own join key so that no single task processes an entire rack.
    """
    hot_slots = (
        filter_has_key(readings)
        .filter(limits.overheating())
        .select("host_id", time_bucket_start("timestamp", slot_seconds).alias("slot"))
        .distinct()
        .withColumn("hot_slots", F.count("*").over(Window.partitionBy("host_id")))
        .filter(F.col("hot_slots") >= min_shared)
        .withColumn("rack", rack_of("host_id"))
    )
    hot_slots = materialize(hot_slots, "hot-slots")
    host_counts = hot_slots.groupBy("rack", "slot").count().filter(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / block_size)
    candidates = materialize(
        hot_slots.join(host_counts, ["rack", "slot"]), "hot-together"
    )

    def build_join_side(suffix: str, own_block: str, other_block: str) -> DataFrame:
        return candidates.select(
            "rack",
            "slot",
            F.col("host_id").alias(f"host_{suffix}"),
            F.col("hot_slots").alias(f"slots_{suffix}"),
            F.pmod(F.xxhash64("host_id"), num_blocks).alias(own_block),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(other_block),
        )

    join_keys = ["rack", "slot", "block_a", "block_b"]
    shared_count = F.count("*")
    return (
        build_join_side("a", "block_a", "block_b")
        .join(build_join_side("b", "block_b", "block_a"), join_keys)
        .filter(F.col("host_a") < F.col("host_b"))
        .groupBy("host_a", "host_b", "rack")
        .agg(
            shared_count.alias("shared_slots"),
            (shared_count / (F.max("slots_a") + F.max("slots_b") - shared_count)).alias(
                "overlap"
            ),
            F.max("slot").alias("last_shared_at"),
        )
        .filter(F.col("shared_slots") >= min_shared)
    )


def _label_connected_bursts(
    stretches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each linked burst with the earliest burst in its connected component.

    Each input row holds the edges (``links``) of one stretch.
    """
    for batch in stretches:
        row_indices, edges = (
            batch["links"].value_parent_indices(),
            batch["links"].flatten(),
        )
        endpoints = [
            np.column_stack([row_indices, edges.field(name)])
            for name in ("burst", "link")
        ]
        bursts, node_ids = np.unique(
            np.concatenate(endpoints), axis=0, return_inverse=True
        )
        roots = local_component_roots(len(bursts), *node_ids.reshape(2, -1))
        columns = [batch["rack"].take(bursts[:, 0]), bursts[:, 1], bursts[roots, 1]]
        yield pa.record_batch(columns, ["rack", "burst", "incident"])


def incidents(
    readings: DataFrame,
    host_gap_seconds: int = 30 * MINUTE,
    rack_gap_seconds: int = 5 * MINUTE,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Group transitively linked anomalous points into incidents.

    Points are linked within ``host_gap_seconds`` on one host or ``rack_gap_seconds`` in one rack.
    Incidents in a rack can interleave, so they are computed as connected components.

    A window function first sessionizes each rack's points into bursts using the rack gap. Two
    bursts can only be linked by a host that is anomalous in both, and only within a stretch: a
    period with no rack-wide gap longer than both thresholds. The component search therefore
    processes only those links, one stretch at a time.
    """
    span_aggs = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    point_count = F.sum("point_count").alias("point_count")

    def is_within_gap(window: Window, gap_seconds: int) -> Column:
        return (
            seconds_between(F.lag("ended_at").over(window), "started_at") <= gap_seconds
        )

    def session_start_slot(gap_seconds: int) -> Column:
        rack_window = Window.partitionBy("rack").orderBy("slot")
        start_slot = F.when(is_within_gap(rack_window, gap_seconds), None).otherwise(
            F.col("slot")
        )
        return F.max(start_slot).over(rack_window)

    host_slots = (
        filter_has_key(readings)
        .filter(limits.anomalous())
        .groupBy(
            "host_id", time_bucket_index("timestamp", rack_gap_seconds).alias("slot")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count_distinct("timestamp").alias("point_count"),
        )
        .withColumn("rack", rack_of("host_id"))
    )
    host_slots = materialize(host_slots, "anomalous-slots")
    bursts = (
        host_slots.groupBy("rack", "slot")
        .agg(*span_aggs)
        .select(
            "rack",
            "slot",
            session_start_slot(rack_gap_seconds).alias("burst"),
            session_start_slot(max(host_gap_seconds, rack_gap_seconds)).alias(
                "stretch"
            ),
        )
    )

    host_window = Window.partitionBy("host_id").orderBy("burst")
    link = F.when(
        is_within_gap(host_window, host_gap_seconds), F.lag("burst").over(host_window)
    )
    host_bursts = (
        host_slots.join(bursts, ["rack", "slot"])
        .groupBy("host_id", "rack", "stretch", "burst")
        .agg(*span_aggs, point_count)
        .withColumn("link", link)
    )
    host_bursts = materialize(host_bursts, "host-bursts")
    labels = (
        host_bursts.filter(F.col("link").isNotNull())
        .groupBy("rack", "stretch")
        .agg(F.collect_set(F.struct("burst", "link")).alias("links"))
        .mapInArrow(
            _label_connected_bursts, "rack string, burst bigint, incident bigint"
        )
    )
    return (
        host_bursts.join(labels, ["rack", "burst"], "left")
        .withColumn("incident", F.coalesce("incident", "burst"))
        .groupBy("rack", "incident", "host_id")
        .agg(*span_aggs, point_count)
        .groupBy("rack", "incident")
        .agg(
            *span_aggs,
            F.min(F.struct("started_at", "host_id"))["host_id"].alias("first_host"),
            F.count("*").alias("host_count"),
            point_count,
        )
        .drop("incident")
    )
