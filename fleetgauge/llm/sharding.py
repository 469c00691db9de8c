"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes (points) on a hash ring. A key maps to the first node clockwise
from its hash, and overflows to later nodes until it finds a shard with spare capacity.

Placement depends only on the number of keys on each arc between adjacent nodes. Spark counts the
keys per arc, the driver plans the overflow from those counts, and Spark ranks the keys within each
arc to apply the plan. Documents are processed with built-in functions only.
"""

import json
import math
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import materialize, unwrap_rows, wrap_rows

# Limits the data collected to the driver and embedded in the plan: a few numbers per virtual node.
MAX_POINTS = 1 << 18

# Each arc is split into 2**CELL_BITS cells for ranking, to spread a hot key across tasks.
CELL_BITS = 12


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded shard loads.

    ``slack`` is the fraction by which a shard may exceed the mean load; higher values move fewer
    keys. With zero slack, shard row counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node and a slack of 0 or more"
            )
        if self.shards * self.virtual_nodes > MAX_POINTS:
            raise ValueError(
                f"A ring has {MAX_POINTS} points at most; use fewer virtual nodes"
            )

    def points(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        """Return sorted node positions and their shards. Adding a shard moves no existing node."""
        shard = F.expr(f"id div {self.virtual_nodes}")
        points = spark.range(self.shards * self.virtual_nodes, numPartitions=1).select(
            F.xxhash64(shard, F.col("id") % self.virtual_nodes), shard
        )
        positions, shards = zip(*sorted(points.collect()))
        return list(positions), list(shards)

    def capacities(self, n_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


class Placement(NamedTuple):
    """Maps an arc's keys, from ``rank`` up to the next placement, to slots starting at ``slot``."""

    rank: int
    shard: int
    slot: int
    hops: int


def plan_overflow(
    key_counts: list[int], shards: list[int], capacities: list[int]
) -> list[list[Placement]]:
    """Plan placements for each arc's ``key_counts[arc]`` keys, whose home shard is ``shards[arc]``.

    All keys try their home node first, so none is displaced by overflow from another arc. In each
    later round, pending keys move to the next node whose shard had spare capacity.
    """
    plan: list[list[Placement]] = [[] for _ in key_counts]
    loads = [0] * len(capacities)
    pending = {arc: count for arc, count in enumerate(key_counts) if count}
    available_points = list(range(len(shards)))
    while pending:
        for arc, count in pending.items():
            point = available_points[
                bisect_left(available_points, arc) % len(available_points)
            ]
            shard = shards[point]
            if n_assigned := min(count, capacities[shard] - loads[shard]):
                hops = (point - arc) % len(shards)
                plan[arc].append(
                    Placement(key_counts[arc] - count, shard, loads[shard], hops)
                )
                loads[shard] += n_assigned
                pending[arc] -= n_assigned
        pending = {arc: count for arc, count in pending.items() if count}
        available_points = [
            p for p in available_points if loads[shards[p]] < capacities[shards[p]]
        ]
    return plan


def _array_literal(value: list, spark_type: str) -> Column:
    """Build a large array from one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def _find_arc(position: Column, positions: list[int]) -> Column:
    """Binary-search for the index of the first node at or after ``position``, with wraparound."""
    points = _array_literal(positions, "array<long>")
    steps = F.lit([1 << bit for bit in reversed(range(len(positions).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(points, index + step - 1) < position, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance) % len(positions)


def assign_shards(docs: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 per shard) and ``hops`` (virtual nodes skipped).

    ``key`` determines the ring position. Rows sharing a hot key fill its shard and then overflow
    to the next ones. The result does not depend on how ``docs`` is partitioned.

    Null keys and ids are treated as ordinary values. Duplicate rows each get their own slot. The
    ``text`` column, if present, is used only to break ties between rows with the same id. Other
    columns are preserved, and empty input gives empty output.
    """
    positions, shards = ring.points(docs.sparkSession)
    sort_key = F.xxhash64(F.lit("order"), "doc_id")
    with_arcs = wrap_rows(
        docs,
        arc=_find_arc(F.xxhash64(key), positions),
        cell=F.shiftright(sort_key, 64 - CELL_BITS),
        order=sort_key,
        tie=F.xxhash64("text") if "text" in docs.columns else F.lit(0),
    )

    arc_window = Window.partitionBy("arc").orderBy("cell")
    cells = with_arcs.groupBy("arc", "cell").count()
    cells = materialize(
        cells.withColumn(
            "first_rank", F.sum("count").over(arc_window) - F.col("count")
        ),
        "cells",
    )
    counts_by_arc = dict(cells.groupBy("arc").sum("count").collect())
    key_counts = [counts_by_arc.get(arc, 0) for arc in range(len(positions))]
    placements = plan_overflow(key_counts, shards, ring.capacities(sum(key_counts)))
    plan = _array_literal(
        [[placement._asdict() for placement in arc] for arc in placements],
        "array<array<struct<rank: long, shard: int, slot: long, hops: int>>>",
    )

    cell_window = Window.partitionBy("arc", "cell").orderBy("order", "tie")
    candidates = F.filter(
        plan[F.col("arc")], lambda placement: placement["rank"] <= F.col("rank")
    )
    assigned = (
        with_arcs.withColumn("in_cell", F.row_number().over(cell_window) - 1)
        .join(cells, ["arc", "cell"])
        .withColumn("rank", F.col("first_rank") + F.col("in_cell"))
        .withColumn("place", F.element_at(candidates, -1))
    )
    return unwrap_rows(
        assigned,
        shard=F.col("place.shard"),
        slot=F.col("place.slot") + F.col("rank") - F.col("place.rank"),
        hops=F.col("place.hops"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_task: int = 100_000) -> None:
    """Write :func:`assign_shards` output to a new path, partitioned by shard and sorted by slot."""
    slot_bucket = F.floor(F.col("slot") / rows_per_task)
    ordered = sharded.repartition("shard", slot_bucket).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
