"""Find hosts with similar daily load curves using a forest of random projection trees.

Each tree recursively splits the hosts at the median of a random projection, and a host is compared
only with the few hundred in its leaf. Multiple trees recover neighbors that a single tree separates
(Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search", 2013).

Spark repeatedly partitions the hosts into cells, using splits fitted on a sample of each cell,
until a single task can build the remaining subtree for its cell. A hash of the host ID breaks ties,
so large groups of identical curves still split evenly.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import utc_hour_of_day
from fleetgauge.operators.readings import filter_has_key
from fleetgauge.session import register_module_by_value
from fleetgauge.workspace import materialize

register_module_by_value(__name__)

HOURS = 24
SAMPLES_PER_CELL = 32
LEVELS_PER_PASS = 8
HOSTS_PER_TASK = 100_000

_PLACED = "host_id string, curve array<double>, draw double, cell bigint"


class _PartitionTree(NamedTuple):
    """Tree splits stored in heap order: the children of node ``i`` are ``2i`` and ``2i + 1``."""

    directions: np.ndarray
    medians: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(len(self.medians).bit_length() - 1):
            projections = (points * self.directions[nodes]).sum(axis=1)
            nodes = 2 * nodes + (projections > self.medians[nodes])
        return nodes


def _build_feature_matrix(hosts: pd.DataFrame) -> np.ndarray:
    """Stack the curves, clip them to a safe range and append a small tie-breaker column."""
    return np.column_stack(
        [np.clip(np.stack(hosts["curve"]), -1e3, 1e3), hosts["draw"] * 1e-3]
    )


def _depth(host_count: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(host_count / leaf_size, 1)))


def _build_tree(points: np.ndarray, depth: int, seed: int) -> _PartitionTree:
    rng = np.random.default_rng(int(seed) % 2**64)
    tree = _PartitionTree(np.ones((2**depth, HOURS + 1)), np.zeros(2**depth))
    subsets = {1: points}
    for node in range(1, 2**depth):
        subset = subsets.pop(node)
        # A random linear combination of the centered curves favors high-variance directions.
        direction = (
            rng.normal(size=len(subset)) @ (subset - subset.mean(axis=0))[:, :HOURS]
        )
        tree.directions[node, :HOURS] = direction / (np.linalg.norm(direction) or 1)
        projections = (subset * tree.directions[node]).sum(axis=1)
        tree.medians[node] = np.median(projections)
        subsets[2 * node], subsets[2 * node + 1] = np.array_split(
            subset[np.argsort(projections)], 2
        )
    return tree


def _split_cells(
    host_cells: DataFrame, max_cell_size: int, leaf_size: int
) -> DataFrame:
    """Subdivide each cell by up to ``LEVELS_PER_PASS`` tree levels.

    ``max_cell_size`` is the host count of the largest input cell.
    """
    levels = min(_depth(max_cell_size, leaf_size), LEVELS_PER_PASS)
    salt_count = math.ceil(max_cell_size / HOSTS_PER_TASK)

    def assign_leaves(hosts: pd.DataFrame, sample: pd.DataFrame) -> pd.DataFrame:
        if hosts.empty or sample.empty:
            return hosts.drop(columns="part").assign(leaf=1)
        depth = min(levels, _depth(len(sample), SAMPLES_PER_CELL // 2))
        tree = _build_tree(
            _build_feature_matrix(sample.sort_values("host_id")),
            depth,
            seed=hosts["cell"].iloc[0],
        )
        return hosts.drop(columns="part").assign(
            leaf=tree.leaves(_build_feature_matrix(hosts))
        )

    # Replicate the sample to every salted partition of a cell so that each builds the same tree.
    is_sampled = (
        F.pmod(F.xxhash64("cell", "host_id"), F.lit(max_cell_size))
        < SAMPLES_PER_CELL << levels
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
    samples = (
        host_cells.where(is_sampled)
        .toDF(*host_cells.columns)
        .withColumn("part", all_salts)
    )
    salted_hosts = host_cells.withColumn(
        "part", F.pmod(F.hash("host_id"), F.lit(salt_count))
    )
    assigned = (
        salted_hosts.groupBy("cell", "part")
        .cogroup(samples.groupBy("cell", "part"))
        .applyInPandas(assign_leaves, f"{_PLACED}, leaf bigint")
    )
    return materialize(
        assigned.withColumn("cell", F.xxhash64("cell", "leaf")).drop("leaf"), "cells"
    )


def _nearest_in_leaf(hosts: pd.DataFrame, count: int) -> pd.DataFrame:
    host_ids = hosts["host_id"].to_numpy()
    curves = np.stack(hosts["curve"])
    count = min(count, len(host_ids) - 1)
    centered = curves - np.median(curves, axis=0)
    distance_scores = np.nan_to_num(
        (centered**2).sum(axis=1) - 2 * centered @ centered.T, nan=1e308
    )
    np.fill_diagonal(distance_scores, np.inf)
    host_idx = np.repeat(np.arange(len(host_ids)), count)
    peer_idx = np.argpartition(distance_scores, count, axis=1)[:, :count].ravel()
    distance = np.linalg.norm(curves[host_idx] - curves[peer_idx], axis=1)
    return pd.DataFrame(
        {
            "host_id": host_ids[host_idx],
            "peer_id": host_ids[peer_idx],
            "distance": distance,
        }
    )


def _nearest_in_cell(hosts: pd.DataFrame, count: int, leaf_size: int) -> pd.DataFrame:
    hosts = hosts.sort_values("host_id")
    points = _build_feature_matrix(hosts)
    tree = _build_tree(
        points, _depth(len(hosts), leaf_size), seed=hosts["cell"].iloc[0]
    )
    leaves = hosts.groupby(tree.leaves(points))
    return pd.concat(_nearest_in_leaf(leaf, count) for _, leaf in leaves)


def daily_load_curves(readings: DataFrame) -> DataFrame:
    """Return the mean load per UTC hour of day for each host with data for all 24 hours."""
    hourly_loads = F.sort_array(F.collect_list(F.struct("hour", "load")))
    return (
        filter_has_key(readings)
        .where(is_finite("cpu_load"))
        .groupBy("host_id", utc_hour_of_day("timestamp").alias("hour"))
        .agg(F.avg("cpu_load").alias("load"))
        .groupBy("host_id")
        .agg(hourly_loads["load"].alias("curve"))
        .where(F.size("curve") == HOURS)
    )


def nearest_peers(
    curves: DataFrame, count: int = 5, tree_count: int = 8, leaf_size: int = 384
) -> DataFrame:
    """Return each host's ``count`` approximate nearest neighbors, ranked by exact distance."""
    tie_breaker = F.pmod(F.xxhash64("host_id"), F.lit(2**40)) / 2**40
    hosts = materialize(curves.withColumn("draw", tie_breaker), "load-curves")
    host_cells = hosts.withColumn(
        "cell", F.explode(F.lit(list(range(tree_count))).cast("array<bigint>"))
    )
    max_cell_size = hosts.count()
    while max_cell_size > 2 * max(leaf_size, SAMPLES_PER_CELL):
        host_cells = _split_cells(host_cells, max_cell_size, leaf_size)
        max_cell_size = (
            host_cells.groupBy("cell").count().select(F.max("count")).first()[0]
        )

    def search_cell(cell_hosts: pd.DataFrame) -> pd.DataFrame:
        return _nearest_in_cell(cell_hosts, count, leaf_size)

    rank_window = Window.partitionBy("host_id").orderBy("distance", "peer_id")
    return (
        host_cells.groupBy("cell")
        .applyInPandas(search_cell, "host_id string, peer_id string, distance double")
        .repartition("host_id")
        .groupBy("host_id", "peer_id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("peer_rank", F.row_number().over(rank_window))
        .where(F.col("peer_rank") <= count)
        .select("host_id", "peer_rank", "peer_id", "distance")
    )
