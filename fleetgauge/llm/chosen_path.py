"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples a few MinHash signature positions and partitions its sets by the tokens at
those positions, so similar sets tend to share a node. Small nodes are not split further; their
members are compared pairwise. Enough independent trees are built to reach a target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.graphs import local_component_roots
from fleetgauge.llm.arrays import lengths_to_offsets, segment_ids
from fleetgauge.llm.frames import materialize
from fleetgauge.llm.shingles import SIGNATURE_SIZE


@dataclass(frozen=True)
class ChosenPath:
    """Search settings. ``tokens_per_level`` sets tree depth; ``node_limit`` caps small node size.

    ``recall`` applies to the worst case: a pair exactly at the similarity threshold that never
    reaches a small node. Any other similar pair is found with higher probability.
    """

    recall: float = 0.9999
    tokens_per_level: tuple[int, ...] = (3, 2, 2)
    node_limit: int = 48

    def __post_init__(self):
        if not 0 < self.recall < 1:
            raise ValueError("The recall must lie between 0 and 1")

    def min_agreement(self, similarity: float) -> int:
        """Return the token matches a candidate needs, using 10% of the false negative budget."""
        cdf = np.cumsum(_agreement_probabilities(similarity))
        return int(np.searchsorted(cdf, (1 - self.recall) / 10))

    def trees(self, similarity: float) -> int:
        """Return the minimum tree count for the target recall, given one shared signature."""
        probs = _agreement_probabilities(similarity)
        probs[: max(1, self.min_agreement(similarity))] = 0
        if probs.sum() <= self.recall:
            raise ValueError(
                f"The signature is too short for a similarity of {similarity}"
            )
        miss_probs = 1 - np.linspace(0, 1, SIGNATURE_SIZE + 1) ** sum(
            self.tokens_per_level
        )
        return next(n for n in count(1) if probs @ (1 - miss_probs**n) >= self.recall)


def _agreement_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching tokens in two signatures."""
    n = SIGNATURE_SIZE
    return np.array(
        [
            math.comb(n, k) * similarity**k * (1.0 - similarity) ** (n - k)
            for k in range(n + 1)
        ]
    )


def _compute_tree_paths(
    signatures: DataFrame, num_trees: int, tokens_per_level: tuple[int, ...]
) -> DataFrame:
    """Return one row per set and tree, with the node it would reach at each level in ``path``.

    A node ID is the hash of the path to it, and determines the next signature position to sample.
    """
    df = signatures.withColumn(
        "tree", F.explode(F.sequence(F.lit(1), F.lit(num_trees)))
    )
    df = df.withColumn("node", F.xxhash64("tree"))
    for level, num_tokens in enumerate(tokens_per_level):
        for _ in range(num_tokens):
            sampled_token = F.col("signature")[
                F.pmod("node", F.lit(SIGNATURE_SIZE)).cast("int")
            ]
            df = df.withColumn("node", F.xxhash64("node", sampled_token))
        df = df.withColumn(f"node_{level}", F.col("node"))
    node_cols = (f"node_{level}" for level in range(len(tokens_per_level)))
    return df.select("vertex", F.array(*node_cols).alias("path"))


def _compare_small_nodes(
    nodes: DataFrame, signatures: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare signatures pairwise within each node, deduplicating nodes with identical members."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            members = batch["members"].flatten()
            node_ids = segment_ids(lengths_to_offsets(sizes))
            vertices = members.field("vertex").to_numpy()
            tokens = (
                members.field("signature")
                .flatten()
                .to_numpy()
                .reshape(-1, SIGNATURE_SIZE)
            )
            pairs = [np.zeros((2, 0), np.int64)]
            for offset in range(1, sizes.max(initial=0)):
                left = np.flatnonzero(node_ids[:-offset] == node_ids[offset:])
                left = left[
                    (tokens[left] == tokens[left + offset]).sum(axis=1) >= min_agreement
                ]
                pairs.append(np.stack([left, left + offset]))
            roots = vertices[local_component_roots(len(vertices), *np.hstack(pairs))]
            edges = {
                "vertex": np.maximum(vertices, roots),
                "root": np.minimum(vertices, roots),
            }
            yield pa.record_batch(edges).filter(vertices != roots)

    unique_nodes = nodes.groupBy("node").agg(
        F.sort_array(F.collect_list("vertex")).alias("vertices")
    )
    unique_nodes = unique_nodes.groupBy("vertices").agg(F.min("node").alias("node"))
    members = unique_nodes.select("node", F.explode("vertices").alias("vertex")).join(
        signatures, "vertex"
    )
    members_by_node = members.groupBy("node").agg(
        F.collect_list(F.struct("vertex", "signature")).alias("members")
    )
    return members_by_node.mapInArrow(compare_signatures, "vertex long, root long")


def candidate_edges(
    signatures: DataFrame, similarity: float, settings: ChosenPath
) -> DataFrame:
    """Return candidate edges (``vertex``, ``root``) between sets (``vertex``, ``signature``).

    Emits only enough edges to connect the candidates in each node, rather than all pairs. If a
    node is still oversized at maximum depth, all its members are connected without comparison.
    """
    signatures = signatures.select("vertex", "signature")
    members = _compute_tree_paths(
        signatures, settings.trees(similarity), settings.tokens_per_level
    )
    small_node_dfs = []
    for level in range(len(settings.tokens_per_level)):
        children = members.select("vertex", "path", F.col("path")[level].alias("node"))
        node_sizes = children.groupBy("node").agg(F.count("*"), F.min("vertex"))
        shared_nodes = node_sizes.toDF("node", "size", "root").filter(F.col("size") > 1)
        candidates = children.join(materialize(shared_nodes, "node-sizes"), "node")
        if level == 0:
            # Most sets were dropped as singletons. Materialize the rest for reuse in later steps.
            candidates = materialize(candidates, "nodes")
        small_node_dfs.append(candidates.filter(F.col("size") <= settings.node_limit))
        members = candidates.filter(F.col("size") > settings.node_limit)

    large_node_edges = members.filter(F.col("vertex") != F.col("root")).select(
        "vertex", "root"
    )
    small_nodes = reduce(DataFrame.union, small_node_dfs)
    return _compare_small_nodes(
        small_nodes, signatures, settings.min_agreement(similarity)
    ).union(large_node_edges)
