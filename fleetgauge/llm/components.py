"""Connected components over an edge DataFrame."""

import math
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.graphs import local_component_roots
from fleetgauge.llm.frames import materialize

EDGES_PER_GROUP = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``vertex``, ``root``), where ``root`` is the smaller ID, to a star forest.

    The result has the same schema and maps each non-root vertex to the smallest vertex in its
    component. Two steps alternate until convergence, and neither increases the edge count.
    """
    steps = cycle((_contract_edge_groups, _relink_to_parents))
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges), "edges")
    return edges


def _contract_edge_groups(edges: DataFrame) -> DataFrame:
    """Hash-partition the edges into groups of bounded size and contract each to a star forest."""

    def contract_group(group: pa.Table) -> pa.Table:
        vertices, endpoints = np.unique(
            np.append(group["vertex"], group["root"]), return_inverse=True
        )
        roots = vertices[
            local_component_roots(len(vertices), *endpoints.reshape(2, -1))
        ]
        return pa.table({"vertex": vertices, "root": roots}).filter(vertices != roots)

    group_id = F.pmod(
        F.xxhash64("vertex"), F.lit(math.ceil(edges.count() / EDGES_PER_GROUP))
    )
    return (
        edges.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(contract_group, edges.schema)
    )


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Relink edges to their endpoints' parents, where a parent is a vertex's smallest neighbour.

    This halves long paths (Liu and Tarjan, 2019), using joins whose skewed keys Spark can split.
    """
    parents = materialize(
        edges.groupBy("vertex").agg(F.min("root").alias("parent")), "parents"
    )
    joined_df = edges.join(parents, "vertex").join(
        parents.toDF("root", "above"), "root", "left"
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("vertex")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "root")
    relinked_df = joined_df.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "vertex", "root"
    )
    return relinked_df.filter(F.col("vertex") != F.col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root vertex appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "vertex")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        (F.max("has_root") * F.count("*")).alias("degree")
    )
    return degrees.filter(F.col("degree") > 1).count() == 0


def with_root(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add the root of each row's ``vertex`` as ``output_col``, defaulting to the vertex itself."""
    joined_df = df.join(components, "vertex", "left")
    return joined_df.select(*df.columns, F.coalesce("root", "vertex").alias(output_col))
