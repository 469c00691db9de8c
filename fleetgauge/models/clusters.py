"""Workload clustering: k-means on each host's mean load, load stddev and mean temperature.

Centers are initialized from equal-sized groups of hosts ordered by load. Each iteration lowers the
within-cluster sum of squares, so the result is never worse than that split. It is deterministic.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.models.regression import MIN_SAMPLES
from fleetgauge.operators.readings import filter_has_host, filter_plausible
from fleetgauge.operators.series import with_preceding_sum
from fleetgauge.workspace import materialize

FEATURES = ("avg_cpu_load", "stddev_cpu_load", "avg_temp_c")

MAX_ITERATIONS = 200
CONVERGENCE_RATIO = 0.995

_EPSILON = 1e-9

Centers = dict[int, list[float]]


def _host_features(readings: DataFrame) -> DataFrame:
    return (
        filter_plausible(filter_has_host(readings), "temp_c", "cpu_load")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("cpu_load").alias("avg_cpu_load"),
            F.stddev_pop("cpu_load").alias("stddev_cpu_load"),
            F.avg("temp_c").alias("avg_temp_c"),
        )
        .filter(F.col("sample_count") >= MIN_SAMPLES)
        .drop("sample_count")
    )


def _mean_features() -> Column:
    return F.array(*map(F.avg, FEATURES)).alias("center")


def _init_centers_by_load(hosts: DataFrame, host_count: int, clusters: int) -> Centers:
    base_size, remainder = divmod(host_count, clusters)
    boundaries = accumulate(base_size + (i < remainder) for i in range(clusters))
    ranked = with_preceding_sum(
        hosts,
        "rank",
        F.lit(1),
        keys=[],
        order=["avg_cpu_load", "host_id"],
        piece=F.floor(F.col("avg_cpu_load") * 100),
    )
    cluster_id = sum((F.col("rank") >= boundary).cast("int") for boundary in boundaries)
    return dict(ranked.groupBy(cluster_id).agg(_mean_features()).collect())


def _nearest_center(centers: Centers, scales: list[float]) -> Column:
    """Return the nearest center's ``distance`` in scaled feature space and its ``cluster_id``."""

    def build_candidate(cluster_id: int) -> Column:
        scaled_diffs = (
            (F.col(feature) - mean) * scale
            for feature, mean, scale in zip(FEATURES, centers[cluster_id], scales)
        )
        distance = F.sqrt(sum(diff * diff for diff in scaled_diffs))
        return F.struct(
            distance.alias("distance"), F.lit(cluster_id).alias("cluster_id")
        )

    return F.array_min(F.array(*map(build_candidate, centers)))


def _run_kmeans(
    hosts: DataFrame, centers: Centers, scales: list[float], clusters: int
) -> Column:
    """Run Lloyd's algorithm until convergence or ``MAX_ITERATIONS`` and return the assignment."""
    assignment = F.lit(-1)
    for _ in range(MAX_ITERATIONS):
        new_assignment = _nearest_center(centers, scales).cluster_id
        unchanged_count = F.count_if(new_assignment == assignment).alias("stayed")
        grouped = hosts.groupBy(new_assignment.alias("cluster_id"))
        stats = grouped.agg(
            _mean_features(), F.count("*").alias("size"), unchanged_count
        ).collect()
        centers = {row.cluster_id: row.center for row in stats}

        if empty_clusters := set(range(clusters)) - set(centers):
            farthest = F.max(
                F.struct(_nearest_center(centers, scales).distance, F.array(*FEATURES))
            )
            distance, point = hosts.select(farthest).first()[0]
            if distance > _EPSILON:
                centers[min(empty_clusters)], assignment = point, F.lit(-1)
                continue
        if sum(row.stayed - CONVERGENCE_RATIO * row.size for row in stats) >= 0:
            return assignment
        assignment = new_assignment
    return new_assignment


def workload_clusters(readings: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each host's ``FEATURES`` and ``cluster_id``, clustering on standardized features."""
    hosts = materialize(_host_features(readings), "host-features")
    host_count, *stddevs = hosts.select(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    if host_count == 0:
        return hosts.withColumn("cluster_id", F.lit(0))
    scales = [1 / stddev if stddev > _EPSILON else 0.0 for stddev in stddevs]
    centers = _init_centers_by_load(hosts, host_count, clusters)
    return hosts.withColumn("cluster_id", _run_kmeans(hosts, centers, scales, clusters))


def describe_clusters(hosts: DataFrame) -> DataFrame:
    """Return the host count and feature means of each cluster."""
    means = (F.avg(feature).alias(feature) for feature in FEATURES)
    return hosts.groupBy("cluster_id").agg(F.count("*").alias("host_count"), *means)
