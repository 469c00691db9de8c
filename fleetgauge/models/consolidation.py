"""Find the hosts each region can power off by bin packing their daily load onto other hosts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.times import DAY, time_bucket_index, utc_hour_of_day
from fleetgauge.models.backtest import get_test_day
from fleetgauge.operators.readings import filter_has_key, filter_plausible, with_region
from fleetgauge.session import register_module_by_value
from fleetgauge.workspace import materialize

register_module_by_value(__name__)

HOURS = 24

_PLAN_SCHEMA = "host_id string, region string, peak_demand double, target_host string, target_peak_load double"


def hourly_demands(readings: DataFrame) -> DataFrame:
    """Return the mean load per UTC hour for each host seen on the last date.

    Missing hours are filled with the host's peak demand.
    """
    hosts = (
        filter_plausible(filter_has_key(readings), "cpu_load")
        .groupBy("host_id", utc_hour_of_day("timestamp").alias("hour"))
        .agg(F.avg("cpu_load").alias("load"), F.max("timestamp").alias("last_seen"))
        .groupBy("host_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "load"))).alias("loads"),
            F.max("load").alias("peak_demand"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    hosts = materialize(hosts, "host-demands")
    demand = F.array(
        *(F.coalesce(F.col("loads")[hour], "peak_demand") for hour in range(HOURS))
    )
    active = hosts.where(
        time_bucket_index("last_seen", DAY) == get_test_day(hosts, "last_seen")
    )
    return with_region(active).select(
        "host_id", "region", "peak_demand", demand.alias("demand")
    )


def _first_fit_decreasing(hosts: pd.DataFrame, max_load: float) -> pd.DataFrame:
    """Assign hosts, by descending peak demand, to the first target with capacity in every hour."""
    hosts = hosts.assign(size=-hosts["peak_demand"].round(6)).sort_values(
        ["size", "host_id"]
    )
    loads = np.zeros((len(hosts), HOURS))
    targets = []
    bin_ids = []
    for host_id, demand in zip(hosts["host_id"], hosts["demand"]):
        has_capacity = (loads[: len(targets)] + demand).max(axis=1) <= max_load + 1e-9
        if not has_capacity.any():
            targets.append(host_id)
        bin_ids.append(np.append(has_capacity, True).argmax())
        loads[bin_ids[-1]] += demand
    return hosts[["host_id", "region", "peak_demand"]].assign(
        target_host=np.array(targets, object)[bin_ids],
        target_peak_load=loads.max(axis=1)[bin_ids],
    )


def consolidation_plan(
    readings: DataFrame, limits: Thresholds = ALERT_LIMITS, pool_size: int = 4000
) -> DataFrame:
    """Assign each host's load to a target host in the same region without overloading the target.

    Each region is hash-partitioned into pools of about ``pool_size`` hosts, planned in parallel.
    Each pool is representative of its region, so the result is close to a single region-wide plan.
    """
    max_load = limits.cpu_load

    def plan_pool(pool_hosts: pd.DataFrame) -> pd.DataFrame:
        return _first_fit_decreasing(pool_hosts, max_load)

    hosts = hourly_demands(readings)
    pool_counts = hosts.groupBy("region").agg(
        F.ceil(F.count("*") / pool_size).alias("pools")
    )
    pool_id = F.pmod(F.xxhash64("host_id"), "pools")
    # Safe to broadcast: there is one row per region, and the set of regions is fixed.
    pooled = hosts.join(F.broadcast(pool_counts), "region").withColumn("pool", pool_id)
    return pooled.groupBy("region", "pool").applyInPandas(plan_pool, _PLAN_SCHEMA)


def count_freed_hosts(plan: DataFrame) -> DataFrame:
    """Count the hosts kept and freed in each region by a :func:`consolidation_plan`."""
    is_target = F.col("host_id") == F.col("target_host")
    return plan.groupBy("region").agg(
        F.count_if(is_target).alias("kept_count"),
        F.count_if(~is_target).alias("freed_count"),
    )
