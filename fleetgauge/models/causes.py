"""Rank the likely root causes of each alert from host and rack behavior at its start."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.hosts import rack_of
from fleetgauge.functions.numbers import clamp
from fleetgauge.functions.times import MINUTE, time_bucket_index
from fleetgauge.models.cooling import WARM_EXCESS, excess_heat
from fleetgauge.operators.alerts import episodes
from fleetgauge.schema import PLAUSIBLE_RANGES
from fleetgauge.workspace import materialize

# Additive smoothing: every cause gets this weight even without evidence.
BASE_WEIGHT = 0.02


def _cause_weights(limits: Thresholds) -> dict[str, Column]:
    """Return a weight expression in the range [0, 1] for each cause."""

    def indicator(condition: Column) -> Column:
        return F.when(condition, 1.0).otherwise(0.0)

    temp = F.col("peak_temp_c")
    load = F.col("peak_cpu_load")
    hot = indicator(temp > limits.temp_c)
    overloaded = indicator(load > limits.cpu_load)
    implausible = indicator(
        (temp > PLAUSIBLE_RANGES["temp_c"][1])
        | (load > PLAUSIBLE_RANGES["cpu_load"][1])
    )
    plausible = 1 - implausible
    unexplained = hot * F.coalesce(
        clamp(F.col("excess_temp_c") / (2 * WARM_EXCESS), 0, 1), hot
    )
    warm_neighbor_ratio = F.zeroifnull(F.try_divide("warm_neighbors", "neighbors"))
    # Hardware cools slowly, so a single-host spike gone by the next reading may be a sensor fault.
    transient = indicator(
        (F.col("point_count") == 1) & F.col("recovered_at").isNotNull()
    )
    host_specific = plausible * unexplained * (1 - warm_neighbor_ratio)
    return {
        "own_load": plausible * F.greatest(overloaded, hot) * (1 - unexplained),
        "rack_cooling": plausible * unexplained * warm_neighbor_ratio,
        "host_cooling": host_specific * (1 - 0.4 * transient),
        "faulty_sensor": implausible + host_specific * 0.4 * transient,
    }


def rank_alert_causes(
    readings: DataFrame,
    slot_seconds: int = 10 * MINUTE,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Return four ranked causes per alert, with evidence and ``likelihood`` values summing to 1.

    Heat explained by the host's thermal model is attributed to ``own_load``. Unexplained heat is
    attributed to ``rack_cooling`` in proportion to the share of warm neighbors, and otherwise to
    ``host_cooling``. Implausible values indicate a ``faulty_sensor``. Neighbors are counted per
    rack and time slot, which avoids a pairwise self-join of hosts.
    """

    def with_rack_and_slot(df: DataFrame, time_col: str) -> DataFrame:
        slot = time_bucket_index(time_col, slot_seconds)
        return df.withColumns({"rack": rack_of("host_id"), "slot": slot})

    alerts = materialize(
        with_rack_and_slot(episodes(readings, limits), "started_at"), "alerts"
    )
    rack_readings = with_rack_and_slot(readings, "timestamp").join(
        alerts, ["rack", "slot"], "semi"
    )
    excess = materialize(
        excess_heat(rack_readings, readings, slot_seconds, limits), "excess-heat"
    )

    is_warm = F.col("excess_temp_c") > WARM_EXCESS
    rack_counts = excess.groupBy("rack", "slot").agg(
        F.count("*").alias("hosts"), F.count_if(is_warm).alias("warm_hosts")
    )
    neighbor_counts = {
        "neighbors": F.zeroifnull("hosts")
        - F.col("excess_temp_c").isNotNull().cast("int"),
        "warm_neighbors": F.zeroifnull("warm_hosts")
        - F.zeroifnull(is_warm.cast("int")),
    }
    cause_weights = _cause_weights(limits)
    evidence_cols = ["excess_temp_c", "neighbors", "warm_neighbors"]
    alert_window = Window.partitionBy("host_id", "started_at")
    weight = F.col("weight") + BASE_WEIGHT
    return (
        alerts.join(excess, ["rack", "slot", "host_id"], "left")
        .join(rack_counts, ["rack", "slot"], "left")
        .withColumns(neighbor_counts)
        .withColumns(cause_weights)
        .unpivot(
            ["host_id", "started_at", *evidence_cols],
            list(cause_weights),
            "cause",
            "weight",
        )
        .select(
            "host_id",
            "started_at",
            F.row_number()
            .over(alert_window.orderBy(F.desc("weight"), "cause"))
            .alias("cause_rank"),
            "cause",
            (weight / F.sum(weight).over(alert_window)).alias("likelihood"),
            *evidence_cols,
        )
    )
