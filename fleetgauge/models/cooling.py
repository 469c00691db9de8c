"""Detect heat not explained by load: sudden rack cooling failures and gradual per-host drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.hosts import rack_of
from fleetgauge.functions.numbers import clamp, exceeds, finite_or_null, has_variation
from fleetgauge.functions.times import DAY, MINUTE, time_bucket_index
from fleetgauge.models.regression import MIN_SAMPLES, thermal_models
from fleetgauge.operators.readings import filter_has_key, filter_plausible
from fleetgauge.operators.series import sessionize
from fleetgauge.workspace import materialize, task_count

# A host is warm if it exceeds the expected temperature for its load by more than this many degrees.
WARM_EXCESS = 8.0

# Default CPU load for readings where it is missing.
ASSUMED_LOAD = 50.0


def excess_heat(
    readings: DataFrame,
    history: DataFrame,
    slot_seconds: int,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Return the temperature residual against the host's thermal model, per host and time slot.

    Models are fitted on the non-overheating rows of ``history``; ``readings`` is all or part of it.
    A host rarely reports twice in a slot, so map-side aggregation would only waste memory. Rows
    are repartitioned by rack and slot first, with a partition count that scales with the history,
    so downstream aggregations by rack and slot need no further shuffle.
    """
    model_cols = ("idle_temp_c", "full_load_temp_c")
    models = thermal_models(history.filter(~limits.overheating()), limits=limits)
    models = materialize(models.select("host_id", *model_cols), "thermal-models")
    load = F.coalesce(clamp("cpu_load", 0, 100), F.lit(ASSUMED_LOAD)) / 100
    expected_temp = (1 - load) * F.col("idle_temp_c") + load * F.col("full_load_temp_c")
    return (
        filter_plausible(filter_has_key(readings), "temp_c")
        .join(models, "host_id")
        .withColumns(
            {
                "rack": rack_of("host_id"),
                "slot": time_bucket_index("timestamp", slot_seconds),
            }
        )
        .repartition(task_count(history), "rack", "slot")
        .groupBy("rack", "slot", "host_id", *model_cols)
        .agg(
            F.max("temp_c").alias("temp_c"),
            F.max(finite_or_null("cpu_load")).alias("cpu_load"),
        )
        .select(
            "host_id",
            "slot",
            (F.col("temp_c") - expected_temp).alias("excess_temp_c"),
            "rack",
        )
    )


def cooling_failures(
    readings: DataFrame,
    slot_seconds: int = 10 * MINUTE,
    limits: Thresholds = ALERT_LIMITS,
) -> DataFrame:
    """Return the intervals in which a majority of a rack's hosts, and at least two, were warm.

    This detects cooling failures even in racks too idle to raise an alert. A gap of one slot does
    not end an interval.
    """
    warm_count = F.count_if(F.col("excess_temp_c") > WARM_EXCESS)
    slot_start = F.col("slot") * slot_seconds
    slots = (
        excess_heat(
            filter_plausible(readings, "cpu_load"), readings, slot_seconds, limits
        )
        .groupBy("rack", "slot")
        .agg(
            warm_count.alias("warm_hosts"),
            F.max("excess_temp_c").alias("peak_excess_c"),
            ((warm_count >= 2) & (2 * warm_count > F.count("*"))).alias("is_failing"),
        )
        .filter("is_failing")
        .withColumn("started_at", F.timestamp_seconds(slot_start))
        .withColumn("ended_at", F.timestamp_seconds(slot_start + slot_seconds))
    )
    return sessionize(
        slots, slot_seconds, {"warm_hosts": F.max, "peak_excess_c": F.max}, "rack"
    )


def drifting_hosts(
    readings: DataFrame, min_drift: float = 1.0, min_days: int = 3
) -> DataFrame:
    """Return hosts whose load-adjusted temperature drifts by more than ``min_drift`` degrees a day.

    The effect of load is estimated within days and removed from each daily mean, so a host is not
    flagged just for rising load. Drift is the weighted median of the slopes between successive
    days. Each slope is weighted by the smaller of the two days' sample counts, so outlier
    timestamps cannot mask the drift.
    """
    epoch_days = F.col("timestamp").cast("double") / DAY
    weight = F.when(has_variation("cpu_load"), F.count("*")).otherwise(0)
    daily_stats = (
        filter_plausible(filter_has_key(readings), "temp_c", "cpu_load")
        .groupBy("host_id", time_bucket_index("timestamp", DAY))
        .agg(
            F.count("*").alias("samples"),
            F.avg(epoch_days).alias("time"),
            F.avg("temp_c").alias("temp"),
            F.avg("cpu_load").alias("load"),
            (weight * F.covar_pop("cpu_load", "temp_c")).alias("covariation"),
            (weight * F.var_pop("cpu_load")).alias("variation"),
        )
    )
    window = Window.partitionBy("host_id")

    def delta(col_name: str) -> Column:
        return F.col(col_name) - F.lag(col_name).over(window.orderBy("time"))

    intraday_coef = F.try_divide(
        F.sum("covariation").over(window), F.sum("variation").over(window)
    )
    load_range = F.max("load").over(window) - F.min("load").over(window)
    interday_coef = F.when(
        exceeds(load_range, 0), F.regr_slope("temp", "load").over(window)
    )
    load_coef = F.coalesce(intraday_coef, interday_coef, F.lit(0.0))
    slopes = daily_stats.select(
        "host_id",
        "samples",
        F.try_divide(delta("temp") - load_coef * delta("load"), delta("time")).alias(
            "slope"
        ),
        F.least("samples", F.col("samples") - delta("samples")).alias("support"),
    )
    return (
        slopes.groupBy("host_id")
        .agg(
            F.sum("samples").alias("sample_count"),
            F.count("*").alias("days"),
            F.percentile("slope", 0.5, F.col("support")).alias("drift_c_per_day"),
        )
        .filter((F.col("sample_count") >= MIN_SAMPLES) & (F.col("days") >= min_days))
        .filter(exceeds(F.abs("drift_c_per_day"), min_drift))
    )
