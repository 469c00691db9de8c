"""Least-squares regression models, each solved in closed form from a single aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.numbers import exceeds, has_variation
from fleetgauge.operators.power import has_valid_power
from fleetgauge.operators.readings import (
    filter_has_timestamp,
    filter_has_host,
    filter_plausible,
    with_reading_date,
    with_region,
)

MIN_SAMPLES = 30

# Two sensors are treated as collinear, up to rounding error, if 1 - r^2 is within this tolerance.
_COLLINEAR = 1e-12


def load_temperature_covariance_stats() -> list[Column]:
    """Return aggregates for the means and sample covariance matrix of CPU load and temperature.

    ``determinant`` is null if the matrix is singular.
    """
    load_variance = F.var_samp("cpu_load")
    temp_variance = F.var_samp("temp_c")
    covariance = F.covar_samp("cpu_load", "temp_c")
    determinant = load_variance * temp_variance - covariance * covariance
    not_collinear = determinant > _COLLINEAR * load_variance * temp_variance
    is_invertible = has_variation("cpu_load") & has_variation("temp_c") & not_collinear
    return [
        F.avg("cpu_load").alias("load_mean"),
        F.avg("temp_c").alias("temp_mean"),
        load_variance.alias("load_variance"),
        temp_variance.alias("temp_variance"),
        covariance.alias("covariance"),
        F.when(is_invertible, determinant).alias("determinant"),
    ]


def thermal_models(
    readings: DataFrame, min_load_span: float = 0.5, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Regress temperature on CPU load per host and flag hosts predicted to overheat at full load."""
    host_stats = (
        filter_plausible(filter_has_host(readings), "temp_c", "cpu_load")
        .groupBy("host_id")
        .agg(
            F.count("*").alias("sample_count"),
            (F.max("cpu_load") - F.min("cpu_load")).alias("load_span"),
            *load_temperature_covariance_stats(),
        )
        .filter(
            (F.col("sample_count") >= MIN_SAMPLES)
            & (F.col("load_span") > min_load_span)
        )
    )
    slope = F.try_divide("covariance", "load_variance")
    intercept = F.col("temp_mean") - slope * F.col("load_mean")
    residual_variance = F.greatest(
        F.col("temp_variance") - slope * F.col("covariance"), F.lit(0.0)
    )
    return host_stats.select(
        "host_id",
        "sample_count",
        intercept.alias("idle_temp_c"),
        (intercept + 100 * slope).alias("full_load_temp_c"),
        F.sqrt(residual_variance * (1 - 1 / F.col("sample_count"))).alias("rmse"),
    ).withColumn("at_risk", exceeds("full_load_temp_c", limits.temp_c))


def estimate_unmetered_power(readings: DataFrame) -> DataFrame:
    """Return mean metered power and estimated mean unmetered power per region and day.

    A single global model regresses power on load and temperature. Because it is linear, a group's
    mean prediction equals the prediction at its feature means, so no per-row scoring is needed.
    """
    valid_readings = filter_plausible(
        filter_has_timestamp(readings), "temp_c", "cpu_load"
    )
    moments = valid_readings.filter(has_valid_power()).agg(
        *load_temperature_covariance_stats(),
        F.avg("power_watts").alias("watts_mean"),
        F.covar_samp("cpu_load", "power_watts").alias("load_watts"),
        F.covar_samp("temp_c", "power_watts").alias("temp_watts"),
    )

    def solve_coefficient(feature: str, other_feature: str) -> Column:
        direct_term = F.col(f"{feature}_watts") * F.col(f"{other_feature}_variance")
        cross_term = F.col(f"{other_feature}_watts") * F.col("covariance")
        return ((direct_term - cross_term) / F.col("determinant")).alias(
            f"per_{feature}"
        )

    coefficients = solve_coefficient("load", "temp"), solve_coefficient("temp", "load")
    fit = moments.select(
        F.struct("watts_mean", "load_mean", "temp_mean", *coefficients)
    ).scalar()
    estimated_watts = (
        F.col("fit.watts_mean")
        + F.col("fit.per_load") * (F.col("load") - F.col("fit.load_mean"))
        + F.col("fit.per_temp") * (F.col("temp") - F.col("fit.temp_mean"))
    )
    return (
        with_region(with_reading_date(valid_readings))
        .groupBy("region", "reading_date")
        .agg(
            F.count_if(has_valid_power()).alias("metered_count"),
            F.count_if(~has_valid_power()).alias("unmetered_count"),
            F.avg(F.when(has_valid_power(), F.col("power_watts"))).alias(
                "avg_metered_watts"
            ),
            F.avg(F.when(~has_valid_power(), F.col("cpu_load"))).alias("load"),
            F.avg(F.when(~has_valid_power(), F.col("temp_c"))).alias("temp"),
        )
        .withColumn("fit", fit)
        .withColumn("avg_estimated_watts", estimated_watts)
        .drop("load", "temp", "fit")
    )
