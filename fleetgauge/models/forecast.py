"""A day-ahead forecast of each host's hourly load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import clamp
from fleetgauge.functions.times import DAY, HOUR, time_bucket_index, utc_hour_of_day
from fleetgauge.models.backtest import Backtest, get_test_day
from fleetgauge.operators.readings import filter_has_key, filter_plausible
from fleetgauge.workspace import materialize

SMOOTHING_CHOICES = (0.0, 0.2, 0.4, 0.6)


def _daily_curves(readings: DataFrame, test_day: int, min_hours: int) -> DataFrame:
    """Return 24 rows per host with actual and historical mean load for the test and tuning days."""
    day, load = F.col("day"), F.col("load")
    cutoffs = {"test": test_day, "tuning": test_day - 1}

    def aggregate_split(split: str) -> Column:
        prior_load = F.when(day < cutoffs[split], load)
        return F.struct(
            F.sum(prior_load).alias("total"),
            F.count(prior_load).alias("hours"),
            F.max(F.when(day == cutoffs[split], load)).alias("actual"),
        ).alias(split)

    def overall_mean(split: str) -> Column:
        return F.try_divide(F.sum(f"{split}.total"), F.sum(f"{split}.hours")).alias(
            f"{split}_mean"
        )

    def build_hourly_profile(split: str) -> Column:
        def stats_at(offset: int) -> Column:
            return F.col("cells")[F.pmod(F.col("hour") + offset, F.lit(24))][split]

        def mean_at(offset: int) -> Column:
            return F.coalesce(
                F.try_divide(stats_at(offset).total, stats_at(offset).hours),
                f"{split}_mean",
            )

        return F.struct(
            mean_at(0).alias("usual"),
            ((mean_at(-1) + mean_at(1)) / 2).alias("around"),
            stats_at(0).actual.alias("actual"),
        ).alias(split)

    return (
        readings.groupBy(
            "host_id",
            time_bucket_index("timestamp", DAY).alias("day"),
            utc_hour_of_day("timestamp").alias("hour"),
        )
        .agg(F.avg("cpu_load").alias("load"))
        .groupBy("host_id", "hour")
        .agg(*map(aggregate_split, cutoffs))
        .groupBy("host_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.struct(*cutoffs)))
            ).alias("cells"),
            F.sum("test.hours").alias("known_hours"),
            *map(overall_mean, cutoffs),
        )
        .filter(F.col("known_hours") >= min_hours)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select("host_id", "hour", *map(build_hourly_profile, cutoffs))
    )


def forecast_load(readings: DataFrame, min_hours: int = 48) -> Backtest:
    """Forecast the last date for each host with at least ``min_hours`` of hourly load history.

    The forecast is the host's mean load at that hour of day, smoothed with the adjacent hours to
    reduce noise. The smoothing weight is tuned on the day before the test date.
    """
    valid_readings = filter_plausible(filter_has_key(readings), "cpu_load")
    test_day = get_test_day(valid_readings)
    curves = materialize(
        _daily_curves(valid_readings, test_day, min_hours), "daily-curves"
    )

    def forecast(split: str, smoothing: float) -> Column:
        return (1 - smoothing) * F.col(f"{split}.usual") + smoothing * F.col(
            f"{split}.around"
        )

    def compute_maes(split: str) -> Column:
        errors = (
            forecast(split, alpha) - F.col(f"{split}.actual")
            for alpha in SMOOTHING_CHOICES
        )
        return F.array(*(F.avg(F.abs(error)) for error in errors))

    tuning_maes, test_maes = curves.select(
        compute_maes("tuning"), compute_maes("test")
    ).first()
    best = 0 if None in tuning_maes else tuning_maes.index(min(tuning_maes))
    predictions = curves.select(
        "host_id",
        F.timestamp_seconds(F.col("hour").cast("long") * HOUR + test_day * DAY).alias(
            "hour_start"
        ),
        F.col("test.actual").alias("actual_cpu_load"),
        clamp(forecast("test", SMOOTHING_CHOICES[best]), 0, 100).alias(
            "forecast_cpu_load"
        ),
    )
    metrics = {
        "smoothing": SMOOTHING_CHOICES[best],
        "mae": test_maes[best],
        "unsmoothed_mae": test_maes[0],
    }
    return Backtest(predictions, metrics)
