"""Impute missing CPU load from each reading's temperature and power."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import is_plausible
from fleetgauge.functions.numbers import clamp, finite_or_null
from fleetgauge.functions.times import DAY, HOUR, time_bucket_index
from fleetgauge.models.backtest import Backtest, get_test_day
from fleetgauge.models.regression import MIN_SAMPLES
from fleetgauge.operators.power import has_valid_power
from fleetgauge.operators.readings import (
    filter_has_key,
    filter_plausible,
    with_finite_sensors,
)
from fleetgauge.workspace import materialize

# A fit beats the true model by this many error variances by chance only once in 20,000.
SIGNIFICANT_GAIN = 20

_SUM_FIELDS = ("n", "x", "y", "xx", "xy", "yy")


def _regression_sums(x: Column, y: Column) -> Column:
    """Return sufficient statistics for regressing ``y`` on ``x``, additive across groups."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    sums = F.count(y), F.sum(x), F.sum(y), F.sum(x * x), F.sum(x * y), F.sum(y * y)
    return F.struct(*(total.alias(name) for name, total in zip(_SUM_FIELDS, sums)))


def _merge_sums(sums_col: str, weight: Column | int = 1) -> Column:
    totals = (F.sum(F.col(sums_col)[name] * weight).alias(name) for name in _SUM_FIELDS)
    return F.struct(*totals).alias(sums_col)


def _metered_watts() -> Column:
    return F.when(has_valid_power(), F.col("power_watts"))


def _host_sums(train_df: DataFrame) -> DataFrame:
    """Aggregate each host's regression sums for the ``pooled``, temperature and power models.

    The per-host models weight every hour equally, since duplicate readings add no information.
    """
    temp = F.col("temp_c")
    load = F.when(is_plausible("cpu_load"), F.col("cpu_load"))
    hourly_sums = train_df.groupBy("host_id", time_bucket_index("timestamp", HOUR)).agg(
        # The wide bounds only prevent overflow when corrupt values are squared.
        _regression_sums(temp, clamp("cpu_load", -1e9, 1e9)).alias("pooled"),
        _regression_sums(temp, load).alias("by_temp"),
        _regression_sums(_metered_watts(), load).alias("by_power"),
    )
    host_aggs = (
        _merge_sums(name, 1 / F.nullifzero(F.col(name).n))
        for name in ("by_temp", "by_power")
    )
    return hourly_sums.groupBy("host_id").agg(_merge_sums("pooled"), *host_aggs)


def _fit_line(sums: Column) -> Column:
    """Fit a least-squares line through the means. The slope is 0 if ``x`` is constant."""
    n, x, y, xx, xy, yy = (sums[name] for name in _SUM_FIELDS)
    n = F.nullifzero(n)
    ss_xx, ss_xy = xx - x * x / n, xy - x * y / n
    slope = F.when(ss_xx > 1e-9 * xx, ss_xy / ss_xx).otherwise(0.0)
    return F.struct(
        n.alias("n"),
        (x / n).alias("x"),
        (y / n).alias("y"),
        slope.alias("slope"),
        ss_xx.alias("spread"),
        (F.abs(yy - y * y / n - slope * ss_xy) / n).alias("variance"),
    )


def _predict_linear(model: Column, x: Column) -> Column:
    return model.y + model.slope * (x - model.x)


def _fit_host_models(sums: DataFrame, fleet_model: Column) -> DataFrame:
    """Fit per-host models, setting to null any not significantly better than the fleet model."""
    host_model = F.col("by_temp")
    bias = host_model.y - _predict_linear(F.col("fleet"), host_model.x)
    slope_diff = host_model.slope - F.col("fleet.slope")
    fleet_mse = (
        host_model.variance
        + bias * bias
        + slope_diff * slope_diff * host_model.spread / host_model.n
    )

    def keep_if_significant(name: str) -> Column:
        model = F.col(name)
        gain = model.n * (fleet_mse - model.variance)
        is_significant = (model.n >= MIN_SAMPLES) & (
            gain > SIGNIFICANT_GAIN * fleet_mse
        )
        return F.when(is_significant, model).alias(name)

    models = {name: _fit_line(F.col(name)) for name in ("by_temp", "by_power")}
    return sums.withColumns({**models, "fleet": fleet_model}).select(
        "host_id", *map(keep_if_significant, models)
    )


def _inverse_variance_mean(model_inputs: dict[str, Column]) -> Column:
    """Average the models' estimates, weighting each by the inverse of its error variance."""
    weighted_estimates, weights = [], []
    for name, x in model_inputs.items():
        estimate = clamp(finite_or_null(_predict_linear(F.col(name), x)), 0, 100)
        weight = 1 / (F.col(name).variance + 1)
        weighted_estimates.append(F.zeroifnull(weight * estimate))
        weights.append(F.when(estimate.isNotNull(), weight).otherwise(0.0))
    return F.try_divide(sum(weighted_estimates), sum(weights))


def impute_load(readings: DataFrame) -> Backtest:
    """Predict CPU load where it is missing, and for all readings on the last date as a backtest.

    A fleet-wide regression on temperature is blended with per-host regressions on temperature and
    power. New hosts, and hosts whose own models are not significantly better, use only the fleet
    model.
    """
    valid_readings = with_finite_sensors(
        filter_plausible(filter_has_key(readings), "temp_c")
    )
    on_test_date = F.col("timestamp") >= F.timestamp_seconds(
        F.lit(get_test_day(valid_readings) * DAY)
    )
    needs_prediction = on_test_date | F.col("cpu_load").isNull()

    sums = materialize(
        _host_sums(valid_readings.filter(~needs_prediction)), "load-sums"
    )
    fleet_model = (
        sums.agg(_merge_sums("pooled")).select(_fit_line(F.col("pooled"))).scalar()
    )

    temp = F.col("temp_c")
    predictions = (
        valid_readings.filter(needs_prediction)
        .join(_fit_host_models(sums, fleet_model), "host_id", "left")
        .withColumn("fleet", fleet_model)
        .withColumn(
            "blend",
            _inverse_variance_mean(
                {"fleet": temp, "by_temp": temp, "by_power": _metered_watts()}
            ),
        )
        .withColumn("predicted_cpu_load", clamp("blend", 0, 100))
        .select(
            "host_id",
            "timestamp",
            "temp_c",
            "power_watts",
            "cpu_load",
            "predicted_cpu_load",
        )
    )
    predictions = materialize(predictions, "imputed-loads")
    error = F.col("predicted_cpu_load") - F.col("cpu_load")
    metrics = F.count(error).alias("tested"), F.sqrt(F.avg(error * error)).alias("rmse")
    return Backtest(predictions, predictions.select(*metrics).first().asDict())
