"""Predict the risk that a host within its temperature limit will overheat in the next hour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    seconds_between,
    time_bucket_index,
    utc_hour_of_day,
)
from fleetgauge.models.backtest import Backtest, get_test_day
from fleetgauge.operators.readings import (
    filter_has_key,
    filter_plausible,
    with_hour_start,
)
from fleetgauge.workspace import materialize

FEATURES = ("max_temp_c", "last_temp_c", "rise", "usual_next_max")


def build_overheating_examples(
    readings: DataFrame, limits: Thresholds = ALERT_LIMITS
) -> DataFrame:
    """Build a labeled example for each host-hour within the limit that has next-hour readings.

    To avoid leakage, ``FEATURES`` use no data from after the hour ends. ``usual_next_max`` is the
    host's mean next-hour peak on earlier days, shrunk towards its latest temperature.
    """
    hourly = (
        with_hour_start(filter_plausible(filter_has_key(readings), "temp_c"))
        .groupBy("host_id", "hour_start")
        .agg(
            F.max("temp_c").alias("max_temp_c"),
            F.avg("temp_c").alias("avg_temp_c"),
            F.max(F.struct("timestamp", "temp_c"))["temp_c"].alias("last_temp_c"),
        )
    )
    host_window = Window.partitionBy("host_id").orderBy("hour_start")
    has_next_hour = (
        seconds_between("hour_start", F.lead("hour_start").over(host_window)) == HOUR
    )
    history_window = (
        Window.partitionBy("host_id", utc_hour_of_day("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak_sum = F.zeroifnull(F.sum("next_max").over(history_window)) + 0.5 * F.col(
        "last_temp_c"
    )
    return (
        hourly.withColumn(
            "next_max", F.when(has_next_hour, F.lead("max_temp_c").over(host_window))
        )
        .withColumn(
            "usual_next_max",
            peak_sum / (F.count("next_max").over(history_window) + 0.5),
        )
        .withColumn("rise", F.col("last_temp_c") - F.col("avg_temp_c"))
        .withColumn("overheated_next", F.col("next_max") > limits.temp_c)
        .filter((F.col("max_temp_c") <= limits.temp_c) & F.col("next_max").isNotNull())
        .select("host_id", "hour_start", *FEATURES, "overheated_next")
    )


def _fit_logistic_regression(
    train_df: DataFrame, limits: Thresholds
) -> tuple[str, Column]:
    """Fit the model and return its name and its log-odds as a native Spark SQL expression."""
    label = F.col("overheated_next")
    if not all(train_df.select(F.count_if(label), F.count_if(~label)).first()):
        return "distance_from_limit", (F.col("max_temp_c") - limits.temp_c) / 5

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(train_df).withColumn("label", label.cast("double"))
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(examples)
    weights = zip(FEATURES, model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.col(feature) * weight for feature, weight in weights
    )
    return "logistic_regression", log_odds


def _compute_roc_auc(
    predictions: DataFrame, *score_cols: str
) -> dict[str, float | None]:
    """Compute ROC AUC for each score column. Scores are rounded to bound the rows to sort."""
    label = F.col("overheated_next")
    label_counts = (
        predictions.unpivot("overheated_next", list(score_cols), "score", "value")
        .groupBy("score", F.round("value", 5).alias("value"))
        .agg(
            F.count_if(label).alias("hits"),
            F.count_if(~label).cast("double").alias("misses"),
        )
    )
    cumulative_negatives = F.sum("misses").over(
        Window.partitionBy("score").orderBy("value")
    )
    pair_count = F.sum("hits") * F.sum("misses")
    auc_df = (
        label_counts.withColumn("outranked", cumulative_negatives - F.col("misses") / 2)
        .groupBy("score")
        .agg(F.try_divide(F.sum(F.col("hits") * F.col("outranked")), pair_count))
    )
    return {f"{score_col}_auc": auc for score_col, auc in auc_df.collect()}


def predict_overheating(
    readings: DataFrame, limits: Thresholds = ALERT_LIMITS
) -> Backtest:
    """Score the last date's examples with a logistic regression trained on earlier dates.

    Falls back to distance from the temperature limit unless the training data has both classes.
    The ``model`` metric records which was used.
    """
    examples = materialize(
        build_overheating_examples(readings, limits), "overheating-cases"
    )
    on_test_date = time_bucket_index("hour_start", DAY) == get_test_day(
        examples, "hour_start"
    )
    model_name, log_odds = _fit_logistic_regression(
        examples.filter(~on_test_date), limits
    )
    scored = examples.filter(on_test_date).withColumn(
        "risk", 1 / (1 + F.exp(-log_odds))
    )
    predictions = scored.select(
        "host_id", "hour_start", "max_temp_c", "overheated_next", "risk"
    )
    auc_metrics = _compute_roc_auc(predictions, "risk", "max_temp_c")
    return Backtest(predictions, {"model": model_name, **auc_metrics})
