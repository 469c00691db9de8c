"""Backtests alert rules on historical readings to measure page volume and emergencies detected."""

from collections.abc import Sequence
from functools import reduce
from itertools import product, starmap
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from fleetgauge.operators.readings import filter_has_key
from fleetgauge.schema import READING_KEY
from fleetgauge.workspace import materialize, task_count


class Rule(NamedTuple):
    """Page once a sensor has stayed strictly above ``threshold`` for ``hold_seconds``."""

    sensor: str
    threshold: int
    hold_seconds: int


RULES = tuple(
    Rule(*rule)
    for rule in product(("temp_c", "cpu_load"), (80, 85, 90, 95), (0, 600, 1800))
)
EMERGENCY = Rule("temp_c", 90, 30 * MINUTE)

# Rules that differ only in hold_seconds share the same breaches.
_SERIES = ("host_id", "sensor", "threshold")


def _rules_to_array(rules: Sequence[Rule]) -> Column:
    def as_struct(rule: Rule) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in rule._asdict().items())
        )

    return F.array(*map(as_struct, dict.fromkeys(rules)))


def _points_with_previous(
    readings: DataFrame, sensors: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return one row per host and timestamp, with each sensor's previous value.

    The previous value is null if it is more than ``gap_seconds`` old. Each host's series is
    partitioned into time buckets (``piece``) of at least a day. Readings near the end of a bucket
    are replicated into the next, so that each bucket can be processed independently.
    """
    bucket_seconds = max(DAY, gap_seconds)
    bucket = time_bucket_index("timestamp", bucket_seconds)
    last_bucket = time_bucket_index(
        add_seconds("timestamp", gap_seconds), bucket_seconds
    )
    bucket_window = Window.partitionBy("host_id", "piece").orderBy("timestamp")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_previous_value(sensor: str) -> Column:
        measured_at = F.when(F.col(sensor).isNotNull(), F.col("timestamp"))
        age = seconds_between(F.max(measured_at).over(preceding_window), "timestamp")
        return F.when(
            age <= gap_seconds, F.last(sensor, ignorenulls=True).over(preceding_window)
        )

    return (
        filter_has_key(readings)
        .select(
            *READING_KEY,
            *sensors,
            F.explode(F.sequence(bucket, last_bucket)).alias("piece"),
        )
        .repartition(task_count(readings), "host_id", "piece")
        .groupBy(*READING_KEY, "piece")
        .agg(*(F.max(finite_or_null(sensor)).alias(sensor) for sensor in sensors))
        .withColumns(
            {f"previous_{sensor}": get_previous_value(sensor) for sensor in sensors}
        )
        .filter(F.col("piece") == bucket)
    )


def _breaching_points(
    readings: DataFrame, rules: Sequence[Rule], gap_seconds: int
) -> DataFrame:
    """Return the points above each sensor ``threshold``, with their breach's ``started_at``."""
    thresholds = sorted({(rule.sensor, rule.threshold) for rule in rules})
    points = _points_with_previous(
        readings, sorted({sensor for sensor, _ in thresholds}), gap_seconds
    )

    def check_threshold(sensor: str, threshold: int) -> Column:
        was_above = F.col(f"previous_{sensor}") > threshold
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.lit(threshold).alias("threshold"),
            (F.col(sensor) > threshold).alias("is_above"),
            F.when(was_above, None).otherwise(F.col("timestamp")).alias("opens"),
        )

    bucket_window = Window.partitionBy(*_SERIES, "piece").orderBy("timestamp")
    breach_start = F.max("opens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    breaching = (
        points.filter(
            reduce(or_, (F.col(sensor) > threshold for sensor, threshold in thresholds))
        )
        .select(
            *READING_KEY,
            "piece",
            F.inline(F.array(*starmap(check_threshold, thresholds))),
        )
        .filter("is_above")
        .select(*_SERIES, "piece", "timestamp", breach_start.alias("started_at"))
    )
    breaching = materialize(breaching, "breaching-points")

    # Forward-fill started_at, which is null only for breaches that began in an earlier bucket.
    latest_start = F.max("started_at").over(
        Window.partitionBy(*_SERIES).orderBy("piece")
    )
    starts = (
        breaching.groupBy(*_SERIES, (F.col("piece") + 1).alias("piece"))
        .agg(F.max("started_at").alias("started_at"))
        .withColumn("started_at", latest_start)
    )
    has_start = F.col("started_at").isNotNull()
    filled = (
        breaching.filter(~has_start)
        .drop("started_at")
        .join(starts, [*_SERIES, "piece"])
    )
    return breaching.filter(has_start).unionByName(filled)


def pages(
    readings: DataFrame, rules: Sequence[Rule], gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Return the breaches long enough to trigger each ``rule``, with start, end and ``paged_at``.

    A breach is a run of a host's points above the threshold with no gap over ``gap_seconds``. All
    rules are evaluated in one pass, partitioned by day to limit skew from high-volume hosts.
    """
    holds = dict(enumerate(sorted({rule.hold_seconds for rule in rules})))
    elapsed = seconds_between("started_at", "timestamp")
    trigger_times = (
        F.min(F.when(elapsed >= hold, F.col("timestamp"))).alias(f"held_{n}")
        for n, hold in holds.items()
    )
    breaches = (
        _breaching_points(readings, rules, gap_seconds)
        .groupBy(*_SERIES, "started_at")
        .agg(*trigger_times, F.max("timestamp").alias("ended_at"))
    )
    rules_df = (
        readings.sparkSession.tvf.explode(_rules_to_array(rules))
        .toDF("rule")
        .select("rule", "rule.*")
    )
    paged_at = F.coalesce(
        *(
            F.when(F.col("hold_seconds") == hold, F.col(f"held_{n}"))
            for n, hold in holds.items()
        )
    )
    return (
        breaches.join(rules_df, ["sensor", "threshold"])
        .select("rule", "host_id", "started_at", paged_at.alias("paged_at"), "ended_at")
        .filter(F.col("paged_at").isNotNull())
    )


def backtest_rules(
    readings: DataFrame,
    rules: Sequence[Rule] = RULES,
    emergency: Rule = EMERGENCY,
    lead_seconds: int = HOUR,
) -> DataFrame:
    """Report each rule's page counts, emergencies caught and missed, and average lead time.

    A page is useful if it fires during an emergency on its host, or up to ``lead_seconds`` before.
    """
    pages_df = materialize(pages(readings, [*rules, emergency]), "pages")
    match_start = add_seconds("started_at", -lead_seconds)
    hours = F.sequence(
        time_bucket_index(match_start, HOUR), time_bucket_index("ended_at", HOUR)
    )
    emergencies = pages_df.filter(
        F.col("rule") == _rules_to_array([emergency])[0]
    ).drop("rule", "paged_at")
    matches = (
        pages_df.select(
            "rule",
            "host_id",
            "paged_at",
            time_bucket_index("paged_at", HOUR).alias("hour"),
        )
        .join(emergencies.withColumn("hour", F.explode(hours)), ["host_id", "hour"])
        .filter(F.col("paged_at").between(match_start, F.col("ended_at")))
    )
    page_counts = pages_df.groupBy("rule").agg(F.count("*").alias("sent"))
    useful_counts = matches.groupBy("rule").agg(
        F.count_distinct("host_id", "paged_at").alias("useful")
    )
    detection_stats = (
        matches.groupBy("rule", "host_id", "started_at")
        .agg(seconds_between(F.min("paged_at"), "started_at").alias("lead"))
        .groupBy("rule")
        .agg(F.count("*").alias("caught"), F.avg("lead").alias("avg_lead_seconds"))
    )
    report = readings.sparkSession.tvf.explode(_rules_to_array(rules)).toDF("rule")
    for metrics in (page_counts, useful_counts, detection_stats):
        report = report.join(metrics, "rule", "left")
    return report.select(
        "rule.*",
        F.zeroifnull("sent").alias("page_count"),
        F.zeroifnull("useful").alias("useful_count"),
        F.zeroifnull("caught").alias("caught_count"),
        (emergencies.count() - F.zeroifnull("caught")).alias("missed_count"),
        "avg_lead_seconds",
    )
