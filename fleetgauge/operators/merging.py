"""Deduplication and merge logic for readings with the same host and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, time_bucket_index
from fleetgauge.operators.readings import filter_has_key, with_finite_sensors
from fleetgauge.schema import READING_COLUMNS, READING_KEY, SENSORS
from fleetgauge.workspace import materialize

KEPT = "kept"

_COPIES_PER_BUNDLE = 100_000


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the most complete reading per host and timestamp, breaking ties by highest values.

    ``copies`` counts the readings with that key, and ``variants`` above 1 indicates a conflict.
    """
    non_null_count = sum(F.col(sensor).isNotNull().cast("int") for sensor in SENSORS)
    return (
        with_finite_sensors(filter_has_key(readings))
        .groupBy(*READING_COLUMNS)
        .count()
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct(non_null_count, *SENSORS)).alias("best"),
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(
            *READING_KEY,
            *(f"best.{sensor}" for sensor in SENSORS),
            "copies",
            "variants",
        )
    )


def deduplicate_by_latest_delivery(readings: DataFrame, delivery_col: str) -> DataFrame:
    """Keep the reading with the highest ``delivery_col`` per host and timestamp.

    Ties are broken by the highest sensor values.
    """
    latest_agg = F.max(F.struct(delivery_col, *SENSORS)).alias("last")
    deduplicated = filter_has_key(readings).groupBy(*READING_KEY).agg(latest_agg)
    return deduplicated.select(*READING_KEY, *(f"last.{sensor}" for sensor in SENSORS))


def upsert(existing: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace all existing readings that match a correction's key and insert unmatched corrections.

    ``action`` marks each reading as ``updated``, ``inserted`` or ``kept``. Materialize
    ``corrections`` first: it is read twice, and Spark cannot otherwise split a skewed join.
    """
    join_keys = list(READING_KEY)
    existing = with_finite_sensors(existing)
    existing_keys = existing.select(
        *join_keys, F.lit("updated").alias("action")
    ).distinct()
    upserted = corrections.join(existing_keys, join_keys, "left").fillna(
        {"action": "inserted"}
    )
    unchanged = existing.join(corrections, join_keys, "left_anti").withColumn(
        "action", F.lit(KEPT)
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given in the column named by ``count``.

    Large counts are split into chunks and repartitioned so that different tasks explode them.
    """
    chunks = F.sequence(F.col(count), F.lit(1), F.lit(-_COPIES_PER_BUNDLE))
    copy_indices = F.sequence(F.lit(1), F.least(count, F.lit(_COPIES_PER_BUNDLE)))
    repartitioned = df.withColumn(count, F.explode(chunks)).repartition(*df.columns)
    return repartitioned.withColumn(count, F.explode(copy_indices)).drop(count)


def serving_view(history: DataFrame, live: DataFrame) -> DataFrame:
    """Union history with the latest live reading for each host and timestamp not in history.

    To avoid shuffling all of history, the anti join only uses its keys from the hours that contain
    live readings.
    """
    latest_live = materialize(
        deduplicate_by_latest_delivery(live, "line_no"), "live-readings"
    )
    hour = time_bucket_index("timestamp", HOUR)
    live_hours = latest_live.select(F.collect_set(hour)).scalar()
    history_keys = (
        history.filter(F.array_contains(live_hours, hour))
        .select(*READING_KEY)
        .distinct()
    )
    new_readings = latest_live.join(history_keys, list(READING_KEY), "left_anti")
    return (
        with_finite_sensors(history)
        .select(*READING_COLUMNS, F.lit("history").alias("layer"))
        .unionByName(new_readings.withColumn("layer", F.lit("live")))
    )
