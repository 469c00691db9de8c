"""Discover sensors that are not declared in the schema and store each in its own column.

During ingestion, a reading's undeclared fields are held in the ``extras`` map, which maps each
field name to its numeric value, or to null if the value is not numeric.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.json_lines import PARSED, json_numbers
from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.schema import EXTRAS, READING_COLUMNS, SENSORS

# Senders choose the sensor names, so stored columns are prefixed to avoid name collisions.
_PREFIX = "sensor_"


def sensor_column_name(sensor: str) -> str:
    """Return the column name, escaping special characters and uppercase (Spark ignores case)."""
    return _PREFIX + re.sub(
        "[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), sensor
    )


def get_new_sensor_columns(df: DataFrame) -> dict[str, str]:
    """Return a mapping from sensor name to column name for each new sensor in ``df``."""
    columns = sorted(name for name in df.columns if name.startswith(_PREFIX))
    return {unquote(name.removeprefix(_PREFIX)): name for name in columns}


def live_extras() -> Column:
    """Extract ``extras`` from a decoded live line, keeping only keys matching ``[a-z0-9_]+``."""

    def is_sensor_candidate(key: Column, _: Column) -> Column:
        return ~key.isin(*READING_COLUMNS) & key.rlike(r"^[a-z0-9_]+\z")

    valid_payload = F.when(F.col("line_status") == PARSED, F.col("payload"))
    extra_fields = F.map_filter(
        F.from_json(valid_payload, "map<string, variant>"), is_sensor_candidate
    )
    return json_numbers(extra_fields).alias(EXTRAS)


def classify_extra_fields(df: DataFrame) -> tuple[list[str], list[str]]:
    """Split the ``extras`` keys into sensors (numeric in at least one row) and other fields."""
    field_counts = (
        df.select(F.explode(EXTRAS)).groupBy("key").agg(F.count("value")).collect()
    )
    return sorted(name for name, n in field_counts if n), sorted(
        name for name, n in field_counts if not n
    )


def with_sensor_columns(df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Replace ``extras`` with a column of finite doubles for each of ``sensors``."""
    # Use SQL strings so that thousands of columns can be sent to Spark in a single call.
    sensor_exprs = (
        f"{EXTRAS}[string(X'{s.encode().hex()}')] AS `{sensor_column_name(s)}`"
        for s in sensors
    )
    cleaned = df.withColumn(
        EXTRAS, F.transform_values(EXTRAS, lambda _, value: finite_or_null(value))
    )
    return cleaned.selectExpr("*", *sensor_exprs).drop(EXTRAS)


def _values(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'`{name}`' for name in columns)})").cast(
        "array<double>"
    )


def unpivot_new_sensors(df: DataFrame) -> DataFrame:
    """Unpivot non-null new sensor values to rows. A reading with none gets one row of nulls."""
    sensors = get_new_sensor_columns(df)
    names = F.lit(list(sensors)).cast("array<string>").alias("sensor_name")
    pairs = F.arrays_zip(names, _values(list(sensors.values())).alias("sensor_value"))
    non_null_pairs = F.filter(pairs, lambda pair: pair["sensor_value"].isNotNull())
    id_columns = (name for name in df.columns if not name.startswith(_PREFIX))
    return df.select(*id_columns, F.inline_outer(non_null_pairs))


def profile_sensors(df: DataFrame) -> DataFrame:
    """Compute completeness and value statistics for declared and new sensors in a single pass."""
    sensors = dict(zip(SENSORS, SENSORS)) | get_new_sensor_columns(df)
    value = finite_or_null("value")
    stats = (
        df.select(F.posexplode(_values(list(sensors.values()))).alias("place", "value"))
        .groupBy("place")
        .agg(
            F.count(value).alias("filled_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("avg_value"),
        )
    )
    names = df.sparkSession.tvf.posexplode(F.lit(list(sensors))).toDF(
        "place", "column_name"
    )
    sensor_metadata = names.withColumn("is_new", F.col("place") >= len(SENSORS))
    profile = sensor_metadata.join(stats, "place", "left").drop("place")
    return profile.fillna(0, ["filled_count", "null_count"])
