"""Batch loads with schema evolution: new sensors are added to the hot table as columns."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetgauge.jobs.history import LINEAGE_COLUMNS, write_run
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.new_sensors import (
    classify_extra_fields,
    live_extras,
    get_new_sensor_columns,
    with_sensor_columns,
)
from fleetgauge.operators.normalize import normalize_history
from fleetgauge.schema import EXTRAS, READING_COLUMNS
from fleetgauge.sources.archive import Archive
from fleetgauge.sources.feeds import FeedDataFrames
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.workspace import materialize

log = logging.getLogger(__name__)


def append_with_new_sensors(
    lines_df: DataFrame, hot_table: ParquetHotTable, load_id: str
) -> list[str]:
    """Append one reading per line, with a column per new sensor, and return the sensor names."""
    df = materialize(
        decode_live_lines(lines_df).select(*READING_COLUMNS, live_extras()), "lines"
    )
    sensors, _ = classify_extra_fields(df)
    hot_table.append(with_sensor_columns(df, sensors), load_id)
    return sensors


@dataclass(frozen=True)
class SchemaEvolutionResult:
    """Result of a load: row count, sensors added to the table and non-numeric fields skipped."""

    row_count: int
    added: list[str]
    left_out: list[str]


def load_history_with_new_sensors(
    feed_dfs: FeedDataFrames,
    archive: Archive,
    hot_table: ParquetHotTable,
    run_id: str | None = None,
) -> SchemaEvolutionResult:
    """Like ``load_history``, for feeds read with ``extras``. Rows include feed and file lineage.

    Any field with at least one numeric value becomes a column shared by all feeds, without unit
    conversion. The archived run is compressed because every line repeats its source file path and
    all sensor names.
    """
    readings_df = normalize_history(feed_dfs, keep=(*LINEAGE_COLUMNS, EXTRAS))
    sensors, skipped_fields = classify_extra_fields(readings_df)
    added_sensors = sorted(
        set(sensors) - set(get_new_sensor_columns(hot_table.read_all_columns()))
    )
    evolved_df = with_sensor_columns(readings_df, sensors)
    row_count = write_run(evolved_df, archive, hot_table, run_id, compressed=True)
    log.info(
        "added the sensors %s and left out the fields %s", added_sensors, skipped_fields
    )
    return SchemaEvolutionResult(row_count, added_sensors, skipped_fields)


def read_evolved_readings(hot_table: ParquetHotTable) -> DataFrame:
    """Return all readings, with new sensors under their original names (null in earlier loads)."""
    df = hot_table.read_all_columns()
    sensors = get_new_sensor_columns(df)
    return df.select(*READING_COLUMNS, *sensors.values()).toDF(
        *READING_COLUMNS, *sensors
    )
