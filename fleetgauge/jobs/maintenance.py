"""Hot table maintenance: deduplication, retention, compaction and derived table refreshes."""

import json
import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.jobs.checks import require_same_count
from fleetgauge.operators.hosts import hourly_rollup
from fleetgauge.operators.merging import deduplicate
from fleetgauge.operators.readings import filter_missing_key, with_reading_date
from fleetgauge.operators.sketches import hourly_host_sketches
from fleetgauge.sources.archive import RETENTION_RUN, Archive, json_writer
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.sources.table import ParquetTable, new_load_id, partition_of
from fleetgauge.workspace import materialize

log = logging.getLogger(__name__)


def write_deduplicated(
    readings: DataFrame, output_path: str, set_aside: str
) -> DataFrame:
    """Deduplicate by host and timestamp into a hot table at ``output_path`` and return its rows.

    Readings missing a host or timestamp go to a quarantine table at ``set_aside``. Both tables
    are overwritten, but only if the output counts reconcile with the input row count.
    """
    spark = readings.sparkSession
    load_id = new_load_id("dedup")
    output_table = ParquetHotTable(spark, output_path, "copies bigint, variants bigint")
    quarantine_table = ParquetTable(spark, set_aside, readings.schema)

    def validate_counts(written_df: DataFrame) -> None:
        total_copies = written_df.select(F.zeroifnull(F.sum("copies"))).first()[0]
        require_same_count(
            "deduplication", readings.count(), total_copies + missing_key_df.count()
        )

    missing_key_df = materialize(filter_missing_key(readings), "keyless")
    output_table.replace(
        output_table.parts(), deduplicate(readings), load_id, validate_counts
    )
    quarantine_table.replace(quarantine_table.parts(), missing_key_df, load_id)
    return output_table.read().drop("reading_date")


def expire_readings(
    hot_table: ParquetHotTable, archive: Archive, cutoff: datetime
) -> int:
    """Move readings older than ``cutoff`` to the archive and return the number moved.

    A plan listing the parts to move is persisted first. If a run is interrupted, the next run
    completes that plan before creating its own, so no reading is lost or archived twice.
    """
    if cutoff.tzinfo is None:
        raise ValueError("The cutoff needs a time zone.")
    plan_folder = hot_table.folder / "_retention"
    moved_count = 0
    for load_id in plan_folder.glob("*"):
        if not hot_table.has_load(load_id) and (
            plan_json := plan_folder.read_note(load_id)
        ):
            plan = json.loads(plan_json)
            plan_cutoff = datetime.fromisoformat(plan["cutoff"])
            moved_count += _move_to_archive(
                hot_table, archive, plan["parts"], plan_cutoff, load_id
            )

    parts = hot_table.parts_before(cutoff)
    if not hot_table.read(parts).filter(F.col("timestamp") < cutoff).isEmpty():
        load_id = new_load_id("retention")
        plan_folder.write_note(
            load_id, json.dumps({"cutoff": cutoff.isoformat(), "parts": parts})
        )
        moved_count += _move_to_archive(hot_table, archive, parts, cutoff, load_id)
    log.info("moved %d readings from before %s to the archive", moved_count, cutoff)
    return moved_count


def _move_to_archive(
    hot_table: ParquetHotTable,
    archive: Archive,
    parts: list[str],
    cutoff: datetime,
    load_id: str,
) -> int:
    readings = hot_table.read_all_columns(parts)
    is_expired = F.col("timestamp") < cutoff
    expired_df = readings.filter(is_expired)
    run_folder = RETENTION_RUN + load_id
    archive.folder.write_once(
        run_folder, json_writer(expired_df).partitionBy("reading_date")
    )

    row_count = expired_df.count()
    require_same_count(
        run_folder, row_count, archive.read([run_folder]).filter(is_expired).count()
    )
    hot_table.replace(parts, readings.filter(~is_expired), load_id)
    return row_count


def loads_per_date(hot_table: ParquetHotTable) -> DataFrame:
    """Count the readings and distinct loads for each date."""
    by_date = hot_table.read(with_load_id=True).groupBy("reading_date")
    load_count = F.count_distinct("load_id").alias("load_count")
    return by_date.agg(F.count("*").alias("reading_count"), load_count)


def compact_hot_table(hot_table: ParquetHotTable) -> int:
    """Compact date partitions written by multiple loads and return the number of parts merged.

    The streaming ingest, which writes one folder per micro-batch, can append concurrently.
    """
    parts = hot_table.parts()
    parts_per_date = Counter(map(partition_of, parts))
    fragmented_parts = [
        part for part in parts if parts_per_date[partition_of(part)] > 1
    ]
    if fragmented_parts:
        readings = hot_table.read_all_columns(fragmented_parts)
        hot_table.replace(fragmented_parts, readings, new_load_id("compaction"))
    return len(fragmented_parts)


def _overwrite_date_partitions(
    readings: DataFrame, hourly_df: DataFrame, path: str, job_name: str
) -> DataFrame:
    """Write hourly rows by date, overwriting the partitions covered by ``readings``."""
    dated_df = with_reading_date(hourly_df, "hour_start")
    table = ParquetTable(
        dated_df.sparkSession, path, dated_df.schema, partition="reading_date"
    )
    affected_parts = table.parts_touched_by(with_reading_date(readings))
    table.replace(
        affected_parts,
        dated_df.hint("rebalance", "reading_date"),
        new_load_id(job_name),
    )
    return table.read().drop("reading_date")


def refresh_hourly_rollup(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the hourly per-host rollup for the input dates and return the full table."""
    return _overwrite_date_partitions(readings, hourly_rollup(readings), path, "rollup")


def refresh_host_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the hourly host sketches for the input dates and return the full table."""
    return _overwrite_date_partitions(
        readings, hourly_host_sketches(readings), path, "sketches"
    )
