"""Jobs that read the archive: replay, hot table recovery and archive compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.json_lines import CORRUPT, PARSED
from fleetgauge.jobs.checks import require_same_count
from fleetgauge.jobs.rollback import list_rolled_back_runs
from fleetgauge.operators.audit import (
    deduplicate_archived,
    find_missing_from_hot,
    non_empty_archived_readings,
)
from fleetgauge.operators.decode import archived_readings, decode_archive_lines
from fleetgauge.operators.merging import repeat_rows
from fleetgauge.operators.normalize import union_by_name
from fleetgauge.operators.readings import with_reading_date
from fleetgauge.schema import ARCHIVE_LINE, READING_COLUMNS
from fleetgauge.sources.archive import RETENTION_RUN, json_writer
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.sources.table import ParquetTable, new_load_id
from fleetgauge.workspace import materialize


def replay_table(spark: SparkSession, path: str) -> ParquetHotTable:
    """Return a hot table with lineage columns for the source archive line and run."""
    return ParquetHotTable(spark, path, "line_id bigint, run_folder string")


def corrupt_line_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, ARCHIVE_LINE)


def replay_archive(
    lines: DataFrame,
    table: ParquetHotTable,
    corrupt_table: ParquetTable,
    runs: Sequence[str] | None = None,
) -> None:
    """Replay ``runs`` (all by default) into ``table``, writing corrupt lines to ``corrupt_table``.

    A run is committed to each table atomically, so runs already in a table are skipped.
    Only replay a streaming run after it has ended. If any line IDs collide with those of an
    earlier replay, all incoming IDs are offset past the existing maximum.
    """

    def get_replayed_runs(target: ParquetTable) -> DataFrame:
        return target.read().select("run_folder").distinct()

    def exclude_replayed(target: ParquetTable, df: DataFrame) -> DataFrame:
        return df.join(get_replayed_runs(target), "run_folder", "anti")

    selected_df = (
        lines if runs is None else lines.filter(F.col("run_folder").isin(list(runs)))
    )
    pending_df = selected_df.join(
        get_replayed_runs(table).intersect(get_replayed_runs(corrupt_table)),
        "run_folder",
        "anti",
    )
    load_id = new_load_id("replay")
    is_corrupt = F.col("line_status") == CORRUPT
    corrupt_text = F.when(is_corrupt, F.col("line_text"))
    decoded_df = materialize(
        decode_archive_lines(pending_df).withColumn("line_text", corrupt_text),
        "replayed-lines",
    )

    readings = exclude_replayed(
        table, decoded_df.filter(F.col("line_status") == PARSED)
    )
    readings = readings.select(*READING_COLUMNS, "line_id", "run_folder")
    table.append(_offset_line_ids(readings, table), load_id)
    corrupt_df = exclude_replayed(corrupt_table, decoded_df.filter(is_corrupt)).select(
        ARCHIVE_LINE.names
    )
    corrupt_table.append(_offset_line_ids(corrupt_df, corrupt_table), load_id)


def _offset_line_ids(df: DataFrame, target: ParquetTable) -> DataFrame:
    existing_ids = target.read().select("line_id")
    if df.join(existing_ids, "line_id", "semi").isEmpty():
        return df
    offset = (
        existing_ids.select(F.max("line_id")).first()[0]
        + 1
        - df.select(F.min("line_id")).first()[0]
    )
    return df.withColumn("line_id", F.col("line_id") + offset)


def restore_missing(lines: DataFrame, hot_table: ParquetHotTable) -> DataFrame:
    """Append archived readings missing from the hot table and return them with their counts.

    The job is idempotent and reads only the date partitions covered by the archive. It skips
    rolled-back runs and readings expired by the retention runs in ``lines``. Readings superseded
    by an upsert are restored, so after an upsert pass only the runs whose writes failed.
    """
    valid_lines = lines.filter(
        ~F.col("run_folder").isin(list_rolled_back_runs(hot_table))
    )
    is_expired = F.col("run_folder").startswith(RETENTION_RUN).alias("is_expired")
    readings = materialize(
        archived_readings(valid_lines).select(*READING_COLUMNS, is_expired), "archived"
    )
    expected_df = readings.filter("NOT is_expired")
    stored_df = hot_table.read(
        hot_table.parts_touched_by(with_reading_date(expected_df))
    )
    stored_or_expired_df = union_by_name([stored_df, readings.filter("is_expired")])
    missing_df = materialize(
        find_missing_from_hot(stored_or_expired_df, expected_df), "missing-readings"
    )
    hot_table.append(repeat_rows(missing_df, "restored_copies"), new_load_id("restore"))
    return missing_df


def compact_archive(lines: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate archived readings into the new directory ``output_path`` and return the result.

    Output is partitioned by date and rebalanced: small partitions get one file, large ones are
    split across tasks. The job fails unless ``copies`` sums to the number of input readings.
    """
    readings = materialize(non_empty_archived_readings(lines), "archived")
    compacted_df = deduplicate_archived(readings).hint("rebalance", "reading_date")
    json_writer(compacted_df).partitionBy("reading_date").save(output_path)

    written_df = lines.sparkSession.read.schema(compacted_df.schema).json(output_path)
    total_copies = written_df.select(F.zeroifnull(F.sum("copies"))).first()[0]
    require_same_count("compaction", readings.count(), total_copies)
    return written_df.select(compacted_df.columns)
