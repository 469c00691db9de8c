"""Batch layer jobs that load historical feeds into the hot table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.merging import KEPT, deduplicate_by_latest_delivery, upsert
from fleetgauge.operators.normalize import normalize_history, union_by_name
from fleetgauge.operators.readings import (
    filter_missing_key,
    with_finite_sensors,
    with_reading_date,
)
from fleetgauge.operators.validate import validate_feed
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.sources.archive import Archive, batch_run_folder, new_run_id
from fleetgauge.sources.feeds import FeedDataFrames, Feed, stream_feed
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.hot_table import HotTable, ParquetHotTable
from fleetgauge.sources.table import ParquetTable, new_load_id
from fleetgauge.streaming.run import StreamRun
from fleetgauge.workspace import materialize

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("feed", "source_file")
BYTES_PER_BATCH = 256 << 30

_LINEAGE_FIELDS = "feed string, source_file string"


def write_run(
    readings: DataFrame,
    archive: Archive,
    hot_table: HotTable,
    run_id: str | None = None,
    compressed: bool = False,
) -> int:
    """Archive the readings as one run, append them to the hot table and return the row count.

    Each sink rescans the source files, which is cheaper than caching the full history.
    """
    run_folder = batch_run_folder(run_id or new_run_id())
    if run_id is None and run_folder in archive.runs():
        raise FileExistsError(
            f"{run_folder} has just been started by another load; name a run id."
        )
    if (archive.folder / run_folder).is_complete():
        row_count = readings.count()
    else:
        metrics = Observation()
        archive.write_run(
            readings.observe(metrics, F.count("*").alias("rows")),
            run_folder,
            compressed,
        )
        row_count = metrics.get["rows"]
    hot_table.append(readings, run_folder)
    log.info("%s: loaded %d readings", run_folder, row_count)
    return row_count


def load_history(
    feed_dfs: FeedDataFrames,
    archive: Archive,
    hot_table: HotTable,
    run_id: str | None = None,
) -> int:
    """Normalize the feeds, archive them as one run, then append them to the hot table.

    Returns the number of readings. The job aborts if either write fails. Retrying with the same
    ``run_id`` (the start time by default) completes the remaining writes.
    """
    return write_run(normalize_history(feed_dfs), archive, hot_table, run_id)


def file_manifest_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the manifest table of files loaded by :func:`load_new_files`."""
    schema = (
        "feed string, source_file string, row_count bigint, undated_count bigint, "
        "first_timestamp timestamp, last_timestamp timestamp, avg_temp_c double, "
        "loaded_at timestamp"
    )
    return ParquetTable(spark, path, schema)


def read_with_lineage(hot_table: ParquetHotTable) -> DataFrame:
    """Return the readings appended by :func:`load_new_files`, with their feed and source file."""
    readings = hot_table.with_columns(_LINEAGE_FIELDS).read()
    return readings.filter(F.col("source_file").isNotNull())


def summarize_files(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*LINEAGE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("timestamp").isNull()).alias("undated_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.avg("temp_c").alias("avg_temp_c"),
    )


def load_new_files(
    feed_folders: Mapping[Feed, str],
    hot_table: ParquetHotTable,
    manifest: ParquetTable,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Incrementally load new files into the hot table and record them in the manifest.

    Runs as a stream that reads ``bytes_per_batch`` per feed in each micro-batch until caught up.
    The checkpoint, stored with the manifest, records each load's files before they are read, so
    a failed run resumes instead of starting over.
    """

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        hot_table.append(batch_df, load_id)
        written_df = hot_table.with_columns(_LINEAGE_FIELDS).read(
            [f"load_id={load_id}"]
        )
        file_stats = summarize_files(written_df).withColumn(
            "loaded_at", F.current_timestamp()
        )
        manifest.append(file_stats, load_id)

    streams = {
        feed: stream_feed(hot_table.spark, feed, folder, bytes_per_batch)
        for feed, folder in feed_folders.items()
    }
    run = StreamRun((manifest.folder / "_checkpoint").path, drain=True)
    run.for_each_batch(
        normalize_history(streams, keep=LINEAGE_COLUMNS), load_batch
    ).awaitTermination()


def upsert_history(
    feed_dfs: FeedDataFrames,
    hot_table: ParquetHotTable,
    quarantine_path: str,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert the feeds into the hot table by host and timestamp, preferring the latest file.

    Only the date partitions covered by the feeds are rewritten, in one atomic commit. Rows missing
    a host or timestamp go to ``quarantine_path``. Returns the table with each row's ``action``.
    """
    load_id = load_id or new_load_id("upsert")
    readings = normalize_history(feed_dfs, keep=LINEAGE_COLUMNS)
    quarantine_writer = filter_missing_key(readings).write.format("parquet")
    Folder(hot_table.spark, quarantine_path).write_once(load_id, quarantine_writer)
    updates = materialize(
        deduplicate_by_latest_delivery(readings, "source_file"), "corrections"
    )
    parts = hot_table.parts_touched_by(with_reading_date(updates))
    existing_df = hot_table.read_all_columns(parts).drop("reading_date")
    hot_table.replace(parts, upsert(existing_df, updates), load_id)

    merged_df = hot_table.with_columns("action string").read(with_load_id=True)
    action = F.when(F.col("load_id") == load_id, F.col("action")).otherwise(KEPT)
    return with_finite_sensors(merged_df).select(
        *READING_COLUMNS, action.alias("action")
    )


@dataclass(frozen=True)
class QuarantineResult:
    """The outputs of :func:`quarantine_history`."""

    accepted: DataFrame
    rejected: DataFrame
    file_counts: DataFrame


def quarantine_history(feed_dfs: FeedDataFrames, output_path: str) -> QuarantineResult:
    """Validate the feeds and split them into accepted and rejected rows, keeping all raw fields.

    Both are written in a single pass to ``rows/outcome=<outcome>/feed=<feed>`` under the new
    directory ``output_path``. Per-file counts are written to ``file_counts``.
    """

    def classify_rows(feed: Feed, df: DataFrame) -> DataFrame:
        return validate_feed(df, feed).withColumns(
            {
                "feed": F.lit(feed.name),
                "host_id": F.col(feed.host_field),
                "raw_time": F.col(feed.time_field).cast("string"),
                "outcome": F.when(F.col("reason").isNull(), "accepted").otherwise(
                    "rejected"
                ),
            }
        )

    classified_df = union_by_name(
        classify_rows(feed, df) for feed, df in feed_dfs.items()
    )
    spark = classified_df.sparkSession
    classified_df.write.partitionBy("outcome", "feed").parquet(f"{output_path}/rows")
    classified_df = spark.read.schema(classified_df.schema).parquet(
        f"{output_path}/rows"
    )

    is_accepted = F.col("outcome") == "accepted"
    counts = classified_df.groupBy(*LINEAGE_COLUMNS).agg(
        F.count_if(is_accepted).alias("accepted_count"),
        F.count_if(~is_accepted).alias("rejected_count"),
    )
    counts.write.parquet(f"{output_path}/file_counts")
    return QuarantineResult(
        accepted=classified_df.filter(is_accepted),
        rejected=classified_df.filter(~is_accepted),
        file_counts=spark.read.schema(counts.schema).parquet(
            f"{output_path}/file_counts"
        ),
    )
