"""Readers for a data directory with one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.schema import ARCHIVE_LINE, LIVE_LINE, READING
from fleetgauge.sources.feeds import FEEDS, FeedDataFrames, Feed
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.lines import stream_line_log
from fleetgauge.workspace import empty_dataframe

FILES_PER_BATCH = 4096


def _table_folder(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    return Folder(spark, data_dir) / f"{table_name}.parquet"


def stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hot table written by previous runs."""
    return spark.read.schema(READING).parquet(
        _table_folder(spark, data_dir, "server_metrics").path
    )


def stored_readings_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`stored_readings`, but return an empty DataFrame if the table does not exist."""
    if _table_folder(spark, data_dir, "server_metrics").exists():
        return stored_readings(spark, data_dir)
    return empty_dataframe(spark, READING)


def feed_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read one history feed's raw columns, along with each row's source file."""
    table_folder = _table_folder(spark, data_dir, f"{feed.name}_feed")
    return spark.read.schema(f"{feed.schema}, source_file string").parquet(
        table_folder.path
    )


def deliveries(spark: SparkSession, data_dir: str) -> FeedDataFrames:
    return {feed: feed_rows(spark, data_dir, feed) for feed in FEEDS}


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive lines, each with its line ID and run folder."""
    return spark.read.schema(ARCHIVE_LINE).parquet(
        _table_folder(spark, data_dir, "archive_lines").path
    )


def live_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live lines received so far."""
    return spark.read.schema(LIVE_LINE).parquet(
        _table_folder(spark, data_dir, "live_lines").path
    )


def live_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live lines in file modification order, which may differ from line order."""
    # The file stream source accepts a single file only through a glob pattern.
    return stream_line_log(
        spark, _table_folder(spark, data_dir, "{live_lines}").path, FILES_PER_BATCH
    )
