"""Individual steps of the batch and streaming layers, for inspecting each step's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.history import load_history
from fleetgauge.jobs.system import start_layers
from fleetgauge.operators.audit import compare_sinks, build_run_catalog
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.normalize import normalize_feed, normalize_history
from fleetgauge.operators.readings import anomalies, with_region
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.schema import NUMBERED_READING, READING_COLUMNS
from fleetgauge.sources.dataset import (
    deliveries,
    feed_rows,
    live_line_stream,
    live_lines,
    stored_readings,
)
from fleetgauge.sources.feeds import GERMANY, INDIA, US, read_feed
from fleetgauge.streaming.ingest import LiveIngest

_HISTORY = f"WITH {sql.HISTORY} SELECT {sql.READING} FROM history"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Germany feed's raw columns from Parquet files."""
    return read_feed(spark, GERMANY, f"{data_dir}/germany_feed.parquet").drop(
        "source_file"
    )


SCAN_PARQUET_SQL = "SELECT * EXCLUDE (source_file) FROM germany_feed"


def normalize_india(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the India feed: parse numeric strings and convert IST to UTC."""
    return normalize_feed(feed_rows(spark, data_dir, INDIA), INDIA)


NORMALIZE_INDIA_SQL = f"{_HISTORY} WHERE feed = 'india'"


def normalize_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the US feed: convert Fahrenheit to Celsius and fractions to percentages."""
    return normalize_feed(feed_rows(spark, data_dir, US), US)


NORMALIZE_US_SQL = f"{_HISTORY} WHERE feed = 'us'"


def normalize_germany(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Germany feed: convert kelvin to Celsius and epoch seconds to timestamps."""
    return normalize_feed(feed_rows(spark, data_dir, GERMANY), GERMANY)


NORMALIZE_GERMANY_SQL = f"{_HISTORY} WHERE feed = 'germany'"


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three normalized feeds, keeping each reading's feed and source file."""
    return normalize_history(deliveries(spark, data_dir), keep=["feed", "source_file"])


UNION_FEEDS_SQL = f"WITH {sql.HISTORY} SELECT * FROM history"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that a history load ingests from each feed."""
    return (
        union_feeds(spark, data_dir)
        .groupBy("feed")
        .agg(F.count("*").alias("row_count"))
    )


ROW_COUNT_SQL = (
    f"WITH {sql.HISTORY} SELECT feed, count(*) AS row_count FROM history GROUP BY feed"
)


def parse_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each live line into a reading with a status of parsed, blank or corrupt."""
    return decode_live_lines(live_lines(spark, data_dir)).drop("received_at", "payload")


PARSE_JSON_PAYLOAD_SQL = (
    f"WITH {sql.LIVE} SELECT line_no, line_status, {sql.READING} FROM live"
)


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the live lines as a stream, producing one numbered reading per line."""
    readings_df = decode_live_lines(live_line_stream(spark, data_dir))
    return Scratch(spark, "decoded").drain(readings_df.select(NUMBERED_READING.names))


STREAM_DECODE_SQL = f"WITH {sql.LIVE} SELECT line_no, {sql.READING} FROM live"


def merge_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and live readings without deduplicating or filtering."""
    live_df = decode_live_lines(live_lines(spark, data_dir)).select(*READING_COLUMNS)
    return normalize_history(deliveries(spark, data_dir)).unionByName(live_df)


MERGE_HISTORY_LIVE_SQL = f"""WITH {sql.HISTORY}, {sql.LIVE}
SELECT {sql.READING} FROM history UNION ALL SELECT {sql.READING} FROM live"""


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each host in the hot table with its region, to help spot misclassified hosts."""
    return with_region(stored_readings(spark, data_dir).select("host_id").distinct())


CLASSIFY_REGION_SQL = f"WITH {sql.STORED} SELECT DISTINCT host_id, region FROM stored"


def filter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings that trigger the alert rule, with all sensor columns."""
    return anomalies(stored_readings(spark, data_dir))


FILTER_ANOMALIES_SQL = (
    f"WITH {sql.STORED} SELECT {sql.READING} FROM stored WHERE {sql.ANOMALOUS}"
)


def _run_history_load(spark: SparkSession, data_dir: str) -> Scratch:
    scratch = Scratch(spark, "history")
    load_history(deliveries(spark, data_dir), scratch.archive, scratch.hot_table)
    return scratch


def _run_live_ingest(spark: SparkSession, data_dir: str) -> Scratch:
    scratch = Scratch(spark, "live-ingest")
    ingest = LiveIngest(scratch.hot_table, scratch.archive, scratch.run)
    ingest.start(live_line_stream(spark, data_dir)).awaitTermination()
    return scratch


def sink_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a history load and return the archive's contents."""
    return _run_history_load(spark, data_dir).archive.read()


SINK_JSON_ARCHIVE_SQL = _HISTORY


def stream_sink_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live ingest and return the archive's contents."""
    return _run_live_ingest(spark, data_dir).archive.read(schema=NUMBERED_READING)


STREAM_SINK_ARCHIVE_SQL = STREAM_DECODE_SQL


def batch_dual_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a history load and return summary metrics for both sinks, which must match."""
    sinks = _run_history_load(spark, data_dir)
    return compare_sinks(sinks.hot_table.readings(), sinks.archive.read())


BATCH_DUAL_SINK_SQL = f"WITH {sql.HISTORY} {sql.expected_sink_comparison('history')}"


def stream_dual_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live ingest and return summary metrics for both sinks, which must match."""
    sinks = _run_live_ingest(spark, data_dir)
    return compare_sinks(sinks.hot_table.readings(), sinks.archive.read())


STREAM_DUAL_SINK_SQL = f"WITH {sql.LIVE} {sql.expected_sink_comparison('live')}"


def run_scoped_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both layers against one archive and return the catalog of their runs."""
    scratch = Scratch(spark, "runs")
    ingest = LiveIngest(scratch.hot_table, scratch.archive, scratch.run)
    lines_df = live_line_stream(spark, data_dir)
    start_layers(deliveries(spark, data_dir), lines_df, ingest).awaitTermination()
    return build_run_catalog(scratch.archive.lines()).drop("run_folder", "started_at")


RUN_SCOPED_ARCHIVE_SQL = f"""WITH {sql.HISTORY}, {sql.LIVE}, runs AS (
    SELECT 'batch' AS layer, host_id, timestamp FROM history
    UNION ALL SELECT 'stream', host_id, timestamp FROM live)
SELECT layer, count(*) AS line_count, count(*) AS reading_count,
    0::BIGINT AS blank_count, 0::BIGINT AS corrupt_count, count(DISTINCT host_id) AS host_count,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM runs GROUP BY layer"""
