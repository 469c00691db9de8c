"""Archive auditing and reconciliation against the hot table.

Readings are compared on all six fields using null-safe equality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS
from fleetgauge.functions.json_lines import BLANK, CORRUPT, PARSED
from fleetgauge.functions.times import parse_local_timestamp
from fleetgauge.operators.decode import archived_readings, decode_archive_lines
from fleetgauge.operators.readings import (
    with_finite_sensors,
    with_reading_date,
    with_region,
)
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.sources.archive import JSON_OPTIONS

# Run folder names encode the layer and the start time in UTC.
_RUN_FOLDER_PATTERN = r"^(batch|stream)_run_(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)\z"


def build_run_catalog(lines: DataFrame) -> DataFrame:
    """Summarize each run's layer, start time, line counts by status, host count and time range."""
    folder = F.when(F.col("run_folder").rlike(_RUN_FOLDER_PATTERN), F.col("run_folder"))
    started_at = parse_local_timestamp(
        F.regexp_replace(folder, _RUN_FOLDER_PATTERN, "$2 $3:$4:$5")
    )
    layer = F.when(
        started_at.isNotNull(), F.regexp_extract(folder, _RUN_FOLDER_PATTERN, 1)
    )
    return (
        decode_archive_lines(lines)
        .groupBy("run_folder")
        .agg(
            layer.alias("layer"),
            started_at.alias("started_at"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("line_status") == PARSED).alias("reading_count"),
            F.count_if(F.col("line_status") == BLANK).alias("blank_count"),
            F.count_if(F.col("line_status") == CORRUPT).alias("corrupt_count"),
            F.count_distinct("host_id").alias("host_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def find_duplicate_runs(lines: DataFrame) -> DataFrame:
    """Find runs with exactly the same readings as an earlier run, ignoring order and JSON format.

    Each run is fingerprinted by its reading count and the sum of its row hashes, which avoids a
    row-by-row comparison.
    """
    row_hash = F.xxhash64(F.to_json(F.struct(*READING_COLUMNS), JSON_OPTIONS)).cast(
        "decimal(38,0)"
    )
    runs = (
        archived_readings(lines)
        .groupBy("run_folder")
        .agg(
            F.count("*").alias("reading_count"),
            F.sum(row_hash).alias("fingerprint"),
            F.min("line_id").alias("line_id"),
        )
    )
    fingerprint_window = Window.partitionBy("reading_count", "fingerprint").orderBy(
        "line_id"
    )
    original_folder = (
        F.first("run_folder").over(fingerprint_window).alias("original_run_folder")
    )
    runs_with_original = runs.select("run_folder", original_folder, "reading_count")
    return runs_with_original.filter(
        F.col("run_folder") != F.col("original_run_folder")
    )


def _union_sinks(hot: DataFrame, archived: DataFrame, label_col: str) -> DataFrame:
    def tag_sink(readings: DataFrame, sink_name: str) -> DataFrame:
        return readings.select(F.lit(sink_name).alias(label_col), *READING_COLUMNS)

    return with_finite_sensors(
        tag_sink(hot, "hot").unionByName(tag_sink(archived, "archive"))
    )


def compare_sinks(hot: DataFrame, archived: DataFrame) -> DataFrame:
    """Compute summary metrics per sink and region as a cheaper alternative to reconciliation.

    The metrics match across sinks if no writes were lost.
    """
    return (
        with_region(_union_sinks(hot, archived, "sink"))
        .groupBy("sink", "region")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(ALERT_LIMITS.anomalous()).alias("anomaly_count"),
            F.avg("temp_c").alias("avg_temp_c"),
            F.max("timestamp").alias("newest_timestamp"),
        )
    )


def tier_summary(hot: DataFrame, archived: DataFrame) -> DataFrame:
    """Summarize readings per storage tier (hot or archive) and date."""
    return (
        with_reading_date(_union_sinks(hot, archived, "tier"))
        .groupBy("tier", "reading_date")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("host_id").alias("host_count"),
            F.avg("temp_c").alias("avg_temp_c"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def _count_copies_per_sink(hot: DataFrame, archived: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct reading in each sink.

    Aggregating a union collapses duplicates that a join would multiply. Nearly all readings are
    unique, so map-side aggregation would hold a task's entire input. Rows are first rebalanced by
    hash so that Spark sizes the partitions and splits those skewed by heavily duplicated readings.
    """
    counts = (
        F.count_if(F.col("side") == sink).alias(f"in_{sink}")
        for sink in ("hot", "archive")
    )
    combined = _union_sinks(hot, archived, "side").withColumn(
        "share", F.hash(*READING_COLUMNS)
    )
    return combined.hint("rebalance", "share").groupBy(*READING_COLUMNS).agg(*counts)


def reconcile(hot: DataFrame, archived: DataFrame) -> DataFrame:
    """Count matched, hot-only and archive-only readings per day and region."""
    matched_count = F.least("in_hot", "in_archive")
    return (
        with_region(with_reading_date(_count_copies_per_sink(hot, archived)))
        .groupBy("reading_date", "region")
        .agg(
            F.sum(matched_count).alias("matched_count"),
            F.sum(F.col("in_hot") - matched_count).alias("hot_only_count"),
            F.sum(F.col("in_archive") - matched_count).alias("archive_only_count"),
            F.bool_and(F.col("in_hot") == F.col("in_archive")).alias("in_sync"),
        )
    )


def find_missing_from_hot(hot: DataFrame, archived: DataFrame) -> DataFrame:
    """Return readings with more copies in the archive than in the hot table.

    ``restored_copies`` holds the difference.
    """
    missing_count = F.col("in_archive") - F.col("in_hot")
    missing_readings = _count_copies_per_sink(hot, archived).filter(missing_count > 0)
    return missing_readings.select(
        *READING_COLUMNS, missing_count.alias("restored_copies")
    )


def non_empty_archived_readings(lines: DataFrame) -> DataFrame:
    """Return archived readings with at least one non-null field."""
    return archived_readings(lines).dropna(how="all", subset=list(READING_COLUMNS))


def deduplicate_archived(readings: DataFrame) -> DataFrame:
    """Deduplicate archived readings, adding each one's copy count, run count and first run."""
    counts_per_run = readings.groupBy(*READING_COLUMNS, "run_folder").agg(
        F.count("*").alias("copies"), F.min("line_id").alias("line_id")
    )
    return (
        with_reading_date(counts_per_run)
        .groupBy(*READING_COLUMNS, "reading_date")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("run_count"),
            F.min_by("run_folder", "line_id").alias("first_run_folder"),
        )
    )
