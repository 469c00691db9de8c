"""Queries that audit, replay and compact the archive, and repair the hot table from it."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import recovery
from fleetgauge.operators.audit import reconcile, find_duplicate_runs, build_run_catalog
from fleetgauge.operators.decode import archived_readings
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.sources.dataset import archive_lines, stored_readings


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived runs, in either JSON dialect, into a new table and return its rows."""
    scratch = Scratch(spark, "replay")
    table = recovery.replay_table(spark, scratch.path("readings"))
    corrupt_line_table = recovery.corrupt_line_table(
        spark, scratch.path("corrupt_lines")
    )
    recovery.replay_archive(archive_lines(spark, data_dir), table, corrupt_line_table)
    return table.read().select("line_id", "run_folder", *READING_COLUMNS)


ARCHIVE_REPLAY_SQL = f"WITH {sql.ARCHIVED} SELECT * FROM archived"


def archive_run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived run with its layer, start time, line counts by status and time range."""
    return build_run_catalog(archive_lines(spark, data_dir))


_RUN_START = sql.parse_strict_timestamp(
    "regexp_extract(run_folder, '^(?:batch|stream)_run_(.*)$', 1)", "%Y-%m-%d_%H-%M-%S"
)

ARCHIVE_RUN_CATALOG_SQL = f"""WITH {sql.ARCHIVED}
SELECT run_folder,
    CASE WHEN {_RUN_START} IS NOT NULL THEN split_part(run_folder, '_', 1) END AS layer,
    {_RUN_START} AS started_at, count(*) AS line_count,
    count(*) FILTER (line_status = 'parsed') AS reading_count,
    count(*) FILTER (line_status = 'blank') AS blank_count,
    count(*) FILTER (line_status = 'corrupt') AS corrupt_count,
    count(DISTINCT host_id) AS host_count,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM archive_fields GROUP BY run_folder"""


def archive_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate runs, whose readings exactly match those of an earlier run."""
    return find_duplicate_runs(archive_lines(spark, data_dir))


ARCHIVE_REPEATED_RUNS_SQL = f"""WITH {sql.ARCHIVED}, runs AS (
    SELECT run_folder, min(line_id) AS line_id, list_sort(list(({sql.READING}))) AS readings
    FROM archived GROUP BY run_folder)
SELECT run_folder,
    first(run_folder) OVER (PARTITION BY readings ORDER BY line_id) AS original_run_folder,
    len(readings) AS reading_count
FROM runs QUALIFY run_folder <> original_run_folder"""


def archive_hot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, hot-table-only and archive-only readings per day and region."""
    archived = archived_readings(archive_lines(spark, data_dir))
    return reconcile(stored_readings(spark, data_dir), archived)


_WITH_BOTH_SINKS = f"""WITH {sql.STORED}, {sql.ARCHIVED},
hot AS (SELECT {sql.READING} FROM stored), cold AS (SELECT {sql.READING} FROM archived)"""

ARCHIVE_HOT_RECONCILE_SQL = f"""{_WITH_BOTH_SINKS}, sides AS (
    SELECT *, 'both' AS side FROM (FROM hot INTERSECT ALL FROM cold)
    UNION ALL SELECT *, 'hot' FROM (FROM hot EXCEPT ALL FROM cold)
    UNION ALL SELECT *, 'cold' FROM (FROM cold EXCEPT ALL FROM hot))
SELECT timestamp::DATE AS reading_date, {sql.REGION} AS region,
    count(*) FILTER (side = 'both') AS matched_count,
    count(*) FILTER (side = 'hot') AS hot_only_count,
    count(*) FILTER (side = 'cold') AS archive_only_count, bool_and(side = 'both') AS in_sync
FROM sides GROUP BY ALL"""


def archive_restore_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the hot table from the archive and return the restored readings."""
    hot_table = Scratch(spark, "restore").hot_table_with(
        stored_readings(spark, data_dir)
    )
    return recovery.restore_missing(archive_lines(spark, data_dir), hot_table)


ARCHIVE_RESTORE_MISSING_SQL = f"""{_WITH_BOTH_SINKS}
SELECT *, count(*) AS restored_copies FROM (FROM cold EXCEPT ALL FROM hot) GROUP BY ALL"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the run folders into a deduplicated, date-partitioned archive and read it back."""
    output_dir = Scratch(spark, "compacted-archive").root
    return recovery.compact_archive(archive_lines(spark, data_dir), output_dir)


ARCHIVE_COMPACTION_SQL = f"""WITH {sql.ARCHIVED}
SELECT {sql.READING}, timestamp::DATE AS reading_date, count(*) AS copies,
    count(DISTINCT run_folder) AS run_count, arg_min(run_folder, line_id) AS first_run_folder
FROM archived WHERE {" OR ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS)} GROUP BY ALL"""
