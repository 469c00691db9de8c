"""Hot table maintenance (deduplication, retention, rollback) and the history/live serving view."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import maintenance, rollback
from fleetgauge.operators.audit import tier_summary
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.merging import serving_view
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.sources.dataset import archive_lines, live_lines, stored_readings

RETENTION_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)
RUN_TO_UNDO = "batch_run_2025-11-03_02-07-44"


def hot_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the hot table, deduplicated by host and timestamp."""
    scratch = Scratch(spark, "dedup")
    readings_df = stored_readings(spark, data_dir)
    return maintenance.write_deduplicated(
        readings_df, scratch.path("clean"), scratch.path("keyless")
    )


HOT_TABLE_DEDUP_SQL = f"""WITH {sql.STORED},
variants AS (SELECT {sql.READING}, count(*) AS n FROM stored WHERE {sql.KEYED} GROUP BY ALL)
SELECT {sql.READING}, (sum(n) OVER same_key)::BIGINT AS copies, count(*) OVER same_key AS variants
FROM variants WINDOW same_key AS (PARTITION BY host_id, timestamp)
QUALIFY 1 = row_number() OVER (same_key ORDER BY
    list_count([temp_c, cpu_load, voltage, power_watts]) DESC,
    temp_c DESC, cpu_load DESC, voltage DESC, power_watts DESC)"""


def hot_table_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired readings from a hot table copy to the archive and summarize both tiers."""
    scratch = Scratch(spark, "retention")
    hot_table = scratch.hot_table_with(stored_readings(spark, data_dir))
    maintenance.expire_readings(hot_table, scratch.archive, RETENTION_CUTOFF)
    return tier_summary(hot_table.readings(), scratch.archive.read())


HOT_TABLE_RETENTION_SQL = f"""WITH {sql.STORED}
SELECT CASE WHEN timestamp < TIMESTAMP '2025-11-01' THEN 'archive' ELSE 'hot' END AS tier,
    timestamp::DATE AS reading_date, count(*) AS reading_count,
    count(DISTINCT host_id) AS host_count, avg(temp_c) AS avg_temp_c,
    max(timestamp) AS last_timestamp
FROM stored GROUP BY ALL"""


def hot_table_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back one archived run in a hot table copy and return counts for each of its readings."""
    hot_table = Scratch(spark, "rollback").hot_table_with(
        stored_readings(spark, data_dir)
    )
    return rollback.roll_back_run(
        archive_lines(spark, data_dir), RUN_TO_UNDO, hot_table
    )


HOT_TABLE_RUN_ROLLBACK_SQL = f"""WITH {sql.STORED}, {sql.ARCHIVED}
SELECT {sql.READING}, count(line_id) AS archived_copies,
    least(archived_copies, count(*) - archived_copies) AS removed_copies,
    count(*) - archived_copies - removed_copies AS remaining_copies
FROM (FROM stored UNION ALL BY NAME FROM archived WHERE run_folder = '{RUN_TO_UNDO}')
GROUP BY {sql.READING} HAVING archived_copies > 0"""


def history_live_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and live readings, preferring history when both have the same key."""
    live_df = decode_live_lines(live_lines(spark, data_dir))
    return serving_view(stored_readings(spark, data_dir), live_df)


HISTORY_LIVE_SERVING_VIEW_SQL = f"""WITH {sql.STORED}, {sql.LIVE}
SELECT {sql.READING}, 'history' AS layer FROM stored
UNION ALL
SELECT {sql.READING}, 'live' FROM live ANTI JOIN stored USING (host_id, timestamp)
WHERE {sql.KEYED} QUALIFY line_no = max(line_no) OVER (PARTITION BY host_id, timestamp)"""
