"""Dashboard queries over the latest 2,000 readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.serving import WINDOW, SnapshotStore
from fleetgauge.operators import snapshot
from fleetgauge.operators.playback import hourly_playback
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.sources.dataset import (
    live_line_stream,
    stored_readings,
    stored_readings_or_empty,
)
from fleetgauge.sources.table import new_load_id
from fleetgauge.streaming.snapshots import refresh_snapshots

_WITH_RECENT = f"WITH {sql.STORED}, {sql.recent_window_cte('stored')}"


def _newest(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    candidates = snapshot.window_candidates(stored_readings(spark, data_dir), size)
    return snapshot.recent_window(candidates, size)


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 2,000 readings with their rank and region."""
    return _newest(spark, data_dir, snapshot.WINDOW_SIZE)


RECENT_WINDOW_SQL = f"{_WITH_RECENT} SELECT * FROM recent"


def monitoring_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven panels from one window and return its status and KPIs."""
    store = SnapshotStore(spark, Scratch(spark, "snapshot").root)
    snapshot_id = new_load_id("snapshot")
    store.publish(
        snapshot.window_candidates(stored_readings_or_empty(spark, data_dir)),
        snapshot_id,
    )
    return snapshot.window_summary(store.read(snapshot_id, WINDOW))


MONITORING_SNAPSHOT_SQL = f"""{_WITH_RECENT}, figures AS (SELECT {sql.KPI_AGGREGATES} FROM recent)
SELECT CASE WHEN record_count = 0 THEN 'no_data'
        WHEN anomaly_count > 0 THEN 'critical' ELSE 'normal' END AS status,
    *,
    (SELECT temp_c FROM recent WHERE row_rank = 1) - avg_temp_c AS temp_delta,
    (SELECT cpu_load FROM recent WHERE row_rank = 1) - avg_cpu_load AS cpu_delta,
    round(avg_temp_c::DECIMAL(38, 9), 1) || ' °C' AS temp_label,
    round(avg_cpu_load::DECIMAL(38, 9), 1) || '%' AS cpu_label,
    round(total_power_kw::DECIMAL(38, 9), 1) || ' kW' AS power_label
FROM figures"""


def alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banner status (critical if the window has any anomaly) and the anomaly count."""
    return snapshot.alert_status(recent_window(spark, data_dir))


ALERT_STATUS_SQL = f"SELECT status, anomaly_count FROM ({MONITORING_SNAPSHOT_SQL})"


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window's means, total power and latest-reading deltas, as numbers and labels."""
    return snapshot.headline_kpis(recent_window(spark, data_dir))


FORMAT_KPIS_SQL = f"""SELECT * EXCLUDE (status, anomaly_count),
    round(temp_delta::DECIMAL(38, 9), 1)::VARCHAR AS temp_delta_label,
    round(cpu_delta::DECIMAL(38, 9), 1)::VARCHAR AS cpu_delta_label
FROM ({MONITORING_SNAPSHOT_SQL})"""


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's single latest reading, which is used to compute the KPI deltas."""
    return _newest(spark, data_dir, 1).drop("row_rank")


LATEST_READING_SQL = (
    f"{_WITH_RECENT} SELECT * EXCLUDE (row_rank) FROM recent WHERE row_rank = 1"
)


def recent_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 15 readings with their rank and region."""
    return _newest(spark, data_dir, snapshot.FEED_SIZE)


RECENT_LIVE_FEED_SQL = f"{_WITH_RECENT} SELECT * FROM recent WHERE row_rank <= 15"


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overheating or overloaded readings in the window, with their rank."""
    return snapshot.anomaly_details(recent_window(spark, data_dir))


RECENT_ANOMALIES_SQL = f"""{_WITH_RECENT}
SELECT row_rank, timestamp, host_id, region, temp_c, cpu_load FROM recent WHERE {sql.ANOMALOUS}"""


def recent_cpu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the window's CPU load by timestamp and region."""
    return snapshot.cpu_trend(recent_window(spark, data_dir))


RECENT_CPU_TREND_SQL = f"""{_WITH_RECENT}
SELECT timestamp, region, avg(cpu_load) AS avg_cpu_load
FROM recent WHERE timestamp IS NOT NULL GROUP BY ALL"""


def recent_region_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the window's volume, anomalies, temperature, CPU load and power by region."""
    return snapshot.region_health(recent_window(spark, data_dir))


RECENT_REGION_HEALTH_SQL = f"""{_WITH_RECENT}
SELECT region, (row_number() OVER (ORDER BY count(*) DESC, region))::INTEGER AS volume_rank,
    {sql.KPI_AGGREGATES}
FROM recent GROUP BY region"""


def volume_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the window's readings per region and rank the regions by volume."""
    return snapshot.volume_by_region(recent_window(spark, data_dir))


VOLUME_BY_REGION_SQL = (
    f"SELECT region, volume_rank, record_count FROM ({RECENT_REGION_HEALTH_SQL})"
)


def recent_temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the window's temperature histogram per region, using about 20 shared bins."""
    return snapshot.temperature_histogram(recent_window(spark, data_dir))


RECENT_TEMPERATURE_HISTOGRAM_SQL = f"""{_WITH_RECENT},
temps AS (
    SELECT region, temp_c::VARCHAR::DECIMAL(30, 15) AS t FROM recent WHERE temp_c IS NOT NULL),
widths AS (
    SELECT (unnest([1, 2, 5]) || 'e' || range)::DECIMAL(20, 8) AS w FROM range(-8, 10)),
width AS (
    SELECT CASE WHEN (SELECT max(t) = min(t) FROM temps) THEN 1 ELSE min(w) END AS w
    FROM widths WHERE 20 * w >= (SELECT max(t) - min(t) FROM temps)),
binned AS (
    SELECT region, w, t - (t % w + w) % w AS low FROM (SELECT *, (FROM width) AS w FROM temps))
SELECT region, low::DOUBLE AS bin_start, (low + w)::DOUBLE AS bin_end, count(*) AS reading_count
FROM binned GROUP BY ALL"""


def snapshot_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the dashboard status and KPIs as of the end of each hour."""
    return hourly_playback(stored_readings(spark, data_dir))


SNAPSHOT_PLAYBACK_SQL = f"""WITH {sql.STORED},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY {sql.NEWEST_FIRST}) AS place
    FROM stored WHERE timestamp IS NOT NULL),
hours AS (
    SELECT date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS as_of, min(place) AS first_place
    FROM ranked GROUP BY ALL)
SELECT as_of, CASE WHEN bool_or({sql.ANOMALOUS}) THEN 'critical' ELSE 'normal' END AS status,
    {sql.KPI_AGGREGATES}, min(timestamp) AS oldest_timestamp
FROM hours JOIN ranked ON place BETWEEN first_place AND first_place + 1999 GROUP BY as_of"""


def live_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels as live lines arrive and return the final window."""
    scratch = Scratch(spark, "live-snapshots")
    store = SnapshotStore(spark, scratch.path("snapshots"))
    lines = live_line_stream(spark, data_dir)
    initial_readings = snapshot.window_candidates(stored_readings(spark, data_dir))
    refresh_snapshots(lines, initial_readings, store, scratch.run).awaitTermination()
    return store.read(store.latest(), WINDOW)


LIVE_SNAPSHOT_REFRESH_SQL = f"""WITH {sql.STORED}, {sql.LIVE},
everything AS (SELECT {sql.READING} FROM stored UNION ALL SELECT {sql.READING} FROM live),
{sql.recent_window_cte("everything")}
SELECT * FROM recent"""
