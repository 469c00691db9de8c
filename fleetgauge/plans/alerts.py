"""Queries for anomalies, alerts, outages and incidents over the full history."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models.causes import rank_alert_causes
from fleetgauge.operators import alerts, racks
from fleetgauge.plans import sql
from fleetgauge.sources.dataset import stored_readings


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored overheating or overloaded reading, with its region and cause."""
    return alerts.anomaly_log(stored_readings(spark, data_dir))


ANOMALY_HISTORY_SQL = f"""WITH {sql.STORED}
SELECT timestamp, host_id, region, temp_c, cpu_load, {sql.CAUSE} AS cause
FROM stored WHERE {sql.ANOMALOUS}"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's consecutive anomalies into alerts with start, end, peaks and recovery."""
    return alerts.episodes(stored_readings(spark, data_dir))


ALERT_EPISODES_SQL = f"""WITH {sql.STORED}, points AS (
    SELECT host_id, timestamp, bool_or({sql.ANOMALOUS}) AS anomalous,
        max(temp_c) AS temp_c, max(cpu_load) AS cpu_load
    FROM stored WHERE {sql.KEYED} GROUP BY ALL),
runs AS (
    SELECT *, count(*) FILTER (NOT anomalous) OVER host AS run, lead(timestamp) OVER host AS next_at
    FROM points WINDOW host AS (PARTITION BY host_id ORDER BY timestamp))
SELECT host_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    last(next_at ORDER BY timestamp) AS recovered_at, count(*) AS point_count,
    max(temp_c) AS peak_temp_c, max(cpu_load) AS peak_cpu_load
FROM runs WHERE anomalous GROUP BY host_id, run"""


def alert_recovery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts, time to recovery and healthy time between alerts per region."""
    return alerts.recovery_by_region(alert_episodes(spark, data_dir))


ALERT_RECOVERY_BY_REGION_SQL = f"""WITH alerts AS ({ALERT_EPISODES_SQL}), timed AS (
    SELECT host_id, epoch(recovered_at - started_at) AS recovery,
        epoch(lead(started_at) OVER (PARTITION BY host_id ORDER BY started_at) - recovered_at)
            AS healthy
    FROM alerts)
SELECT {sql.REGION} AS region, count(*) AS alert_count,
    count(*) FILTER (recovery IS NULL) AS open_count, avg(recovery) AS avg_recovery_seconds,
    max(recovery) AS max_recovery_seconds, avg(healthy) AS avg_healthy_seconds
FROM timed GROUP BY ALL"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages longer than 30 minutes and flag those immediately preceded by overheating."""
    return alerts.outages(stored_readings(spark, data_dir))


REPORTING_GAPS_SQL = f"""WITH {sql.STORED}
SELECT host_id, timestamp AS gap_start,
    lead(timestamp) OVER (PARTITION BY host_id ORDER BY timestamp) AS gap_end,
    epoch(gap_end - timestamp) AS gap_seconds,
    coalesce(max(temp_c) > 90, false) AS overheated_before
FROM stored WHERE {sql.KEYED} GROUP BY host_id, timestamp QUALIFY gap_seconds > 1800"""


def overheat_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overheating onset with the host's preceding CPU load and last overload time."""
    return alerts.overheating_onsets(stored_readings(spark, data_dir))


OVERHEAT_LEAD_UP_SQL = f"""WITH {sql.TEMPERATURES}, onsets AS (
    SELECT host_id, timestamp AS onset_at, temp_c FROM temperatures
    QUALIFY temp_c > 90 AND lag(temp_c) OVER (PARTITION BY host_id ORDER BY timestamp) <= 90)
SELECT onsets.*,
    count(cpu_load) FILTER (timestamp >= onset_at - INTERVAL 1 HOUR) AS load_samples,
    avg(cpu_load) FILTER (timestamp >= onset_at - INTERVAL 1 HOUR) AS avg_cpu_load_before,
    max(timestamp) FILTER (cpu_load > 90) AS last_overload_at
FROM onsets LEFT JOIN stored ON stored.host_id = onsets.host_id AND timestamp < onset_at
GROUP BY ALL"""


def co_overheating_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host pairs in the same rack that overheat together, a sign of shared cooling."""
    return racks.co_overheating_pairs(stored_readings(spark, data_dir))


CO_OVERHEATING_HOSTS_SQL = f"""WITH {sql.STORED}, hot AS (
    SELECT host_id, {sql.RACK} AS rack,
        list(DISTINCT time_bucket(INTERVAL 10 MINUTE, timestamp)) AS slots
    FROM stored WHERE {sql.KEYED} AND temp_c > 90 GROUP BY ALL)
SELECT a.host_id AS host_a, b.host_id AS host_b, rack,
    len(list_intersect(a.slots, b.slots)) AS shared_slots,
    shared_slots / len(list_distinct(a.slots || b.slots)) AS overlap,
    list_max(list_intersect(a.slots, b.slots)) AS last_shared_at
FROM hot a JOIN hot b USING (rack) WHERE a.host_id < b.host_id AND shared_slots >= 2"""


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies into incidents by time and rack, so one fault produces one ticket."""
    return racks.incidents(stored_readings(spark, data_dir))


def alert_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the likely causes of each alert: load, rack cooling, host cooling or sensor fault."""
    return rank_alert_causes(stored_readings(spark, data_dir))
