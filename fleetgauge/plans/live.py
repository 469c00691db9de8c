"""Streaming alerts and metrics. Each query processes all available input and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import baselines
from fleetgauge.operators.alerts import anomaly_log
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.sources.dataset import live_line_stream, stored_readings
from fleetgauge.streaming.alerts import (
    AlertTransitions,
    OverheatAfterOverload,
    SustainedOverload,
)
from fleetgauge.streaming.rollups import (
    ChattyHosts,
    DailyRollup,
    HostStates,
    RegionKpis,
)
from fleetgauge.streaming.run import LiveTable
from fleetgauge.streaming.sessions import AlertSessions, MissedHeartbeats


def _run_live_table(table_cls: type[LiveTable], lines: DataFrame) -> DataFrame:
    scratch = Scratch(lines.sparkSession, table_cls.__name__)
    table = table_cls(lines.sparkSession, scratch.path("table"))
    table.start(lines, scratch.run).awaitTermination()
    return table.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each overheating or overloaded live reading as it arrives."""
    readings = decode_live_lines(live_line_stream(spark, data_dir))
    return Scratch(spark, "anomalies").drain(anomaly_log(readings, keep=("line_no",)))


STREAM_ANOMALY_ALERTS_SQL = f"""WITH {sql.LIVE}
SELECT line_no, timestamp, host_id, region, temp_c, cpu_load, {sql.CAUSE} AS cause
FROM live WHERE {sql.ANOMALOUS}"""


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live temperatures more than 3 standard deviations from the host's historical mean."""
    scratch = Scratch(spark, "deviations")
    host_baselines = scratch.run.freeze(
        "hosts", baselines.host_baselines(stored_readings(spark, data_dir))
    )
    readings = decode_live_lines(live_line_stream(spark, data_dir))
    alerts = baselines.baseline_deviations(readings, host_baselines).select(
        "line_no",
        "host_id",
        "timestamp",
        "temp_c",
        "baseline_mean",
        "baseline_stddev",
        "z_score",
    )
    return scratch.drain(alerts)


STREAM_BASELINE_DEVIATION_SQL = f"""WITH {sql.STORED}, {sql.LIVE}, baselines AS (
    SELECT host_id, avg(temp_c) AS baseline_mean, stddev_samp(temp_c) AS baseline_stddev
    FROM stored WHERE temp_c BETWEEN 0 AND 125
    GROUP BY host_id HAVING count(*) >= 30 AND min(temp_c) < max(temp_c))
SELECT line_no, host_id, timestamp, temp_c, baseline_mean, baseline_stddev,
    (temp_c - baseline_mean) / baseline_stddev AS z_score
FROM live JOIN baselines USING (host_id) WHERE round(abs(z_score), 6) > 3"""


def stream_outlier_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag live outliers from each region's joint temperature and CPU load distribution.

    This catches unusual combinations, such as a high temperature on an idle host.
    """
    scratch = Scratch(spark, "outliers")
    region_models = scratch.run.freeze(
        "regions", baselines.fit_region_models(stored_readings(spark, data_dir))
    )
    readings = decode_live_lines(live_line_stream(spark, data_dir))
    alerts = baselines.find_outliers(readings, region_models).select(
        "line_no",
        "host_id",
        "timestamp",
        "region",
        "temp_c",
        "cpu_load",
        "outlier_score",
    )
    return scratch.drain(alerts)


STREAM_OUTLIER_SCORING_SQL = f"""WITH {sql.STORED}, {sql.LIVE}, models AS (
    SELECT region, avg(temp_c) AS temp_mean, stddev_samp(temp_c) AS temp_stddev,
        avg(cpu_load) AS load_mean, stddev_samp(cpu_load) AS load_stddev,
        corr(temp_c, cpu_load) AS r
    FROM stored WHERE temp_c BETWEEN 0 AND 125 AND cpu_load BETWEEN 0 AND 100
    GROUP BY region HAVING count(*) >= 30 AND r * r < 1 - 1e-12),
standardized AS (
    SELECT *, (temp_c - temp_mean) / temp_stddev AS t, (cpu_load - load_mean) / load_stddev AS c
    FROM live JOIN models USING (region))
SELECT line_no, host_id, timestamp, region, temp_c, cpu_load,
    (t * t + c * c - 2 * r * t * c) / (1 - r * r) AS outlier_score
FROM standardized WHERE outlier_score > 13.8155"""


def stream_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate KPIs by region and minute, dropping records more than 10 minutes late."""
    return _run_live_table(RegionKpis, live_line_stream(spark, data_dir))


STREAM_REGION_KPIS_SQL = f"""WITH {sql.LIVE}
SELECT region, date_trunc('minute', timestamp) AS minute_start, {sql.KPI_AGGREGATES}
FROM live WHERE epoch(received_at - timestamp) <= 600 GROUP BY ALL"""


def stream_host_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each host's latest reading, status and running line count."""
    return _run_live_table(HostStates, live_line_stream(spark, data_dir))


STREAM_HOST_STATE_UPSERT_SQL = f"""WITH {sql.LIVE}
SELECT host_id, timestamp AS last_seen, temp_c, cpu_load, voltage, power_watts,
    CASE WHEN {sql.ANOMALOUS} THEN 'critical' ELSE 'normal' END AS status,
    count(*) OVER (PARTITION BY host_id) AS line_count
FROM live WHERE {sql.KEYED}
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY timestamp DESC, line_no DESC) = 1"""


def stream_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the daily per-host rollup from stored readings, then merge in the live stream."""
    scratch = Scratch(spark, "daily-rollup")
    rollup = DailyRollup(spark, scratch.path("table"))
    rollup.seed(stored_readings(spark, data_dir))
    rollup.start(live_line_stream(spark, data_dir), scratch.run).awaitTermination()
    return rollup.read()


STREAM_ROLLUP_MERGE_SQL = f"""WITH {sql.STORED}, {sql.LIVE}
SELECT host_id, timestamp::DATE AS reading_date, count(*) AS reading_count,
    count(line_no) AS live_count, count(*) FILTER ({sql.ANOMALOUS}) AS anomaly_count,
    avg(temp_c) AS avg_temp_c, max(temp_c) AS max_temp_c, avg(cpu_load) AS avg_cpu_load
FROM (FROM stored UNION ALL BY NAME FROM live) WHERE {sql.KEYED} GROUP BY ALL"""


def stream_chatty_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts (about 5% or more of a region's lines) using bounded memory."""
    return _run_live_table(ChattyHosts, live_line_stream(spark, data_dir))


def stream_sustained_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts whose mean CPU load exceeds 90% over a 15-minute sliding window."""
    return _run_live_table(SustainedOverload, live_line_stream(spark, data_dir))


STREAM_SUSTAINED_OVERLOAD_SQL = f"""WITH {sql.LIVE}, windowed AS (
    SELECT host_id, cpu_load,
        time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM live WHERE {sql.KEYED} AND cpu_load IS NOT NULL)
SELECT host_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS sample_count, avg(cpu_load) AS avg_cpu_load, max(cpu_load) AS max_cpu_load
FROM windowed GROUP BY ALL HAVING sample_count >= 5 AND avg_cpu_load > 90"""


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's live anomalies so that a burst triggers a single alert."""
    return _run_live_table(AlertSessions, live_line_stream(spark, data_dir))


STREAM_ALERT_SESSIONS_SQL = f"""WITH {sql.LIVE}, marked AS (
    SELECT *, epoch(timestamp - lag(timestamp) OVER (PARTITION BY host_id ORDER BY timestamp)) > 600
        AS opens
    FROM live WHERE {sql.KEYED} AND {sql.ANOMALOUS}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host_id ORDER BY timestamp) AS session
    FROM marked)
SELECT host_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS anomaly_count,
    max(temp_c) AS peak_temp_c, max(cpu_load) AS peak_cpu_load
FROM numbered GROUP BY host_id, session"""


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit host status changes with hysteresis: critical above 90, normal at or below 85."""
    return _run_live_table(AlertTransitions, live_line_stream(spark, data_dir))


STREAM_ALERT_TRANSITIONS_SQL = f"""WITH {sql.LIVE}, advancing AS (
    SELECT line_no, host_id, timestamp,
        CASE WHEN {sql.ANOMALOUS} THEN 'critical'
            WHEN temp_c <= 85 AND cpu_load <= 85 THEN 'normal' END AS new_status,
        temp_c, cpu_load
    FROM live WHERE {sql.KEYED}
    QUALIFY coalesce(timestamp > max(timestamp) OVER (PARTITION BY host_id ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT * FROM advancing WHERE new_status IS NOT NULL
QUALIFY new_status <> lag(new_status, 1, 'normal') OVER (PARTITION BY host_id ORDER BY line_no)"""


def stream_missed_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report heartbeat gaps longer than 10 minutes, both while ongoing and on recovery."""
    return _run_live_table(MissedHeartbeats, live_line_stream(spark, data_dir))


STREAM_MISSED_HEARTBEATS_SQL = f"""WITH {sql.LIVE}, beats AS (
    SELECT host_id, received_at AS last_heard_at,
        lead(received_at) OVER (PARTITION BY host_id ORDER BY received_at) AS resumed_at
    FROM live WHERE host_id IS NOT NULL),
timed AS (
    SELECT *, epoch(coalesce(resumed_at, (SELECT max(received_at) FROM live)) - last_heard_at)
        AS silent_seconds
    FROM beats)
SELECT * FROM timed WHERE silent_seconds > 600"""


def stream_overload_then_overheat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overheating live readings up to 10 minutes after an overload on the same host."""
    return _run_live_table(OverheatAfterOverload, live_line_stream(spark, data_dir))


STREAM_OVERLOAD_THEN_OVERHEAT_SQL = f"""WITH {sql.LIVE}
SELECT hot.line_no, host_id, hot.timestamp, hot.temp_c, count(*) AS overload_count,
    max(busy.timestamp) AS last_overload_at, max(busy.cpu_load) AS peak_cpu_load
FROM live hot JOIN live busy USING (host_id)
WHERE hot.temp_c > 90 AND busy.cpu_load > 90
    AND busy.timestamp < hot.timestamp AND busy.timestamp >= hot.timestamp - INTERVAL 10 MINUTE
GROUP BY ALL"""
