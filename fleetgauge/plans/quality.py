"""Data quality checks for host telemetry."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import names, quality
from fleetgauge.operators.temperature import frozen_runs
from fleetgauge.plans import sql
from fleetgauge.schema import READING_COLUMNS, SENSORS
from fleetgauge.sources.dataset import live_lines, stored_readings


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sensor coverage by region, with separate null, zero and non-finite counts."""
    return quality.daily_sensor_coverage(stored_readings(spark, data_dir))


SENSOR_COVERAGE_SQL = f"""WITH cells AS (
    SELECT make_timestamp(epoch_us(timestamp))::DATE AS reading_date, {sql.REGION} AS region,
        unnest({list(SENSORS)}) AS sensor, unnest([{", ".join(SENSORS)}]) AS value
    FROM server_metrics)
SELECT reading_date, region, sensor, count(*) AS reading_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(*) FILTER (value = 0) AS zero_count, count(measured) AS measured_count,
    count(measured) / count(*) AS coverage, min(measured) AS min_value, max(measured) AS max_value
FROM (SELECT *, nullif({sql.finite("value")}, 0) AS measured FROM cells) GROUP BY ALL"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile live payloads by field and JSON type, with host counts and first/last seen times."""
    return quality.schema_drift(live_lines(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""WITH {sql.LIVE}, members AS (
    SELECT host_id, received_at, unnest(json_keys(doc)) AS key,
        unnest(json_type(doc, '$.*')) AS kind
    FROM live)
SELECT key AS field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    key IN {READING_COLUMNS} AS is_declared, count(*) AS line_count,
    count(DISTINCT host_id) AS host_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members GROUP BY ALL"""


def ingest_delay_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingest delay and out-of-order records per host, flagging suspected clock skew."""
    return quality.ingest_delays(live_lines(spark, data_dir))


INGEST_DELAY_BY_HOST_SQL = f"""WITH {sql.LIVE}, arrivals AS (
    SELECT host_id, epoch(received_at - timestamp) AS delay,
        timestamp < max(timestamp) OVER (PARTITION BY host_id ORDER BY line_no) AS out_of_order
    FROM live WHERE {sql.KEYED})
SELECT host_id, count(*) AS line_count, median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds, count(*) FILTER (delay > 600) AS late_count,
    count(*) FILTER (out_of_order) AS out_of_order_count, abs(median(delay)) > 60 AS clock_suspect
FROM arrivals GROUP BY ALL"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck temperature sensors that report 12 or more consecutive identical values."""
    return frozen_runs(stored_readings(spark, data_dir))


STUCK_SENSORS_SQL = f"""WITH {sql.TEMPERATURES}, runs AS (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY host_id, temp_c ORDER BY timestamp) AS run
    FROM temperatures)
SELECT host_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, temp_c,
    count(*) AS point_count
FROM runs GROUP BY host_id, temp_c, run HAVING count(*) >= 12"""


def host_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host IDs that differ from a more frequent ID only in case or surrounding spaces.

    These variants split one host's readings across multiple keys.
    """
    return names.name_variants(stored_readings(spark, data_dir))


HOST_NAME_VARIANTS_SQL = f"""WITH {sql.STORED}
SELECT host_id, region, count(*) AS reading_count, first(host_id) OVER alike AS usual_host_id,
    first(region) OVER alike AS usual_region
FROM stored WHERE host_id IS NOT NULL GROUP BY host_id, region
WINDOW alike AS (PARTITION BY lower(trim(host_id, ' ')) ORDER BY count(*) DESC, host_id)
QUALIFY host_id <> usual_host_id"""


def shared_host_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect host ID collisions from frequent conflicting readings and estimate machines per ID."""
    return names.shared_names(stored_readings(spark, data_dir))


SHARED_HOST_NAMES_SQL = f"""WITH {sql.STORED}, points AS (
    SELECT host_id, timestamp, date_trunc('hour', timestamp) AS hour, count(*) AS n,
        max(temp_c) AS t
    FROM (SELECT DISTINCT {sql.READING} FROM stored WHERE {sql.KEYED}) GROUP BY ALL),
steps AS (
    SELECT *, epoch(timestamp - lag(timestamp) OVER w) AS gap,
        abs(t - lag(t) OVER w) > 4 * abs(t - lag(t, 2) OVER w) + 5 AS swings
    FROM points WINDOW w AS (PARTITION BY host_id, hour ORDER BY timestamp)),
rates AS (
    SELECT host_id, sum(n) / count(DISTINCT hour) AS readings_per_hour,
        sum(n - if(gap < 0.75 * turn OR swings, 0, 1)) / sum(n) AS rival_share
    FROM (SELECT *, avg(gap) OVER (PARTITION BY host_id, hour) AS turn FROM steps)
    GROUP BY host_id),
usual AS (
    SELECT round(readings_per_hour) AS rate FROM rates WHERE rival_share < 0.3
    GROUP BY rate ORDER BY count(*) DESC, rate LIMIT 1)
SELECT *, round(readings_per_hour / (FROM usual))::BIGINT AS estimated_machines
FROM rates WHERE rival_share >= 0.3 AND coalesce(readings_per_hour >= 1.5 * (FROM usual), true)"""
