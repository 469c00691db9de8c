"""Host- and rack-level load, temperature and power queries over all stored readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.maintenance import refresh_hourly_rollup
from fleetgauge.operators import hosts, power, temperature
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.sources.dataset import stored_readings


def host_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by host and hour, then write and return the rollup table."""
    return refresh_hourly_rollup(
        stored_readings(spark, data_dir), Scratch(spark, "rollup").root
    )


HOST_HOURLY_ROLLUP_SQL = f"""WITH {sql.STORED}
SELECT host_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS reading_count,
    count(*) FILTER ({sql.ANOMALOUS}) AS anomaly_count,
    min(temp_c) AS min_temp_c, avg(temp_c) AS avg_temp_c, max(temp_c) AS max_temp_c,
    avg(cpu_load) AS avg_cpu_load, max(cpu_load) AS max_cpu_load,
    avg(voltage) AS avg_voltage, avg(power_watts) AS avg_power_watts
FROM stored WHERE {sql.KEYED} GROUP BY ALL"""


def host_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's latest reading, its deviation from the host's mean, and its status."""
    return hosts.latest_state(stored_readings(spark, data_dir))


HOST_LATEST_STATE_SQL = f"""WITH {sql.STORED}
SELECT host_id, timestamp AS last_seen, temp_c, cpu_load, voltage, power_watts,
    temp_c - avg(temp_c) OVER host AS temp_delta, cpu_load - avg(cpu_load) OVER host AS cpu_delta,
    CASE WHEN epoch(max(timestamp) OVER () - timestamp) > 3600 THEN 'silent'
        WHEN {sql.ANOMALOUS} THEN 'critical' ELSE 'normal' END AS status
FROM stored WHERE {sql.KEYED} WINDOW host AS (PARTITION BY host_id)
QUALIFY row_number() OVER (host ORDER BY {sql.NEWEST_FIRST}) = 1"""


def worst_hosts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts by anomaly count for each region and day."""
    return hosts.daily_worst_hosts(stored_readings(spark, data_dir))


WORST_HOSTS_BY_DAY_SQL = f"""WITH {sql.STORED}, days AS (
    SELECT timestamp::DATE AS reading_date, region, host_id, count(*) AS reading_count,
        count(*) FILTER ({sql.ANOMALOUS}) AS anomaly_count,
        max(temp_c) AS max_temp_c, max(cpu_load) AS max_cpu_load
    FROM stored WHERE {sql.KEYED} GROUP BY ALL)
SELECT reading_date, region,
    (row_number() OVER (PARTITION BY reading_date, region
        ORDER BY anomaly_count DESC, max_temp_c DESC NULLS LAST, host_id))::INTEGER AS host_rank,
    * EXCLUDE (reading_date, region)
FROM days WHERE anomaly_count > 0 QUALIFY host_rank <= 10"""


def host_capacity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact CPU load percentiles and classify each host as idle, normal or overloaded."""
    return hosts.capacity_percentiles(stored_readings(spark, data_dir))


HOST_CAPACITY_PERCENTILES_SQL = f"""WITH {sql.STORED}, ranked AS (
    SELECT host_id, cpu_load, count(*) OVER (PARTITION BY host_id) AS sample_count,
        100 * count(*) OVER (PARTITION BY host_id ORDER BY cpu_load) AS reached
    FROM stored WHERE host_id IS NOT NULL AND cpu_load IS NOT NULL)
SELECT host_id, sample_count,
    min(cpu_load) FILTER (reached >= 50 * sample_count) AS p50_cpu_load,
    min(cpu_load) FILTER (reached >= 95 * sample_count) AS p95_cpu_load,
    min(cpu_load) FILTER (reached >= 99 * sample_count) AS p99_cpu_load,
    CASE WHEN p95_cpu_load > 90 THEN 'overloaded'
        WHEN p95_cpu_load < 20 THEN 'idle' ELSE 'normal' END AS sizing
FROM ranked GROUP BY host_id, sample_count"""


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize voltages outside 11.5-12.5 V by host and day to identify weak power supplies."""
    return power.daily_voltage_excursions(stored_readings(spark, data_dir))


VOLTAGE_EXCURSIONS_SQL = f"""WITH {sql.STORED}
SELECT host_id, timestamp::DATE AS reading_date, count(*) AS measured_count,
    count(*) FILTER (voltage < 11.5) AS low_count, count(*) FILTER (voltage > 12.5) AS high_count,
    min(voltage) AS min_voltage, max(voltage) AS max_voltage,
    avg(cpu_load) FILTER (voltage < 11.5) AS avg_cpu_load_when_low
FROM stored WHERE {sql.KEYED} AND voltage <> 0 GROUP BY ALL HAVING low_count + high_count > 0"""


def host_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's daily energy use in kWh from time-weighted power samples."""
    return power.daily_energy(stored_readings(spark, data_dir))


HOST_DAILY_ENERGY_SQL = f"""WITH {sql.STORED}, points AS (
    SELECT host_id, timestamp, max(power_watts) AS watts,
        lead(timestamp, 1, timestamp) OVER (PARTITION BY host_id ORDER BY timestamp) AS next_at
    FROM stored WHERE {sql.KEYED} AND power_watts > 0 GROUP BY host_id, timestamp),
spans AS (
    SELECT *, epoch(least(next_at, timestamp + INTERVAL 30 MINUTE, reading_date + INTERVAL 1 DAY)
        - greatest(timestamp, reading_date::TIMESTAMP)) AS held
    FROM (SELECT *, timestamp::DATE + unnest([0, 1]) AS reading_date FROM points))
SELECT host_id, reading_date, sum(held) AS covered_seconds,
    sum(watts * held) / 3600000 AS energy_kwh, sum(watts * held) / sum(held) AS avg_power_watts
FROM spans WHERE held > 0 GROUP BY ALL"""


def rack_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack's daily peak concurrent power draw for power supply sizing."""
    return power.daily_rack_peaks(stored_readings(spark, data_dir))


RACK_PEAK_POWER_SQL = f"""WITH {sql.STORED}, host_slots AS (
    SELECT host_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS slot, max(power_watts) AS watts
    FROM stored WHERE {sql.KEYED} AND power_watts > 0 GROUP BY ALL),
rack_slots AS (
    SELECT {sql.RACK} AS rack, slot, round(sum(watts), 3) AS watts, count(*) AS hosts
    FROM host_slots GROUP BY ALL)
SELECT rack, slot::DATE AS reading_date, max(watts) / 1000 AS peak_kw,
    first(slot ORDER BY watts DESC, slot) AS peak_at,
    first(hosts ORDER BY watts DESC, slot) AS hosts_at_peak, avg(watts) / 1000 AS avg_kw
FROM rack_slots GROUP BY ALL"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes and drops against each host's rolling two-hour baseline.

    Readings can be flagged even when they are below the fixed alert threshold.
    """
    return temperature.spikes(stored_readings(spark, data_dir))


TEMPERATURE_SPIKES_SQL = f"""WITH {sql.TEMPERATURES}
SELECT *, count(*) OVER baseline AS baseline_count, avg(temp_c) OVER baseline AS baseline_mean,
    (temp_c - baseline_mean) / nullif(stddev_samp(temp_c) OVER baseline, 0) AS z_score
FROM temperatures
WINDOW baseline AS (PARTITION BY host_id ORDER BY epoch_us(timestamp)
    RANGE BETWEEN 7200000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 6 AND min(temp_c) OVER baseline < max(temp_c) OVER baseline
    AND round(abs(z_score), 6) > 4"""


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample host temperatures to a 10-minute grid, interpolating gaps of up to 30 minutes."""
    return temperature.resample(stored_readings(spark, data_dir))


RESAMPLE_TEMPERATURE_SQL = f"""WITH {sql.TEMPERATURES}, pairs AS (
    SELECT *, lead(timestamp) OVER host AS next_at, lead(temp_c) OVER host AS next_temp
    FROM temperatures WINDOW host AS (PARTITION BY host_id ORDER BY timestamp)),
grid AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp) + to_minutes(unnest([0, 10, 20, 30]))
        AS grid_time
    FROM pairs)
SELECT host_id, grid_time, temp_c, false AS is_interpolated FROM grid WHERE grid_time = timestamp
UNION ALL
SELECT host_id, grid_time,
    temp_c + (next_temp - temp_c) * epoch(grid_time - timestamp) / epoch(next_at - timestamp), true
FROM grid
WHERE timestamp < grid_time AND grid_time < next_at AND epoch(next_at - timestamp) <= 1800"""
