"""Region-level queries over the full history."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.maintenance import refresh_host_sketches
from fleetgauge.operators import fleet, sketches
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.sources.dataset import stored_readings


def region_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per day and region, with subtotals and a grand total."""
    return fleet.kpis_with_subtotals(stored_readings(spark, data_dir))


REGION_DAY_KPIS_SQL = f"""WITH {sql.STORED}
SELECT ['day_region', 'day', 'region', 'total'][grouping(reading_date, region) + 1] AS grain,
    reading_date, region, count(*) AS record_count, count(DISTINCT host_id) AS host_count,
    count(*) FILTER ({sql.ANOMALOUS}) AS anomaly_count,
    count(DISTINCT host_id) FILTER ({sql.ANOMALOUS}) AS anomalous_hosts,
    avg(temp_c) AS avg_temp_c, avg(cpu_load) AS avg_cpu_load,
    coalesce(sum(power_watts), 0) / 1000 AS total_power_kw
FROM (SELECT *, timestamp::DATE AS reading_date FROM stored WHERE timestamp IS NOT NULL)
GROUP BY CUBE (reading_date, region) HAVING count(*) > 0"""


def cpu_trend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each region's CPU load into five-minute buckets, with a trailing one-hour mean."""
    return fleet.bucketed_cpu_trend(stored_readings(spark, data_dir))


CPU_TREND_HISTORY_SQL = f"""WITH {sql.STORED}, bucketed AS (
    SELECT region, cpu_load, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start,
        avg(cpu_load) OVER (PARTITION BY region ORDER BY bucket_start
            RANGE BETWEEN INTERVAL 55 MINUTE PRECEDING AND CURRENT ROW) AS last_hour
    FROM stored WHERE timestamp IS NOT NULL)
SELECT region, bucket_start, count(*) AS reading_count, avg(cpu_load) AS avg_cpu_load,
    max(cpu_load) AS max_cpu_load, max(last_hour) AS trailing_avg_cpu_load
FROM bucketed GROUP BY ALL"""


def load_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each region's load by local hour of day, for choosing maintenance windows."""
    return fleet.daily_rhythm(stored_readings(spark, data_dir))


LOAD_BY_LOCAL_HOUR_SQL = f"""WITH {sql.STORED}
SELECT region,
    hour(timezone(CASE region WHEN 'India Lab' THEN 'Asia/Kolkata'
        WHEN 'US Cloud' THEN 'America/New_York' WHEN 'Germany HPC' THEN 'Europe/Berlin'
        ELSE 'UTC' END, timezone('UTC', timestamp)))::INTEGER AS local_hour,
    count(*) AS reading_count, avg(cpu_load) AS avg_cpu_load, avg(temp_c) AS avg_temp_c,
    avg({sql.ANOMALOUS}::INTEGER) AS anomaly_share
FROM stored WHERE timestamp IS NOT NULL GROUP BY ALL"""


def temperature_histogram_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per region and day in five-degree bins, with cumulative shares."""
    return fleet.daily_temperature_histogram(stored_readings(spark, data_dir))


_WITH_BINS = f"""WITH {sql.STORED}, counts AS (
    SELECT region, timestamp::DATE AS reading_date, floor(temp_c / 5) * 5 AS bin_start,
        count(*) AS reading_count
    FROM stored WHERE timestamp IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL),
bins AS (
    SELECT *, reading_count / sum(reading_count) OVER (PARTITION BY region, reading_date) AS share
    FROM counts)"""

TEMPERATURE_HISTOGRAM_HISTORY_SQL = f"""{_WITH_BINS}
SELECT * EXCLUDE (share),
    sum(share) OVER (PARTITION BY region, reading_date ORDER BY bin_start) AS cumulative_share
FROM bins"""


def temperature_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each region's histogram, e.g. from warming or a wrong unit."""
    return fleet.daily_distribution_shift(stored_readings(spark, data_dir))


TEMPERATURE_DISTRIBUTION_SHIFT_SQL = f"""{_WITH_BINS}, paired AS (
    FROM bins FULL JOIN (
        SELECT region, reading_date + 1 AS reading_date, bin_start, share AS share_before FROM bins
    ) USING (region, reading_date, bin_start))
SELECT region, reading_date, sum(reading_count)::BIGINT AS reading_count,
    first(bin_start ORDER BY reading_count DESC, bin_start) AS modal_bin_start,
    CASE WHEN count(share_before) > 0
        THEN sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 END AS shift
FROM paired GROUP BY region, reading_date HAVING count(share) > 0"""


def fleet_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-service hosts that reported, joined or left, per region and hour."""
    return fleet.hourly_availability(stored_readings(spark, data_dir))


FLEET_AVAILABILITY_SQL = f"""WITH {sql.STORED}, seen AS (
    SELECT DISTINCT region, host_id, date_trunc('hour', timestamp) AS hour_start
    FROM stored WHERE {sql.KEYED}),
hours AS (SELECT region, hour_start, count(*) AS hosts_reporting FROM seen GROUP BY ALL),
lives AS (
    SELECT region, host_id, min(hour_start) AS joined, max(hour_start) AS gone
    FROM seen GROUP BY ALL)
SELECT region, hour_start, count(*) AS hosts_in_service, hosts_reporting,
    hosts_reporting / count(*) AS availability,
    count(*) FILTER (joined = hour_start) AS hosts_joined,
    count(*) FILTER (gone = hour_start) AS hosts_left
FROM hours JOIN lives USING (region) WHERE hour_start BETWEEN joined AND gone
GROUP BY region, hour_start, hosts_reporting"""


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly host sketches and use them to estimate the number of active hosts."""
    sketch_dir = Scratch(spark, "host-sketches").root
    stored_sketches = refresh_host_sketches(
        stored_readings(spark, data_dir), sketch_dir
    )
    return sketches.active_hosts_by_hour(stored_sketches)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of each sensor per region and day."""
    return sketches.daily_sensor_quantiles(stored_readings(spark, data_dir))
