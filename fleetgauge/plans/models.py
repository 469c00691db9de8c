"""Statistical and machine learning queries over the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import (
    clusters,
    consolidation,
    cooling,
    peers,
    regression,
    trends,
)
from fleetgauge.models.alert_rules import backtest_rules
from fleetgauge.models.backtest import Backtest
from fleetgauge.models.baselines import clipped_baselines
from fleetgauge.models.forecast import forecast_load
from fleetgauge.models.imputation import impute_load
from fleetgauge.models.overheating import predict_overheating
from fleetgauge.plans import sql
from fleetgauge.plans.scratch import Scratch
from fleetgauge.sources.dataset import stored_readings
from fleetgauge.workspace import materialize


def _report_backtest(backtest: Backtest) -> DataFrame:
    backtest.report(Scratch(backtest.predictions.sparkSession, "backtest").root)
    return backtest.predictions


def robust_host_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust temperature baseline and alert threshold for each host.

    Outliers are clipped so that faults and past overheating do not skew the baseline.
    """
    return clipped_baselines(stored_readings(spark, data_dir))


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each host's hourly temperature, e.g. after a fan failure."""
    return trends.change_points(stored_readings(spark, data_dir))


def smoothed_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each host's hourly temperature and flag projections above the alert threshold."""
    return trends.smoothed_trend(stored_readings(spark, data_dir))


SMOOTHED_TEMPERATURE_TREND_SQL = f"""WITH RECURSIVE {sql.STORED}, series AS MATERIALIZED (
    SELECT host_id, date_trunc('hour', timestamp) AS hour_start, avg(temp_c) AS avg_temp_c,
        row_number() OVER (PARTITION BY host_id ORDER BY hour_start) AS step
    FROM stored WHERE {sql.KEYED} AND temp_c BETWEEN 0 AND 125 GROUP BY host_id, hour_start),
states AS (
    SELECT *, avg_temp_c AS level, 0::DOUBLE AS trend FROM series WHERE step = 1
    UNION ALL
    SELECT series.*, 0.3 * series.avg_temp_c + 0.7 * (level + trend) AS new_level,
        0.1 * (new_level - level) + 0.9 * trend
    FROM states JOIN series ON series.host_id = states.host_id AND series.step = states.step + 1)
SELECT host_id, hour_start, avg_temp_c, level AS smoothed_temp_c,
    level + 6 * trend AS projected_temp_c, round(projected_temp_c, 6) > 90 AS warning
FROM states"""


def host_thermal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress temperature on CPU load per host and flag hosts that would overheat at full load."""
    return regression.thermal_models(stored_readings(spark, data_dir))


_PLAUSIBLE = "temp_c BETWEEN 0 AND 125 AND cpu_load BETWEEN 0 AND 100"

HOST_THERMAL_MODEL_SQL = f"""WITH {sql.STORED}, fitted AS (
    SELECT *, regr_intercept(temp_c, cpu_load) OVER host AS idle,
        regr_slope(temp_c, cpu_load) OVER host AS slope
    FROM stored WHERE host_id IS NOT NULL AND {_PLAUSIBLE} WINDOW host AS (PARTITION BY host_id))
SELECT host_id, count(*) AS sample_count, max(idle) AS idle_temp_c,
    max(idle + 100 * slope) AS full_load_temp_c,
    sqrt(avg((temp_c - idle - slope * cpu_load) ** 2)) AS rmse,
    round(full_load_temp_c, 6) > 90 AS at_risk
FROM fitted GROUP BY host_id HAVING count(*) >= 30 AND max(cpu_load) - min(cpu_load) > 0.5"""


def temperature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily drift in load-adjusted host temperature, e.g. from dust or a worn sensor."""
    return cooling.drifting_hosts(stored_readings(spark, data_dir))


TEMPERATURE_DRIFT_SQL = f"""WITH {sql.STORED}, usable AS (
    SELECT *, timestamp::DATE AS day,
        round(cpu_load - avg(cpu_load) OVER (PARTITION BY host_id, day), 12) AS extra_load
    FROM stored WHERE {sql.KEYED} AND {_PLAUSIBLE}),
effects AS (
    SELECT host_id, {sql.finite("regr_slope(temp_c, extra_load)")} AS within_days
    FROM usable GROUP BY host_id),
days AS (
    SELECT host_id, count(*) AS n, avg(epoch(timestamp)) / 86400 AS t, avg(temp_c) AS mean_temp,
        round(avg(cpu_load), 12) AS mean_load,
        regr_slope(mean_temp, mean_load) OVER (PARTITION BY host_id) AS between_days
    FROM usable GROUP BY host_id, day),
residuals AS (
    SELECT *, mean_temp - mean_load * coalesce(within_days, {sql.finite("between_days")}, 0) AS rest
    FROM days JOIN effects USING (host_id)),
slopes AS (
    SELECT host_id, (rest - lag(rest) OVER w) / (t - lag(t) OVER w) AS slope,
        least(n, lag(n) OVER w) AS support, (sum(n) OVER host)::BIGINT AS sample_count,
        count(*) OVER host AS days
    FROM residuals WINDOW host AS (PARTITION BY host_id), w AS (PARTITION BY host_id ORDER BY t))
SELECT host_id, sample_count, days, median(slope) AS drift_c_per_day
FROM (SELECT *, unnest(range(support)) FROM slopes) GROUP BY ALL
HAVING sample_count >= 30 AND days >= 3 AND round(abs(drift_c_per_day), 6) > 1"""


def rack_cooling_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when most hosts in a rack ran hotter than their CPU load predicts.

    Intervals are reported whether or not an alert fired.
    """
    return cooling.cooling_failures(stored_readings(spark, data_dir))


RACK_COOLING_FAILURES_SQL = f"""WITH {sql.STORED}, models AS (
    SELECT host_id, regr_intercept(temp_c, cpu_load) AS idle, regr_slope(temp_c, cpu_load) AS slope
    FROM stored WHERE {_PLAUSIBLE} AND temp_c <= 90
    GROUP BY host_id HAVING count(*) >= 30 AND max(cpu_load) - min(cpu_load) > 0.5),
heat AS (
    SELECT host_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS slot,
        max(temp_c) - idle - slope * max(cpu_load) AS excess
    FROM stored JOIN models USING (host_id) WHERE timestamp IS NOT NULL AND {_PLAUSIBLE}
    GROUP BY host_id, slot, idle, slope),
warm AS (
    SELECT {sql.RACK} AS rack, slot, count(*) FILTER (excess > 8) AS hosts, max(excess) AS peak,
        slot - lag(slot) OVER (PARTITION BY rack ORDER BY slot) > INTERVAL 20 MINUTE AS opens
    FROM heat GROUP BY rack, slot HAVING hosts >= 2 AND 2 * hosts > count(*))
SELECT rack, min(slot) AS started_at, max(slot) + INTERVAL 10 MINUTE AS ended_at,
    max(hosts) AS warm_hosts, max(peak) AS peak_excess_c
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY rack ORDER BY slot) AS span FROM warm)
GROUP BY rack, span"""


def fleet_power_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate power draw at unmetered sites using a model fitted on metered hosts."""
    return regression.estimate_unmetered_power(stored_readings(spark, data_dir))


# Regress power on CPU load, then on the residuals of temperature regressed on CPU load.
FLEET_POWER_ESTIMATE_SQL = f"""WITH {sql.STORED}, usable AS (
    SELECT *, CASE WHEN power_watts > 0 THEN power_watts END AS watts,
        CASE WHEN power_watts > 0 THEN temp_c END AS metered_temp
    FROM stored WHERE timestamp IS NOT NULL AND {_PLAUSIBLE}),
residuals AS (
    SELECT *, temp_c - regr_intercept(metered_temp, cpu_load) OVER ()
        - cpu_load * regr_slope(metered_temp, cpu_load) OVER () AS extra_heat
    FROM usable),
scored AS (
    SELECT *, regr_intercept(watts, cpu_load) OVER ()
        + cpu_load * regr_slope(watts, cpu_load) OVER ()
        + extra_heat * regr_slope(watts, extra_heat) OVER () AS estimate
    FROM residuals)
SELECT region, timestamp::DATE AS reading_date, count(watts) AS metered_count,
    count(*) - count(watts) AS unmetered_count, avg(watts) AS avg_metered_watts,
    avg({sql.finite("estimate")}) FILTER (watts IS NULL) AS avg_estimated_watts
FROM scored GROUP BY ALL"""


def cpu_load_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing CPU load and score all readings from the last date as a test set."""
    return _report_backtest(impute_load(stored_readings(spark, data_dir)))


def overheat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-hour overheating risk for each host and hour of the last date."""
    return _report_backtest(predict_overheating(stored_readings(spark, data_dir)))


def cpu_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts and actuals of each host's hourly CPU load on the last date."""
    return _report_backtest(forecast_load(stored_readings(spark, data_dir)))


def host_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four workload types and write each cluster's size and feature means."""
    host_clusters = clusters.workload_clusters(stored_readings(spark, data_dir))
    clusters.describe_clusters(host_clusters).write.parquet(
        Scratch(spark, "workload-types").root
    )
    return host_clusters


def approx_similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's five approximate nearest neighbors by daily CPU load curve."""
    return peers.nearest_peers(
        peers.daily_load_curves(stored_readings(spark, data_dir))
    )


def host_consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each host's load to a target host and write the number of hosts freed per region."""
    plan = materialize(
        consolidation.consolidation_plan(stored_readings(spark, data_dir)), "plan"
    )
    consolidation.count_freed_hosts(plan).write.parquet(
        Scratch(spark, "hosts-freed").root
    )
    return plan


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 24 alert rules, counting the alerts fired and the incidents detected and missed."""
    return backtest_rules(stored_readings(spark, data_dir))


ALERT_RULE_BACKTEST_SQL = f"""WITH {sql.STORED}, rules AS (
    FROM (VALUES ('temp_c'), ('cpu_load')) s(sensor), (VALUES (80), (85), (90), (95)) t(threshold),
        (VALUES (0), (600), (1800)) h(hold_seconds)),
points AS (
    SELECT rules.*, host_id, timestamp, max(if(sensor = 'temp_c', temp_c, cpu_load)) AS value
    FROM stored, rules WHERE {sql.KEYED} GROUP BY ALL HAVING value IS NOT NULL),
marked AS (
    SELECT *, lag(value) OVER w > threshold AND epoch(timestamp - lag(timestamp) OVER w) <= 1800
        AS goes_on
    FROM points
    WINDOW w AS (PARTITION BY sensor, threshold, hold_seconds, host_id ORDER BY timestamp)),
breaching AS (
    SELECT *, max(timestamp) FILTER (goes_on IS NOT TRUE) OVER (
        PARTITION BY sensor, threshold, hold_seconds, host_id ORDER BY timestamp) AS started_at
    FROM marked WHERE value > threshold),
pages AS MATERIALIZED (
    SELECT sensor, threshold, hold_seconds, host_id, started_at, min(timestamp) AS paged_at,
        max(timestamp) AS ended_at
    FROM breaching WHERE epoch(timestamp - started_at) >= hold_seconds GROUP BY ALL),
emergencies AS (FROM pages WHERE sensor = 'temp_c' AND threshold = 90 AND hold_seconds = 1800),
matches AS (
    SELECT p.sensor, p.threshold, p.hold_seconds, p.host_id, p.paged_at, e.started_at,
        e.started_at IS NOT NULL AND p.paged_at = min(p.paged_at) OVER (
            PARTITION BY p.sensor, p.threshold, p.hold_seconds, p.host_id, e.started_at) AS is_first
    FROM pages p LEFT JOIN emergencies e ON p.host_id = e.host_id
        AND p.paged_at BETWEEN e.started_at - INTERVAL 1 HOUR AND e.ended_at)
SELECT sensor, threshold, hold_seconds,
    count(DISTINCT (host_id, paged_at)) FILTER (paged_at IS NOT NULL) AS page_count,
    count(DISTINCT (host_id, paged_at)) FILTER (started_at IS NOT NULL) AS useful_count,
    count(*) FILTER (is_first) AS caught_count,
    (SELECT count(*) FROM emergencies) - caught_count AS missed_count,
    avg(epoch(started_at - paged_at)) FILTER (is_first) AS avg_lead_seconds
FROM rules LEFT JOIN matches USING (sensor, threshold, hold_seconds)
GROUP BY sensor, threshold, hold_seconds"""
