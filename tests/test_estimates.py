"""Test approximate algorithms and ML models against error bounds and naive baselines."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetgauge.jobs.maintenance import refresh_host_sketches
from fleetgauge.models import peers
from fleetgauge.models.causes import rank_alert_causes
from fleetgauge.models.clusters import FEATURES, describe_clusters, workload_clusters
from fleetgauge.models.forecast import forecast_load
from fleetgauge.models.imputation import impute_load
from fleetgauge.models.overheating import predict_overheating
from fleetgauge.operators.readings import (
    filter_has_key,
    filter_plausible,
    with_finite_sensors,
    with_region,
)
from fleetgauge.operators.sketches import active_hosts_between
from fleetgauge.plans import alerts, fleet, live, models, sql
from fleetgauge.schema import SENSORS
from fleetgauge.sources.dataset import stored_readings
from tests.comparison import run_sql
from tests.rows import (
    at,
    make_df,
    group_by_key,
    make_reading,
    to_records,
    collect_tuples,
)

HOUR, DAY = 3600, 86_400


def truncate_to_hour(row):
    return row.timestamp.replace(minute=0, second=0, microsecond=0)


def test_active_host_estimates_are_within_five_percent(spark, data_dir):
    rows = to_records(with_region(filter_has_key(stored_readings(spark, data_dir))))
    hosts = group_by_key(
        rows, lambda row: (row.region, truncate_to_hour(row)), lambda row: row.host_id
    )
    estimates = to_records(fleet.approx_active_hosts(spark, data_dir))
    assert len(estimates) == len(hosts)
    for row in estimates:
        hourly_hosts = [
            hosts.get((row.region, row.hour_start - timedelta(hours=n)), [])
            for n in range(24)
        ]
        assert row.reading_count == len(hourly_hosts[0])
        assert row.active_hosts == pytest.approx(len(set(hourly_hosts[0])), rel=0.05)
        assert row.active_hosts_24h == pytest.approx(
            len(set().union(*hourly_hosts)), rel=0.05
        )


def test_stored_sketches_stay_small_and_merge_over_time_range(spark, tmp_path):
    hour = F.floor(F.col("id") / 100_000)
    readings_df = spark.range(300_000).select(
        F.concat(F.lit("us-"), F.col("id") - hour * 50_000).alias("host_id"),
        F.timestamp_seconds(hour * HOUR + at(0).timestamp()).alias("timestamp"),
    )
    sketches_df = refresh_host_sketches(readings_df, str(tmp_path))
    assert sketches_df.select(F.max(F.length("host_sketch"))).first()[0] < 20_000
    estimate = (
        active_hosts_between(sketches_df, at(0), at(2 * HOUR)).first().active_hosts
    )
    assert estimate == pytest.approx(150_000, rel=0.03)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = to_records(
        with_region(with_finite_sensors(stored_readings(spark, data_dir)))
    )
    keyed_values = (
        ((row.region, row.timestamp.date(), sensor), value)
        for row in rows
        for sensor in SENSORS
        if row.timestamp and (value := getattr(row, sensor)) is not None
        if value != 0 or sensor in ("temp_c", "cpu_load")
    )
    groups = group_by_key(keyed_values, lambda pair: pair[0], lambda pair: pair[1])
    estimates = to_records(fleet.approx_sensor_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = np.array(groups[row.region, row.reading_date, row.sensor])
        assert row.value_count == len(values) and row.p50 <= row.p95 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.005
            assert np.mean(values <= estimate) >= quantile - 0.005


def test_heavy_hitter_counts_are_within_error_bounds(spark, data_dir):
    lines = to_records(
        run_sql(f"WITH {sql.LIVE} FROM live WHERE host_id IS NOT NULL", data_dir)
    )
    totals = Counter(line.region for line in lines)
    heavy_hitters = {
        row.host_id: row
        for row in to_records(live.stream_chatty_hosts(spark, data_dir))
    }
    for (region, host), count in Counter(
        (line.region, line.host_id) for line in lines
    ).items():
        if host in heavy_hitters:
            assert (
                count >= 0.04 * totals[region]
                and heavy_hitters[host].region_lines == totals[region]
            )
            assert (
                abs(heavy_hitters[host].estimated_lines - count)
                <= 0.01 * totals[region]
            )
        else:
            assert count < 0.05 * totals[region]


def assert_peer_accuracy(peers_df, curves: dict):
    matrix = np.array(list(curves.values()))
    peers_by_host = group_by_key(
        to_records(peers_df.orderBy("peer_rank")), lambda row: row.host_id
    )
    k, within_tolerance = min(5, len(curves) - 1), []
    assert peers_by_host.keys() == (curves.keys() if k else set())
    for host, rows in peers_by_host.items():
        assert [row.peer_rank for row in rows] == list(range(1, k + 1))
        assert len({row.peer_id for row in rows} - {host}) == k
        distances = [row.distance for row in rows]
        assert distances == sorted(distances)
        true_distances = [math.dist(curves[host], curves[row.peer_id]) for row in rows]
        assert distances == pytest.approx(true_distances)
        kth_distance = np.partition(np.linalg.norm(matrix - curves[host], axis=1), k)[k]
        within_tolerance += [distance <= 1.1 * kth_distance for distance in distances]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def make_curves_df(spark, curves: dict):
    columns = {"host_id": list(curves), "curve": list(curves.values())}
    return spark.createDataFrame(pa.table(columns))


def test_nearest_peer_accuracy_on_fleet_data(spark, data_dir):
    readings_df = filter_has_key(with_finite_sensors(stored_readings(spark, data_dir)))
    rows = to_records(readings_df.dropna(subset="cpu_load"))
    curves = {}
    for host, host_rows in group_by_key(rows, lambda row: row.host_id).items():
        loads = group_by_key(
            host_rows, lambda row: row.timestamp.hour, lambda row: row.cpu_load
        )
        if len(loads) == 24:
            curves[host] = [np.mean(loads[hour]) for hour in range(24)]
    assert_peer_accuracy(models.approx_similar_hosts(spark, data_dir), curves)


@pytest.mark.parametrize("levels", [2, peers.LEVELS_PER_PASS])
def test_nearest_peer_accuracy_with_many_duplicate_curves(spark, monkeypatch, levels):
    monkeypatch.setattr(peers, "LEVELS_PER_PASS", levels)
    monkeypatch.setattr(peers, "HOSTS_PER_TASK", 1000)
    rng = np.random.default_rng(5)
    base_load, amplitude, phase = rng.uniform([20, 0, 0], [70, 20, 6.3], (2000, 3)).T[
        :, :, None
    ]
    waves = (
        base_load
        + amplitude * np.sin(np.arange(24) / 3.8 + phase)
        + rng.normal(size=(2000, 24))
    )
    curves = {
        f"h-{n}": curve for n, curve in enumerate(waves.tolist() + [[50.0] * 24] * 1000)
    }
    assert_peer_accuracy(
        peers.nearest_peers(make_curves_df(spark, curves), leaf_size=64), curves
    )


@pytest.mark.parametrize("host_count", [1, 3])
def test_nearest_peers_returns_all_other_hosts_in_small_fleet(spark, host_count):
    curves = {f"h-{n}": [float(n * n)] * 24 for n in range(host_count)}
    assert_peer_accuracy(peers.nearest_peers(make_curves_df(spark, curves)), curves)


def assert_cluster_quality(clusters_df):
    hosts = sorted(
        to_records(clusters_df), key=lambda row: (row.avg_cpu_load, row.host_id)
    )
    features = np.array([[getattr(host, name) for name in FEATURES] for host in hosts])
    points = features / np.where(
        features.std(axis=0) > 1e-9, features.std(axis=0), np.inf
    )
    labels = np.array([host.cluster_id for host in hosts])
    assert set(labels) <= {0, 1, 2, 3}
    assert len(set(labels)) == min(4, len(np.unique(points, axis=0)))

    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_dists = np.array(
        [math.dist(point, centroids[label]) for point, label in zip(points, labels)]
    )
    nearest_dists = np.array(
        [min(math.dist(point, c) for c in centroids.values()) for point in points]
    )
    assert np.mean(assigned_dists <= nearest_dists + 1e-9) >= 0.98
    load_quartiles = [group for group in np.array_split(points, 4) if len(group)]
    baseline_inertia = sum(
        len(group) * group.var(axis=0).sum() for group in load_quartiles
    )
    assert (assigned_dists**2).sum() <= baseline_inertia + 1e-9


def test_workload_cluster_quality_on_fleet_data(spark, data_dir):
    clusters_df = models.host_workload_clusters(spark, data_dir)
    assert_cluster_quality(clusters_df)
    assert (
        sum(row.host_count for row in to_records(describe_clusters(clusters_df)))
        == clusters_df.count()
    )


@pytest.mark.parametrize(
    "loads", [[5], [5, 5, 5, 5, 5], [5, 90], [5] * 20 + [6, 7, 90]]
)
def test_clustering_handles_few_or_identical_hosts(spark, loads):
    rows = [
        make_reading(f"h-{n}", None, 50.1, load) for n, load in enumerate(loads)
    ] * 30
    assert_cluster_quality(workload_clusters(make_df(spark, rows)))


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, sample_dir):
    rows = to_records(
        filter_plausible(filter_has_key(stored_readings(spark, sample_dir)), "cpu_load")
    )
    loads = group_by_key(
        rows, lambda row: (row.host_id, truncate_to_hour(row)), lambda row: row.cpu_load
    )
    loads = {key: np.mean(values) for key, values in loads.items()}
    test_date = max(hour for _, hour in loads).date()
    train_keys = [key for key in loads if key[1].date() < test_date]
    by_host = group_by_key(train_keys, lambda key: key[0], loads.get)
    by_hour = group_by_key(train_keys, lambda key: (key[0], key[1].hour), loads.get)

    predictions = collect_tuples(models.cpu_load_forecast(spark, sample_dir))

    eligible_hosts = [host for host, history in by_host.items() if len(history) >= 48]
    expected_keys = [
        (host, test_date, hour) for host in eligible_hosts for hour in range(24)
    ]
    keys = [(host, time.date(), time.hour) for host, time, *_ in predictions]
    assert sorted(keys) == sorted(expected_keys)
    errors = []
    for host, time, actual, forecast in predictions:
        assert 0 <= forecast <= 100 and actual == pytest.approx(loads.get((host, time)))
        if actual is not None:
            baseline = np.mean(by_hour.get((host, time.hour), by_host[host]))
            errors.append((forecast - actual, baseline - actual))
    mae, baseline_mae = np.abs(errors).mean(axis=0)
    assert mae <= baseline_mae


def test_forecast_preserves_daily_peak_and_excludes_test_date_from_training(spark):
    rows = [
        make_reading("cron", hour * HOUR, load=90 if hour % 24 == 3 else 10)
        for hour in range(72)
    ]
    backtest = forecast_load(
        make_df(spark, [*rows, make_reading("cron", 75 * HOUR, load=0)])
    )
    forecasts = [
        row.forecast_cpu_load
        for row in to_records(backtest.predictions.orderBy("hour_start"))
    ]
    assert forecasts == [90 if hour == 3 else 10 for hour in range(24)]
    assert backtest.metrics == {"smoothing": 0, "mae": 90, "unsmoothed_mae": 90}


def test_imputation_is_no_worse_than_linear_regression_on_temperature(spark, data_dir):
    readings_df = with_finite_sensors(filter_has_key(stored_readings(spark, data_dir)))
    rows = to_records(filter_plausible(readings_df, "temp_c"))
    test_date = max(row.timestamp for row in rows).date()
    train_rows = [
        r for r in rows if r.timestamp.date() < test_date and r.cpu_load is not None
    ]
    baseline = np.poly1d(
        np.polyfit([r.temp_c for r in train_rows], [r.cpu_load for r in train_rows], 1)
    )

    predictions = to_records(models.cpu_load_imputation(spark, data_dir))

    assert len(predictions) == len(rows) - len(train_rows)
    assert all(0 <= row.predicted_cpu_load <= 100 for row in predictions)
    test_rows = [row for row in predictions if row.cpu_load is not None]
    squared_error = sum(
        (row.predicted_cpu_load - row.cpu_load) ** 2 for row in test_rows
    )
    assert squared_error <= sum(
        (baseline(row.temp_c) - row.cpu_load) ** 2 for row in test_rows
    )


def test_imputation_excludes_test_date_from_training(spark, tmp_path):
    train_rows = [make_reading("a", 0, 30 + load / 2, load) for load in range(100)]
    backtest = impute_load(
        make_df(spark, [*train_rows, make_reading("new", DAY, 40, 99)])
    )
    assert backtest.predictions.first().predicted_cpu_load == pytest.approx(20)
    assert backtest.metrics == {"tested": 1, "rmse": pytest.approx(79)}
    backtest.report(str(tmp_path))
    assert '"tested": 1' in (tmp_path / "metrics.json").read_text()


def compute_roc_auc(rows, score_col: str) -> float:
    scores = group_by_key(
        rows, lambda row: row.overheated_next, lambda row: getattr(row, score_col)
    )
    return (np.sign(np.subtract.outer(scores[True], scores[False])).mean() + 1) / 2


def test_overheating_test_set_is_labeled_non_overheated_hours_of_last_date(
    spark, data_dir
):
    rows = to_records(
        filter_plausible(filter_has_key(stored_readings(spark, data_dir)), "temp_c")
    )
    temps = group_by_key(
        rows, lambda row: (row.host_id, truncate_to_hour(row)), lambda row: row.temp_c
    )
    samples = [
        (host, hour, max(hour_temps), max(next_hour_temps) > 90)
        for (host, hour), hour_temps in temps.items()
        if max(hour_temps) <= 90
        and (next_hour_temps := temps.get((host, hour + timedelta(hours=1))))
    ]
    test_date = max(sample[1] for sample in samples).date()
    predictions = collect_tuples(models.overheat_prediction(spark, data_dir))
    assert sorted(row[:4] for row in predictions) == sorted(
        s for s in samples if s[1].date() == test_date
    )
    assert all(0 <= risk <= 1 for *_, risk in predictions)


def test_risk_scoring_works_in_session_with_observed_metrics(spark, awkward_dir):
    """An Observation makes the session unserializable, and fitted Spark models reference it."""
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert models.overheat_prediction(spark, awkward_dir).collect()


def test_risk_auc_is_no_worse_than_temperature_baseline_without_leakage(
    spark, sample_dir
):
    readings_df = stored_readings(spark, sample_dir)
    backtest = predict_overheating(readings_df)
    predictions = to_records(backtest.predictions)
    aucs = {
        f"{score}_auc": compute_roc_auc(predictions, score)
        for score in ("risk", "max_temp_c")
    }
    assert aucs["risk_auc"] >= aucs["max_temp_c_auc"]
    assert backtest.metrics == pytest.approx(
        {"model": "logistic_regression", **aucs}, abs=0.002
    )

    noon = predictions[0].hour_start.replace(hour=12)
    perturbed_temp = F.when(F.col("timestamp") >= noon, 99.0).otherwise(F.col("temp_c"))
    perturbed_df = readings_df.withColumn("temp_c", perturbed_temp)
    perturbed_predictions = to_records(predict_overheating(perturbed_df).predictions)
    risks = {(row.host_id, row.hour_start): row.risk for row in perturbed_predictions}
    for row in (row for row in predictions if row.hour_start < noon):
        assert risks[row.host_id, row.hour_start] == pytest.approx(row.risk)


def test_alert_causes_are_classified_by_load_neighbors_and_plausibility(spark):
    faults = {
        "busy-0": (80, 100),
        **{f"room-{number}": (95, 20) for number in range(3)},
        "fan-0": (95, 20),
        "probe-0": (255, 20),
    }
    rng, rows = random.Random(6), []
    for host in (
        f"{rack}-{n}" for rack in ("busy", "room", "fan", "probe") for n in range(3)
    ):
        for step in range(60):
            load = rng.uniform(10, 80)
            normal_values = 30 + load / 2, load
            sensor_values = (
                faults.get(host, normal_values) if step > 55 else normal_values
            )
            rows.append(make_reading(host, 600 * step, *sensor_values))

    top_causes_df = rank_alert_causes(make_df(spark, rows)).filter("cause_rank = 1")

    assert {
        row.host_id: (row.cause, row.warm_neighbors)
        for row in to_records(top_causes_df)
    } == {
        "busy-0": ("own_load", 0),
        **{f"room-{number}": ("rack_cooling", 2) for number in range(3)},
        "fan-0": ("host_cooling", 0),
        "probe-0": ("faulty_sensor", 0),
    }


def test_every_alert_has_four_causes_with_likelihoods_summing_to_one(
    spark, awkward_dir
):
    causes = to_records(
        alerts.alert_cause_ranking(spark, awkward_dir).orderBy("cause_rank")
    )
    by_alert = group_by_key(
        causes, lambda row: (row.host_id, row.started_at), lambda row: row.likelihood
    )
    assert by_alert.keys() == {
        row[:2] for row in collect_tuples(alerts.alert_episodes(spark, awkward_dir))
    }
    for likelihoods in by_alert.values():
        assert len(likelihoods) == 4 and likelihoods == sorted(
            likelihoods, reverse=True
        )
        assert sum(likelihoods) == pytest.approx(1)
