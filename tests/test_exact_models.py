"""Test iterative algorithms with no SQL equivalent against Python reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetgauge.models.baselines import (
    clipped_baselines,
    host_baselines,
    fit_region_models,
)
from fleetgauge.models.cooling import cooling_failures, drifting_hosts
from fleetgauge.models.regression import estimate_unmetered_power
from fleetgauge.models.trends import change_points, smoothed_trend
from fleetgauge.operators.racks import co_overheating_pairs, incidents
from fleetgauge.plans.alerts import incident_groups
from fleetgauge.plans.models import robust_host_baseline, temperature_change_points
from tests.rows import (
    at,
    collect_multiset,
    make_df,
    group_by_key,
    make_reading,
    to_records,
    read_stored_metrics,
    collect_tuples,
)

SECONDS_PER_HOUR = 3600


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def assert_close(actual: dict, expected: dict):
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        assert actual[key] == pytest.approx(values, abs=1e-8), key


def compute_reference_baselines(rows) -> dict:
    valid_rows = (
        row for row in rows if row.host_id is not None and is_finite(row.temp_c)
    )
    baselines = {}
    for host, temps in group_by_key(
        valid_rows, lambda row: row.host_id, lambda row: row.temp_c
    ).items():
        inliers, clip_iterations = np.array(temps), 0
        for _ in range(10):
            inlier_mask = abs(inliers - inliers.mean()) <= 3 * inliers.std() + 0.000001
            inliers = inliers[inlier_mask]
            clip_iterations = clip_iterations + (not inlier_mask.all())
        if len(temps) >= 30:
            stats = inliers.mean(), inliers.std(), inliers.mean() + 3 * inliers.std()
            baselines[host] = [
                clip_iterations,
                len(inliers),
                len(temps) - len(inliers),
                *stats,
            ]
    return baselines


def test_clipped_baselines(spark, data_dir):
    actual = {
        host: stats
        for host, *stats in collect_tuples(robust_host_baseline(spark, data_dir))
    }
    assert_close(actual, compute_reference_baselines(read_stored_metrics(data_dir)))


def test_sigma_clipping_stops_after_ten_iterations(spark):
    temps = {
        "tail": [50 + n / 100 for n in range(40)]
        + [10.0**power for power in range(3, 16)],
        "even": [float(n) for n in range(100)],
        "flat": [0.1] * 30 + [math.nan],
        "short": [1.0] * 29,
    }
    df = make_df(
        spark,
        [make_reading(host, None, temp) for host in temps for temp in temps[host]],
    )
    actual = {host: stats for host, *stats in collect_tuples(clipped_baselines(df))}
    assert_close(actual, compute_reference_baselines(to_records(df)))
    assert actual["tail"][:3] == [10, 43, 10]


def compute_reference_splits(rows) -> dict:
    def split_segment(host, hours, means, depth):
        candidates = range(24, len(means) - 23)
        costs = [
            np.var(means[:n]) * n + np.var(means[n:]) * (len(means) - n)
            for n in candidates
        ]
        best = next(
            (n for n, cost in zip(candidates, costs) if cost <= min(costs) + 0.000001),
            None,
        )
        if best and abs(np.mean(means[:best]) - np.mean(means[best:])) > 5.000001:
            splits[host, hours[best]] = [
                depth,
                np.mean(means[:best]),
                np.mean(means[best:]),
            ]
            split_segment(host, hours[:best], means[:best], depth + 1)
            split_segment(host, hours[best:], means[best:], depth + 1)

    splits = {}
    valid_rows = (row for row in rows if row.host_id is not None and row.timestamp)
    valid_rows = (
        row for row in valid_rows if is_finite(row.temp_c) and 0 <= row.temp_c <= 125
    )
    for host, host_rows in group_by_key(valid_rows, lambda row: row.host_id).items():
        temps = group_by_key(
            host_rows,
            lambda row: row.timestamp.timestamp() // SECONDS_PER_HOUR,
            lambda row: row.temp_c,
        )
        split_segment(
            host, sorted(temps), [np.mean(temps[hour]) for hour in sorted(temps)], 1
        )
    return splits


def index_by_host_and_hour(df) -> dict:
    return {
        (host, time.timestamp() // SECONDS_PER_HOUR): rest
        for host, time, *rest in collect_tuples(df)
    }


def test_change_points(spark, data_dir):
    actual = index_by_host_and_hour(temperature_change_points(spark, data_dir))
    assert actual
    assert_close(actual, compute_reference_splits(read_stored_metrics(data_dir)))


def test_change_points_recurse_skip_missing_hours_and_break_ties_by_earliest(spark):
    levels = {"stairs": [40, 46, 60, 90, 120], "bump": [40, 60, 40], "five": [40, 45]}
    rows = [
        make_reading(host, 2 * SECONDS_PER_HOUR * (24 * step + hour), level)
        for host in levels
        for step, level in enumerate(levels[host])
        for hour in range(24)
    ]
    result_df = change_points(make_df(spark, rows))
    assert_close(
        index_by_host_and_hour(result_df),
        compute_reference_splits(to_records(make_df(spark, rows))),
    )
    assert ("bump", at(48 * SECONDS_PER_HOUR), 1, 40, 50) in collect_tuples(result_df)
    assert Counter(row.host_id for row in to_records(result_df)) == {
        "stairs": 4,
        "bump": 2,
    }


def test_later_readings_never_change_earlier_smoothed_hours(spark):
    lengths = [1, 2, 64, 65, 66, 129, 130]
    rows = [
        make_reading(str(n), hour * SECONDS_PER_HOUR, 40 + hour * 7 % 30)
        for n in lengths
        for hour in range(n)
    ]
    smoothed_rows = sorted(collect_tuples(smoothed_trend(make_df(spark, rows))))
    series = group_by_key(smoothed_rows, lambda row: int(row[0]), lambda row: row[1:])
    assert series == {length: series[130][:length] for length in lengths}
    assert len(series[130]) == 130


def get_rack(host: str) -> str:
    return host.rpartition("-")[0] if "-" in host else host


def flood_fill_incidents(rows) -> Counter:
    def is_linked(a, b):
        return abs((a[0] - b[0]).total_seconds()) <= (1800 if a[1] == b[1] else 300)

    points = {
        (row.timestamp, row.host_id)
        for row in rows
        if row.timestamp and row.host_id is not None
        if any(is_finite(value) and value > 90 for value in (row.temp_c, row.cpu_load))
    }
    incident_counts = Counter()
    for rack, rack_points in group_by_key(
        points, lambda point: get_rack(point[1])
    ).items():
        unvisited = set(rack_points)
        while unvisited:
            incident = [unvisited.pop()]
            for point in incident:
                neighbors = {other for other in unvisited if is_linked(point, other)}
                unvisited -= neighbors
                incident += neighbors
            (start, first_host), hosts = min(incident), {host for _, host in incident}
            incident_counts[
                rack, start, max(incident)[0], first_host, len(hosts), len(incident)
            ] += 1
    return incident_counts


def test_incidents(spark, data_dir):
    assert collect_multiset(incident_groups(spark, data_dir)) == flood_fill_incidents(
        read_stored_metrics(data_dir)
    )


def test_incidents_handle_interleaving_and_long_chains_within_rack(spark):
    chained_rows = [make_reading("r-1", 1800 * step, 95) for step in range(500)]
    interleaved_rows = [make_reading("r-2", 900 + 1800 * step, 95) for step in range(2)]
    assert sorted(
        collect_tuples(incidents(make_df(spark, chained_rows + interleaved_rows)))
    ) == [
        ("r", at(0), at(1800 * 499), "r-1", 1, 500),
        ("r", at(900), at(2700), "r-2", 1, 2),
    ]


def test_incidents_match_reference_near_both_gap_thresholds(spark):
    rng = random.Random(3)
    seconds = [rng.randrange(-300, 300) * 300 + rng.randrange(2) for _ in range(300)]
    df = make_df(
        spark, [make_reading(f"r-{rng.randrange(6)}", second, 95) for second in seconds]
    )
    assert collect_multiset(incidents(df)) == flood_fill_incidents(to_records(df))


def test_splitting_large_rack_into_blocks_preserves_all_pairs(spark):
    rng = random.Random(4)
    slots = {f"r-{number:02}": set(rng.sample(range(6), 3)) for number in range(30)}
    df = make_df(
        spark,
        [make_reading(host, 600 * slot, 95) for host in slots for slot in slots[host]],
    )
    overlaps = {(a, b, len(slots[a] & slots[b])) for a, b in combinations(slots, 2)}
    pairs_df = co_overheating_pairs(df, block_size=4).select(
        "host_a", "host_b", "shared_slots"
    )
    assert collect_multiset(pairs_df) == Counter(
        pair for pair in overlaps if pair[2] >= 2
    )


def test_collinear_sensors_produce_no_model(spark):
    metered_rows = [
        make_reading("DE-1", 0, 30 + load * 0.3, load, watts=400 + load)
        for load in range(40)
    ]
    df = make_df(spark, [*metered_rows, make_reading("us-1", 0, 50, 50)])
    assert fit_region_models(df).isEmpty()
    assert {
        row.avg_estimated_watts for row in to_records(estimate_unmetered_power(df))
    } == {None}


@pytest.mark.parametrize("partitions", [3, 7, 11])
def test_constant_sensor_produces_no_model_regardless_of_partitioning(
    spark, partitions
):
    """Floating-point error when merging partition means can give a constant nonzero variance."""
    temps = {"IND-1": 50.3, "us-1": 61.7, "DE-1": 57.1, "edge-1": 0.1}
    rows = [
        make_reading(host, 0, temp, load)
        for host, temp in temps.items()
        for load in range(77)
    ]
    df = make_df(spark, rows).repartition(partitions, "cpu_load")
    assert host_baselines(df).collect() == fit_region_models(df).collect() == []


def test_drift_detection_controls_for_load(spark):
    def generate_readings(host, load_fn, drift):
        for hour in range(96):
            load = load_fn(hour / 24)
            yield make_reading(
                host, hour * SECONDS_PER_HOUR, 30 + load / 2 + drift * hour / 24, load
            )

    rows = [
        *generate_readings("busier", lambda day: 5 * day * day, 0),
        *generate_readings("dusty", lambda day: 50.3, 2),
    ]
    result_df = drifting_hosts(make_df(spark, rows).repartition(7, "timestamp"))
    assert collect_tuples(result_df.select("host_id", "drift_c_per_day")) == [
        ("dusty", pytest.approx(2))
    ]


@pytest.mark.parametrize("days_back", [9436, 20_393])
def test_drift_is_detected_despite_clock_reset(spark, days_back):
    rows = [
        make_reading("dusty", hour * SECONDS_PER_HOUR, 50 + hour / 8, 40)
        for hour in range(72)
    ]
    rows.append(make_reading("dusty", -24 * SECONDS_PER_HOUR * days_back, 55, 40))
    assert collect_tuples(drifting_hosts(make_df(spark, rows))) == [
        ("dusty", 73, 4, pytest.approx(3))
    ]


def test_detects_cooling_failure_when_most_of_rack_is_warm_below_alert_threshold(spark):
    warm_slots = {
        (host, step) for host in ("room-0", "room-1", "fan-0") for step in (50, 52)
    }
    rows = [
        make_reading(
            host,
            600 * step,
            30 + step % 7 + 15 * ((host, step) in warm_slots),
            step % 7,
        )
        for host in ("room-0", "room-1", "room-2", "fan-0", "fan-1", "fan-2")
        for step in range(100)
    ]
    [failure] = collect_tuples(cooling_failures(make_df(spark, rows)))
    assert failure[:4] == ("room", at(600 * 50), at(600 * 53), 2)
