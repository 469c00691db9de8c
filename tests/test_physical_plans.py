"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from fleetgauge.plans.catalog import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_history_normalization_avoids_shuffle(plan_of):
    assert "Exchange" not in plan_of("union_feeds")


def test_recent_window_uses_top_n_with_timestamp_pushdown(plan_of):
    plan = plan_of("recent_region_health")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "GreaterThanOrEqual(timestamp," in re.search("PushedFilters: .*", plan)[0]


def test_anomaly_history_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("anomaly_history")
    assert "GreaterThan(temp_c,90.0)" in re.search("PushedFilters: .*", plan)[0]
    assert "voltage" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize("name", ["archive_hot_reconcile", "payload_schema_drift"])
def test_json_is_parsed_once_regardless_of_downstream_filters(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "co_overheating_hosts",
        "fleet_power_estimate",
        "host_capacity_percentiles",
        "host_daily_energy",
        "host_latest_state",
        "overheat_lead_up",
        "recent_temperature_histogram",
        "resample_temperature",
        "smoothed_temperature_trend",
        "snapshot_playback",
        "temperature_spikes",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(name))


def test_reconciliation_rebalances_partitions_before_partial_count(plan_of):
    before_rebalance, rebalance, after_rebalance = plan_of(
        "archive_hot_reconcile"
    ).partition("REBALANCE_PARTITIONS_BY_COL")
    assert (
        rebalance
        and "partial_count" in after_rebalance
        and "partial_count" not in before_rebalance
    )


def test_host_pairing_does_not_rescan_readings(plan_of):
    assert "server_metrics" not in plan_of("co_overheating_hosts")


def test_top_hosts_are_limited_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("worst_hosts_by_day"))
