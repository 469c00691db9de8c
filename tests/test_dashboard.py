import random
from pathlib import Path

import pytest

from fleetgauge.jobs.serving import WINDOW, SnapshotStore, publish_snapshot
from fleetgauge.operators import snapshot
from fleetgauge.operators.playback import hourly_playback
from fleetgauge.plans.dashboard import monitoring_snapshot
from fleetgauge.sources.hot_table import ParquetHotTable
from tests.faults import crash_after_write
from tests.rows import at, make_df, make_reading, to_records, collect_tuples

PANELS = {"status", "headline", "anomalies", "cpu_trend", "volume", "histogram", "feed"}


@pytest.mark.parametrize("partitions", [1, 5])
def test_tie_breaking_at_cutoff_is_independent_of_partitioning(spark, partitions):
    expected = [
        make_reading("z", 9),
        make_reading("a", 5, 1.0),
        make_reading("a", 5, 1.0),
        make_reading("a", 5),
    ]
    rows = [
        make_reading("a", None),
        make_reading(None, 5),
        make_reading("b", 5, 0.0),
        *reversed(expected),
    ]
    window_df = snapshot.recent_window(make_df(spark, rows).repartition(partitions), 4)
    assert (
        collect_tuples(window_df.orderBy("row_rank").drop("row_rank", "region"))
        == expected
    )


def test_alert_status_ignores_anomalies_outside_window(spark):
    window_df = snapshot.recent_window(
        make_df(spark, [make_reading(temp=99), make_reading(second=1, temp=50)]), 1
    )
    assert collect_tuples(snapshot.alert_status(window_df)) == [("normal", 0)]


def test_deltas_use_latest_reading_even_when_value_is_null(spark):
    window_df = snapshot.recent_window(
        make_df(spark, [make_reading(temp=40, load=10), make_reading("a", 1, 61)])
    )
    [kpis] = to_records(snapshot.headline_kpis(window_df))
    assert (kpis.temp_delta, kpis.temp_delta_label) == (10.5, "10.5")
    assert (kpis.cpu_delta, kpis.cpu_delta_label) == (None, None)
    labels = kpis.temp_label, kpis.cpu_label, kpis.power_label
    assert labels == ("50.5 °C", "10.0%", "0.0 kW")


@pytest.mark.parametrize(
    ("temperatures", "bins"),
    [
        ([50.5, 50.5], [(50, 51)]),
        ([12.2, 32.2], [(12, 13), (32, 33)]),
        ([0.3, 2.3], [(0.3, 0.4), (2.3, 2.4)]),
        ([-127, 255], [(-140, -120), (240, 260)]),
        ([0, 100.1], [(0, 10), (100, 110)]),
        ([0, 2e21], [(0, 1e20), (2e21, 2.1e21)]),
        ([None], []),
    ],
)
def test_histogram_edges_are_exact_decimals(spark, temperatures, bins):
    window_df = snapshot.recent_window(
        make_df(spark, [make_reading(temp=temp) for temp in temperatures])
    )
    histogram_df = snapshot.temperature_histogram(window_df)
    assert sorted(collect_tuples(histogram_df.select("bin_start", "bin_end"))) == bins


@pytest.mark.parametrize("size", [1, 7, 60])
def test_playback_matches_window_recomputed_for_each_hour(spark, size):
    rng = random.Random(size)
    seconds = [rng.choice([0, 3599, 3600, 7230]) for _ in range(150)]
    seconds += [rng.randrange(200_000) for _ in range(100)]
    rows = [
        make_reading(rng.choice("abc"), second, rng.choice([40, 60, 95]))
        for second in seconds
    ]
    sorted_rows = sorted(rows, key=lambda row: (at(0) - row[1], row[0], row[2]))

    hours = to_records(hourly_playback(make_df(spark, rows), size))
    assert {hour.as_of for hour in hours} == {
        at(second // 3600 * 3600 + 3600) for second in seconds
    }
    for hour in hours:
        window_rows = [row for row in sorted_rows if row[1] < hour.as_of][:size]
        assert (hour.record_count, hour.oldest_timestamp) == (
            len(window_rows),
            window_rows[-1][1],
        )
        assert hour.avg_temp_c == pytest.approx(
            sum(row[2] for row in window_rows) / len(window_rows)
        )


def test_snapshot_contains_all_panels_for_same_window(spark, tmp_path):
    table = ParquetHotTable(spark, f"{tmp_path}/hot")
    rows = [make_reading("DE-1", second, 70.0 + second, 5) for second in range(30)]
    table.append(make_df(spark, rows), "a")
    store = SnapshotStore(
        spark, f"{tmp_path}/out", snapshot.SnapshotSettings(window_size=20)
    )

    snapshot_name = publish_snapshot(table, store)

    assert store.latest() == snapshot_name
    assert {
        path.name for path in Path(tmp_path, "out", snapshot_name).glob("[a-z]*")
    } == PANELS | {WINDOW}
    assert collect_tuples(store.read(snapshot_name, "status")) == [("critical", 9)]
    assert collect_tuples(store.read(snapshot_name, "volume")) == [
        ("Germany HPC", 1, 20)
    ]
    assert [
        row.row_rank for row in to_records(store.read(snapshot_name, "feed"))
    ] == list(range(1, 16))
    charts = ("anomalies", "cpu_trend", "histogram")
    row_counts = {panel: store.read(snapshot_name, panel).count() for panel in charts}
    assert row_counts == {"anomalies": 9, "cpu_trend": 20, "histogram": 20}


def test_latest_ignores_partially_written_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with crash_after_write(3):
        store.publish(make_df(spark, [make_reading()]), "first")
    assert store.latest() is None


def test_missing_table_reports_no_data_but_corrupt_table_raises(spark, tmp_path):
    assert monitoring_snapshot(spark, str(tmp_path)).first().status == "no_data"
    (tmp_path / "server_metrics.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        monitoring_snapshot(spark, str(tmp_path))
