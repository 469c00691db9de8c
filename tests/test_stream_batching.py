"""Check that streaming results are independent of batching, restarts and mid-batch crashes."""

import random
from collections import Counter
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from fleetgauge.jobs.serving import WINDOW, SnapshotStore
from fleetgauge.models.baselines import baseline_deviations, host_baselines
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.plans import dashboard, live
from fleetgauge.sources.dataset import stored_readings
from fleetgauge.sources.lines import stream_line_log
from fleetgauge.streaming import state
from fleetgauge.streaming.alerts import (
    AlertTransitions,
    OverheatAfterOverload,
    SustainedOverload,
)
from fleetgauge.streaming.ingest import (
    ingest_deduplicated,
    ingest_validated,
    quarantine_table,
)
from fleetgauge.streaming.rollups import (
    ChattyHosts,
    DailyRollup,
    HostStates,
    RegionKpis,
)
from fleetgauge.streaming.run import StreamRun
from fleetgauge.streaming.sessions import AlertSessions, MissedHeartbeats
from fleetgauge.streaming.snapshots import refresh_snapshots
from tests.awkward_data import generate_edge_case_rows
from tests.comparison import assert_tables_equal, run_sql
from tests.faults import crash_after_write
from tests.rows import (
    at,
    deliver,
    make_df,
    payload,
    make_reading,
    to_records,
    collect_tuples,
)

LINES = generate_edge_case_rows()["live_lines"]
SHUFFLED_LINES = random.Random(1).sample(LINES, len(LINES))


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes input lines and restarts the job from the same checkpoint."""

    def run_batch(start_query, lines):
        deliver(tmp_path / "inbox", lines)
        run = StreamRun(f"{tmp_path}/checkpoint", drain=True)
        start_query(stream_line_log(spark, f"{tmp_path}/inbox"), run).awaitTermination()

    return run_batch


@pytest.fixture
def rough_ride(feed):
    """Return a helper that ingests lines in three batches, crashing the second after the given write."""

    def run_with_crash(start_query, lines, fatal_write=1):
        for batch_index, batch in enumerate(
            [lines[:600], lines[600:1100], lines[1100:]]
        ):
            with crash_after_write(fatal_write) if batch_index == 1 else nullcontext():
                feed(start_query, batch)

    return run_with_crash


@pytest.mark.parametrize(
    ("table_type", "statement", "lines", "fatal_write"),
    [
        (RegionKpis, live.STREAM_REGION_KPIS_SQL, SHUFFLED_LINES, 2),
        (HostStates, live.STREAM_HOST_STATE_UPSERT_SQL, SHUFFLED_LINES, 1),
        (SustainedOverload, live.STREAM_SUSTAINED_OVERLOAD_SQL, SHUFFLED_LINES, 1),
        (AlertSessions, live.STREAM_ALERT_SESSIONS_SQL, SHUFFLED_LINES, 1),
        (AlertSessions, live.STREAM_ALERT_SESSIONS_SQL, LINES, 1),
        (MissedHeartbeats, live.STREAM_MISSED_HEARTBEATS_SQL, SHUFFLED_LINES, 1),
        (AlertTransitions, live.STREAM_ALERT_TRANSITIONS_SQL, LINES, 2),
        (AlertTransitions, live.STREAM_ALERT_TRANSITIONS_SQL, LINES, 3),
        (AlertTransitions, live.STREAM_ALERT_TRANSITIONS_SQL, SHUFFLED_LINES, 2),
        (OverheatAfterOverload, live.STREAM_OVERLOAD_THEN_OVERHEAT_SQL, LINES[::-1], 1),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_streaming_table_matches_batch_reference_sql(
    spark, awkward_dir, tmp_path, rough_ride, table_type, statement, lines, fatal_write
):
    def open_table():
        return table_type(spark, f"{tmp_path}/table")

    rough_ride(
        lambda lines_df, run: open_table().start(lines_df, run), lines, fatal_write
    )
    assert_tables_equal(open_table().read().toArrow(), run_sql(statement, awkward_dir))


@pytest.mark.parametrize(
    "table_type",
    [AlertSessions, MissedHeartbeats, HostStates]
    + [DailyRollup, AlertTransitions, OverheatAfterOverload],
)
def test_small_batch_does_not_rewrite_large_state(spark, tmp_path, feed, table_type):
    def make_line(line_no: int, second: int) -> tuple:
        return (
            line_no,
            at(0),
            payload(f"h-{line_no % 500}", second, temp_c=95, cpu_load=95),
        )

    table = table_type(spark, f"{tmp_path}/table")
    feed(table.start, [make_line(line_no, line_no // 500) for line_no in range(1000)])
    old_files = set(tmp_path.glob("table/**/*.parquet"))
    feed(table.start, [make_line(1000, 2), make_line(1001, -int(at(0).timestamp()))])
    new_files = set(tmp_path.glob("table/**/*.parquet")) - old_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 6


def test_tiered_compaction_merges_small_state_parts(spark, tmp_path, feed, monkeypatch):
    monkeypatch.setattr(state, "PARTS_PER_TIER", 2)
    host_states = HostStates(spark, f"{tmp_path}/table")
    for n in range(5):
        with crash_after_write(2, unfinished=True) if n == 1 else nullcontext():
            feed(host_states.start, [(n, at(0), payload("a", -n, temp_c=n))])
    assert len(host_states.states.table.parts()) == 2
    assert collect_tuples(host_states.read()) == [
        ("a", at(0), 0, None, None, None, "normal", 5)
    ]


def test_out_of_order_line_revises_host_alert_transitions(spark, tmp_path, feed):
    transitions = AlertTransitions(spark, f"{tmp_path}/table")
    recovery_payload = payload("a", 2, temp_c=50, cpu_load=50)
    overheat_payload = payload("b", 1, temp_c=95)
    feed(
        transitions.start, [(2, at(0), recovery_payload), (4, at(0), overheat_payload)]
    )
    feed(
        transitions.start,
        [(1, at(0), payload("a", 1, temp_c=95)), (3, at(0), payload("b", 9))],
    )
    actual = collect_tuples(
        transitions.read().select("line_no", "host_id", "new_status")
    )
    assert sorted(actual) == [(1, "a", "critical"), (2, "a", "normal")]


def test_rollup_counts_history_and_each_batch_once(
    spark, awkward_dir, tmp_path, rough_ride
):
    rollup = DailyRollup(spark, f"{tmp_path}/table")
    rollup.seed(stored_readings(spark, awkward_dir))
    rough_ride(rollup.start, SHUFFLED_LINES)
    rollup.seed(stored_readings(spark, awkward_dir))
    assert_tables_equal(
        rollup.read().toArrow(), run_sql(live.STREAM_ROLLUP_MERGE_SQL, awkward_dir)
    )
    assert "load_id=history/reading_date=2025-10-31" in rollup.table.parts()


def test_snapshot_window_matches_batch_reference_sql(
    spark, awkward_dir, tmp_path, rough_ride
):
    store = SnapshotStore(spark, f"{tmp_path}/out")
    history_df = stored_readings(spark, awkward_dir)
    rough_ride(
        lambda lines_df, run: refresh_snapshots(lines_df, history_df, store, run),
        SHUFFLED_LINES,
        4,
    )
    expected = run_sql(dashboard.LIVE_SNAPSHOT_REFRESH_SQL, awkward_dir)
    assert_tables_equal(store.read(store.latest(), WINDOW).toArrow(), expected)
    assert len(store.folder.complete_children()) == 4


def test_alert_transitions_match_reference_state_machine(spark, tmp_path, rough_ride):
    rng = random.Random(3)
    sensor_values = [None, 85, 85, 88, 91]
    lines = []
    expected = []
    latest_second_by_host = {}
    critical_hosts = set()
    for step in range(1500):
        line_no, host = step - 2**63, rng.choice("abc")
        second = 600 * (step // 2 + rng.randint(-3, 1))
        temp = rng.choice(sensor_values)
        load = rng.choice(sensor_values)
        lines.append(
            (line_no, at(0), payload(host, second, temp_c=temp, cpu_load=load))
        )
        if host in latest_second_by_host and second <= latest_second_by_host[host]:
            continue
        latest_second_by_host[host] = second
        if temp == load == 85 if host in critical_hosts else 91 in (temp, load):
            critical_hosts ^= {host}
            status = "critical" if host in critical_hosts else "normal"
            expected.append((line_no, host, at(second), status, temp, load))

    transitions = AlertTransitions(spark, f"{tmp_path}/table")
    rough_ride(transitions.start, lines)
    assert sorted(collect_tuples(transitions.read())) == expected


def test_late_lines_go_to_side_output_verbatim(spark, tmp_path, feed):
    kpis = RegionKpis(spark, f"{tmp_path}/table")
    late_line = (2, at(600.001), payload())
    feed(kpis.start, [(1, at(600), payload()), late_line])
    assert collect_tuples(kpis.late_lines.read()) == [late_line]
    assert kpis.read().first().record_count == 1


def test_heartbeat_gap_is_reported_while_still_open(spark, tmp_path, feed):
    heartbeats = MissedHeartbeats(spark, f"{tmp_path}/table")
    feed(heartbeats.start, [(1, at(0), payload("a")), (2, at(700), "PING")])
    assert collect_tuples(heartbeats.read()) == [("a", at(0), None, 700)]
    feed(heartbeats.start, [(3, at(900), payload("a"))])
    assert collect_tuples(heartbeats.read()) == [("a", at(0), at(900), 900)]


def test_late_line_merges_two_sessions_across_midnight(spark, tmp_path, feed):
    sessions = AlertSessions(spark, f"{tmp_path}/table")
    feed(sessions.start, [(n, at(0), payload("a", n, temp_c=95)) for n in (-600, 600)])
    assert sessions.read().count() == 2
    feed(sessions.start, [(601, at(0), payload("a", 0, cpu_load=99))])
    assert collect_tuples(sessions.read()) == [("a", at(-600), at(600), 3, 95, 99)]


def test_late_line_can_retract_sustained_overload(spark, tmp_path, feed):
    overloads = SustainedOverload(spark, f"{tmp_path}/table")
    feed(overloads.start, [(n, at(0), payload(cpu_load=91)) for n in range(5)])
    assert overloads.read().count() == 3
    feed(overloads.start, [(5, at(9999), payload(cpu_load=85))])
    assert overloads.read().count() == 0


def test_late_overload_matches_overheat_in_next_hour(spark, tmp_path, feed):
    matches = OverheatAfterOverload(spark, f"{tmp_path}/table")
    feed(matches.start, [(1, at(0), payload("a", 3700, temp_c=95))])
    feed(matches.start, [(2, at(0), payload("a", 3100, cpu_load=99))])
    assert collect_tuples(matches.read()) == [(1, "a", at(3700), 95, 1, at(3100), 99)]


def test_baselines_stay_frozen_across_restarts(spark, tmp_path, feed):
    def make_query_starter(history):
        def start_query(lines_df, run):
            baselines_df = run.freeze("hosts", host_baselines(make_df(spark, history)))
            alerts_df = baseline_deviations(decode_live_lines(lines_df), baselines_df)
            return run.append_to(alerts_df, f"{tmp_path}/alerts")

        return start_query

    feed(
        make_query_starter([make_reading(temp=49), make_reading(temp=51)] * 15),
        [(1, at(0), payload(temp_c=80))],
    )
    feed(
        make_query_starter([make_reading(temp=79), make_reading(temp=81)] * 15),
        [(2, at(0), payload(temp_c=80))],
    )
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").select(
        "line_no", "baseline_mean"
    )
    assert sorted(collect_tuples(alerts_df)) == [(1, 50), (2, 50)]


def test_heavy_hitter_hosts_are_detected_with_bounded_state(
    spark, tmp_path, rough_ride
):
    hosts = ["us-clone"] * 400 + ["us-five"] * 100 + ["us-almost-four"] * 79
    hosts += [f"us-{n}" for n in range(2000 - len(hosts))]
    random.Random(2).shuffle(hosts)
    heavy_hitters = ChattyHosts(spark, f"{tmp_path}/table")

    rough_ride(
        heavy_hitters.start,
        [(n, at(0), payload(host)) for n, host in enumerate(hosts + ["DE-1"])],
    )

    rows_by_host = {row.host_id: row for row in to_records(heavy_hitters.read())}
    assert {host: row.region_lines for host, row in rows_by_host.items()} == {
        "us-clone": 2000,
        "us-five": 2000,
        "DE-1": 1,
    }
    exact_counts = Counter(hosts + ["DE-1"])
    assert all(
        0 <= exact_counts[host] - row.estimated_lines <= 10
        for host, row in rows_by_host.items()
    )
    assert heavy_hitters.table.read().count() <= heavy_hitters.counters + 3
