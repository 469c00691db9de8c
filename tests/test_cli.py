"""End-to-end tests that run the CLI commands in the order an operator would."""

from collections import Counter
from unittest.mock import call, patch

import pytest

from fleetgauge import cli
from fleetgauge.jobs.serving import SnapshotStore
from fleetgauge.sources.archive import Archive
from fleetgauge.sources.hot_table import ParquetHotTable
from tests.feed_files import CSV_HEADER, FEED_READINGS, write_feed_files
from tests.rows import (
    at,
    collect_multiset,
    deliver,
    payload,
    make_reading,
    collect_tuples,
)

FEED_ARGS = (
    "--feed india=@/feeds/india --feed us=@/feeds/us --feed germany=@/feeds/germany"
)
TEXT_SOURCE_ARGS = "--text @/lines --checkpoint @/checkpoint --drain"
LIVE_READING = make_reading("DE-2", 60, 95)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the command's stdout."""
    write_feed_files(tmp_path / "feeds")
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "first.txt").write_text(payload("DE-2", 60, temp_c=95))

    def run_command(command: str) -> str:
        with patch.object(cli, "build_session", return_value=spark):
            cli.main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def readings_in(spark, tmp_path):
    return lambda table_name: collect_multiset(
        ParquetHotTable(spark, f"{tmp_path}/{table_name}").readings()
    )


def test_pipeline_runs_resumes_and_supports_maintenance_commands(
    spark, run, readings_in, tmp_path
):
    all_readings = Counter([*FEED_READINGS, LIVE_READING])
    for _ in range(2):
        report = run(
            f"run {FEED_ARGS} {TEXT_SOURCE_ARGS} --table @/hot --archive @/cold --run-id one"
        )
        assert "Germany HPC" in report
        assert readings_in("hot") == all_readings
    assert Archive(spark, f"{tmp_path}/cold").runs() == [
        "batch_run_one",
        "stream_run_one",
    ]

    assert "load_id=batch_run_one/reading_date=2025-11-01" in run(
        "compact --table @/hot"
    )
    assert "false" not in run("audit-archive --archive @/cold --table @/hot")

    run("expire --table @/hot --archive @/expired --before 2025-11-01T00:01")
    assert readings_in("hot").total() == 4
    assert "false" in run("audit-archive --archive @/cold --table @/hot")

    run("restore --archive @/cold --table @/hot")
    assert readings_in("hot") == all_readings
    run(
        "replay --archive @/cold --table @/fresh --set-aside @/corrupt --runs stream_run_one"
    )
    assert readings_in("fresh") == Counter([LIVE_READING])
    run("compact-archive --archive @/cold --output @/compact")
    assert spark.read.json(f"{tmp_path}/compact").count() == len(all_readings) - 1


def test_batch_streaming_and_serving_layers_work_over_jdbc(run, tmp_path):
    (tmp_path / "db.properties").write_text("# made up for this test\ncreate = true\n")
    table_args = "--table jdbc:derby:@/db --jdbc-properties @/db.properties"
    snapshot_command = f"snapshot {table_args} --output @/panels"

    assert "no_data" in run(snapshot_command)
    run(f"load-history {FEED_ARGS} {table_args} --archive @/cold")
    assert "normal" in run(f"{snapshot_command} --max-load 95")
    run(f"ingest {TEXT_SOURCE_ARGS} {table_args} --archive @/cold")
    assert "95.0 °C" in run(f"{snapshot_command} --window-size 1")


def test_history_validation_incremental_load_and_upsert(run, readings_in):
    assert "a.csv" in run(f"validate-history {FEED_ARGS} --output @/checked")
    run(f"load-new-files {FEED_ARGS} --table @/hot --ledger @/ledger")
    assert readings_in("hot") == Counter(FEED_READINGS)
    run(f"upsert-history {FEED_ARGS} --table @/hot --set-aside @/keyless")
    assert readings_in("hot") == Counter(set(FEED_READINGS))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_field_loads_as_one_row(run, readings_in, tmp_path, line_end):
    lines = [CSV_HEADER, '"IND-a\nb",2025-11-01 05:30:00,50,60', ""]
    (tmp_path / "feeds" / "india" / "a.csv").write_bytes(line_end.join(lines).encode())
    run("load-history --feed india=@/feeds/india --table @/hot --archive @/cold")
    assert readings_in("hot") == {make_reading("IND-a\nb", 0, 50, 60): 1}


def test_sensor_schema_evolution_and_run_rollback(spark, run, readings_in, tmp_path):
    sink_args = "--table @/hot --archive @/cold --new-sensors --run-id one"
    (tmp_path / "lines" / "first.txt").write_text(payload("DE-2", 60, temp_c=95, fan=4))
    run(f"load-history {FEED_ARGS} {sink_args} --one-line-records")
    run(f"ingest {TEXT_SOURCE_ARGS} {sink_args}")
    run("undo-run batch_run_one --archive @/cold --table @/hot")
    assert readings_in("hot") == {LIVE_READING: 1}
    assert (
        ParquetHotTable(spark, f"{tmp_path}/hot").read_all_columns().first().sensor_fan
        == 4
    )


def test_watch_publishes_after_each_batch(spark, run, tmp_path):
    run(f"watch {TEXT_SOURCE_ARGS} --table @/hot --output @/panels")
    store = SnapshotStore(spark, f"{tmp_path}/panels")
    statuses = [
        collect_tuples(store.read(name, "status"))
        for name in store.folder.complete_children()
    ]
    assert statuses == [[("no_data", 0)], [("critical", 1)]]


def test_snapshots_repeat_until_interrupted(run):
    with patch.object(
        cli.commands, "sleep", side_effect=[None, InterruptedError]
    ) as mock_sleep:
        with pytest.raises(InterruptedError):
            run("snapshot --table @/hot --output @/panels --every 0.5")
    assert mock_sleep.call_args_list == [call(0.5)] * 2


def test_ingest_converts_host_time_zone_to_utc(run, readings_in):
    run(
        f"ingest {TEXT_SOURCE_ARGS} --table @/hot --archive @/cold --clock-zone Europe/Berlin"
    )
    assert readings_in("hot") == Counter([make_reading("DE-2", 60 - 3600, 95)])


def test_lines_can_be_validated_deduplicated_or_archived_raw(
    spark, run, readings_in, tmp_path
):
    (tmp_path / "lines" / "second.txt").write_text(
        f"{payload('DE-2', 60, temp_c=95)}\nPING"
    )
    run(
        f"ingest-validated {TEXT_SOURCE_ARGS} --checkpoint @/one --table @/valid --quarantine @/rejected"
    )
    run(f"ingest-distinct {TEXT_SOURCE_ARGS} --checkpoint @/two --table @/distinct")
    run(
        f"archive-raw {TEXT_SOURCE_ARGS} --checkpoint @/three --output @/raw --run-id all"
    )
    assert (readings_in("valid"), readings_in("distinct")) == (
        {LIVE_READING: 2},
        {LIVE_READING: 1},
    )
    assert spark.read.json(f"{tmp_path}/raw/stream_run_all").count() == 3


def test_dedup_rollup_and_report_on_loaded_table(spark, run, readings_in, tmp_path):
    run(f"load-history {FEED_ARGS} --table @/hot --archive @/cold")
    run("dedup --table @/hot --output @/clean --set-aside @/keyless")
    run("rollup --table @/clean --output @/hourly")
    assert (
        readings_in("clean").total()
        == spark.read.parquet(f"{tmp_path}/hourly").count()
        == 3
    )
    assert "IND-1" in run("report alerts --table @/clean")


def test_track_maintains_live_table(run, tmp_path):
    deliver(tmp_path / "log", [(1, at(0), payload(temp_c=95))])
    command = "track host-states --line-log @/log --checkpoint @/checkpoint --drain --output @/states"
    assert "critical" in run(command)


def test_query_prints_or_writes_results(spark, run, awkward_dir, tmp_path):
    assert "US Cloud" in run(f"query recent_region_health --data {awkward_dir}")
    run(f"query recent_live_feed --data {awkward_dir} --output @/feed")
    assert spark.read.parquet(f"{tmp_path}/feed").count() == 15


@pytest.mark.parametrize(
    "line",
    [
        "load-history --feed mars=@/x --table @/hot --archive @/cold",
        "ingest --socket nowhere --checkpoint @/c --table @/hot --archive @/cold",
        "query unknown --data @",
    ],
)
def test_rejects_invalid_arguments_before_using_spark(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
