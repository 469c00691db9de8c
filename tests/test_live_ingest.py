"""Tests for live ingestion (the speed layer). Malformed lines and sink outages are simulated."""

import logging
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.operators.new_sensors import unpivot_new_sensors
from fleetgauge.schema import NUMBERED_READING
from fleetgauge.sources.archive import Archive
from fleetgauge.sources.database import DatabaseHotTable
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.sources.lines import stream_line_log, stream_socket, stream_text_files
from fleetgauge.streaming.ingest import LiveIngest, archive_raw_lines, read_raw_lines
from fleetgauge.streaming.run import StreamRun
from tests.faults import crash_after_write
from tests.rows import (
    at,
    collect_multiset,
    deliver,
    payload,
    make_reading,
    collect_tuples,
)

FIRST_BATCH = [
    (1, at(0), payload(temp_c=50)),
    (2, at(1), payload(temp_c=50)),
    (4, at(2), ""),
]
SECOND_BATCH = [
    (7, at(3600.5), '{"host_id": "cut'),
    (9, at(3601), payload("DE-1", 5, power_watts=0)),
]
FIRST_BATCH_READINGS = [
    make_reading(temp=50),
    make_reading(temp=50),
    make_reading(None, None),
]
ALL_READINGS = Counter(
    [*FIRST_BATCH_READINGS, make_reading(None, None), make_reading("DE-1", 5, watts=0)]
)


class IngestHarness:
    """Test harness with an input directory, both sinks and a checkpoint. Each ``drain`` restarts the job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.hot_table = ParquetHotTable(spark, f"{base_dir}/hot")
        self.archive = Archive(spark, f"{base_dir}/archive")
        self.run = StreamRun(f"{base_dir}/checkpoint", drain=True)

    def receive(self, *batches):
        for lines in batches:
            deliver(self.inbox, lines)
        return stream_line_log(self.spark, str(self.inbox), files_per_batch=1)

    def drain(self, *batches, **ingest_options):
        ingest = LiveIngest(self.hot_table, self.archive, self.run, **ingest_options)
        ingest.start(self.receive(*batches)).awaitTermination()
        return ingest

    def outage(self, sink):
        patch_targets = {
            "hot": (self.hot_table, "append"),
            "archive": (self.archive, "write_batch"),
        }
        return patch.object(*patch_targets[sink], side_effect=ConnectionError("down"))

    def contents(self):
        return {
            "hot": collect_multiset(self.hot_table.readings()),
            "archive": collect_multiset(self.archive.read()),
        }


@pytest.fixture
def site(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_each_batch_is_written_to_both_sinks_and_logged(site, caplog):
    with caplog.at_level(logging.INFO, "fleetgauge"):
        site.drain(FIRST_BATCH, run_id="night")
    site.drain(SECOND_BATCH)
    assert site.contents() == {"hot": ALL_READINGS, "archive": ALL_READINGS}
    assert site.archive.runs() == ["stream_run_night"]
    assert "batch 0: 3 readings to archive" in caplog.messages


def test_empty_batch_writes_nothing(site):
    site.drain([])
    assert site.archive.runs() == site.hot_table.parts() == []


@pytest.mark.parametrize(("write", "unfinished"), [(1, True), (2, True), (2, False)])
def test_restart_after_crash_ingests_each_line_exactly_once(site, write, unfinished):
    with crash_after_write(write, unfinished):
        site.drain(FIRST_BATCH)
    site.drain(SECOND_BATCH)
    site.drain()

    assert site.contents() == {"hot": ALL_READINGS, "archive": ALL_READINGS}
    assert len(site.archive.runs()) == 1
    line_numbers_df = site.archive.read(schema=NUMBERED_READING).select("line_no")
    assert sorted(collect_tuples(line_numbers_df)) == [(1,), (2,), (4,), (7,), (9,)]


def test_new_sensor_evolves_both_sink_schemas_across_crash(spark, site):
    new_sensor_batch = [
        (7, at(5), payload(fan=3, note="x")),
        (8, at(6), payload(line_no=0.5, fan=None)),
    ]
    with crash_after_write(3):
        site.drain(FIRST_BATCH, new_sensor_batch, new_sensors=True)
    site.drain([(9, at(7), payload())], new_sensors=True)

    archived_df = spark.read.json(site.archive.folder.path, recursiveFileLookup=True)
    expected = [
        (7, "fan", 3),
        (8, "line_no", 0.5),
        *((n, None, None) for n in (1, 2, 4, 9)),
    ]
    for sink_df in (site.hot_table.read_all_columns(), archived_df):
        sensor_values_df = unpivot_new_sensors(sink_df).select(
            "line_no", "sensor_name", "sensor_value"
        )
        assert collect_multiset(sensor_values_df) == Counter(expected)


def test_sink_failure_stops_stream_by_default_after_writing_other_sink(site):
    with site.outage("hot"), pytest.raises(StreamingQueryException, match="down"):
        site.drain(FIRST_BATCH)
    assert site.contents() == {"hot": {}, "archive": Counter(FIRST_BATCH_READINGS)}


@pytest.mark.parametrize(("failing", "other"), [("hot", "archive"), ("archive", "hot")])
def test_sink_is_backfilled_after_outage(site, failing, other):
    with site.outage(failing):
        site.drain(FIRST_BATCH[:1], FIRST_BATCH[1:], keep_running=True)
    assert site.contents() == {failing: {}, other: Counter(FIRST_BATCH_READINGS)}

    ingest = site.drain(SECOND_BATCH, keep_running=True)

    assert site.contents() == {failing: ALL_READINGS, other: ALL_READINGS}
    failures = sorted(collect_tuples(ingest.backlog.failures()))
    assert failures == [
        (failing, batch_id, "ConnectionError: down") for batch_id in (0, 1)
    ]


def test_database_backfill_writes_each_missed_batch_once(spark, site, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db"
    site.hot_table = DatabaseHotTable(spark, url)
    site.drain(FIRST_BATCH, SECOND_BATCH, keep_running=True)

    site.hot_table = DatabaseHotTable(spark, f"{url};create=true")
    site.drain().catch_up()
    site.drain().catch_up()

    assert site.contents() == {"hot": ALL_READINGS, "archive": ALL_READINGS}


def test_run_id_is_bound_to_one_checkpoint(site, tmp_path):
    site.drain(FIRST_BATCH, run_id="night")
    with pytest.raises(ValueError):
        LiveIngest(site.hot_table, site.archive, site.run, "day")
    with pytest.raises(FileExistsError):
        LiveIngest(
            site.hot_table, site.archive, StreamRun(f"{tmp_path}/other"), "night"
        )


def test_new_checkpoint_appends_to_existing_hot_table(spark, site, tmp_path):
    site.drain(FIRST_BATCH, run_id="one")
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "lines.txt").write_text(
        "".join(f"{text}\n" for *_, text in SECOND_BATCH)
    )

    run = StreamRun(f"{tmp_path}/other", drain=True)
    lines_df = stream_text_files(spark, f"{tmp_path}/text")
    LiveIngest(site.hot_table, site.archive, run, "two").start(
        lines_df
    ).awaitTermination()

    assert site.contents() == {"hot": ALL_READINGS, "archive": ALL_READINGS}


def test_socket_source_schema_matches_text_source(spark, tmp_path):
    # Defining the stream does not open a connection, so the dummy address is never used.
    socket_df = stream_socket(spark, "agents.invalid", 1)
    assert (
        socket_df.isStreaming
        and socket_df.dtypes == stream_text_files(spark, str(tmp_path)).dtypes
    )


def test_raw_line_archive_is_partitioned_by_run_and_arrival_hour(site, tmp_path):
    for lines in (FIRST_BATCH, SECOND_BATCH, []):
        archive_raw_lines(
            site.receive(lines), site.archive, site.run
        ).awaitTermination()

    archived_df = read_raw_lines(site.archive, *site.archive.runs())
    assert (
        sorted(collect_tuples(archived_df.select("line_no", "received_at", "payload")))
        == FIRST_BATCH + SECOND_BATCH
    )
    hour_partitions = tmp_path.glob("archive/stream_run_*/arrival_date=2025-11-01/*")
    assert sorted(folder.name for folder in hour_partitions) == [
        "arrival_hour=0",
        "arrival_hour=1",
    ]
