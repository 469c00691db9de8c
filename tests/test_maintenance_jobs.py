import json
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import evolution, maintenance, recovery, rollback
from fleetgauge.jobs.checks import RowCountMismatch
from fleetgauge.operators import merging
from fleetgauge.operators.new_sensors import profile_sensors
from fleetgauge.session import session_settings
from fleetgauge.sources.archive import Archive
from fleetgauge.sources.hot_table import ParquetHotTable
from tests.faults import crash_after_write
from tests.rows import (
    at,
    collect_multiset,
    make_df,
    payload,
    make_reading,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400
EXPIRED_READINGS = [
    make_reading("a", -SECONDS_PER_DAY, 1),
    make_reading("a", -SECONDS_PER_DAY, 1),
    make_reading("b", 99, 2),
]
RETAINED_READINGS = [
    make_reading("a", 100, 3),
    make_reading("a", SECONDS_PER_DAY, 4),
    make_reading("a", None, 5),
]
CUTOFF = at(100)


@pytest.fixture
def hot_table(spark, tmp_path):
    table = ParquetHotTable(spark, f"{tmp_path}/hot")
    table.append(make_df(spark, EXPIRED_READINGS + RETAINED_READINGS), "start")
    return table


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, f"{tmp_path}/archive")


def archive_lines(spark, **payloads_by_run):
    lines = (
        (run, text) for run, payloads in payloads_by_run.items() for text in payloads
    )
    return make_df(
        spark, [(line_id, *line) for line_id, line in enumerate(lines)], "archive_lines"
    )


def make_archive_payload(host, second, temp):
    return json.dumps(
        {"host_id": host, "timestamp": at(second).isoformat(), "temp_c": temp}
    )


def test_retention_archives_readings_before_cutoff_and_is_idempotent(
    hot_table, archive, tmp_path
):
    assert maintenance.expire_readings(hot_table, archive, CUTOFF) == len(
        EXPIRED_READINGS
    )
    assert maintenance.expire_readings(hot_table, archive, CUTOFF) == 0
    assert (
        collect_multiset(archive.read()),
        collect_multiset(hot_table.readings()),
    ) == (Counter(EXPIRED_READINGS), Counter(RETAINED_READINGS))
    date_partitions = sorted(
        folder.name for folder in tmp_path.glob("archive/*/reading_date=*")
    )
    assert date_partitions == ["reading_date=2025-10-31", "reading_date=2025-11-01"]


@pytest.mark.parametrize(("write", "unfinished"), [(1, True), (1, False), (2, True)])
def test_retention_recovers_from_crash_without_loss_or_duplicates(
    spark, hot_table, archive, write, unfinished
):
    with crash_after_write(write, unfinished):
        maintenance.expire_readings(hot_table, archive, CUTOFF)
    late_readings = [make_reading("late", -SECONDS_PER_DAY)]
    hot_table.append(make_df(spark, late_readings), "late")

    maintenance.expire_readings(hot_table, archive, CUTOFF)

    assert (
        collect_multiset(archive.read()),
        collect_multiset(hot_table.readings()),
    ) == (Counter(EXPIRED_READINGS + late_readings), Counter(RETAINED_READINGS))


def test_retention_removes_nothing_on_archive_row_count_mismatch(
    spark, hot_table, archive
):
    with patch.object(
        archive, "read", return_value=make_df(spark, EXPIRED_READINGS[1:])
    ):
        with pytest.raises(RowCountMismatch):
            maintenance.expire_readings(hot_table, archive, CUTOFF)
    assert collect_multiset(hot_table.readings()) == Counter(
        EXPIRED_READINGS + RETAINED_READINGS
    )


def test_deduplication_is_idempotent(spark, hot_table, tmp_path):
    paths = f"{tmp_path}/clean", f"{tmp_path}/aside"
    first_pass_df = maintenance.write_deduplicated(hot_table.readings(), *paths).drop(
        "copies", "variants"
    )
    assert (
        collect_tuples(spark.read.parquet(paths[1]).drop("load_id"))
        == RETAINED_READINGS[-1:]
    )
    second_pass_df = maintenance.write_deduplicated(first_pass_df, *paths).drop(
        "copies", "variants"
    )
    assert (
        collect_multiset(first_pass_df)
        == collect_multiset(second_pass_df)
        == Counter(EXPIRED_READINGS[1:] + RETAINED_READINGS[:-1])
    )


def test_deduplication_publishes_nothing_on_row_count_mismatch(
    spark, hot_table, tmp_path
):
    truncated_df = merging.deduplicate(hot_table.readings()).limit(1)
    with patch.object(maintenance, "deduplicate", return_value=truncated_df):
        with pytest.raises(RowCountMismatch):
            maintenance.write_deduplicated(
                hot_table.readings(), f"{tmp_path}/hot", f"{tmp_path}/x"
            )
    assert collect_multiset(hot_table.readings()) == Counter(
        EXPIRED_READINGS + RETAINED_READINGS
    )


def test_rewrite_produces_one_sorted_file_per_small_date_partition(spark, tmp_path):
    readings_df = make_df(
        spark, [make_reading(f"h-{n % 7}", 997 * n, n) for n in range(250)]
    )
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_coalesce_conf):
        maintenance.write_deduplicated(
            readings_df, f"{tmp_path}/clean", f"{tmp_path}/aside"
        )
    files = list(tmp_path.glob("clean/*/*/*.parquet"))
    timestamps_per_file = [
        pq.ParquetFile(file).read()["timestamp"].to_pylist() for file in files
    ]
    assert len(files) == 3 and all(
        timestamps == sorted(timestamps) for timestamps in timestamps_per_file
    )


def test_compaction_rewrites_only_partitions_with_multiple_loads(spark, hot_table):
    hot_table.append(make_df(spark, EXPIRED_READINGS[:1]), "more")
    assert maintenance.compact_hot_table(hot_table) == 2
    assert maintenance.compact_hot_table(hot_table) == 0
    assert collect_multiset(hot_table.readings()) == Counter(
        EXPIRED_READINGS + RETAINED_READINGS + EXPIRED_READINGS[:1]
    )


def test_rollup_refresh_overwrites_only_affected_date_partitions(spark, tmp_path):
    initial_readings = [
        make_reading("a", 0, 10),
        make_reading("b", 0, 20),
        make_reading("a", SECONDS_PER_DAY, 30),
    ]
    maintenance.refresh_hourly_rollup(make_df(spark, initial_readings), str(tmp_path))
    rollup_df = maintenance.refresh_hourly_rollup(
        make_df(spark, [make_reading("a", 0, 11)]), str(tmp_path)
    )
    actual = collect_tuples(rollup_df.select("host_id", "hour_start", "avg_temp_c"))
    assert sorted(actual) == [("a", at(0), 11), ("a", at(SECONDS_PER_DAY), 30)]


def test_new_sensors_become_columns_that_are_null_in_older_rows(spark, hot_table):
    def append_payloads(load_id, *payloads):
        lines_df = make_df(spark, [(0, at(0), text) for text in payloads], "live_lines")
        return evolution.append_with_new_sensors(lines_df, hot_table, load_id)

    assert append_payloads(
        "one", payload(fan=5, note="x", Big=1), payload(fan="off")
    ) == ["fan"]
    assert append_payloads("two", payload(reading_date=1.5)) == ["reading_date"]
    actual = collect_multiset(
        evolution.read_evolved_readings(hot_table).select("fan", "reading_date")
    )
    assert actual == {
        (5, None): 1,
        (None, 1.5): 1,
        (None, None): len(EXPIRED_READINGS + RETAINED_READINGS) + 1,
    }


def test_line_with_thousands_of_new_sensors_is_loaded_and_profiled(spark, hot_table):
    wide_payload = payload(**{f"s{n}": n for n in range(6000)})
    lines_df = make_df(spark, [(0, at(0), wide_payload)], "live_lines")
    evolution.append_with_new_sensors(lines_df, hot_table, "wide")
    profile = collect_tuples(
        profile_sensors(hot_table.read_all_columns()).filter("is_new")
    )
    assert set(profile) == {
        (f"s{n}", True, 1, len(EXPIRED_READINGS + RETAINED_READINGS), n, n, n)
        for n in range(6000)
    }


def test_line_ids_are_unique_across_separately_replayed_runs(spark, archive, tmp_path):
    table = recovery.replay_table(spark, f"{tmp_path}/table")
    corrupt_table = recovery.corrupt_line_table(spark, f"{tmp_path}/corrupt")
    for run in ("batch_run_1", "batch_run_2"):
        archive.write_run(make_df(spark, EXPIRED_READINGS), run)
        recovery.replay_archive(archive.lines([run]), table, corrupt_table)
    assert list(collect_multiset(table.read().select("line_id")).values()) == [
        1
    ] * 2 * len(EXPIRED_READINGS)


def test_restore_skips_expired_readings(spark, hot_table, archive):
    archive.write_run(
        make_df(spark, EXPIRED_READINGS + RETAINED_READINGS), "batch_run_1"
    )
    maintenance.expire_readings(hot_table, archive, CUTOFF)
    assert recovery.restore_missing(archive.lines(), hot_table).isEmpty()
    assert collect_multiset(hot_table.readings()) == Counter(RETAINED_READINGS)


def test_rollback_is_idempotent_and_not_reverted_by_restore(spark, hot_table):
    hot_table.append(
        make_df(spark, EXPIRED_READINGS).withColumn("sensor_fan", F.lit(7.0)), "more"
    )
    payloads = (
        [make_archive_payload("a", -SECONDS_PER_DAY, 1)] * 3
        + [make_archive_payload("a", 100, 3)] * 2
        + ["{}", ""]
    )
    lines_df = archive_lines(spark, bad=[*payloads, '{"host_id": "a", "temp_c": 5}'])
    assert rollback.roll_back_run(lines_df, "no such/run", hot_table).isEmpty()
    with crash_after_write(1, unfinished=True):
        rollback.roll_back_run(lines_df, "bad", hot_table)

    assert set(collect_tuples(rollback.roll_back_run(lines_df, "bad", hot_table))) == {
        (*EXPIRED_READINGS[0], 3, 3, 1),
        (*RETAINED_READINGS[0], 2, 1, 0),
        (*RETAINED_READINGS[2], 1, 1, 0),
        (*make_reading(None, None), 1, 0, 0),
    }
    assert (
        rollback.roll_back_run(lines_df, "bad", hot_table)
        .filter("removed_copies > 0")
        .isEmpty()
    )
    assert recovery.restore_missing(lines_df, hot_table).isEmpty()
    assert collect_multiset(hot_table.readings()) == Counter(
        [
            EXPIRED_READINGS[0],
            EXPIRED_READINGS[2],
            EXPIRED_READINGS[2],
            RETAINED_READINGS[1],
        ]
    )
    assert (
        hot_table.read_all_columns().filter("host_id = 'b' AND sensor_fan = 7").count()
        == 1
    )


def test_archive_replay_is_idempotent(spark, tmp_path):
    # The truncated JSON lines are synthetic test data.
    lines_df = archive_lines(
        spark,
        one=[make_archive_payload("a", 0, 1), "", '{"host_id":"a'],
        two=["{}", "[1"],
    )
    table = recovery.replay_table(spark, f"{tmp_path}/table")
    corrupt_table = recovery.corrupt_line_table(spark, f"{tmp_path}/corrupt")

    recovery.replay_archive(lines_df, table, corrupt_table, runs=["one"])
    assert collect_tuples(table.readings()) == [make_reading("a", 0, 1)]
    recovery.replay_archive(lines_df, table, corrupt_table)

    assert collect_multiset(table.readings()) == Counter(
        [make_reading("a", 0, 1), make_reading(None, None)]
    )
    assert sorted(collect_tuples(corrupt_table.read())) == [
        (2, "one", '{"host_id":"a'),
        (4, "two", "[1"),
    ]


def test_restore_appends_missing_copies_once(spark, hot_table):
    lines_df = archive_lines(
        spark,
        run=[make_archive_payload("a", -SECONDS_PER_DAY, 1)] * 7
        + ["{}", make_archive_payload("a", 100, 3)],
    )
    with patch.object(merging, "_COPIES_PER_BUNDLE", 2):
        restored_df = recovery.restore_missing(lines_df, hot_table)

    assert collect_multiset(restored_df) == Counter(
        [(*EXPIRED_READINGS[0], 5), (*make_reading(None, None), 1)]
    )
    assert collect_multiset(hot_table.readings()) == Counter(
        EXPIRED_READINGS
        + RETAINED_READINGS
        + [EXPIRED_READINGS[0]] * 5
        + [make_reading(None, None)]
    )
    assert recovery.restore_missing(lines_df, hot_table).isEmpty()


def test_compacted_archive_has_one_file_per_small_date_partition(
    spark, archive, tmp_path
):
    archive.write_batch(make_df(spark, EXPIRED_READINGS), "stream_run_1", 0)
    archive.write_run(
        make_df(spark, EXPIRED_READINGS + RETAINED_READINGS), "batch_run_2"
    )
    original_contents = {file: file.read_bytes() for file in tmp_path.rglob("*.json")}

    compacted_df = recovery.compact_archive(archive.lines(), f"{tmp_path}/compact")

    assert (
        Counter(file.parent.name for file in tmp_path.glob("compact/*/*.json")).total()
        == 4
    )
    copies_by_first_run = dict(
        compacted_df.groupBy("first_run_folder").agg(F.sum("copies")).collect()
    )
    assert copies_by_first_run == {
        "stream_run_1": 2 * len(EXPIRED_READINGS),
        "batch_run_2": len(RETAINED_READINGS),
    }
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
