import gzip
import json
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import epoch_to_timestamp
from fleetgauge.jobs import evolution, history
from fleetgauge.operators.new_sensors import unpivot_new_sensors
from fleetgauge.operators.normalize import normalize_feed
from fleetgauge.sources.archive import Archive
from fleetgauge.sources.changing_feeds import read_feed_with_extras
from fleetgauge.sources.dataset import deliveries
from fleetgauge.sources.feeds import GERMANY, INDIA, US, Feed, SensorField, read_feed
from fleetgauge.sources.hot_table import ParquetHotTable
from tests.faults import crash_after_write
from tests.feed_files import CSV_HEADER, FEED_READINGS, write_feed_files
from tests.rows import at, collect_multiset, make_df, make_reading, collect_tuples


@pytest.fixture
def folders(tmp_path):
    return write_feed_files(tmp_path / "in box")


@pytest.fixture
def feeds(spark, folders):
    return {
        feed: read_feed(spark, feed, str(folder)) for feed, folder in folders.items()
    }


@pytest.fixture
def hot_table(spark, tmp_path):
    return ParquetHotTable(spark, f"{tmp_path}/hot")


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, f"{tmp_path}/archive")


def test_writes_same_normalized_readings_to_both_sinks(
    feeds, archive, hot_table, tmp_path
):
    assert history.load_history(feeds, archive, hot_table) == len(FEED_READINGS)
    assert (
        collect_multiset(hot_table.readings())
        == collect_multiset(archive.read())
        == Counter(FEED_READINGS)
    )

    files = tmp_path.glob("archive/batch_run_20??-??-??_??-??-??/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {len(record) for record in records} == {6}
    assert {record["timestamp"] for record in records} == {
        "2025-11-01T00:00:00.000000Z",
        None,
    }


def test_archive_failure_aborts_load_and_retry_is_idempotent(feeds, archive, hot_table):
    with crash_after_write(1, unfinished=True):
        history.load_history(feeds, archive, hot_table, "one")
    assert hot_table.parts() == []

    history.load_history(feeds, archive, hot_table, "one")
    history.load_history(feeds, archive, hot_table, "one")
    history.load_history(feeds, archive, hot_table, "two")
    assert archive.runs() == ["batch_run_one", "batch_run_two"]
    assert (
        collect_multiset(hot_table.readings())
        == collect_multiset(archive.read())
        == Counter(FEED_READINGS * 2)
    )


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    header = "server_code,timestamp_ist,cpu_usage_percent,temp_celsius"
    (tmp_path / "swapped.csv").write_text(f"{header}\nIND-1,,10,80\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feed(spark, INDIA, str(tmp_path)).collect()


def test_read_feed_supports_glob_paths_and_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\nIND-1,2025-11-01 05:30:00,58,91\n")
    (tmp_path / "notes.txt").write_text("not part of the feed")
    feed_df = read_feed(spark, replace(INDIA, schema=None), f"{tmp_path}/*.csv")
    assert ("temp_celsius", "int") in feed_df.dtypes
    assert feed_df.first().source_file.endswith(f"{tmp_path}/a.csv")
    assert collect_tuples(normalize_feed(feed_df, INDIA)) == [
        make_reading("IND-1", 0, 58, 91)
    ]


def test_new_site_requires_only_feed_config(spark):
    sensors = {
        "power_watts": SensorField("kw", convert=lambda kilowatts: kilowatts * 1000),
        "voltage": SensorField("not_delivered_yet"),
    }
    feed = Feed("edge", "parquet", None, "box", "second", epoch_to_timestamp, sensors)
    feed_df = spark.createDataFrame(
        pa.table({"box": ["e"], "second": [1761955200], "kw": [0.5]})
    )
    assert collect_tuples(normalize_feed(feed_df, feed)) == [
        make_reading("e", watts=500)
    ]


@pytest.mark.parametrize(("write", "unfinished"), [(1, True), (2, False)])
def test_files_are_loaded_exactly_once(
    spark, folders, hot_table, tmp_path, write, unfinished
):
    manifest = history.file_manifest_table(spark, f"{tmp_path}/ledger")
    paths = {feed: str(folder) for feed, folder in folders.items()}

    with crash_after_write(write, unfinished):
        history.load_new_files(paths, hot_table, manifest)
    (folders[INDIA] / "later").mkdir()
    (folders[INDIA] / "later" / "b +%.csv").write_text(f"{CSV_HEADER}\nIND-9,,20,\n")
    history.load_new_files(paths, hot_table, manifest)
    history.load_new_files(paths, hot_table, manifest)

    assert collect_multiset(hot_table.readings()) == Counter(
        [*FEED_READINGS, make_reading("IND-9", None, 20)]
    )
    assert sorted(
        collect_tuples(manifest.read().select("feed", "source_file", "row_count"))
    ) == [
        ("germany", "a.parquet", 1),
        ("india", "a.csv", 4),
        ("india", "later/b +%.csv", 1),
        ("us", "a.json", 2),
    ]


def test_pending_files_are_loaded_in_bounded_batches(spark, hot_table, tmp_path):
    (tmp_path / "in").mkdir()
    for number in range(3):
        (tmp_path / "in" / f"{number}.csv").write_text(
            f"{CSV_HEADER}\nIND-9,,{number},\n"
        )
    manifest = history.file_manifest_table(spark, f"{tmp_path}/ledger")
    history.load_new_files(
        {INDIA: f"{tmp_path}/in"}, hot_table, manifest, bytes_per_batch=10
    )
    assert collect_multiset(hot_table.readings()) == Counter(
        make_reading("IND-9", None, n) for n in range(3)
    )
    assert len(hot_table.parts()) == 3


def test_extra_fields_evolve_schema_of_both_sinks(spark, folders, archive, hot_table):
    header = 'fan,note,cpu_usage_percent,server_code,"Inlet, °C"'
    (folders[INDIA] / "b [1].csv").write_text(
        f"{header}\n7,v2,5,IND-2,21.5\n7%,v2,,IND-3,\n"
    )
    (folders[US] / "b.json").write_text(
        '{"fan": 0.5, "quoted": "12", "instance_id": "us-2"}'
    )
    columns = {"aux": [3], "note": ["4"], "node_name": ["DE-2"]}
    pq.write_table(pa.table(columns), folders[GERMANY] / "b.parquet")
    feeds = {
        feed: read_feed_with_extras(spark, feed, str(path))
        for feed, path in folders.items()
    }

    result = evolution.load_history_with_new_sensors(feeds, archive, hot_table, "one")

    assert result == evolution.SchemaEvolutionResult(
        11, ["Inlet, °C", "aux", "fan"], ["note", "quoted"]
    )
    new_rows = [
        make_reading("IND-2", None, load=5),
        *(make_reading(h, None) for h in ("IND-3", "us-2", "DE-2")),
    ]
    assert collect_multiset(hot_table.readings()) == Counter(FEED_READINGS + new_rows)
    for sink_df in (
        hot_table.read_all_columns(),
        spark.read.json(f"{archive.folder.path}/*_one"),
    ):
        sensor_values_df = unpivot_new_sensors(sink_df).select(
            "host_id", "sensor_name", "sensor_value"
        )
        assert set(collect_tuples(sensor_values_df.dropna())) == {
            ("IND-2", "fan", 7),
            ("IND-2", "Inlet, °C", 21.5),
            ("us-2", "fan", 0.5),
            ("DE-2", "aux", 3),
        }


def test_evolved_run_is_compressed_and_readable_with_base_schema_runs(
    spark, folders, feeds, archive, hot_table, tmp_path
):
    history.load_history(feeds, archive, hot_table, "plain")
    records = "".join(f"{n},IND-{n}\n" for n in range(2000))
    (folders[INDIA] / "fans.csv").write_text(f"fan,server_code\n{records}")
    evolved_feeds = {
        feed: read_feed_with_extras(spark, feed, str(path))
        for feed, path in folders.items()
    }

    evolution.load_history_with_new_sensors(evolved_feeds, archive, hot_table, "wide")

    compressed_parts = [
        file.read_bytes() for file in tmp_path.glob("archive/batch_run_wide/part-*")
    ]
    lines = [
        line
        for (line,) in collect_tuples(
            archive.lines(["batch_run_wide"]).select("line_text")
        )
    ]
    assert 5 * sum(map(len, compressed_parts)) < sum(map(len, lines))
    assert Counter(
        gzip.decompress(b"".join(compressed_parts)).decode().splitlines()
    ) == Counter(lines)
    expected = Counter(
        2 * FEED_READINGS + [make_reading(f"IND-{n}", None) for n in range(2000)]
    )
    assert (
        collect_multiset(archive.read())
        == collect_multiset(hot_table.readings())
        == expected
    )


def test_reads_parquet_files_with_conflicting_column_types(spark, tmp_path):
    assert read_feed_with_extras(spark, GERMANY, str(tmp_path)).isEmpty()
    values_by_file = {
        "a": (3, 300),
        "b [1]": (0.5, 301.0),
        "c%20": ("off", "302"),
        "d": (4, 303),
    }
    for name, (fan, kelvin) in values_by_file.items():
        data = pa.table({"fan": [fan], "temp_kelvin": [kelvin]})
        pq.write_table(data, tmp_path / f"{name}.parquet")

    data = read_feed_with_extras(spark, GERMANY, str(tmp_path))

    assert sorted(
        collect_tuples(data.select("source_file", "temp_kelvin", "extras.fan"))
    ) == [
        ("a.parquet", 300, 3),
        ("b [1].parquet", 301, 0.5),
        ("c%20.parquet", 302, None),
        ("d.parquet", 303, 4),
    ]


def test_upsert_recovers_from_crash_and_is_idempotent(
    spark, feeds, hot_table, tmp_path
):
    unchanged_rows = [
        make_reading("us-1", 86_400, 1),
        make_reading("other", 0, 2),
        make_reading(None, 0, 3),
    ]
    existing_df = make_df(
        spark,
        [*unchanged_rows, make_reading("us-1", 0, 99), make_reading("us-1", 0, 98)],
    )
    hot_table.append(existing_df.withColumn("sensor_fan", F.lit(1.0)), "old")
    corrections = {feed: feeds[feed] for feed in (US, GERMANY)}

    with crash_after_write(2, unfinished=True):
        history.upsert_history(corrections, hot_table, f"{tmp_path}/aside")
    assert collect_multiset(hot_table.readings()) == collect_multiset(existing_df)

    for expected_counts in (
        {"updated": 1, "inserted": 1, "kept": 3},
        {"updated": 2, "kept": 3},
    ):
        merged_df = history.upsert_history(corrections, hot_table, f"{tmp_path}/aside")
        assert dict(merged_df.groupBy("action").count().collect()) == expected_counts
        assert collect_multiset(hot_table.readings()) == Counter(
            unchanged_rows + FEED_READINGS[-2:]
        )
    assert "load_id=old/reading_date=2025-11-02" in hot_table.parts()
    assert hot_table.read_all_columns().filter("sensor_fan = 1").count() == len(
        unchanged_rows
    )


def test_upsert_prefers_latest_file_and_quarantines_null_keys(
    spark, hot_table, tmp_path
):
    (tmp_path / "feed").mkdir()
    for name, kelvin in [("a", 350), ("b", 300)]:
        columns = dict(
            node_name=["DE-1", None],
            epoch_time=[1761955200] * 2,
            temp_kelvin=[kelvin] * 2,
        )
        pq.write_table(pa.table(columns), tmp_path / "feed" / f"{name}.parquet")
    feeds = {GERMANY: read_feed(spark, GERMANY, f"{tmp_path}/feed")}

    history.upsert_history(feeds, hot_table, f"{tmp_path}/aside", "merge")

    assert collect_tuples(hot_table.readings()) == [make_reading("DE-1", 0, 26.9)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside/merge").select(
        "source_file", "timestamp"
    )
    assert sorted(collect_tuples(quarantined_df)) == [
        ("a.parquet", at(0)),
        ("b.parquet", at(0)),
    ]


def test_accepted_and_rejected_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    feeds = deliveries(spark, awkward_dir)
    result = history.quarantine_history(feeds, f"{tmp_path}/out")

    output_df = result.accepted.union(result.rejected)
    for feed, input_df in feeds.items():
        feed_output_df = output_df.filter(F.col("feed") == feed.name).select(
            input_df.columns
        )
        assert (
            feed_output_df.count() == input_df.count()
            and input_df.exceptAll(feed_output_df).isEmpty()
        )
    totals = result.file_counts.select(
        F.sum("accepted_count"), F.sum("rejected_count")
    ).first()
    assert tuple(totals) == (result.accepted.count(), result.rejected.count())
