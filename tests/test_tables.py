"""Tests for the Parquet and database hot tables and for intermediate result storage."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from fleetgauge.operators.snapshot import recent_window
from fleetgauge.session import session_default, session_settings
from fleetgauge.sources.database import DatabaseHotTable
from fleetgauge.sources.folders import SUCCESS_MARKER, Folder
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.sources.load_list import LOADS_PER_PAGE, Load, LoadLog
from fleetgauge.workspace import CHECKPOINT_DIR, materialize, shared_folder
from tests.faults import crash_after_write
from tests.rows import collect_multiset, make_df, make_reading

SECONDS_PER_DAY = 86_400
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
ROWS = [
    make_reading("", 0.000001, 0.1),
    make_reading(" padded ", SECONDS_PER_DAY, 1e-300, 5, 0, 1e300),
    make_reading("प्रयोग" * 60, 2 * SECONDS_PER_DAY),
    make_reading("a", 3 * SECONDS_PER_DAY),
    make_reading("a", 3 * SECONDS_PER_DAY),
    make_reading("b", 3 * SECONDS_PER_DAY),
    make_reading(None, None),
]


@pytest.fixture(scope="module")
def database_url(tmp_path_factory):
    return f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/db;create=true"


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetHotTable(spark, f"{tmp_path}/hot table")


@pytest.fixture
def database(spark, database_url, tmp_path):
    return DatabaseHotTable(spark, database_url, tmp_path.name, connections=3)


@pytest.fixture(params=["parquet", "database"])
def hot_table(request):
    return request.getfixturevalue(request.param)


def test_missing_table_reads_as_empty(hot_table):
    assert hot_table.readings().collect() == hot_table.newest(5).collect() == []


def test_appended_readings_round_trip(spark, hot_table):
    hot_table.append(make_df(spark, ROWS), "first")
    hot_table.append(make_df(spark, ROWS[:2]), "second")
    assert collect_multiset(hot_table.readings()) == Counter(ROWS + ROWS[:2])


def test_newest_prunes_old_rows_but_covers_recent_window(spark, hot_table):
    hot_table.append(make_df(spark, ROWS), "all")
    assert hot_table.newest(2).count() == 3
    for window_size in (2, 4, 7):
        expected = collect_multiset(recent_window(make_df(spark, ROWS), window_size))
        assert (
            collect_multiset(recent_window(hot_table.newest(window_size), window_size))
            == expected
        )


def test_database_stores_non_finite_values_as_null(spark, database):
    database.append(
        make_df(spark, [make_reading(temp=math.nan, load=math.inf)]), "broken"
    )
    assert collect_multiset(database.readings()) == Counter([make_reading()])


def test_jdbc_read_partitions_do_not_overlap_at_dst_fall_back(spark, database):
    rows = [make_reading(second=SECONDS_PER_DAY + 600 * step) for step in range(12, 42)]
    database.append(make_df(spark, rows), "night")
    assert collect_multiset(replace(database, connections=16).readings()) == Counter(
        rows
    )


def test_folder_with_unrecognized_files_is_not_read_as_empty_table(spark, parquet):
    make_df(spark, ROWS).write.parquet(parquet.folder.path)
    with pytest.raises(ValueError, match="not loads"):
        parquet.readings()


def test_unreachable_database_raises(spark, tmp_path):
    with pytest.raises(Exception, match="not found"):
        DatabaseHotTable(spark, f"jdbc:derby:{tmp_path}/absent").readings()


def test_repr_omits_credentials(spark):
    # The URL and password are dummy values.
    url = "jdbc:x://db?password=sesame"
    table = DatabaseHotTable(spark, url, properties={"password": "sesame"})
    assert "sesame" not in repr(table)


def test_append_is_atomic_and_idempotent(spark, parquet):
    with crash_after_write(1, unfinished=True):
        parquet.append(make_df(spark, ROWS), "load")
    assert parquet.readings().count() == 0
    parquet.append(make_df(spark, ROWS), "load")
    parquet.append(make_df(spark, ROWS), "load")
    assert collect_multiset(parquet.readings()) == Counter(ROWS)


@pytest.mark.parametrize("days", [7, 60])
def test_append_uses_concurrent_writers_and_loses_no_rows_beyond_writer_limit(
    spark, parquet, days
):
    original_write_once = Folder.write_once
    writer_limits = []

    def spy_write_once(*args):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_write_once(*args)

    rows = [
        make_reading(host, day * SECONDS_PER_DAY)
        for host in "ab"
        for day in range(days)
    ] + ROWS
    with patch.object(Folder, "write_once", spy_write_once):
        parquet.append(make_df(spark, rows).coalesce(1), "load")
    assert (
        min(writer_limits) > 31 and spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    )
    assert collect_multiset(parquet.readings()) == Counter(rows)


def test_session_default_lasts_until_last_context_exits_and_respects_user_setting(
    spark,
):
    first_context, second_context = (
        session_default(spark, MAX_FILE_WRITERS_KEY, "5") for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "5"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None

    with session_settings(spark, {MAX_FILE_WRITERS_KEY: "2"}):
        with session_default(spark, MAX_FILE_WRITERS_KEY, "5"):
            assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "2"
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "2"


def test_replace_is_atomic_and_deletes_no_files(spark, parquet):
    parquet.append(make_df(spark, ROWS), "old")
    original_files = set(Path(parquet.folder.path).rglob("*.parquet"))
    parts = parquet.parts({"2025-11-04", None})
    new_rows = [make_reading("c", 3 * SECONDS_PER_DAY)]

    with crash_after_write(1, unfinished=True):
        parquet.replace(parts, make_df(spark, new_rows), "new")
    assert collect_multiset(parquet.readings()) == Counter(ROWS)

    parquet.replace(parts, make_df(spark, new_rows), "new")
    assert collect_multiset(parquet.readings()) == Counter(ROWS[:3] + new_rows)
    assert parquet.superseded_parts() == parts
    assert all(file.exists() for file in original_files)


def test_parts_cannot_be_superseded_twice(spark, parquet):
    parquet.append(make_df(spark, ROWS), "old")
    parts = parquet.parts()
    parquet.replace(parts, parquet.read(parts), "first")
    with pytest.raises(RuntimeError, match="superseded"):
        parquet.replace(parts, parquet.read(parts), "second")
    assert collect_multiset(parquet.readings()) == Counter(ROWS)


def test_compacted_table_open_cost_is_independent_of_load_count(spark, tmp_path):
    def count_filesystem_calls_on_open(load_count: int) -> int:
        root = tmp_path / str(load_count)
        for load_index in range(load_count):
            page = root / "_loads" / str(load_index // LOADS_PER_PAGE)
            for file in (
                page / f"n{load_index}",
                root / f"load_id=n{load_index}" / SUCCESS_MARKER,
            ):
                file.parent.mkdir(parents=True, exist_ok=True)
                file.touch()
            (root / f"load_id=n{load_index}" / "reading_date=2025-11-01").mkdir()
        table = ParquetHotTable(spark, str(root))
        assert len(table.parts()) == load_count
        table.replace(table.parts(), make_df(spark, ROWS[:1]), "compacted")
        with patch.object(
            Folder, "_locate", autospec=True, side_effect=Folder._locate
        ) as locate_spy:
            assert len(ParquetHotTable(spark, str(root)).parts()) == 1
        return locate_spy.call_count

    assert count_filesystem_calls_on_open(20) == count_filesystem_calls_on_open(2000)


def test_load_log_finds_all_concurrent_loads_even_with_truncated_manifest(
    spark, tmp_path
):
    committed_loads = {}

    def open_load_log() -> LoadLog:
        return LoadLog(Folder(spark, str(tmp_path)), committed_loads.get)

    def commit_load(load_id: str) -> None:
        open_load_log().enter(load_id)
        committed_loads[load_id] = Load([load_id], [])

    open_load_log().enter("slow")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(commit_load, map(str, range(3 * LOADS_PER_PAGE))))
    committed_loads["slow"] = Load(["slow"], ["0"])
    assert open_load_log().current_parts() == sorted(committed_loads)[1:]
    (tmp_path / "manifest").write_text("[3, [")
    assert open_load_log().current_parts() == sorted(committed_loads)[1:]


@pytest.mark.parametrize("load_id", ["", "..", "a/b", "_hidden", "a*"])
def test_append_rejects_path_unsafe_load_id(spark, parquet, load_id):
    with pytest.raises(ValueError):
        parquet.append(make_df(spark, ROWS), load_id)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
