"""Compares tables as multisets of rows, exactly except for a floating-point tolerance."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from fleetgauge.plans.catalog import Query, get_reference_sql

TABLES = (
    "india_feed",
    "us_feed",
    "germany_feed",
    "live_lines",
    "server_metrics",
    "archive_lines",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    def normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
        return (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )

    def sort_key(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if not pa.types.is_floating(column.type):
            return column
        return pc.floor(pc.multiply(pc.add(column, 1 / 7), 1e5))

    table = pa.table(list(map(normalize_timestamps, table.columns)), table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    keys = pa.table({field.name: sort_key(table[field.name]) for field in sort_fields})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, equal_nan=True
            )
        else:
            matches = pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        matches = (
            matches & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        if not matches.all():
            first_mismatch = [int(np.argmin(matches))]
            raise AssertionError(
                f"{name}: {actual.take(first_mismatch).to_pylist()} is not {expected.take(first_mismatch).to_pylist()}"
            )


def assert_matches_sql(spark: SparkSession, query: Query, *data_dirs: str) -> list[int]:
    """Check a query against its reference SQL on all datasets in parallel; return the row counts."""

    def check_dataset(data_dir: str) -> int:
        expected = run_sql(get_reference_sql(query), data_dir)
        try:
            assert_tables_equal(query(spark, data_dir).toArrow(), expected)
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise
        return len(expected)

    with ThreadPoolExecutor(len(data_dirs)) as pool:
        return list(pool.map(check_dataset, data_dirs))
