"""Helpers to build small test tables and collect their rows as Python values with UTC timestamps."""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_data import COLUMNS

BASE_TIMESTAMP = datetime(2025, 11, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def make_reading(
    host="us-a-1", second=0, temp=None, load=None, voltage=None, watts=None
) -> tuple:
    return host, None if second is None else at(second), temp, load, voltage, watts


def payload(host="us-a-1", second=0, **sensors) -> str:
    return json.dumps({"host_id": host, "timestamp": f"{at(second):%F %T}", **sensors})


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "server_metrics"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def to_records(data: DataFrame | pa.Table) -> list[SimpleNamespace]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def read_stored_metrics(data_dir: str) -> list[SimpleNamespace]:
    return to_records(pq.read_table(Path(data_dir, "server_metrics.parquet")))


def group_by_key(
    rows: Iterable, key: Callable, value: Callable = lambda row: row
) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return dict(groups)


def deliver(log_dir: Path, lines: Iterable[tuple]) -> None:
    """Append the lines to a line log as a new Parquet file."""
    log_dir.mkdir(exist_ok=True)
    file_name = f"{len(list(log_dir.iterdir())):04d}.parquet"
    pq.write_table(make_arrow_table("live_lines", lines), log_dir / file_name)
