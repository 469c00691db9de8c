"""Test helpers for building and checking small synthetic document tables."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "arc",
    "cell",
    "order",
    "rank",
    "size",
    "run",
    "spans",
    "lines",
    "counts",
)
CONFLICTING_COLUMNS += (
    "identity",
    "vertex",
    "block",
    "score",
    "host",
    "paths",
    "key",
    "capture",
    "a.b c",
)

_SYLLABLES = (
    "ba be da de fa fe ga ge ha ke ku la lu na ne nu pa ra re va ve vu za zu".split()
)


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic pseudo-word text in eight-word sentences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + "." * (n % 8 == 7 or n == num_words - 1) for n, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\v\f"),
    (1004, "one"),
    (1005, "Ünï çödé 😀 ÉCOLE\u00a0school \ufeff\x00 end."),
    (-(2**62), prose(1, 30)),
    (2**62, prose(2, 30)),
    (None, prose(3, 30)),
    (1006, prose(4, 30)),
    (1006, prose(4, 30)),
    (1007, prose(5, 30_000)),
    (1008, "x" * 100_000),
]


def make_arrow_table(rows: Iterable[tuple], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame coalesced to two partitions.

    Also adds ``CONFLICTING_COLUMNS``, each set to its own name.
    """
    docs_df = spark.createDataFrame(
        make_arrow_table(rows, doc_id=pa.int64(), text=pa.string())
    )
    return with_conflicting_columns(docs_df.coalesce(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting that ``CONFLICTING_COLUMNS`` are unchanged if present."""
    rows = df.toArrow().to_pylist()
    if CONFLICTING_COLUMNS[-1] in df.columns:
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row[name] for name in columns) for row in collect_and_check(df)
    )


def write_folder(output_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(
    statement: str, data_dir: str, *table_names: str, **arrow_tables: pa.Table
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in arrow_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))
