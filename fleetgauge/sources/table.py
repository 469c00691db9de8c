"""A Parquet table that supports appends and updates without deleting any files."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetgauge.session import session_default
from fleetgauge.sources.folders import Folder, validate_folder_name
from fleetgauge.sources.load_list import Load, LoadLog
from fleetgauge.workspace import cached, empty_dataframe

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default a task sorts all of its rows by partition before writing. With concurrent writers it
# streams them to one file per partition, and only sorts the rest once it hits the writer limit.
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Each open file buffers every column, so wider schemas are allowed fewer concurrent writers.
_MAX_OPEN_COLUMNS = 384

# Validates the rows written by a load, and raises to prevent the commit.
Check = Callable[[DataFrame], None]


def new_load_id(job_name: str) -> str:
    """Generate a unique load ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}_{job_name}_{uuid.uuid4().hex[:6]}"


def partition_of(part: str) -> str | None:
    """Parse the partition value from a part's path."""
    value = part.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


class ParquetTable:
    """A table where each write is a *load*, stored under ``load_id=<id>/<partition>=<value>/``.

    Loads are atomic and idempotent: a load commits once Spark marks it successful, and rewriting
    the same ID is a no-op. Readers never see partial writes, and retries add no duplicates.

    A load may supersede *parts* (leaf folders) of earlier loads. These leave the table when it
    commits, but stay on disk until their owner deletes them. Appends can run concurrently with any
    other operation; only one job at a time may supersede parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition
        self._notes = self.folder / "_superseded"
        self.loads = LoadLog(self.folder / "_loads", self._finished_load)

    def has_load(self, load_id: str) -> bool:
        return (self.folder / f"load_id={load_id}").is_complete()

    def parts(self, partitions: Collection[str | None] | None = None) -> list[str]:
        """List the table's current parts, optionally filtered by partition value."""
        current = self.loads.current_parts()
        if not self.loads.folder.exists():
            self._refuse_other_files()
        return [
            part
            for part in current
            if partitions is None or partition_of(part) in partitions
        ]

    def superseded_parts(self) -> list[str]:
        """List the superseded parts still on disk, which their owner may delete."""
        loads = filter(None, map(self._finished_load, self._notes.glob("*")))
        superseded = (part for load in loads for part in load.supersedes)
        return sorted(part for part in superseded if (self.folder / part).exists())

    def _refuse_other_files(self) -> None:
        if self.folder.glob("[^_.]*") and not self.loads.folder.exists():
            raise ValueError(
                f"{self.folder.path} holds files that are not loads of a table."
            )

    def _finished_load(self, load_id: str) -> Load | None:
        if not self.has_load(load_id):
            return None
        load_dir = f"load_id={load_id}"
        parts = (
            self.folder.glob(f"{load_dir}/{self.partition}=*")
            if self.partition
            else [load_dir]
        )
        has_note = (self._notes / load_id).exists()
        return Load(
            parts, json.loads(self._notes.read_note(load_id)) if has_note else []
        )

    def parts_touched_by(self, df: DataFrame) -> list[str]:
        """List the parts whose partition value appears in ``df``."""
        parts = self.parts()
        if not (parts and self.partition):
            return parts
        values_df = df.select(F.col(self.partition).cast("string").alias("value"))
        existing_values = ", ".join({f"'{partition_of(part)}'" for part in parts})
        matched_df = values_df.filter(
            f"value IS NULL OR value IN ({existing_values})"
        ).distinct()
        affected_partitions = {value for (value,) in matched_df.collect()}
        return [part for part in parts if partition_of(part) in affected_partitions]

    def read(
        self, parts: Sequence[str] | None = None, with_load_id: bool = False
    ) -> DataFrame:
        """Read the table or the given parts. A table that does not exist yet reads as empty."""
        parts = self.parts() if parts is None else parts
        load_id_fields = [StructField("load_id", StringType())] if with_load_id else []
        schema = StructType([*self.schema, *load_id_fields])
        if not parts:
            return empty_dataframe(self.spark, schema)
        return self._scan(self.spark.read.schema(schema), parts).select(schema.names)

    def read_all_columns(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but merge schemas to include columns added by any load."""
        parts = self.parts() if parts is None else parts
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        merged = self._scan(self.spark.read.option("mergeSchema", True), parts).schema
        known = {*self.schema.names, "load_id"}
        schema = StructType(
            [*self.schema, *(field for field in merged if field.name not in known)]
        )
        return self._scan(self.spark.read.schema(schema), parts).select(schema.names)

    def _scan(self, reader: DataFrameReader, parts: Sequence[str]) -> DataFrame:
        paths = [(self.folder / part).path for part in parts]
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def append(self, df: DataFrame, load_id: str, check: Check | None = None) -> None:
        if self.has_load(validate_folder_name(load_id)):
            return
        if not self.loads.folder.exists():
            self._refuse_other_files()
        self.loads.enter(load_id)
        name = f"load_id={load_id}"
        writer = df.write.format("parquet")
        if self.partition:
            writer = writer.partitionBy(self.partition)
        max_writers = _MAX_OPEN_COLUMNS // len(df.columns)
        with session_default(df.sparkSession, MAX_FILE_WRITERS_KEY, str(max_writers)):
            self.folder.write_once(
                name, writer, check and (lambda: check(self.read([name])))
            )

    def replace(
        self,
        parts: Sequence[str],
        df: DataFrame,
        load_id: str,
        check: Check | None = None,
    ) -> None:
        """Atomically replace ``parts`` with ``df``."""
        if self.has_load(validate_folder_name(load_id)):
            return
        if stale_parts := set(parts) - set(self.parts()):
            raise RuntimeError(
                f"Another job has superseded {sorted(stale_parts)} in the meantime."
            )
        self._notes.write_note(load_id, json.dumps(list(parts)))
        self.append(df, load_id, check)
        self.loads.close_page()

    def merge(
        self,
        changes: DataFrame,
        load_id: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``combine(existing rows, changes)``."""
        if self.has_load(load_id):
            return
        with cached(changes):
            parts = self.parts_touched_by(changes)
            self.replace(parts, combine(self.read(parts), changes), load_id)
