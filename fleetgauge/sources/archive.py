"""The cold archive: JSON Lines files, in one folder per run."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.schema import ARCHIVE_LINE, READING
from fleetgauge.sources.folders import Folder, validate_folder_name
from fleetgauge.workspace import empty_dataframe

# JSON write options shared by all jobs: explicit nulls and ISO-8601 timestamps in UTC.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Gzip files are not splittable, so keep each small enough for one task to read.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}

# Folder name prefix for readings that the retention job moved out of the hot table.
RETENTION_RUN = "retention_run_"


def json_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("json").options(**JSON_OPTIONS)


def new_run_id() -> str:
    """Return the current UTC time, formatted for use in a run folder name."""
    return datetime.now(UTC).strftime("%Y-%m-%d_%H-%M-%S")


def batch_run_folder(run_id: str) -> str:
    return f"batch_run_{validate_folder_name(run_id)}"


def stream_run_folder(run_id: str) -> str:
    return f"stream_run_{validate_folder_name(run_id)}"


class Archive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def runs(self) -> list[str]:
        """List all run folders, sorted by run ID (the start time by default)."""
        return sorted(
            self.folder.glob("*_run_*"), key=lambda run: run.partition("_run_")[2]
        )

    def write_run(self, df: DataFrame, run: str, compressed: bool = False) -> None:
        """Archive a whole run. Idempotent: a completed run is skipped.

        If ``compressed`` is set, the files are gzipped. They are read back like any other run.
        """
        options = _GZIP_OPTIONS if compressed else {}
        self.folder.write_once(run, json_writer(df).options(**options))

    def write_batch(self, df: DataFrame, run: str, batch_id: int) -> None:
        """Archive one micro-batch of a streaming run. Idempotent: a completed batch is skipped."""
        (self.folder / run).write_once(f"batch_{batch_id:010d}", json_writer(df))

    def read(
        self, runs: Sequence[str] | None = None, schema: StructType = READING
    ) -> DataFrame:
        """Read runs written by this library. Defaults to all runs."""
        paths = [
            (self.folder / run).path for run in (self.runs() if runs is None else runs)
        ]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .json(paths)
        )

    def lines(self, runs: Sequence[str] | None = None) -> DataFrame:
        """Read raw text lines from any producer. ``line_id`` is unique and increases by run."""
        runs = list(self.runs() if runs is None else runs)
        if not runs:
            return empty_dataframe(self.spark, ARCHIVE_LINE)
        paths = [(self.folder / run).path for run in runs]
        lines_df = self.spark.read.text(paths, recursiveFileLookup=True)
        run_folder = F.substring_index(
            self.folder.relative(F.col("_metadata.file_path")), "/", 1
        )
        # monotonically_increasing_id() uses the lower 33 bits for the row number in a partition.
        ids_per_run = lines_df.rdd.getNumPartitions() << 33
        id_offset = (F.array_position(F.lit(runs), run_folder) - 1) * ids_per_run
        line_id = id_offset + F.monotonically_increasing_id()
        return lines_df.select(line_id, run_folder, "value").toDF(*ARCHIVE_LINE.names)
