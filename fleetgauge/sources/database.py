"""A hot table backed by a SQL database, accessed over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, time_bucket_index
from fleetgauge.operators.readings import with_finite_sensors
from fleetgauge.schema import READING, READING_COLUMNS
from fleetgauge.workspace import empty_dataframe

# The SQLSTATE codes for "no such table" in PostgreSQL, ODBC-style databases and Derby.
_MISSING_TABLE_SQL_STATES = {"42P01", "42S02", "42X05"}

_TIMESTAMP_COLUMN = '"timestamp"'


def _is_missing_table_error(error: Py4JJavaError | CapturedException) -> bool:
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and cause.getSQLState() in _MISSING_TABLE_SQL_STATES
        ):
            return True
        cause = cause.getCause()
    return False


@dataclass(frozen=True)
class DatabaseHotTable:
    """A JDBC hot table. ``properties`` holds the credentials and any other JDBC options.

    Appends are plain inserts, so retrying a failed load or task may write duplicates.
    If the database stores timestamps without a time zone, the JVMs must run in UTC.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "server_metrics"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_request: int = 10_000

    def _options(self, **more: object) -> dict[str, object]:
        batch_sizes = {
            "batchsize": self.rows_per_request,
            "fetchsize": self.rows_per_request,
        }
        return {"url": self.url, **batch_sizes, **self.properties, **more}

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options(**options)).load()

    def exists(self) -> bool:
        """Return whether the table exists. Errors other than a missing table are re-raised."""
        try:
            self._load(dbtable=self.table)
        except (Py4JJavaError, CapturedException) as error:
            if _is_missing_table_error(error):
                return False
            raise
        return True

    def append(self, df: DataFrame, load_id: str) -> None:
        options = self._options(dbtable=self.table, numPartitions=self.connections)
        readings_df = with_finite_sensors(df.select(*READING_COLUMNS))
        readings_df.write.format("jdbc").options(**options).mode("append").save()

    def readings(self) -> DataFrame:
        """Read in parallel by timestamp range. Null timestamps go in the first partition."""
        if not self.exists():
            return empty_dataframe(self.spark, READING)
        bounds = self._cuts()
        if not bounds:
            return self._load(dbtable=self.table).to(READING)
        predicates = [
            f"{_TIMESTAMP_COLUMN} < '{bounds[0]}' OR {_TIMESTAMP_COLUMN} IS NULL",
            *(
                f"{_TIMESTAMP_COLUMN} >= '{start}' AND {_TIMESTAMP_COLUMN} < '{end}'"
                for start, end in pairwise(bounds)
            ),
            f"{_TIMESTAMP_COLUMN} >= '{bounds[-1]}'",
        ]
        reader = self.spark.read.options(**self._options())
        return reader.jdbc(self.url, self.table, predicates=predicates).to(READING)

    def _cuts(self) -> list[str]:
        """Return hour-aligned partition boundaries that split the timestamp range evenly.

        Spark formats its own boundaries in the session time zone, so they overlap when DST ends.
        Timestamps before 2000 are ignored: a clock reset to 1970 would leave most partitions empty.
        """
        range_df = self._load(
            query=f"SELECT MIN({_TIMESTAMP_COLUMN}) AS first_at, MAX({_TIMESTAMP_COLUMN}) AS last_at "
            f"FROM {self.table} WHERE {_TIMESTAMP_COLUMN} >= '2000-01-01 00:00:00'"
        )
        min_hour, max_hour = range_df.select(
            *(time_bucket_index(name, HOUR) for name in range_df.columns)
        ).first()
        if min_hour == max_hour:
            return []
        hours = {
            min_hour + (max_hour - min_hour) * n // self.connections
            for n in range(1, self.connections)
        }
        bounds = (datetime.fromtimestamp(hour * HOUR, UTC) for hour in sorted(hours))
        return [f"{bound:%Y-%m-%d %H:%M:%S}" for bound in bounds]

    def newest(self, count: int) -> DataFrame:
        """Fetch readings from the ``count``-th latest timestamp on, as computed by the database."""
        if not self.exists():
            return self.readings()
        cutoff_df = self._load(
            query=f"SELECT {_TIMESTAMP_COLUMN} FROM {self.table} WHERE {_TIMESTAMP_COLUMN} IS NOT NULL "
            f"ORDER BY {_TIMESTAMP_COLUMN} DESC OFFSET {count - 1:d} ROWS FETCH FIRST 1 ROWS ONLY"
        )
        cutoff = cutoff_df.select(F.unix_micros("timestamp")).first()
        if cutoff is None:
            return self.readings()
        is_recent = F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff[0]))
        return self._load(dbtable=self.table).filter(is_recent).to(READING)
