"""The hot table, which stores readings appended by both the history load and the live ingest."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from fleetgauge.operators.readings import with_reading_date
from fleetgauge.operators.snapshot import filter_since_nth_latest, window_candidates
from fleetgauge.schema import READING, READING_COLUMNS
from fleetgauge.sources.table import Check, ParquetTable, partition_of


class HotTable(Protocol):
    """Storage-independent hot table interface used by the load jobs and the dashboard."""

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append readings, creating the table if it does not exist."""

    def readings(self) -> DataFrame:
        """Return all readings, or an empty DataFrame if the table does not exist."""

    def newest(self, count: int) -> DataFrame:
        """Return a superset of the latest ``count`` readings, avoiding a full table scan."""


class ParquetHotTable(ParquetTable):
    """A hot table partitioned by UTC date. Appends are idempotent per load ID.

    Loads may include columns beyond the six reading columns. Those listed in ``extra_columns`` are
    read back, with nulls for loads that did not include them.
    """

    def __init__(self, spark: SparkSession, path: str, extra_columns: str = ""):
        extra_fields = StructType.fromDDL(extra_columns) if extra_columns else []
        schema = StructType(
            [*READING, *extra_fields, StructField("reading_date", DateType())]
        )
        super().__init__(spark, path, schema, partition="reading_date")

    def with_columns(self, extra_columns: str) -> "ParquetHotTable":
        return ParquetHotTable(self.spark, self.folder.path, extra_columns)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df if self.partition in df.columns else with_reading_date(df)

    def append(self, df: DataFrame, load_id: str, check: Check | None = None) -> None:
        super().append(self._dated(df), load_id, check)

    def replace(
        self,
        parts: Sequence[str],
        df: DataFrame,
        load_id: str,
        check: Check | None = None,
    ) -> None:
        """Replace ``parts`` with ``df``, compacted into a few timestamp-sorted files per date.

        The rebalance hint lets Spark split a large date partition across tasks.
        """
        rebalanced_df = self._dated(df).hint("rebalance", self.partition)
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition, "timestamp")
        super().replace(parts, sorted_df, load_id, check)

    def readings(self) -> DataFrame:
        return self.read().select(*READING_COLUMNS)

    def parts_before(self, cutoff: datetime) -> list[str]:
        """Return the parts whose date partition starts before ``cutoff``."""
        max_date = (cutoff.astimezone(UTC) - timedelta.resolution).date().isoformat()
        dated_parts = (part for part in self.parts() if partition_of(part))
        return [
            part
            for part in dated_parts
            if _date_sort_key(partition_of(part)) <= _date_sort_key(max_date)
        ]

    def newest(self, count: int) -> DataFrame:
        """Scan the latest date partitions, doubling their number until they hold enough rows."""
        parts = self.parts()
        dates = sorted(
            {partition_of(part) for part in parts} - {None}, key=_date_sort_key
        )
        num_dates = 1
        while num_dates < len(dates):
            latest_df = self.read(
                [part for part in parts if partition_of(part) in dates[-num_dates:]]
            )
            if (candidates_df := filter_since_nth_latest(latest_df, count)) is not None:
                return candidates_df.select(*READING_COLUMNS)
            num_dates *= 2
        return window_candidates(self.read(parts), count).select(*READING_COLUMNS)


def _date_sort_key(date: str) -> tuple[int, str]:
    """Return a sort key for ISO dates, including signed or five-digit years from faulty clocks."""
    return int(date[:-6]), date[-5:]
