"""Persistent retry queue for batches that could not be written to a sink."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.sources.folders import Folder
from fleetgauge.workspace import empty_dataframe

BatchWriter = Callable[[DataFrame, int], None]

_FAILURE_SCHEMA = "sink string, batch_id bigint, error string"


class Backlog:
    def __init__(self, folder: Folder):
        self._rows = folder / "rows"
        self._failures = folder / "failures"
        self._delivered = folder / "delivered"

    def add(self, sink: str, batch_id: int, batch: DataFrame, error: Exception) -> None:
        entry = f"{sink}.{batch_id}"
        failure = {
            "sink": sink,
            "batch_id": batch_id,
            "error": f"{type(error).__name__}: {error}",
        }
        self._failures.write_note(entry, json.dumps(failure))
        self._rows.write_once(entry, batch.write.format("parquet"))

    def holds(self, sink: str, batch_id: int) -> bool:
        return (self._rows / f"{sink}.{batch_id}").is_complete()

    def waiting(self, sink: str) -> list[int]:
        """Return the IDs of the sink's pending batches, oldest first."""
        pending = set(self._rows.complete_children()) - set(self._delivered.glob("*"))
        parsed = (entry.rpartition(".") for entry in pending)
        return sorted(
            int(batch_id) for entry_sink, _, batch_id in parsed if entry_sink == sink
        )

    def deliver(self, sink: str, write_batch: BatchWriter) -> None:
        """Replay pending batches through ``write_batch``, marking each as delivered on success."""
        for batch_id in self.waiting(sink):
            entry = f"{sink}.{batch_id}"
            write_batch(
                self._rows.spark.read.parquet((self._rows / entry).path), batch_id
            )
            self._delivered.write_note(entry)

    def failures(self) -> DataFrame:
        """Return the sink, batch ID and error of every failed write."""
        spark = self._failures.spark
        if not self._failures.exists():
            return empty_dataframe(spark, _FAILURE_SCHEMA)
        return spark.read.schema(_FAILURE_SCHEMA).json(self._failures.path)
