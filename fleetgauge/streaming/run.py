"""Checkpoint and trigger configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.session import session_settings
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.table import new_load_id
from fleetgauge.workspace import cached

BatchHandler = Callable[[DataFrame, str], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRun:
    """Settings for a streaming run. Starting a job with the same ``checkpoint`` resumes the run.

    With ``drain``, the job processes all available data and then stops. ``state_partitions``
    defaults to the session's shuffle partitions and is fixed on first start.
    """

    checkpoint: str
    interval_seconds: float = 1.0
    drain: bool = False
    state_partitions: int | None = None

    def folder(self, spark: SparkSession) -> Folder:
        """Return the checkpoint subfolder for the job's own state."""
        return Folder(spark, self.checkpoint) / "job"

    def recall(
        self, spark: SparkSession, name: str, initializer: Callable[[], str]
    ) -> str:
        """Return a value persisted across restarts, initializing it on first start."""
        folder = self.folder(spark)
        if (folder / name).exists() and (value := folder.read_note(name)):
            return value
        value = initializer()
        folder.write_note(name, value)
        return value

    def freeze(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` on first start to avoid recomputing it for every batch."""
        spark = df.sparkSession
        self.folder(spark).write_once(name, df.write.format("parquet"))
        return spark.read.schema(df.schema).parquet((self.folder(spark) / name).path)

    def load_ids(self, spark: SparkSession) -> Callable[[int], str]:
        """Return a function that maps batch IDs to load IDs.

        Batch IDs start at 0 for every checkpoint, so they are prefixed with the run's stream ID.
        """
        stream_id = self.recall(spark, "stream_id", lambda: new_load_id("stream"))
        return lambda batch_id: f"{stream_id}_{batch_id:010d}"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
        )

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append each row to a Parquet folder exactly once."""
        return self.writer(stream).format("parquet").start(path)

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler(batch, load_id)`` for each batch. Retries get the same load ID."""
        to_load_id = self.load_ids(stream.sparkSession)
        writer = self.writer(stream).outputMode(output_mode)
        return writer.foreachBatch(
            lambda df, batch_id: handler(df, to_load_id(batch_id))
        ).start()

    def for_each_stateful_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but default to RocksDB so that state can grow on disk."""

        def materialize_and_handle(batch: DataFrame, load_id: str) -> None:
            # Spark only commits state if the batch is fully consumed, even on a retry.
            with cached(batch):
                batch.count()
                handler(batch, load_id)

        spark = stream.sparkSession
        settings = {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(spark, settings):
            return self.for_each_batch(stream, materialize_and_handle, output_mode)


class LiveTable(Protocol):
    """A table at ``path`` that is continuously updated from a stream of live lines."""

    def __init__(self, spark: SparkSession, path: str): ...

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start or resume the stream."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. Safe to call while the stream runs."""
