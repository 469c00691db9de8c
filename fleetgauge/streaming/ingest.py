"""Speed layer: streaming ingestion of live lines into the hot table and the archive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.times import utc_date, utc_hour_of_day
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.new_sensors import (
    classify_extra_fields,
    live_extras,
    with_sensor_columns,
)
from fleetgauge.operators.readings import filter_has_key
from fleetgauge.operators.validate import validate_live_lines
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.sources.archive import (
    JSON_OPTIONS,
    Archive,
    new_run_id,
    stream_run_folder,
)
from fleetgauge.sources.hot_table import HotTable, ParquetHotTable
from fleetgauge.sources.table import ParquetTable
from fleetgauge.streaming.backlog import Backlog, BatchWriter
from fleetgauge.streaming.run import StreamRun
from fleetgauge.workspace import cached

log = logging.getLogger(__name__)


def _resolve_run_id(archive: Archive, run: StreamRun, requested_id: str | None) -> str:
    """Return the archive run ID, which is assigned on first start and reused on restarts."""

    def assign_run_id() -> str:
        run_id = requested_id or new_run_id()
        if stream_run_folder(run_id) in archive.runs():
            raise FileExistsError(
                f"{stream_run_folder(run_id)} belongs to another checkpoint."
            )
        return run_id

    run_id = run.recall(archive.spark, "run_id", assign_run_id)
    if requested_id not in (None, run_id):
        raise ValueError(
            f"The checkpoint belongs to run {run_id}, not to {requested_id}."
        )
    return run_id


class LiveIngest:
    """Decodes live lines, and writes each batch to the hot table and then to the run's archive.

    Both writes are attempted for every batch. By default a failure then stops the stream, and the
    batch is retried on restart. With ``keep_running``, the batch is queued in a backlog instead,
    which is replayed after the next successful write to that sink.

    The archive retains ``line_no`` if the input has it. ``clock_zone`` is the time zone or UTC
    offset of the hosts' timestamps.

    ``new_sensors`` enables schema evolution: an undeclared numeric field becomes a column in both
    sinks from the first batch that contains it, and the hot table also retains ``line_no``.
    """

    def __init__(
        self,
        hot_table: HotTable,
        archive: Archive,
        run: StreamRun,
        run_id: str | None = None,
        keep_running: bool = False,
        clock_zone: str = "Z",
        new_sensors: bool = False,
    ):
        if new_sensors and not isinstance(hot_table, ParquetHotTable):
            raise ValueError("Only a Parquet hot table can take new sensors.")
        self.hot_table = hot_table
        self.archive = archive
        self.run = run
        self.run_id = _resolve_run_id(archive, run, run_id)
        self.keep_running = keep_running
        self.clock_zone = clock_zone
        self.new_sensors = new_sensors
        self.backlog = Backlog(run.folder(archive.spark) / "backlog")
        self._load_id = run.load_ids(archive.spark)
        self._sinks: dict[str, BatchWriter] = {
            "hot": self._append,
            "archive": self._archive,
        }

    def start(self, lines: DataFrame) -> StreamingQuery:
        line_no_cols = [name for name in lines.columns if name == "line_no"]
        extra_cols = [live_extras()] if self.new_sensors else []
        decoded = decode_live_lines(lines, self.clock_zone)
        readings = decoded.select(*line_no_cols, *READING_COLUMNS, *extra_cols)
        return self.run.writer(readings).foreachBatch(self.write_batch).start()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            row_count = batch.count()
            if row_count == 0:
                return
            if self.new_sensors:
                batch = with_sensor_columns(batch, classify_extra_fields(batch)[0])
            sink_errors = {
                sink: self._try_sink(sink, batch, batch_id) for sink in self._sinks
            }
            for sink, error in sink_errors.items():
                if error is None:
                    log.info("batch %d: %d readings to %s", batch_id, row_count, sink)
                    self._try_backlog(sink)
                elif self.keep_running:
                    self.backlog.add(sink, batch_id, batch, error)
                else:
                    raise error

    def catch_up(self) -> None:
        """Drain the remaining backlog after the stream has stopped."""
        for sink, write_batch in self._sinks.items():
            self.backlog.deliver(sink, write_batch)

    def _try_sink(self, sink: str, batch: DataFrame, batch_id: int) -> Exception | None:
        """Write a batch to one sink and return the error, if any.

        A batch queued before a restart is skipped, because the backlog will deliver it.
        """
        try:
            if not self.backlog.holds(sink, batch_id):
                self._sinks[sink](batch, batch_id)
        except Exception as error:
            log.warning("batch %d: %s failed: %s", batch_id, sink, error)
            return error
        return None

    def _try_backlog(self, sink: str) -> None:
        try:
            self.backlog.deliver(sink, self._sinks[sink])
        except Exception as error:
            log.warning("%s has not caught up yet: %s", sink, error)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch if self.new_sensors else batch.drop("line_no")
        self.hot_table.append(readings, self._load_id(batch_id))

    def _archive(self, batch: DataFrame, batch_id: int) -> None:
        self.archive.write_batch(batch, stream_run_folder(self.run_id), batch_id)


def archive_raw_lines(
    lines: DataFrame, archive: Archive, run: StreamRun, run_id: str | None = None
) -> StreamingQuery:
    """Archive each raw line with its decoded reading, partitioned by run and arrival hour."""
    folder = archive.folder / stream_run_folder(_resolve_run_id(archive, run, run_id))
    partitions = {
        "arrival_date": utc_date("received_at"),
        "arrival_hour": utc_hour_of_day("received_at"),
    }
    writer = run.writer(decode_live_lines(lines).withColumns(partitions))
    return (
        writer.format("json")
        .options(**JSON_OPTIONS)
        .partitionBy(*partitions)
        .start(folder.path)
    )


def read_raw_lines(archive: Archive, run_folder: str) -> DataFrame:
    """Read the lines that :func:`archive_raw_lines` has committed for one run."""
    schema = (
        "line_no bigint, received_at timestamp, payload string, line_status string, "
        "host_id string, timestamp timestamp, "
        "temp_c double, cpu_load double, voltage double, power_watts double"
    )
    lines = archive.spark.read.schema(schema).json((archive.folder / run_folder).path)
    return lines.drop("arrival_date", "arrival_hour")


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = "line_no bigint, received_at timestamp, payload string, reason string"
    return ParquetTable(spark, path, schema)


def ingest_validated(
    lines: DataFrame, hot_table: HotTable, quarantine: ParquetTable, run: StreamRun
) -> StreamingQuery:
    """Append valid lines to the hot table and quarantine the rest with their raw payload."""
    is_rejected = F.col("reason").isNotNull()

    def route_batch(batch: DataFrame, load_id: str) -> None:
        with cached(
            batch.withColumn("payload", F.when(is_rejected, F.col("payload")))
        ) as df:
            hot_table.append(df.filter(~is_rejected).select(*READING_COLUMNS), load_id)
            quarantine.append(
                df.filter(is_rejected).select(*lines.columns, "reason"), load_id
            )

    return run.for_each_batch(validate_live_lines(lines), route_batch)


def ingest_deduplicated(
    lines: DataFrame, hot_table: HotTable, run: StreamRun
) -> StreamingQuery:
    """Deduplicate readings that have a host and timestamp, and append them to the hot table.

    Duplicates can arrive arbitrarily late, so state is never evicted. It is partitioned by all
    reading columns and stored on the executors' disks. An aggregation is used because streaming
    ``dropDuplicates`` would shuffle all copies of a reading to one task.
    """
    batch_time = F.col("batch_time")
    new_readings = (
        filter_has_key(decode_live_lines(lines))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*READING_COLUMNS)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return run.for_each_stateful_batch(new_readings, hot_table.append, "update")
