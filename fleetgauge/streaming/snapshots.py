"""Updates dashboard snapshots incrementally from the live stream, without rescanning the hot table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.jobs.serving import WINDOW, SnapshotStore
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.streaming.run import StreamRun


def refresh_snapshots(
    lines_df: DataFrame, stored_df: DataFrame, store: SnapshotStore, run: StreamRun
) -> StreamingQuery:
    """Publish an initial snapshot of ``stored_df``, then a new snapshot after each micro-batch.

    The latest readings overall are always in the previous window or the new batch, so the window
    is the only state. Late data needs no watermark: it either ranks among the latest or is dropped.
    """
    snapshot_name = run.load_ids(store.spark)
    store.publish(stored_df, snapshot_name(0))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_df = store.read(snapshot_name(batch_id), WINDOW).select(*READING_COLUMNS)
        store.publish(window_df.unionByName(batch_df), snapshot_name(batch_id + 1))

    readings_df = decode_live_lines(lines_df).select(*READING_COLUMNS)
    return run.writer(readings_df).foreachBatch(process_batch).start()
