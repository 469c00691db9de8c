"""Orchestration of all three layers: historical load, streaming ingest, then reporting."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.health import kpi_aggregates
from fleetgauge.jobs.history import load_history
from fleetgauge.jobs.serving import poll_status
from fleetgauge.operators.readings import with_finite_sensors, with_region
from fleetgauge.operators.snapshot import (
    DEFAULT_SNAPSHOT,
    SnapshotSettings,
    recent_window,
)
from fleetgauge.sources.feeds import FeedDataFrames
from fleetgauge.sources.hot_table import HotTable
from fleetgauge.streaming.ingest import LiveIngest


def start_layers(
    feed_dfs: FeedDataFrames, lines: DataFrame, ingest: LiveIngest
) -> StreamingQuery:
    """Load history into the ingest's hot table and archive, then start the stream.

    Both layers use the run ID from the stream's checkpoint, and a restart skips the history load.
    """
    state_folder = ingest.run.folder(lines.sparkSession)
    if not (state_folder / "history_loaded").exists():
        load_history(feed_dfs, ingest.archive, ingest.hot_table, ingest.run_id)
        state_folder.write_note("history_loaded")
    return ingest.start(lines)


def region_report(
    hot_table: HotTable, settings: SnapshotSettings = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return per-region aggregates of all stored readings, joined with dashboard window KPIs."""
    stored_stats = (
        with_region(with_finite_sensors(hot_table.readings()))
        .groupBy("region")
        .agg(
            F.count("*").alias("stored_count"),
            F.count_if(settings.limits.anomalous()).alias("stored_anomalies"),
            F.avg("temp_c").alias("stored_avg_temp_c"),
        )
    )
    window_df = recent_window(
        hot_table.newest(settings.window_size), settings.window_size
    )
    window_kpis = window_df.groupBy("region").agg(*kpi_aggregates(settings.limits))
    zero_fill_cols = ["record_count", "anomaly_count", "total_power_kw"]
    return stored_stats.join(window_kpis, "region", "left").fillna(0, zero_fill_cols)


def run_system(
    feed_dfs: FeedDataFrames,
    lines: DataFrame,
    ingest: LiveIngest,
    settings: SnapshotSettings = DEFAULT_SNAPSHOT,
    status_log: str | None = None,
) -> DataFrame:
    """Run the batch and streaming layers until the stream ends, then return the region report.

    If ``status_log`` is set, the dashboard status is logged there at each interval while they run.
    """

    def run_layers() -> None:
        start_layers(feed_dfs, lines, ingest).awaitTermination()

    if status_log is None:
        run_layers()
    else:
        pool = ThreadPoolExecutor(1)
        future = pool.submit(inheritable_thread_target(lines.sparkSession)(run_layers))
        pool.shutdown(wait=False)
        interval = ingest.run.interval_seconds
        poll_status(ingest.hot_table, status_log, future.done, interval, settings)
        future.result()
    return region_report(ingest.hot_table, settings)
