"""Serving layer: precomputed snapshots of the dashboard panels for any front end to render."""

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.snapshot import (
    DEFAULT_SNAPSHOT,
    SnapshotSettings,
    recent_window,
    snapshot_panels,
    window_summary,
)
from fleetgauge.sources.folders import SUCCESS_MARKER, Folder, validate_folder_name
from fleetgauge.sources.hot_table import HotTable
from fleetgauge.sources.table import new_load_id

WINDOW = "window"

_LATEST = "_latest"


class SnapshotStore:
    """Stores named snapshots, each a folder with a table per panel and one for the shared window.

    The success marker is written last, so readers never mix panels from different refreshes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: SnapshotSettings = DEFAULT_SNAPSHOT,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.settings = settings

    def latest(self) -> str | None:
        return self.folder.read_hint(_LATEST) or max(
            self.folder.complete_children(), default=None
        )

    def read(self, name: str, panel: str) -> DataFrame:
        return self.spark.read.parquet((self.folder / name / panel).path)

    def publish(self, readings: DataFrame, name: str) -> None:
        """Materialize the window of ``readings`` once and write all panels from it in parallel."""
        if not (self.folder / validate_folder_name(name)).is_complete():
            self._write_panels(readings, name)
        self.folder.write_note(_LATEST, json.dumps(max(name, self.latest())))

    def _write_panels(self, readings: DataFrame, name: str) -> None:
        snapshot_folder = self.folder / name

        def write_panel(panel: str, df: DataFrame) -> None:
            snapshot_folder.write_once(panel, df.write.format("parquet"))

        write_panel(WINDOW, recent_window(readings, self.settings.window_size))
        # The window has a fixed size, so coalesce it to one partition to avoid per-panel shuffles.
        panels = snapshot_panels(self.read(name, WINDOW).coalesce(1), self.settings)
        with ThreadPoolExecutor(len(panels)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(write_panel), panel, df
                )
                for panel, df in panels.items()
            ]
        for future in futures:
            future.result()
        snapshot_folder.write_note(SUCCESS_MARKER)


def publish_snapshot(hot_table: HotTable, store: SnapshotStore) -> str:
    """Publish a dashboard snapshot of the current hot table and return the snapshot name."""
    name = new_load_id("snapshot")
    store.publish(hot_table.newest(store.settings.window_size), name)
    return name


def poll_status(
    hot_table: HotTable,
    log_path: str,
    is_finished: Callable[[], bool] = lambda: False,
    interval_seconds: float = 1.0,
    settings: SnapshotSettings = DEFAULT_SNAPSHOT,
) -> None:
    """Append the status and summary metrics to a log on every refresh.

    The table is re-read each time, so the log reflects writes from any job. Polling stops after
    one final refresh once ``is_finished`` returns true.
    """
    for refresh_no in count(1):
        is_last = is_finished()
        next_refresh_at = time.monotonic() + interval_seconds
        window_df = recent_window(
            hot_table.newest(settings.window_size), settings.window_size
        )
        status_df = window_summary(window_df, settings.limits).select(
            F.lit(refresh_no).alias("refresh_no"),
            F.current_timestamp().alias("refreshed_at"),
            "*",
        )
        status_df.write.mode("append").parquet(log_path)
        if is_last:
            return
        time.sleep(max(next_refresh_at - time.monotonic(), 0))
