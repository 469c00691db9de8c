"""CLI commands. Each function's name is the command name, and its docstring is the help text."""

from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame

from fleetgauge.cli import options as takes
from fleetgauge.cli.options import OptionGroup, Options
from fleetgauge.cli.reports import LIVE_TABLES, REPORTS
from fleetgauge.jobs import (
    evolution,
    history,
    maintenance,
    recovery,
    rollback,
    serving,
    system,
)
from fleetgauge.operators import audit
from fleetgauge.operators.decode import archived_readings
from fleetgauge.plans.catalog import discover_queries
from fleetgauge.sources.archive import RETENTION_RUN, Archive
from fleetgauge.streaming import ingest as speed_layer
from fleetgauge.streaming.snapshots import refresh_snapshots

Command = Callable[[Options], None]

COMMANDS: dict[Command, tuple[OptionGroup, ...]] = {}

SHOWN_ROWS = 50


def command(*option_groups: OptionGroup) -> Callable[[Command], Command]:
    def register(func: Command) -> Command:
        COMMANDS[func] = option_groups
        return func

    return register


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=40)


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


@command(
    takes.feeds,
    takes.ingestion,
    takes.dashboard,
    takes.option("--status-log", metavar="DIR"),
)
def run(given: Options) -> None:
    """Load history, ingest the live stream into the same table, then report on each region."""
    inputs = given.deliveries(), given.lines()
    _show(
        system.run_system(*inputs, given.ingest(), given.settings(), given.status_log)
    )


@command(takes.feeds, takes.archive, takes.any_table, takes.run_id, takes.new_sensors)
def load_history(given: Options) -> None:
    """Normalize the history feeds and write them to the archive and the hot table."""
    inputs = given.deliveries(with_extras=given.new_sensors), given.open_archive()
    if given.new_sensors:
        evolution.load_history_with_new_sensors(
            *inputs, given.parquet_table(), given.run_id
        )
    else:
        history.load_history(*inputs, given.hot_table(), given.run_id)


@command(
    takes.feeds,
    takes.table_folder,
    takes.folder("--ledger", "the list of loaded files"),
)
def load_new_files(given: Options) -> None:
    """Load history files incrementally, skipping those loaded by earlier runs."""
    manifest = history.file_manifest_table(given.spark, given.ledger)
    history.load_new_files(given.feed_folders(), given.parquet_table(), manifest)


@command(
    takes.feeds,
    takes.table_folder,
    takes.folder("--set-aside", "for rows without a key"),
)
def upsert_history(given: Options) -> None:
    """Upsert corrected history into the hot table, keyed by host and timestamp."""
    history.upsert_history(given.deliveries(), given.parquet_table(), given.set_aside)


@command(takes.feeds, takes.output)
def validate_history(given: Options) -> None:
    """Split the history feeds into accepted and quarantined rows."""
    _show(history.quarantine_history(given.deliveries(), given.output).file_counts)


@command(takes.ingestion)
def ingest(given: Options) -> None:
    """Decode live lines and write them to the hot table and the archive."""
    job = given.ingest()
    job.start(given.lines()).awaitTermination()
    job.catch_up()


@command(
    takes.stream, takes.any_table, takes.folder("--quarantine", "for rejected lines")
)
def ingest_validated(given: Options) -> None:
    """Append valid live lines to the hot table and quarantine the rest."""
    sinks = given.hot_table(), speed_layer.quarantine_table(
        given.spark, given.quarantine
    )
    speed_layer.ingest_validated(given.lines(), *sinks, given.run()).awaitTermination()


@command(takes.stream, takes.any_table)
def ingest_distinct(given: Options) -> None:
    """Deduplicate live readings and append them to the hot table."""
    speed_layer.ingest_deduplicated(
        given.lines(), given.hot_table(), given.run()
    ).awaitTermination()


@command(takes.stream, takes.output, takes.run_id)
def archive_raw(given: Options) -> None:
    """Archive every live line verbatim alongside its decoded reading."""
    archive = Archive(given.spark, given.output)
    speed_layer.archive_raw_lines(
        given.lines(), archive, given.run(), given.run_id
    ).awaitTermination()


@command(
    takes.any_table,
    takes.output,
    takes.dashboard,
    takes.option(
        "--every", type=float, metavar="SECONDS", help="refresh again after this pause"
    ),
)
def snapshot(given: Options) -> None:
    """Write the seven dashboard panels from the current state of the hot table."""
    store = serving.SnapshotStore(given.spark, given.output, given.settings())
    hot_table = given.hot_table()
    while True:
        snapshot_name = serving.publish_snapshot(hot_table, store)
        _show(store.read(snapshot_name, "status"))
        _show(store.read(snapshot_name, "headline"))
        if given.every is None:
            return
        sleep(given.every)


@command(takes.stream, takes.any_table, takes.output, takes.dashboard)
def watch(given: Options) -> None:
    """Refresh the dashboard panels after every micro-batch of the live stream."""
    store = serving.SnapshotStore(given.spark, given.output, given.settings())
    latest_df = given.hot_table().newest(given.window_size)
    refresh_snapshots(given.lines(), latest_df, store, given.run()).awaitTermination()


@command(takes.choice_argument(LIVE_TABLES), takes.numbered_stream, takes.output)
def track(given: Options) -> None:
    """Maintain a table of alerts or running aggregates from the live stream."""
    table = LIVE_TABLES[given.name](given.spark, given.output)
    table.start(given.lines(), given.run()).awaitTermination()
    _show(table.read())


@command(
    takes.table_folder,
    takes.archive,
    takes.option(
        "--before",
        required=True,
        type=takes.utc_time,
        help="the cutoff, by default UTC",
    ),
)
def expire(given: Options) -> None:
    """Move old readings from the hot table to a cold archive."""
    maintenance.expire_readings(
        given.parquet_table(), given.open_archive(), given.before
    )


@command(
    takes.any_table, takes.output, takes.folder("--set-aside", "for rows without a key")
)
def dedup(given: Options) -> None:
    """Write a copy of the hot table deduplicated by host and timestamp."""
    maintenance.write_deduplicated(
        given.hot_table().readings(), given.output, given.set_aside
    )


@command(takes.any_table, takes.output)
def rollup(given: Options) -> None:
    """Refresh the hourly per-host rollup for the dates in the hot table."""
    maintenance.refresh_hourly_rollup(given.hot_table().readings(), given.output)


@command(takes.table_folder)
def compact(given: Options) -> None:
    """Compact the hot table's small loads by date and list the superseded folders."""
    table = given.parquet_table()
    maintenance.compact_hot_table(table)
    for part in table.superseded_parts():
        print((table.folder / part).path)


@command(takes.archive, takes.any_table)
def audit_archive(given: Options) -> None:
    """List the archived runs and the dates on which the archive and the hot table differ."""
    lines_df = given.open_archive().lines()
    _show(audit.build_run_catalog(lines_df).orderBy("started_at", "run_folder"))
    reconciliation_df = audit.reconcile(
        given.hot_table().readings(), archived_readings(lines_df)
    )
    _show(reconciliation_df.filter("NOT in_sync").orderBy("reading_date", "region"))


@command(takes.archive, takes.runs, takes.table_folder)
def restore(given: Options) -> None:
    """Restore archived readings missing from the hot table, unless expired or rolled back."""
    archive = given.open_archive()
    retention_runs = [run for run in archive.runs() if run.startswith(RETENTION_RUN)]
    lines_df = archive.lines(given.runs and sorted({*given.runs, *retention_runs}))
    _show(recovery.restore_missing(lines_df, given.parquet_table()))


@command(
    takes.archive,
    takes.table_folder,
    takes.option("folder", help="the run's archive folder"),
)
def undo_run(given: Options) -> None:
    """Roll back an archived run by removing its readings from the hot table."""
    lines_df = given.open_archive().lines([given.folder])
    _show(rollback.roll_back_run(lines_df, given.folder, given.parquet_table()))


@command(
    takes.archive,
    takes.runs,
    takes.table_folder,
    takes.folder("--set-aside", "for corrupt lines"),
)
def replay(given: Options) -> None:
    """Replay archived runs into a new hot table."""
    table = recovery.replay_table(given.spark, given.table)
    corrupt_table = recovery.corrupt_line_table(given.spark, given.set_aside)
    recovery.replay_archive(
        given.open_archive().lines(given.runs), table, corrupt_table
    )


@command(takes.archive, takes.output)
def compact_archive(given: Options) -> None:
    """Compact all archived runs into a new, deduplicated archive partitioned by date."""
    recovery.compact_archive(given.open_archive().lines(), given.output)


@command(takes.choice_argument(REPORTS), takes.any_table, takes.optional_output)
def report(given: Options) -> None:
    """Run a report over all readings in the hot table."""
    _show_or_write(REPORTS[given.name](given.hot_table().readings()), given.output)


@command(
    takes.choice_argument(discover_queries()),
    takes.folder("--data", "a folder of Parquet tables"),
    takes.optional_output,
)
def query(given: Options) -> None:
    """Run a predefined query over a data folder."""
    _show_or_write(
        discover_queries()[given.name](given.spark, given.data), given.output
    )
