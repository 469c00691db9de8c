"""Shared CLI option groups, and factories that build objects from the parsed options."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.operators.snapshot import WINDOW_SIZE, SnapshotSettings
from fleetgauge.sources.archive import Archive
from fleetgauge.sources.changing_feeds import read_feed_with_extras
from fleetgauge.sources.database import DatabaseHotTable
from fleetgauge.sources.feeds import FEEDS, FeedDataFrames, Feed, read_feed
from fleetgauge.sources.hot_table import HotTable, ParquetHotTable
from fleetgauge.sources.lines import stream_line_log, stream_socket, stream_text_files
from fleetgauge.streaming.ingest import LiveIngest
from fleetgauge.streaming.run import StreamRun

OptionGroup = Callable[[ArgumentParser], object]

_LINE_LOG_HELP = (
    "Parquet files with line_no, received_at and payload that land in a folder"
)


def option(*flags: str, **kwargs: object) -> OptionGroup:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def folder(flag: str, help_text: str) -> OptionGroup:
    return option(flag, required=True, metavar="DIR", help=help_text)


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_feed_folder(text: str) -> tuple[Feed, str]:
    name, _, path = text.partition("=")
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    if name not in feeds_by_name or not path:
        raise ArgumentTypeError(
            f"expected NAME=DIR with one of {', '.join(feeds_by_name)}"
        )
    return feeds_by_name[name], path


def _parse_address(text: str) -> tuple[str, int]:
    host, _, port = text.rpartition(":")
    if not (host and port.isdigit()):
        raise ArgumentTypeError("expected HOST:PORT")
    return host, int(port)


def _read_properties(path: str) -> dict[str, str]:
    lines = (
        line for line in Path(path).read_text().splitlines() if not line.startswith("#")
    )
    pairs = (line.split("=", 1) for line in lines if "=" in line)
    return {key.strip(): value.strip() for key, value in pairs}


archive = folder("--archive", "the JSON-lines archive")
output = folder("--output", "where the results go")
optional_output = option(
    "--output", metavar="DIR", help="write the whole result here as Parquet"
)
table_folder = folder("--table", "the hot table")
runs = option(
    "--runs", nargs="+", metavar="FOLDER", help="the runs to read (default: all)"
)
run_id = option(
    "--run-id", help="names the run's archive folder (default: the start time)"
)
new_sensors = option(
    "--new-sensors",
    action="store_true",
    help="keep undeclared numeric fields as new columns",
)


def feeds(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed",
        action="append",
        required=True,
        type=_parse_feed_folder,
        metavar="NAME=DIR",
        help="the files of a feed (india, us or germany); repeat for each feed",
    )
    parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV field holds a line break, so a large file can be split among tasks",
    )


def any_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", required=True, help="the hot table: a folder or a jdbc: URL"
    )
    parser.add_argument(
        "--table-name", default="server_metrics", help="its name in a database"
    )
    parser.add_argument(
        "--jdbc-properties",
        type=_read_properties,
        default={},
        metavar="FILE",
        help="key=value lines for the connection, such as user and password",
    )


def _add_progress_options(parser: ArgumentParser) -> None:
    folder("--checkpoint", "where progress is recorded; reuse it to resume")(parser)
    parser.add_argument(
        "--interval", type=float, default=1.0, help="seconds between batches"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="at most this many files in a batch"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once all lines are processed"
    )


def stream(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--socket", type=_parse_address, metavar="HOST:PORT", help="lines over TCP"
    )
    source.add_argument(
        "--text", metavar="DIR", help="text files that land in a folder"
    )
    source.add_argument("--line-log", metavar="DIR", help=_LINE_LOG_HELP)
    _add_progress_options(parser)


def numbered_stream(parser: ArgumentParser) -> None:
    folder("--line-log", _LINE_LOG_HELP)(parser)
    _add_progress_options(parser)


def ingestion(parser: ArgumentParser) -> None:
    for add_options in (stream, any_table, archive, run_id, new_sensors):
        add_options(parser)
    parser.add_argument(
        "--keep-running", action="store_true", help="let a failing sink catch up later"
    )
    parser.add_argument(
        "--clock-zone", default="Z", help="the zone of the hosts' clocks (UTC)"
    )


def add_threshold_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-temp", type=float, default=ALERT_LIMITS.temp_c, help="in Celsius"
    )
    parser.add_argument(
        "--max-load", type=float, default=ALERT_LIMITS.cpu_load, help="in percent"
    )


def dashboard(parser: ArgumentParser) -> None:
    add_threshold_options(parser)
    parser.add_argument(
        "--window-size", type=int, default=WINDOW_SIZE, help="newest readings used"
    )


def choice_argument(choices: Mapping[str, object]) -> OptionGroup:
    """Define a positional ``name`` argument. The help lists each choice's docstring summary."""

    def add_name_argument(parser: ArgumentParser) -> None:
        parser.add_argument(
            "name", choices=choices, metavar="NAME", help="one of those below"
        )
        lines = (
            f"{name}\n    {obj.__doc__.splitlines()[0]}"
            for name, obj in choices.items()
        )
        parser.epilog = "\n".join(lines)

    return add_name_argument


class Options(Namespace):
    spark: SparkSession

    def feed_folders(self) -> dict[Feed, str]:
        if self.one_line_records:
            return {
                replace(feed, quoted_line_breaks=False): path
                for feed, path in self.feed
            }
        return dict(self.feed)

    def deliveries(self, with_extras: bool = False) -> FeedDataFrames:
        reader = read_feed_with_extras if with_extras else read_feed
        return {
            feed: reader(self.spark, feed, path)
            for feed, path in self.feed_folders().items()
        }

    def open_archive(self) -> Archive:
        return Archive(self.spark, self.archive)

    def parquet_table(self) -> ParquetHotTable:
        return ParquetHotTable(self.spark, self.table)

    def hot_table(self) -> HotTable:
        if self.table.startswith("jdbc:"):
            return DatabaseHotTable(
                self.spark, self.table, self.table_name, self.jdbc_properties
            )
        return self.parquet_table()

    def lines(self) -> DataFrame:
        if self.line_log:
            return stream_line_log(self.spark, self.line_log, self.files_per_batch)
        if self.text:
            return stream_text_files(self.spark, self.text, self.files_per_batch)
        return stream_socket(self.spark, *self.socket)

    def run(self) -> StreamRun:
        return StreamRun(self.checkpoint, self.interval, self.drain)

    def ingest(self) -> LiveIngest:
        sinks = self.hot_table(), self.open_archive()
        settings = self.run_id, self.keep_running, self.clock_zone, self.new_sensors
        return LiveIngest(*sinks, self.run(), *settings)

    def limits(self) -> Thresholds:
        return Thresholds(temp_c=self.max_temp, cpu_load=self.max_load)

    def settings(self) -> SnapshotSettings:
        return SnapshotSettings(window_size=self.window_size, limits=self.limits())
