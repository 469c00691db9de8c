"""History feed definitions and readers. Adding a site only requires a new :class:`Feed`."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.columns import column
from fleetgauge.functions.times import (
    epoch_to_timestamp,
    parse_local_timestamp,
    parse_utc_timestamp,
)
from fleetgauge.functions.units import (
    fahrenheit_to_celsius,
    fraction_to_percent,
    kelvin_to_celsius,
)
from fleetgauge.sources.folders import UNLIMITED_FILE_AGE, Folder


@dataclass(frozen=True)
class SensorField:
    """A source field, its valid range in source units, and its conversion to the standard unit."""

    name: str
    valid_range: tuple[float, float] = (0, math.inf)
    convert: Callable[[Column], Column] = column


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one site's history feed. ``sensors`` is keyed by reading column name.

    Without a ``schema``, the types are inferred, which costs an extra pass and rules out streaming.

    With ``quoted_line_breaks``, a quoted CSV field may span lines. Such files are not splittable,
    so parallelism is limited by the number of files.
    """

    name: str
    file_format: str
    schema: str | None
    host_field: str
    time_field: str
    parse_time: Callable[[Column], Column]
    sensors: Mapping[str, SensorField]
    read_options: Mapping[str, str] = field(default_factory=dict)
    quoted_line_breaks: bool = False

    def reader_options(self) -> dict[str, str]:
        return {
            **self.read_options,
            **({"multiLine": "true"} if self.quoted_line_breaks else {}),
        }


INDIA = Feed(
    name="india",
    file_format="csv",
    schema="server_code string, timestamp_ist string, "
    "temp_celsius string, cpu_usage_percent string",
    host_field="server_code",
    time_field="timestamp_ist",
    parse_time=partial(parse_local_timestamp, zone="+05:30"),
    sensors={
        "temp_c": SensorField("temp_celsius", (0, 125)),
        "cpu_load": SensorField("cpu_usage_percent", (0, 100)),
    },
    read_options={
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        # With an unused sentinel, a quoted empty field stays empty and an unquoted one is null.
        "nullValue": "\0null\0",
    },
    quoted_line_breaks=True,
)

US = Feed(
    name="us",
    file_format="json",
    schema="instance_id string, time_utc string, "
    "temp_fahrenheit bigint, load_fraction double, voltage_v double",
    host_field="instance_id",
    time_field="time_utc",
    parse_time=parse_utc_timestamp,
    sensors={
        "temp_c": SensorField("temp_fahrenheit", (32, 257), fahrenheit_to_celsius),
        "cpu_load": SensorField("load_fraction", (0, 1), fraction_to_percent),
        "voltage": SensorField("voltage_v"),
    },
)

GERMANY = Feed(
    name="germany",
    file_format="parquet",
    schema="node_name string, epoch_time bigint, temp_kelvin bigint, power_watts bigint",
    host_field="node_name",
    time_field="epoch_time",
    parse_time=epoch_to_timestamp,
    sensors={
        "temp_c": SensorField("temp_kelvin", (274, 398), kelvin_to_celsius),
        "power_watts": SensorField("power_watts"),
    },
)

FEEDS = (INDIA, US, GERMANY)

# Maps each feed to a DataFrame of its raw columns plus ``source_file``.
FeedDataFrames = Mapping[Feed, DataFrame]


def _with_source_file(df: DataFrame, folder: Folder) -> DataFrame:
    return df.withColumn("source_file", folder.relative(F.col("_metadata.file_path")))


def read_feed(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read all files in a folder or matching a glob pattern, adding a ``source_file`` column."""
    reader = spark.read.options(
        recursiveFileLookup=True, inferSchema=feed.schema is None
    )
    df = reader.load(folder, feed.file_format, feed.schema, **feed.reader_options())
    return _with_source_file(df, Folder(spark, folder))


def stream_feed(
    spark: SparkSession, feed: Feed, folder: str, bytes_per_batch: int
) -> DataFrame:
    """Like :func:`read_feed`, but return a stream that processes each file once.

    A file larger than ``bytes_per_batch`` gets its own micro-batch.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=bytes_per_batch,
    )
    df = reader.load(folder, feed.file_format, feed.schema, **feed.reader_options())
    return _with_source_file(df, Folder(spark, folder))
