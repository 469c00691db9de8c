"""Normalize history feeds to the readings schema without shuffling or dropping rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetgauge.functions.numbers import finite_or_null, parse_plain_decimal
from fleetgauge.schema import SENSORS
from fleetgauge.sources.feeds import FeedDataFrames, Feed


def parse_numeric_field(df: DataFrame, name: str) -> Column:
    """Parse a string or numeric field as a double. Invalid and non-finite values become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_plain_decimal(name)
    return finite_or_null(F.col(name).cast("double"))


def normalize_feed(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each row to a reading, with the ``keep`` columns first.

    Include ``feed`` in ``keep`` to get the feed name. Unparseable values and sensors missing from
    the feed become null. Implausible values are preserved.
    """

    def parse_sensor(sensor: str) -> Column:
        source = feed.sensors.get(sensor)
        if source is None or source.name not in df.columns:
            return F.lit(None).cast("double")
        return finite_or_null(source.convert(parse_numeric_field(df, source.name)))

    return df.withColumn("feed", F.lit(feed.name)).select(
        *keep,
        F.col(feed.host_field).alias("host_id"),
        feed.parse_time(F.col(feed.time_field)).alias("timestamp"),
        *(parse_sensor(sensor).alias(sensor) for sensor in SENSORS),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def normalize_history(feed_dfs: FeedDataFrames, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize and union all feeds without deduplicating."""
    return union_by_name(
        normalize_feed(df, feed, keep) for feed, df in feed_dfs.items()
    )
