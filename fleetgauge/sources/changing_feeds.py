"""Feed readers that handle schema drift and keep undeclared fields in ``extras``."""

import csv
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from fleetgauge.functions.json_lines import json_numbers
from fleetgauge.functions.numbers import parse_plain_decimal
from fleetgauge.schema import EXTRAS, READING_COLUMNS
from fleetgauge.sources.feeds import Feed
from fleetgauge.sources.folders import Folder, escape_glob
from fleetgauge.workspace import empty_dataframe

_FILE_PATH_COLUMN = "_metadata.file_path"


def _select_declared_and_extras(
    df: DataFrame,
    fields: dict[str, str],
    declared: StructType,
    to_number: Callable[[str], Column],
) -> DataFrame:
    """Select the declared columns, the ``extras`` map and the file path.

    ``fields`` maps each source field to its column; ``to_number`` converts a column to a number.
    """
    declared_columns = (
        F.expr(fields.get(field.name, "NULL"))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in declared
    )
    extras = F.create_map(
        *(x for name in fields for x in (F.lit(name), to_number(fields[name])))
    )
    return df.select(
        *declared_columns,
        extras.cast("map<string, double>").alias(EXTRAS),
        _FILE_PATH_COLUMN,
    )


def _empty_feed_df(spark: SparkSession, feed: Feed) -> DataFrame:
    return empty_dataframe(
        spark, f"{feed.schema}, {EXTRAS} map<string, double>, file_path string"
    )


def _read_csv(
    spark: SparkSession, feed: Feed, declared: StructType, folder: str
) -> DataFrame:
    """Read CSV files grouped by header, since Spark applies one header to all files in a read."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    headers_df = (
        lines_df.filter(F.col("_metadata.file_block_start") == 0)
        .select(
            _FILE_PATH_COLUMN, "value", F.monotonically_increasing_id().alias("line")
        )
        .filter(F.trim("value") != "")
        .groupBy("file_path")
        .agg(F.min_by("value", "line").alias("header"))
    )

    def read_group(header: str, files: list[str]) -> DataFrame:
        names = next(csv.reader([header]))
        columns = [f"field_{index}" for index in range(len(names))]
        reader = spark.read.options(**feed.reader_options() | {"enforceSchema": "true"})
        schema = ", ".join(f"{column} string" for column in columns)
        df = reader.csv([escape_glob(unquote(file)) for file in files], schema)
        return _select_declared_and_extras(
            df, dict(zip(names, columns)), declared, parse_plain_decimal
        )

    groups = headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
    return reduce(
        DataFrame.union,
        (read_group(*group) for group in groups),
        _empty_feed_df(spark, feed),
    )


def _read_json(
    spark: SparkSession, feed: Feed, declared: StructType, folder: str
) -> DataFrame:
    lines_df = spark.read.text(folder, recursiveFileLookup=True).filter(
        F.col("value").rlike(r"\S")
    )
    json_fields = F.from_json("value", "map<string, variant>", feed.reader_options())
    return lines_df.select(
        F.from_json("value", declared, feed.reader_options()).alias("known"),
        json_numbers(json_fields).alias(EXTRAS),
        _FILE_PATH_COLUMN,
    ).select("known.*", EXTRAS, "file_path")


def _read_parquet_with_schema_merge(
    reader: DataFrameReader, files: list[str]
) -> list[DataFrame]:
    """Read files into DataFrames with merged schemas, bisecting the list on a type conflict."""
    try:
        return [reader.parquet(*files, mergeSchema=True)] if files else []
    except Py4JJavaError as error:
        if len(files) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    mid = len(files) // 2
    return _read_parquet_with_schema_merge(
        reader, files[:mid]
    ) + _read_parquet_with_schema_merge(reader, files[mid:])


def _read_parquet(
    spark: SparkSession, feed: Feed, declared: StructType, folder: str
) -> DataFrame:
    def align_schema(df: DataFrame) -> DataFrame:
        fields = {name: f"`{name.replace('`', '``')}`" for name in df.columns}
        numeric_columns = {
            fields[f.name] for f in df.schema if isinstance(f.dataType, NumericType)
        }

        def to_number(column: str) -> Column:
            return (F.col(column) if column in numeric_columns else F.lit(None)).cast(
                "double"
            )

        return _select_declared_and_extras(df, fields, declared, to_number)

    options = {"recursiveFileLookup": True, **feed.reader_options()}
    file_uris = (
        spark.read.options(**options).schema(declared).parquet(folder).inputFiles()
    )
    files = [escape_glob(unquote(uri)) for uri in sorted(file_uris)]
    dfs = _read_parquet_with_schema_merge(spark.read.options(**options), files)
    return reduce(DataFrame.union, map(align_schema, dfs), _empty_feed_df(spark, feed))


_READERS = {"csv": _read_csv, "json": _read_json, "parquet": _read_parquet}


def read_feed_with_extras(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read a feed like ``read_feed``, allowing reordered, missing and additional fields.

    A field's type may differ between files. A field whose name collides with a reading column
    cannot become a new sensor.
    """
    declared = StructType.fromDDL(feed.schema)
    df = _READERS[feed.file_format](spark, feed, declared, folder)
    extras = F.transform_values(
        F.map_filter(EXTRAS, lambda name, _: ~name.isin(declared.names)),
        lambda name, value: F.when(~name.isin(*READING_COLUMNS), value),
    )
    source_file = Folder(spark, folder).relative(F.col("file_path"))
    return df.select(
        *declared.names, source_file.alias("source_file"), extras.alias(EXTRAS)
    )
