"""Live line streams, with the raw line in ``payload`` and its arrival time in ``received_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.schema import LIVE_LINE
from fleetgauge.sources.folders import UNLIMITED_FILE_AGE


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_line_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from Parquet files. ``line_no`` is unique and increases in arrival order."""
    return _file_reader(spark, files_per_batch).schema(LIVE_LINE).parquet(path)


def stream_text_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they land in a folder."""
    lines_df = _file_reader(spark, files_per_batch).text(folder)
    return lines_df.select(
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from one TCP socket. Suitable for a small fleet, but not replayable."""
    lines_df = spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True
    )
    return lines_df.select(
        F.col("timestamp").alias("received_at"), F.col("value").alias("payload")
    )
