"""Per-query scratch directory for output tables, the archive and the streaming checkpoint."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.archive import Archive
from fleetgauge.sources.database import DatabaseHotTable
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.streaming.run import StreamRun
from fleetgauge.workspace import scratch_folder

DATABASE_SETTINGS = "spark.fleetgauge.jdbc"


class Scratch:
    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        self.hot_table = ParquetHotTable(spark, self.path("hot"))
        self.archive = Archive(spark, self.path("archive"))
        self.run = StreamRun(self.path("checkpoint"), drain=True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def hot_table_with(self, readings: DataFrame) -> ParquetHotTable:
        """Seed the hot table with ``readings`` and return it."""
        self.hot_table.append(readings, "copy")
        return self.hot_table

    def drain(self, stream: DataFrame) -> DataFrame:
        """Append all available streaming records to a Parquet table and return its contents."""
        self.run.append_to(stream, self.path("table")).awaitTermination()
        return self.spark.read.schema(stream.schema).parquet(self.path("table"))

    def database(self) -> DatabaseHotTable:
        """Return a new hot table in the JDBC database configured on the Spark session.

        Reads ``spark.fleetgauge.jdbc.url``, ``.user`` and ``.password``. If no URL is set, a
        local-mode session falls back to the embedded Derby database bundled with Spark.
        """
        jdbc_options = {
            key: value
            for key in ("url", "user", "password")
            if (value := self.spark.conf.get(f"{DATABASE_SETTINGS}.{key}", None))
        }
        table_name = f"readings_{self.root[-12:]}"
        if url := jdbc_options.pop("url", None):
            return DatabaseHotTable(self.spark, url, table_name, jdbc_options)
        db_uri = urlparse(self.path("database"), scheme="file")
        if (
            self.spark.sparkContext.master.partition("[")[0] != "local"
            or db_uri.scheme != "file"
        ):
            raise RuntimeError(
                f"Set {DATABASE_SETTINGS}.url to a database that executors share."
            )
        url = f"jdbc:derby:{db_uri.path};create=true"
        return DatabaseHotTable(self.spark, url, table_name, connections=2)
