"""Helpers for materializing intermediate DataFrames and avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.session import session_settings
from fleetgauge.workspace import scratch_folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Readers buffer a whole row group, and by default writers check its size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back.

    The result survives executor loss, and Spark can split skewed partitions when joining with it.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a struct named ``row`` and add ``temp_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"), *(v.alias(k) for k, v in temp_cols.items())
    )


def unwrap_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    columns = {
        name.lower() if name.lower() in result_cols else name: F.col("row").getField(
            name
        )
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(value.alias(name) for name, value in (columns | result_cols).items())
    )
