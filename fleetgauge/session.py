"""SparkSession setup for the CLI. The library itself works with any session."""

import sys
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A few megabytes of compressed lines take seconds to parse, so spread them over several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the call site of every column expression dominates the runtime of a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and refreshes repeat the same plans; these two settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()

_DEFAULTS_LOCK = threading.Lock()
_DEFAULTS_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def session_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a default for a setting, unless the user has already set it.

    Unlike :func:`session_settings`, contexts can run concurrently. The last to exit unsets the key.
    """
    with _DEFAULTS_LOCK:
        use_default = (spark, key) in _DEFAULTS_REF_COUNTS or spark.conf.get(
            key, None
        ) is None
        if use_default:
            spark.conf.set(key, value)
            _DEFAULTS_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        if use_default:
            with _DEFAULTS_LOCK:
                _DEFAULTS_REF_COUNTS[spark, key] -= 1
                if not _DEFAULTS_REF_COUNTS[spark, key]:
                    del _DEFAULTS_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
