"""Server telemetry on Spark: load history, ingest the live feed and report on fleet health."""

__version__ = "0.1.0"
