"""Detect host transitions between normal and critical without row-by-row iteration.

Each line is classified independently as critical, normal or null. A host's status is its last
non-null value, so transitions are the starts of runs of equal statuses. A host's prior state is
passed in as an extra line with a null ``line_no``, which is treated as having arrived first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.health import ALERT_LIMITS, CRITICAL, NORMAL, Thresholds
from fleetgauge.functions.times import HOUR, add_seconds, time_bucket_index
from fleetgauge.operators.normalize import union_by_name
from fleetgauge.operators.series import value_runs, with_preceding_max
from fleetgauge.schema import READING_KEY

RECOVERY_LIMITS = Thresholds(temp_c=85.0, cpu_load=85.0)


def with_new_status(
    lines: DataFrame,
    limits: Thresholds = ALERT_LIMITS,
    recovery_limits: Thresholds = RECOVERY_LIMITS,
) -> DataFrame:
    """Add ``new_status``, left null between the recovery and alert limits to prevent flapping."""
    is_recovered = (F.col("temp_c") <= recovery_limits.temp_c) & (
        F.col("cpu_load") <= recovery_limits.cpu_load
    )
    new_status = F.when(limits.anomalous(), CRITICAL).when(is_recovered, NORMAL)
    return lines.withColumn("new_status", new_status)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep the first ``line`` per host and timestamp. Later duplicates cannot change the status."""
    first_line = F.min(F.struct("line_no", "new_status", "temp_c", "cpu_load"))
    return lines.groupBy(*READING_KEY).agg(first_line.alias("line"))


def filter_in_order_lines(deduplicated_lines: DataFrame) -> DataFrame:
    """Drop :func:`deduplicate_lines` rows that arrived after a newer reading from the same host."""
    arrival_priority = F.coalesce(F.bitwise_not("line.line_no"), F.lit(2**63 - 1))
    with_max_priority = with_preceding_max(
        deduplicated_lines,
        "rival",
        arrival_priority,
        keys=["host_id"],
        order=[F.desc("timestamp")],
        piece=-time_bucket_index("timestamp", HOUR),
    )
    in_order_lines = with_max_priority.filter(
        F.col("rival").isNull() | (arrival_priority > F.col("rival"))
    )
    return in_order_lines.select(*READING_KEY, "line", "line.new_status")


def status_changes(in_order_lines: DataFrame) -> DataFrame:
    """Return the rows from :func:`filter_in_order_lines` that change their host's status."""
    statuses = in_order_lines.filter(F.col("new_status").isNotNull())
    # Seed each host with a normal status one second before its first non-null status.
    initial_statuses = statuses.groupBy("host_id").agg(
        add_seconds(F.min("timestamp"), -1).alias("timestamp"),
        F.min("line").withField("line_no", F.lit(None).cast("long")).alias("line"),
        F.lit(NORMAL).alias("new_status"),
    )
    is_transition = F.col("line.line_no").isNotNull()
    runs = value_runs(
        union_by_name([initial_statuses, statuses]),
        "new_status",
        {"line": F.min},
        keep=is_transition,
    )
    return runs.select(
        "line.line_no",
        "host_id",
        F.col("started_at").alias("timestamp"),
        "new_status",
        "line.temp_c",
        "line.cpu_load",
    )


def latest_status_per_host(in_order_lines: DataFrame) -> DataFrame:
    """Return each host's latest timestamp and non-null status, the only state later lines need."""
    status_timestamp = F.when(F.col("new_status").isNotNull(), F.col("timestamp"))
    return in_order_lines.groupBy("host_id").agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("new_status", status_timestamp).alias("new_status"),
    )
