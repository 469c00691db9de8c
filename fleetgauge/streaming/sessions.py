"""Per-host sessionization. Sessions are extended and merged as lines arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.times import MINUTE, seconds_between
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.readings import filter_has_key, filter_has_host
from fleetgauge.operators.series import as_spans, sessionize
from fleetgauge.sources.table import ParquetTable
from fleetgauge.streaming.run import StreamRun
from fleetgauge.streaming.state import MergeOnReadTable

_SPAN_SCHEMA = "host_id string, started_at timestamp, ended_at timestamp"


class AlertSessions:
    """Sessionizes a host's anomalies at most ``gap_seconds`` apart, so a burst alerts only once."""

    _MEASURES = {"anomaly_count": F.sum, "peak_temp_c": F.max, "peak_cpu_load": F.max}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 10 * MINUTE,
        limits: Thresholds = ALERT_LIMITS,
    ):
        schema = f"{_SPAN_SCHEMA}, anomaly_count bigint, peak_temp_c double, peak_cpu_load double"
        merge_sessions = partial(
            sessionize, gap_seconds=gap_seconds, measures=self._MEASURES
        )
        self.sessions = MergeOnReadTable(
            ParquetTable(spark, path, schema), merge_sessions
        )
        self.limits = limits

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        anomalies = filter_has_key(decode_live_lines(lines)).filter(
            self.limits.anomalous()
        )
        peaks = anomalies.withColumnsRenamed(
            {"temp_c": "peak_temp_c", "cpu_load": "peak_cpu_load"}
        )
        spans = as_spans(peaks).withColumn("anomaly_count", F.lit(1))
        return run.for_each_batch(spans, self.sessions.add)

    def read(self) -> DataFrame:
        return self.sessions.read()


class MissedHeartbeats:
    """Detects gaps longer than ``gap_seconds`` between the arrivals of a host's lines.

    The state stores each host's activity sessions, and the result is the gaps between them,
    including ongoing ones. The current time is the latest arrival from any sender, so a stalled
    receiver does not make the whole fleet appear offline.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 10 * MINUTE):
        merge_sessions = partial(sessionize, gap_seconds=gap_seconds, measures={})
        self.presence = MergeOnReadTable(
            ParquetTable(spark, path, _SPAN_SCHEMA), merge_sessions
        )
        self.gap_seconds = gap_seconds

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        heartbeats = as_spans(decode_live_lines(lines), "received_at")
        return run.for_each_batch(heartbeats, self.presence.add)

    def read(self) -> DataFrame:
        spans = self.presence.table.read()
        latest_arrival = spans.select(F.max("ended_at")).scalar()
        resumed_at = F.lead("started_at").over(
            Window.partitionBy("host_id").orderBy("started_at")
        )
        silent_seconds = seconds_between(
            "last_heard_at", F.coalesce("resumed_at", latest_arrival)
        )
        return (
            sessionize(filter_has_host(spans), self.gap_seconds, {})
            .select("host_id", "ended_at", resumed_at)
            .toDF("host_id", "last_heard_at", "resumed_at")
            .withColumn("silent_seconds", silent_seconds)
            .filter(F.col("silent_seconds") > self.gap_seconds)
        )
