"""Stateful streaming alerts that depend on multiple lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.functions.times import HOUR, MINUTE, add_seconds, time_bucket_index
from fleetgauge.operators import transitions
from fleetgauge.operators.alerts import overheating_after_overload
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.normalize import union_by_name
from fleetgauge.operators.readings import filter_has_key, with_reading_date
from fleetgauge.schema import READING_COLUMNS, READING_KEY
from fleetgauge.sources.table import ParquetTable
from fleetgauge.streaming.run import StreamRun
from fleetgauge.streaming.state import MergeOnReadTable
from fleetgauge.workspace import cached


class SustainedOverload:
    """Detects hosts whose average CPU load over a sliding window exceeds the threshold.

    There is no watermark, so windows stay open and late data is never dropped. The table stores
    the qualifying windows, and a late line can add or retract one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_duration: str = "15 minutes",
        slide_duration: str = "5 minutes",
        min_samples: int = 5,
        limits: Thresholds = ALERT_LIMITS,
    ):
        schema = (
            "host_id string, window_start timestamp, window_end timestamp, sample_count bigint, "
            "avg_cpu_load double, max_cpu_load double, reading_date date"
        )
        self.table = ParquetTable(spark, path, schema, partition="reading_date")
        self._window = F.window("timestamp", window_duration, slide_duration)
        self._qualifies = (F.col("sample_count") >= min_samples) & (
            F.col("avg_cpu_load") > limits.cpu_load
        )

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        windows = (
            filter_has_key(decode_live_lines(lines))
            .filter(F.col("cpu_load").isNotNull())
            .groupBy("host_id", self._window)
            .agg(
                F.count("*").alias("sample_count"),
                F.avg("cpu_load").alias("avg_cpu_load"),
                F.max("cpu_load").alias("max_cpu_load"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )
        updates = with_reading_date(windows, "window_start")
        return run.for_each_stateful_batch(updates, self._add_batch, "update")

    def _add_batch(self, batch: DataFrame, load_id: str) -> None:
        def merge_windows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = existing.join(updates, ["host_id", "window_start"], "left_anti")
            return unchanged.unionByName(updates.filter(self._qualifies))

        self.table.merge(batch, load_id, merge_windows)

    def read(self) -> DataFrame:
        return self.table.read().drop("reading_date")


class AlertTransitions:
    """Emits one notification when a host turns critical and one when it recovers.

    Recovery requires both sensors to be at or below lower thresholds (hysteresis), which prevents
    flapping. A line is ignored unless its timestamp is later than all of the host's earlier lines.

    Batches are normally processed incrementally from each host's state. If a batch contains a line
    that precedes those already processed, that host's notifications are recomputed from its stored
    lines under a new ``revision``, which supersedes the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: Thresholds = ALERT_LIMITS,
        recovery_limits: Thresholds = transitions.RECOVERY_LIMITS,
    ):
        line_ddl = (
            "line_no bigint, host_id string, timestamp timestamp, new_status string, "
            "temp_c double, cpu_load double"
        )
        state_ddl = (
            "host_id string, revision int, last_line_no bigint, timestamp timestamp, "
            "new_status string"
        )
        self.lines = MergeOnReadTable(
            ParquetTable(spark, f"{path}/lines", line_ddl), self._firsts
        )
        self.states = MergeOnReadTable(
            ParquetTable(spark, f"{path}/states", state_ddl), self._latest
        )
        self.notifications = MergeOnReadTable(
            ParquetTable(spark, f"{path}/notifications", f"{line_ddl}, revision int"),
            lambda df: df,
        )
        self.limits = limits
        self.recovery = recovery_limits

    @staticmethod
    def _firsts(lines: DataFrame) -> DataFrame:
        return transitions.deduplicate_lines(lines).select(*READING_KEY, "line.*")

    @staticmethod
    def _latest(states: DataFrame) -> DataFrame:
        latest = F.max(F.struct("revision", "last_line_no", "timestamp", "new_status"))
        return (
            states.groupBy("host_id")
            .agg(latest.alias("state"))
            .select("host_id", "state.*")
        )

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        decoded = filter_has_key(decode_live_lines(lines))
        classified = transitions.with_new_status(decoded, self.limits, self.recovery)
        return run.for_each_batch(classified, self._add_batch)

    def _add_batch(self, batch: DataFrame, load_id: str) -> None:
        if self.states.table.has_load(load_id):
            return
        with cached(self._firsts(batch)) as lines, cached(
            self._hosts_of(lines)
        ) as hosts:
            self.lines.add(lines, load_id)
            history = [
                hosts.filter("NOT is_overtaken").select(
                    "host_id", "timestamp", "new_status"
                )
            ]
            if not (
                replay_hosts := hosts.filter("is_overtaken").select("host_id")
            ).isEmpty():
                history.append(self.lines.read(replay_hosts))
            deduped = transitions.deduplicate_lines(
                filter_has_key(union_by_name([*history, lines]))
            )
            revisions = hosts.select("host_id", "revision", "last_line_no")
            with cached(transitions.filter_in_order_lines(deduped)) as in_order:
                # Write the state last, so a committed state implies committed notifications.
                changes = transitions.status_changes(in_order)
                self.notifications.add(changes.join(revisions, "host_id"), load_id)
                self.states.add(
                    transitions.latest_status_per_host(in_order).join(
                        revisions, "host_id"
                    ),
                    load_id,
                )

    def _hosts_of(self, lines: DataFrame) -> DataFrame:
        """Return each host's pre-batch state with its post-batch revision and last line number."""
        line_no_bounds = F.min("line_no").alias("low"), F.max("line_no").alias("high")
        hosts = lines.groupBy("host_id").agg(*line_no_bounds)
        needs_replay = F.coalesce(F.col("low") < F.col("last_line_no"), F.lit(False))
        return hosts.join(
            self.states.read(hosts.select("host_id")), "host_id", "left"
        ).withColumns(
            {
                "is_overtaken": needs_replay,
                "revision": F.zeroifnull("revision") + needs_replay.cast("int"),
                "last_line_no": F.greatest("high", "last_line_no"),
            }
        )

    def read(self) -> DataFrame:
        current = self.notifications.read(
            self.states.read().select("host_id", "revision")
        )
        return current.select(self.lines.table.schema.names)


class OverheatAfterOverload:
    """Detects overheating at most ``within_seconds`` after an overload on the same host.

    The two lines may arrive in either order and arbitrarily late. Anomalous lines are stored in
    hourly partitions. Each batch is matched against stored lines for the same hosts and nearby
    times, and only those matches are written. A stream-stream self-join would instead emit every
    pair of lines from a high-volume host.
    """

    _MATCH = ("overload_count", "last_overload_at", "peak_cpu_load")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        within_seconds: int = 10 * MINUTE,
        limits: Thresholds = ALERT_LIMITS,
    ):
        if within_seconds > HOUR:
            raise ValueError("An overload can be matched for at most an hour.")
        line_ddl = "line_no bigint, host_id string, timestamp timestamp, temp_c double"
        event_ddl = f"{line_ddl}, cpu_load double, voltage double, power_watts double, hour bigint"
        match_ddl = f"{line_ddl}, overload_count bigint, last_overload_at timestamp, peak_cpu_load double"
        self.events = MergeOnReadTable(
            ParquetTable(spark, f"{path}/events", event_ddl, partition="hour"),
            lambda df: df.hint("rebalance", "hour"),
        )
        self.matches = MergeOnReadTable(
            ParquetTable(spark, f"{path}/matches", match_ddl), self._fullest
        )
        self.within_seconds = within_seconds
        self.limits = limits

    def _fullest(self, matches: DataFrame) -> DataFrame:
        """Take each metric's maximum per line. Metrics never decrease, so it covers all matches."""
        by_line = matches.groupBy("line_no", *READING_KEY, "temp_c")
        return by_line.agg(*(F.max(name).alias(name) for name in self._MATCH))

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        events = filter_has_key(decode_live_lines(lines)).filter(
            self.limits.anomalous()
        )
        hour = time_bucket_index("timestamp", HOUR).alias("hour")
        return run.for_each_batch(
            events.select("line_no", *READING_COLUMNS, hour), self._add_batch
        )

    def _add_batch(self, batch: DataFrame, load_id: str) -> None:
        def explode_buckets(bucket_seconds: int) -> Column:
            times = (
                add_seconds("timestamp", sign * self.within_seconds)
                for sign in (-1, 0, 1)
            )
            return F.explode(
                F.array(*(time_bucket_index(time, bucket_seconds) for time in times))
            )

        with cached(batch):
            self.events.add(batch, load_id)
            parts = self.events.table.parts_touched_by(
                batch.select(explode_buckets(HOUR).alias("hour"))
            )
            buckets = batch.select(
                "host_id", explode_buckets(self.within_seconds).alias("slot")
            ).distinct()
            candidates = (
                self.events.table.read(parts)
                .withColumn("slot", time_bucket_index("timestamp", self.within_seconds))
                .join(buckets, ["host_id", "slot"], "semi")
            )
            matches = overheating_after_overload(
                candidates, self.within_seconds, self.limits
            )
            self.matches.add(matches, load_id)

    def read(self) -> DataFrame:
        return self.matches.read()
