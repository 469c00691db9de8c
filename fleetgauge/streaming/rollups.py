"""Rollup tables that are updated incrementally by each batch.

Each batch writes only its own partial aggregates. The table itself is the state, so arbitrarily
late lines can be included and executors hold no state between batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.health import ALERT_LIMITS, Thresholds, status
from fleetgauge.functions.times import MINUTE, time_bucket_start
from fleetgauge.operators.decode import decode_live_lines
from fleetgauge.operators.fleet import KPI_TOTALS, kpi_total_aggregates, with_kpis
from fleetgauge.operators.quality import LATE_SECONDS, arrival_delay
from fleetgauge.operators.readings import (
    filter_has_timestamp,
    filter_has_key,
    filter_has_host,
    with_finite_sensors,
    with_reading_date,
    with_region,
)
from fleetgauge.operators.series import Measures, merge_measures
from fleetgauge.schema import LIVE_LINE, SENSORS
from fleetgauge.sources.table import ParquetTable
from fleetgauge.streaming.run import StreamRun
from fleetgauge.streaming.state import MergeOnReadTable
from fleetgauge.workspace import cached

_TOTALS_SCHEMA = (
    "record_count bigint, anomaly_count bigint, temp_sum double, temp_count bigint, "
    "cpu_sum double, cpu_count bigint, watts double"
)


def _totals_table(
    table: ParquetTable, keys: Sequence[str], measures: Measures
) -> MergeOnReadTable:
    return MergeOnReadTable(
        table, lambda df: df.groupBy(*keys).agg(*merge_measures(measures))
    )


class RegionKpis:
    """KPIs per region and event-time minute. Late lines are routed to a separate table.

    Lateness is based on each line's own arrival time. With a watermark, a single host whose clock
    runs ahead would make the lines of all other hosts late.
    """

    _KEY = ("region", "minute_start", "reading_date")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_seconds: int = LATE_SECONDS,
        limits: Thresholds = ALERT_LIMITS,
    ):
        schema = f"region string, minute_start timestamp, reading_date date, {_TOTALS_SCHEMA}"
        table = ParquetTable(spark, f"{path}/minutes", schema, partition="reading_date")
        self.totals = _totals_table(table, self._KEY, KPI_TOTALS)
        self.late_lines = ParquetTable(spark, f"{path}/late_lines", LIVE_LINE)
        self.late_seconds = late_seconds
        self.limits = limits

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(
            filter_has_timestamp(decode_live_lines(lines)), self._add_batch
        )

    def _add_batch(self, batch: DataFrame, load_id: str) -> None:
        is_late = arrival_delay() > self.late_seconds
        with cached(
            batch.withColumn("payload", F.when(is_late, F.col("payload")))
        ) as lines:
            self.late_lines.append(lines.filter(is_late), load_id)
            totals = (
                with_region(with_reading_date(lines.filter(~is_late)))
                .withColumn("minute_start", time_bucket_start("timestamp", MINUTE))
                .groupBy(*self._KEY)
                .agg(*kpi_total_aggregates(self.limits))
            )
            self.totals.add(totals, load_id)

    def read(self) -> DataFrame:
        return with_kpis(self.totals.read()).select(
            "region",
            "minute_start",
            "record_count",
            "anomaly_count",
            "avg_temp_c",
            "avg_cpu_load",
            "total_power_kw",
        )


class DailyRollup:
    """Daily aggregates per host, combining historical readings with live lines."""

    _KEY = ("host_id", "reading_date")
    _MEASURES = {**KPI_TOTALS, "live_count": F.sum, "max_temp_c": F.max}

    def __init__(
        self, spark: SparkSession, path: str, limits: Thresholds = ALERT_LIMITS
    ):
        schema = f"host_id string, reading_date date, live_count bigint, max_temp_c double, {_TOTALS_SCHEMA}"
        self.table = ParquetTable(spark, path, schema, partition="reading_date")
        self.totals = _totals_table(self.table, self._KEY, self._MEASURES)
        self.limits = limits

    def seed(self, history: DataFrame) -> None:
        """Backfill the rollup from history before the first start. Later calls are no-ops."""
        self.table.append(
            self._roll_up(with_finite_sensors(history), is_live=False), "history"
        )

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(decode_live_lines(lines), self._add_batch)

    def _roll_up(self, readings: DataFrame, is_live: bool) -> DataFrame:
        return (
            with_reading_date(filter_has_key(readings))
            .groupBy(*self._KEY)
            .agg(
                *kpi_total_aggregates(self.limits),
                F.count_if(F.lit(is_live)).alias("live_count"),
                F.max("temp_c").alias("max_temp_c"),
            )
        )

    def _add_batch(self, batch: DataFrame, load_id: str) -> None:
        self.totals.add(self._roll_up(batch, is_live=True), load_id)

    def read(self) -> DataFrame:
        return with_kpis(self.totals.read()).select(
            *self._KEY,
            F.col("record_count").alias("reading_count"),
            "live_count",
            "anomaly_count",
            "avg_temp_c",
            "max_temp_c",
            "avg_cpu_load",
        )


class HostStates:
    """The latest reading and status per host. A late line never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, path: str, limits: Thresholds = ALERT_LIMITS
    ):
        schema = (
            "host_id string, last_seen timestamp, line_no bigint, temp_c double, cpu_load double, "
            "voltage double, power_watts double, line_count bigint"
        )
        self.states = MergeOnReadTable(ParquetTable(spark, path, schema), self._newest)
        self.limits = limits

    @staticmethod
    def _newest(states: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_seen", "line_no", *SENSORS)).alias("newest")
        hosts = states.groupBy("host_id").agg(
            latest, F.sum("line_count").alias("line_count")
        )
        return hosts.select("host_id", "newest.*", "line_count")

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        readings = filter_has_key(decode_live_lines(lines)).withColumnRenamed(
            "timestamp", "last_seen"
        )
        return run.for_each_batch(
            readings.withColumn("line_count", F.lit(1)), self.states.add
        )

    def read(self) -> DataFrame:
        status_col = status(self.limits.anomalous()).alias("status")
        return self.states.read().select(
            "host_id", "last_seen", *SENSORS, status_col, "line_count"
        )


class ChattyHosts:
    """Tracks the highest-volume hosts per region with a fixed-size Misra-Gries summary.

    Each region stores at most ``counters`` hosts, plus its exact total in a row with a null host.
    Counts are underestimated by at most that total divided by ``counters + 1``.
    """

    def __init__(self, spark: SparkSession, path: str, counters: int = 200):
        self.table = ParquetTable(
            spark, path, "region string, host_id string, lines bigint"
        )
        self.counters = counters

    def start(self, lines: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(
            filter_has_host(decode_live_lines(lines)), self._add_batch
        )

    def _add_batch(self, batch: DataFrame, load_id: str) -> None:
        parts = self.table.parts()
        batch_counts = (
            with_region(batch)
            .groupingSets([["region", "host_id"], ["region"]], "region", "host_id")
            .agg(F.count("*").alias("lines"))
        )
        # The region total ranks first. Spark applies the rank limit before the shuffle.
        rank_window = Window.partitionBy("region").orderBy(F.desc("lines"), "host_id")
        is_first_evicted = F.col("place") == self.counters + 2
        cutoff = F.max(F.when(is_first_evicted, F.col("lines"))).over(
            Window.partitionBy("region")
        )
        decrement = F.zeroifnull(F.when(F.col("host_id").isNotNull(), cutoff))
        summary = (
            self.table.read(parts)
            .unionByName(batch_counts)
            .groupBy("region", "host_id")
            .agg(F.sum("lines").alias("lines"))
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= self.counters + 2)
            .select("region", "host_id", (F.col("lines") - decrement).alias("lines"))
            .filter(F.col("lines") > 0)
        )
        self.table.replace(parts, summary, load_id)

    def read(self, min_share: float = 0.05) -> DataFrame:
        """Return all hosts with at least ``min_share`` of their region's lines.

        The result may include false positives just below the threshold.
        """
        region_total = F.max("lines").over(Window.partitionBy("region"))
        estimates = self.table.read().select(
            "host_id",
            "region",
            F.col("lines").alias("estimated_lines"),
            region_total.alias("region_lines"),
        )
        share_lower_bound = min_share - 1 / self.counters
        min_lines = F.col("region_lines") * share_lower_bound
        return filter_has_host(estimates).filter(F.col("estimated_lines") >= min_lines)
