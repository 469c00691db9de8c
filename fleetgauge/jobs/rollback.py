"""Roll back a faulty or duplicate run by removing its readings from the hot table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.jobs.checks import require_same_count
from fleetgauge.operators.decode import archived_readings
from fleetgauge.operators.merging import repeat_rows
from fleetgauge.operators.readings import with_reading_date
from fleetgauge.operators.series import with_preceding_sum
from fleetgauge.schema import READING_KEY, SENSORS
from fleetgauge.sources.folders import SUCCESS_MARKER
from fleetgauge.sources.hot_table import ParquetHotTable
from fleetgauge.workspace import materialize

_ROLLBACK_PREFIX = "undo_"


def list_rolled_back_runs(hot_table: ParquetHotTable) -> list[str]:
    markers = hot_table.folder.glob(f"load_id={_ROLLBACK_PREFIX}*/{SUCCESS_MARKER}")
    return [marker.split("/")[0].partition(_ROLLBACK_PREFIX)[2] for marker in markers]


def _reading_key() -> Column:
    """Build a null-safe join key from all six reading fields."""
    return F.struct(*READING_KEY, *(finite_or_null(s).alias(s) for s in SENSORS)).alias(
        "reading"
    )


def _subtract_archived(stored_df: DataFrame, archived_counts: DataFrame) -> DataFrame:
    """Remove up to ``archived_copies`` of each reading from ``stored_df``, keeping all columns."""
    keyed_df = stored_df.select("*", _reading_key())
    variants = (
        keyed_df.join(archived_counts, "reading")
        .groupBy(*keyed_df.columns, "archived_copies")
        .count()
    )
    row_hash = F.xxhash64(*stored_df.columns)
    ranked_df = with_preceding_sum(
        materialize(variants, "undone-variants"),
        "earlier",
        "count",
        keys=["reading"],
        order=[row_hash, *stored_df.columns],
        piece=F.shiftright(row_hash, 54),
    )
    remaining = F.least(
        "count", F.col("earlier") + F.col("count") - F.col("archived_copies")
    )
    retained_df = ranked_df.filter(remaining > 0).select(
        *stored_df.columns, remaining.alias("count")
    )
    unmatched_df = keyed_df.join(archived_counts, "reading", "left_anti").drop(
        "reading"
    )
    return unmatched_df.unionByName(repeat_rows(retained_df, "count"))


def _with_copy_counts(
    archived_counts: DataFrame, stored_df: DataFrame, output_col: str
) -> DataFrame:
    copy_counts = stored_df.groupBy(_reading_key()).agg(F.count("*").alias(output_col))
    return archived_counts.join(copy_counts, "reading", "left").fillna(0, [output_col])


def roll_back_run(lines: DataFrame, run: str, hot_table: ParquetHotTable) -> DataFrame:
    """Remove one stored copy of a reading for each copy archived for ``run`` in ``lines``.

    Returns the run's distinct readings with their archived, removed and remaining counts. The
    rollback is a single load named after the run, so it is atomic and idempotent. It commits only
    after its row counts are validated. An unknown run is a no-op.
    """
    readings = archived_readings(lines.filter(F.col("run_folder") == run))
    archived_counts = readings.groupBy(_reading_key()).agg(
        F.count("*").alias("archived_copies")
    )
    archived_counts = materialize(archived_counts, "undone-readings")
    dated_df = with_reading_date(archived_counts, "reading.timestamp")
    parts = hot_table.parts_touched_by(dated_df)
    stored_df = hot_table.read_all_columns(parts)
    counts_before = materialize(
        _with_copy_counts(archived_counts, stored_df, "stored_copies"), "undone-counts"
    )

    def validate_counts(written_df: DataFrame) -> None:
        removed_count = counts_before.select(
            F.sum(F.least("archived_copies", "stored_copies"))
        ).first()[0]
        require_same_count(
            f"rollback of {run}", stored_df.count(), written_df.count() + removed_count
        )

    if not archived_counts.isEmpty() and not hot_table.has_load(_ROLLBACK_PREFIX + run):
        hot_table.replace(
            parts,
            _subtract_archived(stored_df, archived_counts),
            _ROLLBACK_PREFIX + run,
            validate_counts,
        )

    current_df = hot_table.read(hot_table.parts_touched_by(dated_df))
    removed_copies = (F.col("stored_copies") - F.col("remaining_copies")).alias(
        "removed_copies"
    )
    report = _with_copy_counts(counts_before, current_df, "remaining_copies")
    return report.select(
        "reading.*", "archived_copies", removed_copies, "remaining_copies"
    )
