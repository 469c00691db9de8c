"""Table-backed streaming state, where each micro-batch writes only its changes."""

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.sources.table import ParquetTable, new_load_id

PARTS_PER_TIER = 16


class MergeOnReadTable:
    """A table of partial aggregates that ``merge_fn`` combines at read time.

    ``merge_fn`` must give the same result however its input was pre-aggregated, as sum and max do.
    Each batch is aggregated on its own, which reduces a hot host's rows before the shuffle, and
    then appended. Once a partition has ``PARTS_PER_TIER`` parts in one tier, they are compacted
    into one part in the next. This keeps write amplification logarithmic and the number of parts
    per read small.
    """

    def __init__(self, table: ParquetTable, merge_fn: Callable[[DataFrame], DataFrame]):
        self.table = table
        self._fold = merge_fn

    def add(self, df: DataFrame, load_id: str) -> None:
        """Aggregate and append ``df``, then compact any full tiers. Idempotent per ``load_id``."""
        self.table.append(self._stored_form(df), load_id)
        compaction_groups = defaultdict(list)
        for part in self.table.parts():
            load_dir, _, partition = part.partition("/")
            tier = re.search(r"_tier(\d+)_", load_dir)
            compaction_groups[int(tier[1]) if tier else 0, partition].append(part)
        for (tier, _), parts in compaction_groups.items():
            if len(parts) >= PARTS_PER_TIER:
                compacted_df = self._stored_form(self.table.read(parts))
                self.table.replace(parts, compacted_df, new_load_id(f"tier{tier + 1}"))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered by a semi join on all ``keys_df`` columns."""
        df = self.table.read()
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "semi")
        return self._fold(df)

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return self._fold(df).to(self.table.schema)
