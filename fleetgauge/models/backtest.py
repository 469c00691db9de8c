"""Backtesting helpers: predictive models hold out the last date and train only on earlier data."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, time_bucket_index
from fleetgauge.sources.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """A model's predictions and its evaluation metrics on the test date."""

    predictions: DataFrame
    metrics: Mapping[str, float | str | None]

    def report(self, output_dir: str) -> None:
        """Log the metrics and keep them in ``metrics.json``."""
        metrics_json = json.dumps(dict(self.metrics))
        log.info("on the test date: %s", metrics_json)
        Folder(self.predictions.sparkSession, output_dir).write_note(
            "metrics.json", metrics_json
        )


def get_test_day(df: DataFrame, time_col: str = "timestamp") -> int:
    """Return the last date in ``df`` as days since the Unix epoch, or 0 if there are no rows."""
    return df.select(F.zeroifnull(time_bucket_index(F.max(time_col), DAY))).first()[0]
