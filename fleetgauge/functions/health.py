"""Alert thresholds and the KPI aggregates shared by all reports on grouped readings."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.units import watts_to_kilowatts
from fleetgauge.schema import PLAUSIBLE_RANGES

CRITICAL = "critical"
NORMAL = "normal"
NO_DATA = "no_data"


def _is_above_limit(sensor: str, threshold: float) -> Column:
    value = F.col(sensor)
    return value.isNotNull() & (value > threshold) & (value < math.inf)


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds. A reading is anomalous if it is strictly above either one.

    The predicates never return null: missing and non-finite values evaluate to false.
    """

    temp_c: float = 90.0
    cpu_load: float = 90.0

    def overheating(self) -> Column:
        return _is_above_limit("temp_c", self.temp_c)

    def overloaded(self) -> Column:
        return _is_above_limit("cpu_load", self.cpu_load)

    def anomalous(self) -> Column:
        return self.overheating() | self.overloaded()

    def cause(self) -> Column:
        """Return a label for the thresholds a reading exceeds, or null if it exceeds neither."""
        return (
            F.when(self.overheating() & self.overloaded(), "both")
            .when(self.overheating(), "overheating")
            .when(self.overloaded(), "overloaded")
        )


ALERT_LIMITS = Thresholds()


def is_plausible(sensor: str) -> Column:
    """Check whether the value is in the sensor's plausible range. Null input returns null."""
    return F.col(sensor).between(*PLAUSIBLE_RANGES[sensor])


def status(is_critical: Column) -> Column:
    return F.when(is_critical, CRITICAL).otherwise(NORMAL)


def kpi_aggregates(thresholds: Thresholds = ALERT_LIMITS) -> list[Column]:
    """Return aggregates for record and anomaly counts, mean temperature and load, and total power.

    Expects finite readings. Total power sums all samples, so it grows with the group size and is 0
    when there are no samples.
    """
    return [
        F.count("*").alias("record_count"),
        F.count_if(thresholds.anomalous()).alias("anomaly_count"),
        F.avg("temp_c").alias("avg_temp_c"),
        F.avg("cpu_load").alias("avg_cpu_load"),
        watts_to_kilowatts(F.zeroifnull(F.sum("power_watts"))).alias("total_power_kw"),
    ]
