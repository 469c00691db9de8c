"""Derive a host's region, time zone and rack from its name."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, column


class Region(NamedTuple):
    name: str
    marker: str
    time_zone: str


# Order matters: markers are matched against the host name in this order.
REGIONS = (
    Region("India Lab", "IND", "Asia/Kolkata"),
    Region("US Cloud", "us", "America/New_York"),
    Region("Germany HPC", "DE", "Europe/Berlin"),
)
OTHER_REGION = "Other"


def classify_region(
    host_id: ColumnOrName, regions: Sequence[Region] = REGIONS
) -> Column:
    """Return the first region whose marker is a case-sensitive substring of the host name."""
    matches = [F.when(column(host_id).contains(r.marker), r.name) for r in regions]
    return F.coalesce(*matches, F.lit(OTHER_REGION))


def region_time_zone(
    region: ColumnOrName, regions: Sequence[Region] = REGIONS
) -> Column:
    """Return the region's time zone, defaulting to UTC for unknown regions."""
    matches = [F.when(column(region) == r.name, r.time_zone) for r in regions]
    return F.coalesce(*matches, F.lit("UTC"))


def rack_of(host_id: ColumnOrName) -> Column:
    """Return the host name up to its last hyphen, or the full name if it has no hyphen."""
    prefix_length = (
        F.length(host_id) - F.length(F.substring_index(host_id, "-", -1)) - 1
    )
    return F.when(prefix_length < 0, column(host_id)).otherwise(
        F.left(host_id, prefix_length)
    )
