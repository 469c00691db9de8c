"""Parsing, binning and formatting of sensor values."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite.

    Spark orders NaN above infinity, so two comparisons suffice. Both support predicate pushdown.
    """
    value = column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse text such as ``-12`` or ``58.5``. Units, exponents, commas and padding yield null."""
    return F.when(
        column(text).rlike(r"^-?\d+(\.\d+)?\z"), column(text).try_cast("double")
    )


def exceeds(value: ColumnOrName, threshold: float) -> Column:
    """Check whether a value exceeds the threshold at six decimals, ignoring floating-point error."""
    return (column(value) > threshold) & (F.round(value, 6) > threshold)


def has_variation(value: ColumnOrName) -> Column:
    """Check whether a group's values differ.

    Compares min and max because a variance merged across tasks can exceed 0 for constant values.
    """
    return F.min(value) < F.max(value)


def bin_index(value: ColumnOrName, edge_fn: Callable[[Column], Column]) -> Column:
    """Return the bin index ``i``, as a double, such that ``edge_fn(i) <= value < edge_fn(i + 1)``.

    With a bin width of 0.1, flooring the quotient would put 0.3 in the 0.2 bin. Instead, the
    quotient only selects the nearest edge, and the value is compared directly with that edge.
    """
    nearest_index = F.rint(column(value) / edge_fn(F.lit(1.0)))
    return nearest_index + F.when(
        column(value) < edge_fn(nearest_index), -1.0
    ).otherwise(0.0)


def format_with_unit(value: ColumnOrName, unit: str) -> Column:
    """Format to one decimal (ties away from zero) and append ``unit``. Nulls are preserved."""
    # Round twice because floating-point summation can turn a mean of 61.65 into 61.649999999999.
    rounded = F.round(F.round(value, 9), 1)
    return F.when(
        rounded.isNotNull(), F.concat(F.format_string("%.1f", rounded), F.lit(unit))
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``. Nulls are preserved."""
    value = column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )
