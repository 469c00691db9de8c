"""Timestamp parsing and bucketing. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Unix seconds at the start of year 1 and the end of year 9999.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

# Spark's cast accepts many more formats than the feeds allow, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def _match_or_null(text: ColumnOrName, pattern: str) -> Column:
    return F.when(column(text).rlike(rf"^{pattern}\z"), column(text))


def parse_local_timestamp(text: ColumnOrName, zone: str = "Z") -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as local time at a UTC offset or in a named zone."""
    return F.concat(
        _match_or_null(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"), F.lit(f" {zone}")
    ).try_cast("timestamp")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ssZ``. Any other format yields null."""
    return _match_or_null(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z").try_cast(
        "timestamp"
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ISO-8601 with ``Z`` or an offset, at minute, second or sub-second precision."""
    matched = _match_or_null(
        text, rf"{_DATE_PATTERN}T\d\d:\d\d(:\d\d([.,]\d+)?)?{_OFFSET_PATTERN}"
    )
    with_seconds = F.regexp_replace(matched, r"^(.{16})(?!:)", "$1:00")
    return F.replace(with_seconds, F.lit(","), F.lit(".")).try_cast("timestamp")


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert Unix seconds to a timestamp. Negative values and those past year 9999 yield null."""
    return F.timestamp_seconds(
        F.when(column(seconds).between(0, MAX_EPOCH_SECOND), column(seconds))
    )


def epoch_millis_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert Unix milliseconds to a timestamp. Values outside years 1 to 9999 yield null."""
    in_range = column(millis).between(
        MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999
    )
    return F.timestamp_millis(F.when(in_range, column(millis)))


def time_bucket_index(time: ColumnOrName, seconds: int) -> Column:
    """Return the epoch-based index of the ``seconds``-wide bucket containing ``time``."""
    return F.floor(F.unix_seconds(time) / seconds)


def time_bucket_start(time: ColumnOrName, seconds: int) -> Column:
    """Return the start of the ``seconds``-wide bucket containing ``time``."""
    return F.timestamp_seconds(time_bucket_index(time, seconds) * seconds)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour_of_day(time: ColumnOrName) -> Column:
    return F.pmod(time_bucket_index(time, HOUR), F.lit(24)).cast("int")


def local_hour_of_day(time: ColumnOrName, zone: Column) -> Column:
    """Return the local hour in ``zone``, accounting for daylight saving time."""
    return utc_hour_of_day(F.from_utc_timestamp(time, zone))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(time: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * MICROS_PER_SECOND)
