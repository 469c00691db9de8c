import math
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions import hosts, numbers, times, units
from fleetgauge.functions.health import ALERT_LIMITS, Thresholds
from fleetgauge.sources.feeds import GERMANY, INDIA, US
from tests.rows import make_df, make_reading, collect_tuples

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def check_cases(column_fn, cases: dict):
        input_df = spark.createDataFrame(pa.table({"value": list(cases)}))
        results = [
            result
            for (result,) in collect_tuples(input_df.select(column_fn(F.col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return check_cases


def test_temperatures_round_half_away_from_zero_to_one_decimal(check):
    check(
        units.fahrenheit_to_celsius,
        {95: 35.0, 96: 35.6, 185: 85.0, -197: -127.2, None: None},
    )
    check(units.kelvin_to_celsius, {308: 34.9, 358: 84.9, 0: -273.2})


def test_extreme_integers_do_not_overflow(check):
    cases = {2**63 - 1: True, -(2**63): False}
    check(lambda degrees: units.fahrenheit_to_celsius(degrees) > 0, cases)


def test_scaling_does_not_round(check):
    check(units.fraction_to_percent, {0.29: 28.999999999999996, 0.9: 90.0})
    check(units.watts_to_kilowatts, {1234.5: 1.2345})


def test_feed_timestamp_formats_parse_to_same_instant(check):
    check(INDIA.parse_time, {"2024-01-01 05:30:00": NEW_YEAR})
    check(
        US.parse_time, {"2024-01-01T00:00:00Z": NEW_YEAR, "2024-01-01T00:00:00": None}
    )
    check(GERMANY.parse_time, {1704067200: NEW_YEAR, -1: None, 1704067200000: None})


def test_parses_local_timestamp_in_named_time_zone(check):
    cases = {
        "2024-01-01 01:00:00": NEW_YEAR,
        "2024-07-01 02:00:00": NEW_YEAR.replace(month=7),
    }
    check(lambda text: times.parse_local_timestamp(text, "Europe/Berlin"), cases)


def test_malformed_or_invalid_timestamps_parse_to_null(check):
    texts = [
        "2024-01-01",
        "2024-1-1 00:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 00:00:00 ",
    ]
    check(times.parse_local_timestamp, dict.fromkeys([*texts, "now"]))


def test_time_buckets_before_epoch_round_down(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    check(lambda time: times.time_bucket_index(time, times.HOUR), {before_epoch: -1})
    check(times.utc_date, {before_epoch: before_epoch.date()})
    check(times.utc_hour_of_day, {before_epoch: 23})


def test_repeated_dst_hour_maps_to_same_local_hour(check):
    hours = {5: 1, 6: 1, 7: 2}
    cases = {
        datetime(2025, 11, 2, hour, tzinfo=UTC): local for hour, local in hours.items()
    }
    check(lambda time: times.local_hour_of_day(time, F.lit("America/New_York")), cases)


def test_classify_region_uses_first_matching_substring_rule(check):
    cases = {
        "DE-cluster-1": "US Cloud",
        "NODE-7": "Germany HPC",
        "US-EAST-1": "Other",
        "IND-us-1": "India Lab",
        None: "Other",
    }
    check(hosts.classify_region, cases)


def test_classify_region_accepts_custom_regions(check):
    regions = [hosts.Region("Edge", "edge", "UTC")]
    check(
        lambda name: hosts.classify_region(name, regions),
        {"edge-1": "Edge", "us-1": "Other"},
    )


def test_rack_is_host_prefix_before_last_hyphen(check):
    check(
        hosts.rack_of,
        {"a-b-1": "a-b", "solo": "solo", "a-": "a", "-1": "", "a-1\n": "a"},
    )


def test_parse_plain_decimal_rejects_other_formats(check):
    invalid_cases = dict.fromkeys(["63,5", "47%", " 5", "5.", "1e2", "NaN", "5\n", ""])
    check(
        numbers.parse_plain_decimal,
        {"58.5": 58.5, "-1": -1.0, "007": 7.0, **invalid_cases},
    )


def test_format_with_unit_rounds_half_away_from_zero(check):
    cases = {
        0.25: "0.3 W",
        -0.25: "-0.3 W",
        61.64999999999999: "61.7 W",
        1e7: "10000000.0 W",
    }
    check(
        lambda value: numbers.format_with_unit(value, " W"),
        {**cases, -0.04: "0.0 W", None: None},
    )


def test_bin_lower_edge_is_inclusive(check):
    cases = {0.3: 3.0, 0.29999: 2.0, -0.1: -1.0, -1e-20: -1.0, 1e30: 1e31}
    check(lambda value: numbers.bin_index(value, lambda index: index / 10), cases)


def test_thresholds_are_exclusive_and_ignore_null_and_non_finite_values(spark):
    cases = [
        (90, 90, None),
        (None, 50, None),
        (math.nan, math.inf, None),
        (90.1, None, "overheating"),
        (None, 91, "overloaded"),
        (91, 91, "both"),
    ]
    df = make_df(spark, [make_reading(temp=temp, load=load) for temp, load, _ in cases])
    actual = collect_tuples(df.select(ALERT_LIMITS.anomalous(), ALERT_LIMITS.cause()))
    assert actual == [(cause is not None, cause) for *_, cause in cases]
    assert df.filter(Thresholds(temp_c=100, cpu_load=40).anomalous()).count() == 4
