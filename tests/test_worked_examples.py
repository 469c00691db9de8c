"""Check queries against hand-calculated results, using readings at each report's boundaries."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import series
from fleetgauge.plans.catalog import discover_queries
from tests.awkward_data import write_dataset
from tests.rows import at, make_df, payload, make_reading, collect_tuples

HOUR, DAY = 3600, 86_400
EVE = date(2025, 10, 31)
FIRST = date(2025, 11, 1)
THIRD = date(2025, 11, 3)
US, INDIA = "US Cloud", "India Lab"

ALERT_READINGS = [
    make_reading("us-a", -600, 91, 10),
    make_reading("us-a", 0, 50, 90.5),
    make_reading("us-a", 0, 60, 20),
    make_reading("us-a", 600, 90, 90),
    make_reading("us-a", 1000, 99),
    make_reading("us-a", 1100),
    make_reading("us-a", 2 * DAY + 1100, None, 95),
    make_reading("IND-a", 0, math.nan, math.inf),
]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on input rows and checks the result, ignoring order."""

    def assert_query_result(
        query_name: str,
        input_rows: list,
        expected: list,
        table="server_metrics",
        where="true",
    ):
        data_dir = write_dataset(tmp_path, **{table: input_rows})
        actual = collect_tuples(
            discover_queries()[query_name](spark, data_dir).filter(where)
        )
        expected_approx = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]
        assert len(actual) == len(expected_approx) and all(
            row in actual for row in expected_approx
        ), actual

    return assert_query_result


def test_alert_episodes(expect):
    expected = [
        ("us-a", at(-600), at(0), at(600), 2, 91, 90.5),
        ("us-a", at(1000), at(1000), at(1100), 1, 99, None),
        ("us-a", at(2 * DAY + 1100), at(2 * DAY + 1100), None, 1, None, 95),
    ]
    expect("alert_episodes", ALERT_READINGS, expected)


def test_alert_recovery(expect):
    expect(
        "alert_recovery_by_region",
        ALERT_READINGS,
        [(US, 3, 1, 650, 1200, (400 + 2 * DAY) / 2)],
    )


def test_overheat_lead_up(expect):
    readings = [
        make_reading("a", -3 * DAY, None, 95),
        make_reading("a", -HOUR - 1, None, 80),
        *[make_reading("a", -HOUR, None, 10)] * 2,
        make_reading("a", -1, 90, 40),
        make_reading("a", 0, 91, 99),
        make_reading("a", 1, 92),
        make_reading("always-hot", 0, 95),
    ]
    expect("overheat_lead_up", readings, [("a", at(0), 91, 3, 20, at(-3 * DAY))])


def test_stuck_sensors(expect):
    readings = [make_reading("twelve", n * 5 * HOUR, 50) for n in range(-3, 9)] + [
        make_reading("twelve", 1)
    ]
    readings += [make_reading("eleven", n, 50) for n in range(11)] * 2
    readings += [make_reading("broken", n, 50) for n in range(20)] + [
        make_reading("broken", 10, 51)
    ]
    expect(
        "stuck_sensors", readings, [("twelve", at(-15 * HOUR), at(40 * HOUR), 50, 12)]
    )


def test_temperature_spikes(expect):
    def make_host_readings(host: str, first_second: int, last_temp: float) -> list:
        seconds = (first_second, -5, -4, -3, -2, -1, 0)
        temps = (47, 53, 49, 51, 50, 50, last_temp)
        return [
            make_reading(host, second, temp) for second, temp in zip(seconds, temps)
        ]

    readings = (
        make_host_readings("spike", -7200, 59)
        + make_host_readings("at-four", -7200, 58)
        + make_host_readings("five-points", -7201, 99)
    )
    expect("temperature_spikes", readings, [("spike", at(0), 59, 6, 50.0, 4.5)])


def test_resampling(expect):
    readings = [
        make_reading("a", -900, 0),
        make_reading("a", 900, 18),
        make_reading("a", 2701, 5),
    ]
    readings.append(make_reading("a", 3000, 7))
    interpolated = [
        ("a", at(second), 9 + second / 100, True) for second in (-600, 0, 600)
    ]
    expect("resample_temperature", readings, [*interpolated, ("a", at(3000), 7, False)])


def test_daily_energy(expect):
    power_samples = [(-600, 300), (-600, 600), (0, 0), (1200, 100), (3001, 900)]
    readings = [
        make_reading("a", second, watts=value) for second, value in power_samples
    ]
    expect(
        "host_daily_energy",
        readings,
        [("a", EVE, 600, 0.1, 600), ("a", FIRST, 3000, 0.25, 300)],
    )


def test_rack_peak_power(expect):
    power_samples = [
        ("r-1", 0, 100),
        ("r-1", 599, 300),
        ("r-2", 599, 200),
        ("r-1", 600, 500),
    ]
    readings = [
        make_reading(host, second, watts=w)
        for host, second, w in [*power_samples, ("r-2", 1200, 200)]
    ]
    expect("rack_peak_power", readings, [("r", FIRST, 0.5, at(0), 2, 0.4)])


def test_capacity_percentiles(expect):
    readings = [make_reading("at-twenty", None, None, load) for load in range(2, 22)]
    readings += [make_reading("at-ninety", 0, None, 90)] * 19 + [
        make_reading("at-ninety", 0, None, 91)
    ]
    readings += [
        make_reading("idle", 0, None, 19.5),
        make_reading("busy", 0, None, 90.5),
    ]
    expected = [
        ("at-twenty", 20, 11, 20, 21, "normal"),
        ("at-ninety", 20, 90, 90, 91, "normal"),
        ("idle", 1, 19.5, 19.5, 19.5, "idle"),
        ("busy", 1, 90.5, 90.5, 90.5, "overloaded"),
    ]
    expect("host_capacity_percentiles", readings, expected)


def test_latest_state(expect):
    readings = [
        make_reading("a", HOUR, None, 1),
        make_reading("a", HOUR, 95, 2),
        make_reading("a", HOUR, 45),
    ]
    readings += [make_reading("b", 0, 91), make_reading("c", -1, 91)]
    expected = [
        ("a", at(HOUR), 45, None, None, None, -25, None, "normal"),
        ("b", at(0), 91, None, None, None, 0, None, "critical"),
        ("c", at(-1), 91, None, None, None, 0, None, "silent"),
    ]
    expect("host_latest_state", readings, expected)


def test_worst_hosts(expect):
    readings = [make_reading(f"us-{n}", 0, 91) for n in range(8)] + [
        make_reading("us-z", 0, 92)
    ]
    readings += [make_reading("us-twice", 0, None, 91)] * 2 + [
        make_reading("us-eleventh", 0, None, 99)
    ]
    expected = [
        (FIRST, US, 1, "us-twice", 2, 2, None, 91),
        (FIRST, US, 2, "us-z", 1, 1, 92, None),
    ]
    expected += [(FIRST, US, 3 + n, f"us-{n}", 1, 1, 91, None) for n in range(8)]
    expect(
        "worst_hosts_by_day", [*readings, make_reading("IND-1", 0, 90, 90)], expected
    )


def test_voltage_excursions(expect):
    readings = [make_reading("fine", voltage=volts) for volts in (11.5, 12.5, 0)]
    samples = [(80, 11.4), (None, 11.0), (10, 12.6), (10, 12), (10, 0)]
    readings += [
        make_reading("weak", load=load, voltage=volts) for load, volts in samples
    ]
    expect("voltage_excursions", readings, [("weak", FIRST, 4, 2, 1, 11.0, 12.6, 80)])


def test_region_day_kpis(expect):
    readings = [
        make_reading("us-a", -1, 91, watts=500),
        make_reading("us-a", 0, 89, 10),
        make_reading(None, 0, 93),
    ]
    expected = [
        ("day_region", EVE, US, 1, 1, 1, 1, 91, None, 0.5),
        ("day_region", FIRST, US, 1, 1, 0, 0, 89, 10, 0),
        ("day_region", FIRST, "Other", 1, 0, 1, 0, 93, None, 0),
        ("day", EVE, None, 1, 1, 1, 1, 91, None, 0.5),
        ("day", FIRST, None, 2, 1, 1, 0, 91, 10, 0),
        ("region", None, US, 2, 1, 1, 1, 90, 10, 0.5),
        ("region", None, "Other", 1, 0, 1, 0, 93, None, 0),
        ("total", None, None, 3, 1, 2, 1, 91, 10, 0.5),
    ]
    expect("region_day_kpis", [*readings, make_reading("us-b", None, 1)], expected)


def test_cpu_trend_history(expect):
    load_samples = [(-3301, 100), (-3300, 10), (0, 40), (299, 70), (299, None)]
    expected = [
        (US, at(-3600), 1, 100, 100, 100),
        (US, at(-3300), 1, 10, 10, 55),
        (US, at(0), 3, 55, 70, 40),
    ]
    expect(
        "cpu_trend_history",
        [make_reading(second=s, load=load) for s, load in load_samples],
        expected,
    )


def test_fleet_availability(expect):
    readings = [
        make_reading("us-a", -1),
        make_reading("us-a", 2 * HOUR),
        make_reading("us-b", 0),
    ] * 2
    expected = [
        (US, at(-HOUR), 1, 1, 1, 1, 0),
        (US, at(0), 2, 1, 0.5, 1, 1),
        (US, at(2 * HOUR), 1, 1, 1, 0, 1),
    ]
    expect("fleet_availability", readings, expected)


def test_distribution_shift(expect):
    temp_samples = [
        (-1, -0.1),
        (-1, 50),
        (0, 54.9),
        (0, 55),
        (0, 55),
        (0, 59),
        (2 * DAY, 55),
    ]
    expected = [
        (US, EVE, 2, -5, None),
        (US, FIRST, 4, 55, 0.75),
        (US, THIRD, 1, 55, None),
    ]
    expect(
        "temperature_distribution_shift",
        [make_reading("us", *sample) for sample in temp_samples],
        expected,
    )


def test_ingest_delay(expect):
    arrivals = [
        ("a", 600, 0),
        ("a", 600.5, 0),
        ("a", 601, -9),
        ("a", 602, 602),
        ("b", 603, 663),
    ]
    lines = [
        (n, at(ingest_time), payload(host, event_time))
        for n, (host, ingest_time, event_time) in enumerate(arrivals)
    ]
    expected = [("a", 4, 600.25, 610, 2, 1, True), ("b", 1, -60, -60, 0, 0, False)]
    expect("ingest_delay_by_host", lines, expected, "live_lines")


def test_sensor_coverage(expect):
    readings = [
        make_reading("IND", None, temp)
        for temp in (None, math.nan, -math.inf, 0, -3, 7, 7, 7)
    ]
    null_sensor_stats = [
        (s, 8, 8, 0, 0, 0, 0, None, None)
        for s in ("cpu_load", "voltage", "power_watts")
    ]
    sensor_stats = [("temp_c", 8, 1, 2, 1, 4, 0.5, -3, 7), *null_sensor_stats]
    expect(
        "sensor_coverage", readings, [(None, INDIA, *stats) for stats in sensor_stats]
    )


def test_host_name_variants(expect):
    readings = [
        make_reading(host) for host in ("IND-1", "IND-1", "ind-1", " IND-1 ", "IND-2")
    ]
    expected = [
        ("ind-1", "Other", 1, "IND-1", INDIA),
        (" IND-1 ", INDIA, 1, "IND-1", INDIA),
    ]
    expect("host_name_variants", readings, expected)


def test_shared_host_names(expect):
    def make_host_readings(
        host: str, temp: float, start: int = 0, step: int = 600
    ) -> list:
        return [
            make_reading(host, second, temp) for second in range(start, 2 * HOUR, step)
        ]

    readings = (
        make_host_readings("plain", 50)
        + make_host_readings("loaded-thrice", 50) * 3
        + make_host_readings("eager", 50, step=120)
    )
    readings += make_host_readings("same-second", 50) + make_host_readings(
        "same-second", 51
    )
    readings += make_host_readings("soon-after", 50) + make_host_readings(
        "soon-after", 50, start=60
    )
    readings += make_host_readings("alternating", 50) + make_host_readings(
        "alternating", 70, start=300
    )
    expected = [("same-second", 12, 0.5, 2), ("soon-after", 12, 0.5, 2)]
    expect("shared_host_names", readings, [*expected, ("alternating", 12, 10 / 12, 2)])


def test_archive_repeated_runs(expect):
    iso_payload, millis_payload = (
        json.dumps({"timestamp": t}) for t in ("2025-11-01T00:00:00Z", 1761955200000)
    )
    lines_by_run = {
        "first": [iso_payload, "{}"],
        "again": ["{}", "", millis_payload],
        "more": [iso_payload, "{}", "{}"],
    }
    run_line_pairs = [
        (run, text) for run, lines in lines_by_run.items() for text in lines
    ]
    lines = [(line_number, *pair) for line_number, pair in enumerate(run_line_pairs)]
    expect("archive_repeated_runs", lines, [("again", "first", 2)], "archive_lines")


def test_alert_rule_backtest(expect):
    temp_samples = [
        (-3600, 96),
        (-3000, 80),
        (0, 91),
        (600, 91),
        (1800, 91),
        (3601, 91),
    ]
    readings = [make_reading("a", *sample) for sample in temp_samples] + [
        make_reading("b", 0, 99)
    ]
    expected = [
        ("temp_c", 90, 0, 4, 2, 1, 0, 3600),
        ("temp_c", 90, 600, 1, 1, 1, 0, -600),
        ("temp_c", 90, 1800, 1, 1, 1, 0, -1800),
        ("temp_c", 95, 0, 2, 1, 1, 0, 3600),
        ("temp_c", 95, 600, 0, 0, 0, 1, None),
        ("temp_c", 95, 1800, 0, 0, 0, 1, None),
    ]
    expect(
        "alert_rule_backtest",
        readings,
        expected,
        where="sensor = 'temp_c' AND threshold >= 90",
    )


def test_value_runs_merge_across_day_boundaries(spark):
    samples = [(-DAY - 1, 1), (-1, 1), (0, 1), (1, 2), (2, 1), (3 * DAY, 1)]
    readings_df = make_df(spark, [make_reading("a", *sample) for sample in samples])
    runs_df = series.value_runs(readings_df, "temp_c", {}, keep=F.lit(True))
    assert sorted(
        collect_tuples(
            runs_df.select("started_at", "ended_at", "point_count", "next_at")
        )
    ) == [
        (at(-DAY - 1), at(0), 3, at(1)),
        (at(1), at(1), 1, at(2)),
        (at(2), at(3 * DAY), 2, None),
    ]


def test_lookback_window_includes_start_and_excludes_end(spark):
    readings_df = make_df(
        spark,
        [make_reading("a", *sample) for sample in [(4, 1), (5, 2), (10, 4), (15, 8)]],
    )
    lookback_df = series.with_lookback(readings_df, 10, {"total": (F.sum, "temp_c")})
    actual = collect_tuples(lookback_df.select("temp_c", series.lookback_sum("total")))
    assert sorted(actual) == [(1, 0), (2, 1), (4, 3), (8, 6)]


def test_order_statistics_count_duplicates_across_buckets(spark):
    readings_df = make_df(
        spark, [make_reading(temp=temp) for temp in (10, -0.5, 10, 9.9, 31, 10)]
    )
    ranks = {"second": F.lit(2), "fifth": F.lit(5), "last": F.col("sample_count")}
    assert collect_tuples(
        series.order_statistics(readings_df, "temp_c", ranks, 10)
    ) == [("us-a-1", 6, 9.9, 10, 31)]
