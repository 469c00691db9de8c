"""Generates a small dataset dense in edge cases. All names and malformed lines are synthetic.

Values are sampled from short lists, so that ties, boundary values and exact gaps are common.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIME = pa.timestamp("us", "UTC")
TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()

COLUMNS = {
    "server_metrics": dict(
        host_id=TEXT,
        timestamp=TIME,
        temp_c=REAL,
        cpu_load=REAL,
        voltage=REAL,
        power_watts=REAL,
    ),
    "live_lines": dict(line_no=WHOLE, received_at=TIME, payload=TEXT),
    "archive_lines": dict(line_id=WHOLE, run_folder=TEXT, line_text=TEXT),
    "india_feed": dict(
        server_code=TEXT,
        timestamp_ist=TEXT,
        temp_celsius=TEXT,
        cpu_usage_percent=TEXT,
        source_file=TEXT,
    ),
    "us_feed": dict(
        instance_id=TEXT,
        time_utc=TEXT,
        temp_fahrenheit=WHOLE,
        load_fraction=REAL,
        voltage_v=REAL,
        source_file=TEXT,
    ),
    "germany_feed": dict(
        node_name=TEXT,
        epoch_time=WHOLE,
        temp_kelvin=WHOLE,
        power_watts=WHOLE,
        source_file=TEXT,
    ),
}

# The three days from this date span the retention cutoff and the end of DST in New York.
START = datetime(2025, 10, 31, tzinfo=UTC)

BUSY_HOSTS = [
    "us-a-1",
    "us-a-2",
    "us-a-",
    "IND-r-1",
    "IND-r-1 ",
    "DE-k-1",
    "DE-k-2",
    "solo",
    "",
]
RARE_HOSTS = [
    None,
    "  ",
    "DE-cluster-1",
    'IND "b", row-2',
    "a\\b\nc",
    "￮-1",
    "😀-1",
    "x" * 300,
]
TIME_STEPS_SECONDS = [
    0,
    0.25,
    1,
    299,
    300,
    301,
    599,
    600,
    600,
    600,
    600,
    601,
    1799.75,
    1800,
    1801,
    3600,
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
BAD_TIMES = [
    None,
    "",
    "soon",
    "2025-02-30 10:00:00",
    "2025-11-01 24:00:00",
    "2025-11-01 10:00:60",
    "2025-11-1 10:00:00",
    " 2025-11-01 10:00:00",
    "2025-11-01 10:00:00\n",
    "2025-11-01 10:00:00.5",
    "2025-11-01T10:00:00",
    "0000-01-01 00:00:00",
]
BAD_LINES = [
    "",
    "   ",
    "\t",
    "PING",
    "null",
    "42",
    "[]",
    '[{"temp_c":95}]',
    "{",
    "{} x",
    "{}{}",
]


def write_dataset(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all six tables as Parquet. Tables with no rows given are written empty."""
    for table_name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(table_name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{table_name}.parquet", row_group_size=500)
    return str(output_dir)


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _generate_stored_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for host in BUSY_HOSTS + RARE_HOSTS:
        event_time, temp = START, 50.0
        temp_change_prob = rng.choice([0.05, 0.5])
        for _ in range(330 if host in BUSY_HOSTS else rng.choice([1, 35])):
            event_time += timedelta(
                seconds=rng.choice(TIME_STEPS_SECONDS) + 90_000 * (rng.random() < 0.001)
            )
            if rng.random() < temp_change_prob:
                temp = rng.choice(
                    [0.0, 40.1, 45.0, 50.3, 51.0, 60.1, 90.0, 90.1, 97.0, 125.0]
                )
            row = (
                host,
                (
                    event_time
                    if host != "DE-k-2"
                    else event_time.replace(minute=0, second=0, microsecond=0)
                ),
                _maybe_edge_case(rng, temp, [*BAD_NUMBERS, -127.0, -0.0, 255.0]),
                _maybe_edge_case(
                    rng,
                    rng.choice([0.0, 5.5, 20, 20, 47, 90, 91]),
                    [*BAD_NUMBERS, 180.0],
                ),
                _maybe_edge_case(
                    rng, rng.choice([0.0, 11.49, 11.5, 12.0, 12.5, 12.51]), BAD_NUMBERS
                ),
                _maybe_edge_case(
                    rng, rng.choice([0.0, 400.0, 400.0, 650.5]), [*BAD_NUMBERS, -1.0]
                ),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    outlier_times = [
        None,
        datetime.fromtimestamp(-0.5, UTC),
        datetime.fromtimestamp(300, UTC),
    ]
    for host in BUSY_HOSTS[:2]:
        rows += [
            (host, event_time, 95.0, 95.0, 11.0, 500.0) for event_time in outlier_times
        ]
    rows += [(None,) * 6] * 3
    rows += [("us-a-1", START + timedelta(hours=30), 93.0, 10.0, 12.0, 0.0)] * 2100
    rng.shuffle(rows)
    return rows


def _generate_live_lines(rng: random.Random) -> list[tuple]:
    rows = []
    line_no = -5
    received_at = START + timedelta(hours=46)
    edge_values = [None, "93", 64.5, 91.0, True, [95], {"temp_c": 99}, 2**31, -1, 126]
    extra_fields = {
        "fan_rpm": [1200, "off", None, 1.5],
        "load_id": [7],
        "Temp_C": [99],
        "disk": [{"temp_c": 97}, [1], False],
        "grüße": ["a\nb"],
    }
    for _ in range(1500):
        line_no += rng.choice([1, 1, 7, 2**23])
        received_at += timedelta(seconds=rng.choice([0, 0, 0.5, 0.5, 29, 30, 60]))
        minute = received_at.replace(second=0, microsecond=0)
        event_time = minute - timedelta(
            seconds=rng.choice([0] * 12 + [60, 540, 600, 601, 7200, -120])
        )
        fields = {
            "host_id": _maybe_edge_case(
                rng, rng.choice(BUSY_HOSTS + ["us-a-1"] * 5), RARE_HOSTS
            ),
            "timestamp": _maybe_edge_case(
                rng, f"{event_time:%F %T}", [*BAD_TIMES, 5, "1969-12-31 23:59:00"]
            ),
            "temp_c": _maybe_edge_case(
                rng, rng.choice([50, 50, 85, 86, 90, 91]), [*edge_values, 255]
            ),
            "cpu_load": _maybe_edge_case(
                rng, rng.choice([85, 85, 90, 91, 100]), edge_values
            ),
            "voltage": _maybe_edge_case(rng, 0, [*edge_values, "NaN"]),
            "power_watts": _maybe_edge_case(rng, 512.5, edge_values),
        }
        fields |= {
            key: rng.choice(extra_fields[key])
            for key in extra_fields
            if rng.random() < 0.1
        }
        items = [item for item in fields.items() if rng.random() > 0.01]
        rng.shuffle(items)
        payload = json.dumps(dict(items), ensure_ascii=rng.random() < 0.5)
        variants = [
            payload[: rng.randrange(len(payload))],
            f" {payload} ",
            payload.replace("512.5", "1e999"),
        ]
        rows.append(
            (
                line_no,
                received_at,
                _maybe_edge_case(rng, payload, BAD_LINES + variants * 4),
            )
        )
        if rng.random() < 0.05:
            line_no += 1
            rows.append((line_no, received_at, rng.choice(rows)[2]))
    return [*rows, (line_no + 1, received_at + timedelta(seconds=500), "PING")]


def _generate_archive_lines(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    run_folders = [
        "batch_run_2025-11-03_02-07-44",
        "stream_run_2025-11-02_00-00-21",
        "batch_run_2025-02-30_00-00-00",
        "stream_run_2025-11-02_00-00-21\n",
        "_other/run=1",
        "",
    ]
    rows = []
    for line_id, reading in enumerate(rng.choices(readings, k=900)):
        fields = dict(zip(COLUMNS["server_metrics"], reading))
        if event_time := fields["timestamp"]:
            ist_time = (
                (event_time + timedelta(minutes=330))
                .isoformat()
                .replace("+00:00", "+05:30")
            )
            epoch_ms = round(event_time.timestamp() * 1000)
            serialized_time = rng.choice(
                [event_time.isoformat().replace("+00:00", "Z"), ist_time, epoch_ms]
            )
            invalid_times = [*BAD_TIMES, str(epoch_ms), float(epoch_ms), 2**62, True]
            fields["timestamp"] = _maybe_edge_case(rng, serialized_time, invalid_times)
        fields["host_id"] = _maybe_edge_case(
            rng, fields["host_id"], [7, ["us-a-1"], "only-archived"]
        )
        fields |= {key: "NaN" for key in fields if fields[key] in BAD_NUMBERS[1:]}
        text = json.dumps(fields)
        malformed_lines = [*BAD_LINES, "{}", text[:-1]]
        rows.append(
            (
                3 * line_id,
                rng.choice(run_folders),
                _maybe_edge_case(rng, text, malformed_lines),
            )
        )
    return rows + [
        (line_id + 1, "rerun", text)
        for line_id, run, text in rows
        if run == run_folders[0]
    ]


def _generate_feeds(
    rng: random.Random, readings: list[tuple]
) -> dict[str, list[tuple]]:
    bad_numbers = [
        None,
        "",
        "N/A",
        "63,5",
        "47%",
        " 5",
        "5.",
        ".5",
        "+5",
        "1e2",
        "-1",
        "126",
        "٥",
    ]
    epoch_edge_cases = [None, 0, -1, 253402300799, 253402300800, 2**62]
    source_files = ["a", "b", "B", "_c d/e+f%20", "", "é"]
    feeds = {"india_feed": [], "us_feed": [], "germany_feed": []}
    for host, event_time, *_ in rng.choices([row for row in readings if row[1]], k=400):
        feeds["india_feed"].append(
            (
                _maybe_edge_case(rng, host, RARE_HOSTS),
                _maybe_edge_case(
                    rng, f"{event_time + timedelta(minutes=330):%F %T}", BAD_TIMES
                ),
                _maybe_edge_case(rng, rng.choice(["0", "58.5", "125"]), bad_numbers),
                _maybe_edge_case(rng, rng.choice(["-0", "091", "100"]), bad_numbers),
                rng.choice(source_files),
            )
        )
        feeds["us_feed"].append(
            (
                _maybe_edge_case(rng, host, RARE_HOSTS),
                _maybe_edge_case(
                    rng,
                    f"{event_time:%FT%TZ}",
                    [*BAD_TIMES, f"{event_time:%FT%T}+00:00"],
                ),
                _maybe_edge_case(rng, rng.randint(32, 257), [None, 31, 258, -197]),
                _maybe_edge_case(
                    rng, rng.choice([0.0, 0.29, 0.9, 1.0]), [*BAD_NUMBERS, 47.0, 1e308]
                ),
                _maybe_edge_case(rng, 12.0, [*BAD_NUMBERS, -0.1]),
                rng.choice(source_files),
            )
        )
        feeds["germany_feed"].append(
            (
                _maybe_edge_case(rng, host, RARE_HOSTS),
                _maybe_edge_case(rng, int(event_time.timestamp()), epoch_edge_cases),
                _maybe_edge_case(rng, rng.randint(274, 398), [None, 0, 273, 399]),
                _maybe_edge_case(rng, 700, [None, -1, 0]),
                rng.choice(source_files),
            )
        )
    for name, rows in feeds.items():
        rows.append((*[None] * (len(COLUMNS[name]) - 1), "a"))
    return feeds


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _generate_stored_readings(rng)
    return {
        "server_metrics": readings,
        "live_lines": _generate_live_lines(rng),
        "archive_lines": _generate_archive_lines(rng, readings),
        **_generate_feeds(rng, readings),
    }
