"""One small synthetic file per historical feed, and the readings expected from them."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.sources.feeds import FEEDS, GERMANY, INDIA, US, Feed
from tests.rows import make_reading

CSV_HEADER = "server_code,timestamp_ist,temp_celsius,cpu_usage_percent"
CSV_LINES = [
    "IND-1,2025-11-01 05:30:00,58.5,91",
    '" IND ""b"", row-2",clock not set,"63,5",47%',
    '"",,,',
    ",,,",
]
JSON_LINE = (
    '{"instance_id": "us-1", "time_utc": "2025-11-01T00:00:00Z", '
    '"temp_fahrenheit": 96, "load_fraction": 0.5, "voltage_v": NaN}'
)
PARQUET_ROW = dict(
    node_name="DE-1", epoch_time=1761955200, temp_kelvin=308, power_watts=700
)

FEED_READINGS = [
    make_reading("IND-1", 0, 58.5, 91),
    make_reading(' IND "b", row-2', None),
    make_reading("", None),
    make_reading(None, None),
    make_reading("us-1", 0, 35.6, 50),
    make_reading("us-1", 0, 35.6, 50),
    make_reading("DE-1", 0, 34.9, watts=700),
]


def write_feed_files(root: Path) -> dict[Feed, Path]:
    feed_dirs = {feed: root / feed.name for feed in FEEDS}
    for feed_dir in feed_dirs.values():
        feed_dir.mkdir(parents=True)
    (feed_dirs[INDIA] / "a.csv").write_text("\n".join([CSV_HEADER, *CSV_LINES, ""]))
    (feed_dirs[US] / "a.json").write_text(f"{JSON_LINE}\n{JSON_LINE}\n")
    pq.write_table(
        pa.Table.from_pylist([PARQUET_ROW]), feed_dirs[GERMANY] / "a.parquet"
    )
    return feed_dirs
