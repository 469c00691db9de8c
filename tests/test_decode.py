"""Test decoding against a strict JSON parser. All lines, valid or malformed, are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.jobs.evolution import append_with_new_sensors
from fleetgauge.operators.decode import decode_archive_lines, decode_live_lines
from fleetgauge.operators.quality import schema_drift
from fleetgauge.operators.validate import validate_live_lines
from fleetgauge.schema import SENSORS
from fleetgauge.sources.hot_table import ParquetHotTable
from tests.rows import at, make_df, payload, collect_tuples

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**33), 2**33),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text('ab9"\\é{}[],', max_size=4),
)
keys = st.sampled_from([*SENSORS, "Temp_C", "note"])
values = st.recursive(
    scalars,
    lambda children: st.lists(children) | st.dictionaries(keys, children),
    max_leaves=3,
)


@st.composite
def lines(draw) -> str:
    document = draw(st.dictionaries(keys, values) | values)
    text = json.dumps(document, ensure_ascii=draw(st.booleans()))
    start = draw(st.integers(0, len(text)))
    end = draw(st.sampled_from([start, start, start + 1, len(text)]))
    return (
        text[:start]
        + draw(st.sampled_from(["", "", "", " ", *"{}[],:\"x'"]))
        + text[end:]
    )


def decode_strictly(line: str) -> tuple:
    try:
        fields = json.loads(line)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return ("corrupt" if line.strip(" ") else "blank", None, None, None, None)

    def parse_int32(value):
        return (
            float(value) if type(value) is int and -(2**31) <= value < 2**31 else None
        )

    def parse_number(value):
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    parsers = (parse_int32, parse_int32, parse_number, parse_number)
    return (
        "parsed",
        *(parse(fields.get(sensor)) for parse, sensor in zip(parsers, SENSORS)),
    )


def decode(spark, texts, *columns):
    lines_df = make_df(
        spark,
        [(line_no, at(0), text) for line_no, text in enumerate(texts)],
        "live_lines",
    )
    return collect_tuples(decode_live_lines(lines_df).select(*columns))


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(st.lists(lines(), min_size=30, max_size=30))
def test_decoding_matches_strict_parser(spark, texts):
    assert decode(spark, texts, "line_status", *SENSORS) == list(
        map(decode_strictly, texts)
    )


def test_text_around_json_object_marks_line_corrupt(spark):
    line = payload(temp_c=95)
    texts = [
        line + " x",
        line + line,
        f"{line},{line}",
        f"[{line}]",
        line + "]",
        line + ",{}]",
    ]
    assert set(decode(spark, texts, "line_status", "temp_c")) == {("corrupt", None)}


def test_injected_end_of_line_sentinel_marks_line_corrupt(spark):
    texts = [
        payload(temp_c=99) + ',{"_end_of_line":true}]' + suffix
        for suffix in ("", " junk")
    ]
    archive_df = make_df(spark, [(0, "run", text) for text in texts], "archive_lines")
    archive_rows = collect_tuples(
        decode_archive_lines(archive_df).select("line_status", "temp_c")
    )
    assert (
        decode(spark, texts, "line_status", "temp_c")
        == archive_rows
        == [("corrupt", None)] * 2
    )


def test_seconds_are_optional_in_archive_timestamps(spark):
    cases = {
        "2025-11-01T10:00Z": at(36_000),
        "2025-11-01T10:00+05:30": at(16_200),
        "2025-11-01T10:00:00,5-01": at(39_600.5),
        "2025-11-01T10:00": None,
    }
    rows = [(0, "run", json.dumps({"timestamp": text})) for text in cases]
    decoded_df = decode_archive_lines(make_df(spark, rows, "archive_lines"))
    assert collect_tuples(decoded_df.select("timestamp")) == list(zip(cases.values()))


def test_host_names_are_unescaped_and_otherwise_unchanged(spark):
    names = [" DE-1 ", "", 'a "b", c', "prüfstand-😀"]
    assert decode(spark, map(payload, names), "host_id", "timestamp") == [
        (n, at(0)) for n in names
    ]


def test_both_archive_formats_decode_to_same_reading(spark):
    texts = [
        '{"host_id":"a","timestamp":"2025-11-01T00:00:00.250Z","cpu_load":"NaN","temp_c":5}',
        '{"host_id":"a","timestamp":"2025-11-01T05:30:00.250+05:30","temp_c":5.0}',
        '{"host_id":"a","timestamp":1761955200250,"cpu_load":null,"temp_c":5e0}',
    ]
    lines_df = make_df(spark, [(0, "run", text) for text in texts], "archive_lines")
    decoded_df = decode_archive_lines(lines_df).select(
        "host_id", "timestamp", "temp_c", "cpu_load"
    )
    assert collect_tuples(decoded_df) == [("a", at(0.25), 5.0, None)] * 3


def test_pathological_json_does_not_fail_jobs_or_affect_other_lines(spark, tmp_path):
    texts = [
        '{"fan": 1, "fan": 2, "temp_c": 5, "temp_c": "x"}',
        '{"host_id": {"a": 1, "a": 2}, "disk": {"a": 1, "a": 2}, "fan": 3}',
        '{"deep": ' + "[" * 5000 + "]" * 5000 + "}",
        '{"timestamp": ' + "9" * 5000 + ', "fan": 1e99999}',
        '{"host_id": "\\ud800", "": 0, "\\u0000": 1}',
        payload(rpm=1),
    ]
    live_df = make_df(
        spark, [(n, at(0), text) for n, text in enumerate(texts)], "live_lines"
    )
    archive_df = make_df(
        spark, [(n, "run", text) for n, text in enumerate(texts)], "archive_lines"
    )

    assert len(collect_tuples(decode_archive_lines(archive_df))) == len(texts)
    assert collect_tuples(
        validate_live_lines(live_df).filter("reason IS NULL").select("line_no")
    ) == [(5,)]
    assert ("rpm", "number", False, 1, 1, at(0), at(0)) in collect_tuples(
        schema_drift(live_df)
    )
    table = ParquetHotTable(spark, str(tmp_path))
    assert append_with_new_sensors(live_df, table, "a") == ["fan", "rpm"]
