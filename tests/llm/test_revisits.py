"""All WARC records in these tests are synthetic."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import functions as F

from fleetgauge.llm.revisits import resolve_revisits
from fleetgauge.llm.urls import canonical_url
from fleetgauge.llm.warc import parse_records, read_records
from tests.llm.corpus import collect_and_check, with_conflicting_columns

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
LAST_MODIFIED_HEADER = "Last-Modified: Wed, 01 Oct 2025 00:00:00 GMT"


def make_warc_record(
    record_type: str,
    record_id: str,
    path: str,
    timestamp: int,
    block: bytes,
    *fields: str,
) -> bytes:
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {datetime.fromtimestamp(timestamp, UTC):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {path if ':' in path else f'http://example.org/{path}'}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block


def make_http_headers(status: int, *headers: str) -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode()


def make_response_record(
    record_id, path, timestamp, *headers, body=b"body", status=200, fields=()
) -> bytes:
    return make_warc_record(
        "response",
        record_id,
        path,
        timestamp,
        make_http_headers(status, *headers) + body,
        *fields,
    )


def make_revisit_record(record_id, path, timestamp, *headers) -> bytes:
    return make_warc_record(
        "revisit",
        record_id,
        path,
        timestamp,
        make_http_headers(304, *headers),
        REVISIT_PROFILE_HEADER,
    )


def parse_and_resolve_revisits(spark, records: list[bytes | None]) -> list[dict]:
    raw_df = spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))
    parsed_df = parse_records(with_conflicting_columns(raw_df))
    return collect_and_check(resolve_revisits(with_conflicting_columns(parsed_df)))


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://User@WWW.Example.ORG:443/A?b=2&utm_source=x&a=1#top": "example.org/A?a=1&b=2",
        "http://example.org": "example.org/",
        "http://example.org.:8080/?gclid=1": "example.org:8080/",
        "http://[::1]:80/x": "[::1]/x",
        "mailto:someone": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame(pa.table({"url": list(cases)}))
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_resolution_outcomes_header_merging_and_malformed_records(spark):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 50_000
    records = [
        make_response_record("old", "é", 10, 'ETag: "1"'),
        make_response_record(
            "new",
            "é",
            20,
            'etag: "2"',
            "Content-Length: 9",
            "Age: 1",
            "Age: 2",
            body=body,
        ),
        make_response_record(
            "new",
            "é",
            20,
            'etag: "2"',
            "Content-Length: 9",
            "Age: 1",
            "Age: 2",
            body=body,
        ),
        make_response_record("error", "é", 21, 'ETag: "3"', status=500),
        make_response_record(
            "marked", "é", 22, 'ETag: "3"', fields=["WARC-Truncated: length"]
        ),
        make_response_record("cut", "é", 23, 'ETag: "3"')[:-1],
        make_response_record("tie-a", "b", 10, LAST_MODIFIED_HEADER, body=b"a"),
        make_response_record("tie-b", "b", 10, LAST_MODIFIED_HEADER, body=b""),
        make_revisit_record(
            "weak",
            "HTTPS://www.example.org/é#x",
            90_000,
            'ETag: W/"2"',
            "AGE:\r\n 7",
            "Content-Length: 0",
            "Connection: X-Hop",
            "X-Hop: 1",
        ),
        make_revisit_record("stale", "é", 30, 'ETag: "1"', LAST_MODIFIED_HEADER),
        make_revisit_record("same-second", "é", 20, 'ETag: "1"'),
        make_revisit_record("early", "é", 10, 'ETag: "1"'),
        make_revisit_record("dated", "b", 11, 'ETag: "9"', LAST_MODIFIED_HEADER),
        make_revisit_record("dated", "b", 11, 'ETag: "9"', LAST_MODIFIED_HEADER),
        make_warc_record("revisit", "bare", "b", 12, b"", REVISIT_PROFILE_HEADER),
        make_warc_record(
            "revisit",
            "other-profile",
            "b",
            12,
            make_http_headers(200),
            "WARC-Profile: identical-payload",
        ),
        make_revisit_record("no-url", "dns:example.org", 12),
        make_revisit_record("no-date", "b", 12).replace(b"1970-01-01T", b"never"),
        make_warc_record("request", "request", "b", 12, b"GET / HTTP/1.1\r\n\r\n"),
        *(None, b"", b"\xff\xfe junk"),
    ]
    rows = parse_and_resolve_revisits(spark, records)
    assert sorted(
        (r["record_id"], r["outcome"], r["original_id"], r["payload"]) for r in rows
    ) == [
        ("bare", "no_validator", "tie-b", None),
        ("dated", "resolved", "tie-b", b""),
        ("dated", "resolved", "tie-b", b""),
        ("early", "no_original", None, None),
        ("no-date", "unreadable", None, None),
        ("no-url", "unreadable", None, None),
        ("same-second", "resolved", "old", b"body"),
        ("stale", "validator_mismatch", "new", None),
        ("weak", "resolved", "new", body),
    ]
    [headers] = (row["headers"] for row in rows if row["record_id"] == "weak")
    assert headers == ["Content-Length: 9", 'ETag: W/"2"', "AGE: 7"]


def test_as_of_join_matches_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr("fleetgauge.llm.revisits.REVISITS_PER_COPY", 5)
    rng = random.Random(2)
    visits = [
        (f"{n:04}", rng.choice("aaabc"), 600 * rng.randrange(100)) for n in range(600)
    ]
    responses, revisits = visits[:60], visits[60:]
    records = [
        make_response_record(*visit, LAST_MODIFIED_HEADER, body=visit[0].encode())
        for visit in responses
    ]
    rows = parse_and_resolve_revisits(
        spark,
        records
        + [make_revisit_record(*visit, LAST_MODIFIED_HEADER) for visit in revisits],
    )

    def find_original_payload(revisit_path: str, revisit_ts: int) -> bytes | None:
        candidates = (
            (ts, record_id.encode())
            for record_id, path, ts in responses
            if path == revisit_path and ts < revisit_ts
        )
        return max(candidates, default=(0, None))[1]

    expected = {
        record_id: find_original_payload(path, ts) for record_id, path, ts in revisits
    }
    assert {row["record_id"]: row["payload"] for row in rows} == expected


def test_empty_archive_has_no_revisits(spark):
    assert parse_and_resolve_revisits(spark, []) == []


def test_splits_warc_files_into_records(spark, tmp_path):
    records = [
        make_response_record("a", "a", 1, body=b"\r\nWARC/1.1\r\n\r\n"),
        make_revisit_record("b", "a", 2),
    ]
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\njunk\r\n".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "broken.warc.gz").write_bytes(gzip_members[0] + gzip_members[1][:20])
    records_by_file = {}
    for row in collect_and_check(read_records(spark, str(tmp_path))):
        records_by_file.setdefault(row["file"].rpartition("/")[2], []).append(
            row["record"]
        )
    assert records_by_file == {
        "plain.warc": records,
        "packed.warc.gz": records,
        "broken.warc.gz": [records[0], b""],
    }
