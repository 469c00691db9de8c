"""Resolve "not modified" WARC revisit records to their original content.

A revisit record stores only the server's 304 response. Its content comes from the latest earlier
full response for the same URL, provided their validators match, and the headers are updated
following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4). The as-of join uses headers only;
payloads are shuffled once, at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import materialize
from fleetgauge.llm.spans import let
from fleetgauge.llm.urls import canonical_url
from fleetgauge.llm.warc import get_header
from fleetgauge.operators.normalize import union_by_name

# Connection-specific headers, and headers that describe the stored payload.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

REVISITS_PER_COPY = 1000

_BUCKET_SECONDS = 3600


def _as_of_join(lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the latest strictly earlier ``original`` for each (``key``, ``captured_at``) lookup.

    Records are pre-aggregated to one row per URL and timestamp before the shuffle. To avoid skew
    from hot URLs, the window is partitioned into hourly buckets, and one row per bucket
    forward-fills the latest response into later buckets.
    """
    timeline = (
        responses.unionByName(
            lookups.withColumn("asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("key", "captured_at")
        .agg(F.max("original").alias("own"), F.max("asked").alias("asked"))
        .withColumn("bucket", F.floor(F.unix_seconds("captured_at") / _BUCKET_SECONDS))
    )

    def get_previous(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("own", ignorenulls=True).over(window)

    buckets = timeline.groupBy("key", "bucket").agg(F.max("own").alias("own"))
    forward_filled = buckets.select(
        "key", "bucket", get_previous("bucket", "key").alias("carried")
    )
    within_bucket = timeline.withColumn(
        "nearby", get_previous("captured_at", "key", "bucket")
    ).filter("asked")
    return within_bucket.join(forward_filled, ["key", "bucket"]).select(
        "key", "captured_at", F.coalesce("nearby", "carried").alias("original")
    )


def _revalidation_outcome(new_headers: Column, original: Column) -> Column:
    """Classify a revisit by weak ETag comparison, or Last-Modified if either ETag is missing."""

    def header_matches(name: str) -> Column:
        new = get_header(new_headers, name)
        old = get_header(original["headers"], name)
        return F.regexp_replace(new, "^W/", "") == F.regexp_replace(old, "^W/", "")

    validators_match = F.coalesce(
        header_matches("ETag"), header_matches("Last-Modified")
    )
    return (
        F.when(F.col("key").isNull() | F.col("captured_at").isNull(), "unreadable")
        .when(original.isNull(), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored header lines that are not overridden, followed by the new ones.

    Hop-by-hop and payload headers in ``new_headers`` are ignored.
    """

    def split_lines(headers: Column) -> Column:
        return F.regexp_extract_all(headers, F.lit(r"\n([^\s:]++:[^\r\n]*+)"), 1)

    def get_name(line: Column) -> Column:
        return F.lower(F.substring_index(line, ":", 1))

    def exclude(lines: Column, names: Column) -> Column:
        return let(
            names,
            lambda arr: F.filter(lines, lambda x: ~F.array_contains(arr, get_name(x))),
        )

    connection = F.lower(F.coalesce(get_header(new_headers, "Connection"), F.lit("")))
    excluded = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), F.split(connection, " *, *")
    )
    return let(
        exclude(split_lines(new_headers), excluded),
        lambda updates: F.concat(
            exclude(split_lines(stored_headers), F.transform(updates, get_name)),
            updates,
        ),
    )


def _with_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads on ``capture``, salting hot keys to spread them across tasks."""
    resolved = revisits.filter(F.col("capture").isNotNull())
    n_salts = F.ceil(F.count("*") / REVISITS_PER_COPY).alias("copies")
    hot_keys = materialize(
        resolved.groupBy("capture").agg(n_salts).filter("copies > 1"), "popular"
    )
    salt = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    replicated_payloads = payloads.join(hot_keys, "capture").select(
        "capture", salt, "payload"
    )
    salted = resolved.join(hot_keys, "capture").withColumn(
        "copy", F.col("number") % F.col("copies")
    )
    return union_by_name(
        [
            resolved.join(hot_keys, "capture", "left_anti").join(payloads, "capture"),
            salted.join(replicated_payloads, ["capture", "copy"]).drop(
                "copy", "copies"
            ),
            revisits.filter(F.col("capture").isNull()),
        ]
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`warc.parse_records`.

    Each row has ``record_id``, ``url``, ``canonical_url``, ``captured_at`` and an ``outcome``:
    ``resolved``, ``validator_mismatch``, ``no_validator`` (no validator present on both sides),
    ``no_original``, or ``unreadable`` (missing URL or timestamp). ``original_id`` and
    ``original_at`` identify the latest strictly earlier untruncated 200 response. Only resolved
    revisits have merged ``headers`` and a ``payload``, which may be empty or of any length.

    Timestamp ties between responses are broken by the greatest record id. Duplicate responses are
    deduplicated, while duplicate revisits each produce a row. Other records and columns are
    ignored, and empty input gives empty output.
    """
    is_full = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("is_truncated")
    )
    is_revisit = (F.col("warc_type") == "revisit") & (
        F.col("profile").endswith("server-not-modified") | (F.col("status") == 304)
    )
    # Record ids may be null or duplicated, so the payload join needs a composite key.
    capture_key_cols = (
        "record_id",
        F.unix_micros("captured_at"),
        F.xxhash64("url", "payload"),
    )
    records = records.withColumn("capture", F.concat_ws(" ", *capture_key_cols))
    original_cols = "captured_at", "record_id", "capture", "headers"
    url_key = canonical_url(F.col("url")).alias("key")
    index = records.filter(is_full | is_revisit).select(
        url_key, "warc_type", "url", *original_cols
    )
    index = materialize(index, "captures")

    is_response = F.col("warc_type") == "response"
    join_keys = ["key", "captured_at"]
    valid_captures = index.dropna(subset=join_keys)
    originals = _as_of_join(
        valid_captures.filter(~is_response).select(join_keys),
        valid_captures.filter(is_response).select(
            *join_keys, F.struct(*original_cols).alias("original")
        ),
    )
    joined = index.filter(~is_response).join(
        materialize(originals, "originals"), join_keys, "left"
    )
    joined = joined.withColumn(
        "outcome", _revalidation_outcome(F.col("headers"), F.col("original"))
    )
    is_resolved = F.col("outcome") == "resolved"
    merged_headers = merge_headers(F.col("original.headers"), F.col("headers"))
    revisits = materialize(
        joined.select(
            "record_id",
            "url",
            F.col("key").alias("canonical_url"),
            "captured_at",
            "outcome",
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_at"),
            F.when(is_resolved, merged_headers).alias("headers"),
            F.when(is_resolved, F.col("original.capture")).alias("capture"),
            F.monotonically_increasing_id().alias("number"),
        ),
        "revisits",
    )
    payloads = (
        records.filter(is_full).select("capture", "payload").dropDuplicates(["capture"])
    )
    return _with_payloads(revisits, payloads).drop("capture", "number")
