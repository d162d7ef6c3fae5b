"""Resolve "not modified" revisit records in a web archive to their original content.

A crawler that receives HTTP 304 stores a revisit record without a payload. Its content comes from the latest earlier
full response for the same canonical URL, provided that the validators match. Its headers are that response's headers,
updated according to the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathermart.llm.expressions import let
from weathermart.llm.skew import join_salted
from weathermart.llm.tasks import stage
from weathermart.llm.urls import canonicalize_url
from weathermart.sources.scratch import drop_materialized

RESOLVED, UNVERIFIED = "resolved", "unverified"
MISMATCH = "validator_mismatch"
NO_RESPONSE = "no_earlier_response"
MALFORMED = "malformed"

# Headers that a 304 never updates: those that describe the stored payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-connection",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "upgrade",
)

_CAPTURE_KEY = ["url", "captured_at"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve every server-not-modified revisit among records as ``warc.parse_records`` gives them.

    A full response has status 200 and is not truncated. It must be strictly earlier; of several at one instant the
    highest record id counts. Each revisit row, repeated or not, is returned with its canonical ``url``, the
    ``response_id`` and ``response_at`` that it was matched to, and a ``resolution``:

    - ``resolved``: its ETag, or else its Last-Modified or payload digest, agrees, and no digest disagrees;
    - ``unverified``: it names no validator that could be checked;
    - ``validator_mismatch``, ``no_earlier_response``, or ``malformed`` without a usable URL or time.

    The first two have the merged ``headers`` and the response's ``payload``; for the others these are null.
    """
    is_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("truncated").isNull()
    )
    is_not_modified = F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & is_not_modified
    captures = records.filter(is_response | is_revisit).select(
        canonicalize_url(F.col("target_uri")).alias("url"),
        "captured_at",
        "record_id",
        "target_uri",
        "payload_digest",
        F.coalesce("headers", F.array()).alias("headers"),
        (F.col("warc_type") == "revisit").alias("is_revisit"),
        F.unhex(F.sha2("payload", 256)).alias("content"),
        "payload",
    )
    capture_metadata = stage(captures.drop("payload"))
    latest_responses = stage(
        _latest_responses(capture_metadata.dropna(subset=_CAPTURE_KEY))
    )
    has_content = F.col("resolution").isin(RESOLVED, UNVERIFIED)
    matched = stage(
        join_salted(
            capture_metadata.filter("is_revisit"),
            latest_responses,
            _CAPTURE_KEY,
            "revisits",
            "left",
        )
        .withColumn("resolution", _resolution_status())
        .select(
            "record_id",
            "target_uri",
            *_CAPTURE_KEY,
            "resolution",
            F.col("response.record_id").alias("response_id"),
            F.col("response.captured_at").alias("response_at"),
            F.when(
                has_content, merge_headers(F.col("response.headers"), F.col("headers"))
            ).alias("headers"),
            F.when(has_content, F.col("response.content")).alias("content"),
        )
    )
    drop_materialized(capture_metadata, latest_responses)
    payloads = (
        captures.filter(~F.col("is_revisit"))
        .select("content", "payload")
        .dropDuplicates(["content"])
    )
    referenced_payloads = stage(
        payloads.join(matched.groupBy("content").count(), "content")
    )
    return join_salted(matched, referenced_payloads, ["content"], "count", "left").drop(
        "content"
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge new headers into the stored ones, replacing all values of each name unless the header is protected."""
    connection_headers = F.split(
        F.lower(F.coalesce(get_header(new_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )

    def is_updatable(field: Column) -> Column:
        return ~_header_name(field).isin(*PROTECTED_HEADERS) & ~F.array_contains(
            connection_headers, _header_name(field)
        )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda field: ~F.exists(
                updates, lambda update: _header_name(update) == _header_name(field)
            ),
        )
        return F.concat(unchanged, updates)

    return let(F.filter(new_headers, is_updatable), apply_updates)


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header with the given lower-case name, or null if it is absent."""
    return F.get(F.filter(headers, lambda field: _header_name(field) == name), 0)[
        "value"
    ]


def _header_name(field: Column) -> Column:
    return F.lower(field["name"])


def _latest_responses(capture_metadata: DataFrame) -> DataFrame:
    """Find the latest earlier ``response`` for each URL and timestamp that has ``revisits`` (an as-of join).

    Captures are pre-aggregated to one row per URL and timestamp before the shuffle. One window is partitioned by URL
    and minute, and another forward-fills the latest response across minutes, so no task gets a hot URL's full history.
    """
    response = F.struct(
        "captured_at", "record_id", "content", "payload_digest", "headers"
    )
    by_timestamp = stage(
        capture_metadata.groupBy(*_CAPTURE_KEY)
        .agg(
            F.max(F.when(~F.col("is_revisit"), response)).alias("own"),
            F.count_if("is_revisit").alias("revisits"),
        )
        .withColumn(
            "minute",
            F.timestamp_diff(
                "MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), "captured_at"
            ),
        )
    )

    def previous_response(*partition_cols: str, order: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("own", ignorenulls=True).over(preceding)

    by_minute = by_timestamp.groupBy("url", "minute").agg(F.max("own").alias("own"))
    forward_filled = by_minute.select(
        "url",
        "minute",
        previous_response("url", order="minute").alias("from_earlier_minutes"),
    )
    return (
        by_timestamp.withColumn(
            "from_same_minute", previous_response("url", "minute", order="captured_at")
        )
        .filter(F.col("revisits") > 0)
        .join(forward_filled, ["url", "minute"])
        .select(
            *_CAPTURE_KEY,
            "revisits",
            F.coalesce("from_same_minute", "from_earlier_minutes").alias("response"),
        )
    )


def _resolution_status() -> Column:
    new_headers = F.col("headers")
    stored_headers = F.col("response.headers")
    etag = get_header(new_headers, "etag")
    stored_etag = get_header(stored_headers, "etag")
    last_modified = get_header(new_headers, "last-modified")
    # A strong ETag matches only the same strong ETag. A weak ETag matches either the weak or the strong form.
    same_etag = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    digest = F.lower("payload_digest")
    stored_digest = F.lower("response.payload_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    same_digest = F.when(same_algorithm, digest == stored_digest)
    validator_matches = F.coalesce(
        same_etag,
        last_modified == get_header(stored_headers, "last-modified"),
        same_digest,
    )
    return (
        F.when(F.col("url").isNull() | F.col("captured_at").isNull(), MALFORMED)
        .when(F.col("response").isNull(), NO_RESPONSE)
        .when(validator_matches & F.coalesce(same_digest, F.lit(True)), RESOLVED)
        .when(etag.isNull() & last_modified.isNull() & same_digest.isNull(), UNVERIFIED)
        .otherwise(MISMATCH)
    )
