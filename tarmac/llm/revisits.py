"""Resolve a web archive's "not modified" revisit records to the content they refer to.

When a server returns 304, a crawler stores a WARC revisit record without a body. The body comes
from the latest prior full response for the same URL, provided that their validators match. The
headers come from that response too, updated by HTTP cache rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only URLs and timestamps and is partitioned by hour, so a frequently fetched URL
is spread over many tasks. Bodies are joined last, and only those referenced by a revisit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    floor,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    split,
    transform,
    trim,
    unix_micros,
    when,
    xxhash64,
)

from tarmac.llm.urls import canonicalize_url
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.operators.keys import first_per_key, skew_safe_join
from tarmac.operators.running import running_max, add_running_aggregates
from tarmac.sources.scratch import materialize

# One row per WARC record: its WARC-* fields, followed by its HTTP message.
RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,"
    " truncated string, payload_digest string,"
    " status int, headers array<struct<name string, value string>>, payload binary"
)

# Headers that apply only to a single connection.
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
# Headers that describe the stored payload, which a message without a body cannot change.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
_MICROS_PER_HOUR = 3_600_000_000


def resolve_revisits(
    records: DataFrame, *, require_validator: bool = True
) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must follow `RECORD_SCHEMA`.

    A not-modified revisit has the profile `server-not-modified`, or no profile and status 304. A
    full response has status 200 and is not truncated. The result has the revisit's `record_id`,
    `target_uri`, canonical `url` and `warc_date`, the `response_id` and `response_date` of the
    latest strictly earlier full response, and an `outcome`:

    - `resolved`: the validators match. Only these rows have `headers` and a `payload`.
    - `validator_mismatch`: the revisit validates another version. Older responses are not tried.
    - `no_validator`: the two share no validator. Resolved instead if `require_validator` is false.
    - `no_response`: there is no such response, or the revisit lacks a date or a valid URL.

    Responses with the same timestamp are deduplicated to the smallest record id, with nulls last.
    Duplicate revisits each produce a row. Null headers and payloads are treated as empty. Other
    records and columns are ignored.
    """
    records = records.select(
        *(
            "record_id",
            "warc_type",
            "target_uri",
            "warc_date",
            "profile",
            "truncated",
            "status",
        ),
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
        coalesce(col("payload").cast("binary"), lit(b"")).alias("payload"),
        canonicalize_url(col("target_uri")).alias("url"),
        unix_micros(col("warc_date").cast("timestamp")).alias("time"),
    )
    not_modified = coalesce(
        col("profile").endswith("server-not-modified"), col("status") == 304
    )
    revisits = materialize(
        records.filter((lower("warc_type") == "revisit") & not_modified).drop("payload")
    )
    responses = records.filter(
        "lower(warc_type) = 'response' AND status = 200 AND truncated IS NULL"
    ).selectExpr(
        "url",
        "time AS response_time",
        "record_id AS response_id",
        "warc_date AS response_date",
        "payload_digest AS stored_digest",
        "headers AS stored_headers",
        "payload",
    )

    join_keys = ["url", "response_time"]
    latest_times = materialize(_find_latest_prior_responses(revisits, responses))
    stored_responses = first_per_key(
        KeyBloomFilter(latest_times, *join_keys).matches(responses),
        join_keys,
        [
            asc_nulls_last("response_id"),
            xxhash64("stored_digest", "stored_headers", "payload"),
        ],
    )
    keyed_revisits = skew_safe_join(revisits, latest_times, ["url", "time"])
    joined = skew_safe_join(
        keyed_revisits, stored_responses, join_keys, where=isnotnull("response_time")
    )

    validators_match = _validators_match()
    outcome = (
        when(isnull("response_time"), "no_response")
        .when(coalesce(validators_match, lit(not require_validator)), "resolved")
        .when(isnull(validators_match), "no_validator")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        *(
            "record_id",
            "target_uri",
            "url",
            "warc_date",
            "response_id",
            "response_date",
            "outcome",
        ),
        when(is_resolved, _merge_headers()).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _find_latest_prior_responses(
    revisits: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the latest prior `response_time` for each revisit `url` and `time` that has one."""
    # Shift responses forward by one microsecond so that they only match strictly later revisits.
    response_events = responses.selectExpr(
        "url", "response_time + 1 AS time", "response_time", "false AS asked"
    )
    revisit_events = revisits.selectExpr(
        "url", "time", "NULL AS response_time", "true AS asked"
    )
    timeline = materialize(
        response_events.union(revisit_events)
        .groupBy("url", "time")
        .agg(
            F.max("response_time").alias("response_time"), F.max("asked").alias("asked")
        )
    ).dropna(subset=["url", "time"])
    hour = floor(col("time") / _MICROS_PER_HOUR)
    aggregates = {"response_time": running_max("response_time")}
    return (
        add_running_aggregates(timeline, ["url"], hour, ["time"], aggregates)
        .filter("asked AND response_time IS NOT NULL")
        .drop("asked")
    )


def _validators_match() -> Column:
    """Return whether the revisit and response validators match, or null if they share none.

    ETag takes precedence over Last-Modified. A weak ETag matches a weak or strong stored ETag,
    while a strong ETag matches only a strong one. Payload digests must also match.
    """
    etag = _get_first_header_value("headers", "etag")
    stored_etag = _get_first_header_value("stored_headers", "etag")
    same_etag = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    same_date = _get_first_header_value(
        "headers", "last-modified"
    ) == _get_first_header_value("stored_headers", "last-modified")
    same_digest = lower("payload_digest") == lower("stored_digest")
    return least(coalesce(same_etag, same_date), same_digest)


def _merge_headers() -> Column:
    """Return the stored headers that are not replaced, then the revisit's permitted updates."""
    connection = lower(array_join(_get_header_values("headers", "connection"), ","))
    excluded = concat(
        lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), split(connection, r"[\s,]+")
    )
    names = array_compact(
        array_except(transform("headers", _get_header_name), excluded)
    )

    def apply_updates(replaced: Column) -> Column:
        return concat(
            F.filter(
                "stored_headers",
                lambda field: ~array_contains(replaced, _get_header_name(field)),
            ),
            F.filter(
                "headers",
                lambda field: array_contains(replaced, _get_header_name(field)),
            ),
        )

    # Passing the names through a one-element array evaluates them once instead of once per header.
    return transform(array(names), apply_updates)[0]


def _get_header_name(field: Column) -> Column:
    return lower(field["name"])


def _get_header_values(headers: str, name: str) -> Column:
    return F.filter(headers, lambda field: _get_header_name(field) == name)["value"]


def _get_first_header_value(headers: str, name: str) -> Column:
    return nullif(trim(get(_get_header_values(headers, name), 0)), lit(""))
