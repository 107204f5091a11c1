import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from tarmac.llm.revisits import RECORD_SCHEMA, resolve_revisits
from tarmac.llm.urls import canonicalize_url
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
ETAG_HEADER = 'ETag: "1"'


def record(
    kind,
    key,
    url,
    offset_seconds,
    headers,
    status,
    payload=None,
    profile=None,
    **fields,
) -> tuple:
    date = (
        None
        if offset_seconds is None
        else datetime(2025, 9, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
    )
    header_pairs = (
        None if headers is None else [tuple(line.split(": ")) for line in headers]
    )
    uri = url and f"http://{url}"
    truncated = fields.get("truncated")
    digest = fields.get("digest")
    return (
        key,
        kind,
        uri,
        date,
        profile,
        truncated,
        digest,
        status,
        header_pairs,
        payload,
    )


def response(
    key, url, offset_seconds, headers=(ETAG_HEADER,), status=200, **fields
) -> tuple:
    fields.setdefault("payload", f"body {key}".encode())
    return record("response", key, url, offset_seconds, headers, status, **fields)


def revisit(
    key, url, offset_seconds, headers=(ETAG_HEADER,), profile=PROFILE, **fields
) -> tuple:
    return record(
        "revisit", key, url, offset_seconds, headers, 304, profile=profile, **fields
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        " <HTTP://A.Example:80> ": "http://a.example/",
        "https://a.example:443/%c3%a9/B%zz%?b=2&utm_source=x&&a=%2f#top": (
            "https://a.example/%C3%A9/B%zz%?a=%2F&b=2"
        ),
        "https://a.example:80/?gclid=1": "https://a.example:80/",
        "a.example/page": None,
        "http:///page": None,
        "": None,
        None: None,
    }
    urls = table(spark, "url string, expected string", cases.items())
    assert_same_rows(urls.select("url", canonicalize_url(col("url"))), cases.items())


def test_revisits_resolve_to_latest_prior_response(spark):
    rng = random.Random(1)
    visits = [
        (
            f"{i:04}",
            rng.choice(["hot", f"cold{rng.randrange(40)}"]),
            rng.randrange(60) * 600,
        )
        for i in range(900)
    ]
    responses, revisits = visits[:200], visits[200:]
    expected = []
    for key, url, revisit_ts in revisits:
        candidates = [
            (-ts, resp_id)
            for resp_id, resp_url, ts in responses
            if resp_url == url and ts < revisit_ts
        ]
        latest_id = min(candidates)[1] if candidates else None
        expected.append((key, latest_id, latest_id and f"body {latest_id}".encode()))
    rows = [response(*visit) for visit in responses]
    rows += [
        revisit(key, f"{url.upper()}:80/#x", revisit_ts)
        for key, url, revisit_ts in revisits
    ]
    resolved = resolve_revisits(table(spark, RECORD_SCHEMA, rows))
    assert_same_rows(resolved.select("record_id", "response_id", "payload"), expected)


def test_cache_validators_determine_outcome(spark):
    weak_etag = 'etag: W/"1"'
    other_etag = 'ETag: "2"'
    last_modified = "Last-Modified: Monday"
    cases = [
        ([ETAG_HEADER], [ETAG_HEADER], None, "resolved"),
        ([ETAG_HEADER], [weak_etag], None, "resolved"),
        ([weak_etag], [weak_etag], None, "resolved"),
        ([weak_etag], [ETAG_HEADER], None, "validator_mismatch"),
        (
            [ETAG_HEADER, last_modified],
            [other_etag, last_modified],
            None,
            "validator_mismatch",
        ),
        (
            [ETAG_HEADER, last_modified],
            [ETAG_HEADER, "Last-Modified: Friday"],
            None,
            "resolved",
        ),
        ([ETAG_HEADER, last_modified], [last_modified], None, "resolved"),
        ([last_modified], ["Last-Modified: Friday"], None, "validator_mismatch"),
        ([ETAG_HEADER], [last_modified], None, "no_validator"),
        (None, None, None, "no_validator"),
        (None, None, "SHA1:A", "resolved"),
        ([ETAG_HEADER], [ETAG_HEADER], "sha1:B", "validator_mismatch"),
    ]
    rows = []
    for i, (response_headers, revisit_headers, digest, _) in enumerate(cases):
        rows.append(response("older", f"host{i}", 0, revisit_headers))
        rows.append(
            response("latest", f"host{i}", 1, response_headers, digest="sha1:A")
        )
        rows.append(revisit(f"{i:02}", f"host{i}", 2, revisit_headers, digest=digest))
    records = table(spark, RECORD_SCHEMA, rows)

    results = sorted(resolve_revisits(records).collect())
    assert [row.outcome for row in results] == [case[-1] for case in cases]
    assert all(
        (row.payload == b"body latest") == (row.outcome == "resolved")
        for row in results
    )
    lenient_results = sorted(
        resolve_revisits(records, require_validator=False).collect()
    )
    assert [row.outcome for row in lenient_results] == [
        case[-1].replace("no_validator", "resolved") for case in cases
    ]


def test_only_permitted_headers_are_merged(spark):
    response_headers = [
        ETAG_HEADER,
        "Content-Length: 9",
        "Link: a",
        "Link: b",
        "Server: old",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "content-length: 0",
        "LINK: c",
        "Link: d",
        "Connection: close, X-Hop",
        "X-Hop: 1",
    ]
    rows = [
        response("a", "h", 0, response_headers),
        revisit("b", "h", 1, [*revisit_headers, "Age: 5", ETAG_HEADER]),
    ]
    (result,) = resolve_revisits(table(spark, RECORD_SCHEMA, rows)).collect()
    assert [": ".join(header) for header in result.headers] == [
        *("Content-Length: 9", "Server: old", "X-Hop: kept"),
        *("LINK: c", "Link: d", "Age: 5", ETAG_HEADER),
    ]


def test_handles_edge_case_rows(spark):
    large_payload = b"\xff" * 5_000_000
    rows = [
        *[response("full", "a", 0, payload=large_payload)] * 2,
        response(None, "a", 0),
        response("error", "a", 1, status=503),
        response("cut", "a", 2, truncated="length"),
        response("undated", "a", None),
        response("no url", None, 0),
        response("no body", "b", 0, payload=None),
        *[revisit("repeated", "a", 9)] * 2,
        revisit("same instant", "a", 0),
        revisit("undated", "a", None),
        revisit("no url", None, 9),
        revisit(None, "b", 9, profile=None),
        revisit("other profile", "a", 9, profile="identical-payload-digest"),
        (None,) * 10,
    ]
    records = with_clashing_columns(
        table(spark, RECORD_SCHEMA, rows), "url time outcome asked"
    )
    assert_same_rows(
        resolve_revisits(records).select(
            "record_id", "response_id", "outcome", "payload"
        ),
        [
            *[("repeated", "full", "resolved", large_payload)] * 2,
            *(
                (key, None, "no_response", None)
                for key in ("same instant", "undated", "no url")
            ),
            (None, "no body", "resolved", b""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(table(spark, RECORD_SCHEMA, [])).collect() == []
