import base64
import hashlib
import random
import re
import string

from tarmac.llm import queries
from tarmac.llm.secret_scan import scan_secrets
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string"

# All keys, passwords and digests in this file are fake test data.
FAKE_SECRET_KEY = "q7Zk2VxP9mLw4RtB8nYc1HdJ"
FAKE_AWS_ACCESS_KEY = "AKIA" + "Q7ZK2VXP9MLW4RTB"
HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()


def found(spark, vocabulary, texts: list[str | None]) -> list[list[tuple[str, str]]]:
    docs = with_clashing_columns(
        table(spark, SCHEMA, enumerate(texts)), "secrets kind start"
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in sorted(scan_secrets(docs, vocabulary).collect())
    ]


def test_returns_expected_spans_for_patterns_and_edge_cases(spark, vocabulary):
    cases = [
        (None, []),
        ("", []),
        ('👩‍👧 é PassWord\' :  "abc.12" ', [("assign", "PassWord' :  \"abc.12")]),
        ("apikey=abcde api_key=abcdef", [("assign", "api_key=abcdef")]),
        ("token=token: abcdefgh", []),
        ("to\u212aen=abcdefgh secret\t=abcdefgh", []),
        (
            f"token = '{HEX_DIGEST}'",
            [("assign", f"token = '{HEX_DIGEST}"), ("hex", HEX_DIGEST)],
        ),
        (
            f"secret:{FAKE_AWS_ACCESS_KEY}",
            [
                ("assign", f"secret:{FAKE_AWS_ACCESS_KEY}"),
                ("access", FAKE_AWS_ACCESS_KEY),
            ],
        ),
        (f"{'a' * 23} {'a' * 24}", [("hex", "a" * 24)]),
        (
            f"passwd={FAKE_SECRET_KEY} or {FAKE_SECRET_KEY}",
            [("assign", f"passwd={FAKE_SECRET_KEY}"), ("random", FAKE_SECRET_KEY)],
        ),
        (
            f"passwd={FAKE_SECRET_KEY} or {FAKE_SECRET_KEY}",
            [("assign", f"passwd={FAKE_SECRET_KEY}"), ("random", FAKE_SECRET_KEY)],
        ),
        (
            f"{generate_text(random.Random(1), 300_000)} {FAKE_SECRET_KEY}",
            [("random", FAKE_SECRET_KEY)],
        ),
        ("x-" * 500_000 + "Aa", []),
    ]
    texts, expected = zip(*cases)
    assert found(spark, vocabulary, texts) == list(expected)


def test_digests_identifiers_and_long_words_are_not_flagged(spark, vocabulary):
    digest = hashlib.sha256(b"made up").digest()
    non_secrets = [
        HEX_DIGEST.upper(),
        "sha256-" + base64.b64encode(digest).decode(),
        "Content-MD5: " + base64.b64encode(digest[:16]).decode(),
        "sha1:" + base64.b32encode(digest[:20]).decode(),
        "orders/3f2b8c1e-9d4a-4b7e-a1c6-5e0f7d2a9b34/lines",
        "01J9ZK3V7Q8X2M5N4P6R0T1W9Y",
        "4111111111111111 2025-09-01T120000Z",
        "AbstractSingletonProxyFactoryBean getElementsByTagName parseUtf8ToBase64String",
        "MAX_RETRY_COUNT_PER_HOST /usr/share/doc/libxml2/examples/index",
        "Donaudampfschifffahrtsgesellschaft internationalization",
        "RECHTSSCHUTZVERSICHERUNG anticonstitutionnellement x86_64-linux-gnu-gcc",
    ]
    assert found(spark, vocabulary, non_secrets) == [[]] * len(non_secrets)


def test_detects_random_keys_without_keywords(spark, vocabulary):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters,
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits + "-_",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 64)))
        for alphabet in alphabets * 100
    ]
    spans = found(spark, vocabulary, [f"Connect with {key}, please." for key in keys])
    assert sum(
        span == [("random", key)] for span, key in zip(spans, keys)
    ) >= 0.97 * len(keys)


def test_detects_all_lowercase_and_all_uppercase_random_keys(spark, vocabulary):
    rng = random.Random(3)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 64)))
        for alphabet in alphabets * 100
    ]
    spans = found(spark, vocabulary, [f"Connect with {key}, please." for key in keys])
    assert sum(
        span == [("random", key)] for span, key in zip(spans, keys)
    ) >= 0.9 * len(keys)


def test_digest_uses_assignment_span_starting_at_key_name(spark, vocabulary, tmp_path):
    docs = table(spark, SCHEMA, [(1, f"👩 token={HEX_DIGEST}")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:48,hex:8:48"
    expected = [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )
    ]
    assert_same_rows(queries.secret_spans(spark, str(tmp_path)), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert found(spark, vocabulary, []) == []


def test_query_matches_reference_regexes_and_does_not_flag_prose(
    spark, sample_folder, vocabulary
):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]

    def build_expected_row(doc: dict) -> tuple:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, doc["text"])
            if len(match[group]) >= min_length
        )
        counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
        serialized_spans = ",".join(span[2] for span in spans)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    expected = [
        build_expected_row(doc) for doc in read_sample_rows(sample_folder, "documents")
    ]
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, sample_folder), expected)
