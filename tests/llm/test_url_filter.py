import random
import re
import string

import pytest
from pyspark.sql.functions import col

from tarmac.llm import queries
from tarmac.llm.boosting import BoostingParams, train_ensemble
from tarmac.llm.url_filter import (
    Rule,
    apply_rules,
    character_entropy,
    classify_urls,
    train_classifier,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string"

# Each case is a URL followed by its expected host, path and matching rule.
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.com/en/", "", "", None),
    ("http://example.com", "example.com", "", None),
    ("http://example.com?x=/en/", "example.com", "", None),
    ("HTTP://Example.COM/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com/en/a#b?c", "example.com", "/en/a", "example.com/en/"),
    ("http://example.com/en/a#b?c", "example.com", "/en/a", "example.com/en/"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("x://É.net/es/\n?u=http://a.com/", "É.net", "/es/\n", "net/es/"),
    ("://net/fr/" + "é" * 500_000, "net", "/fr/" + "é" * 500_000, "net/fr/"),
    ("http://" + "a." * 200_000 + "org/", "a." * 200_000 + "org", "/", None),
]


def test_parses_edge_case_urls_and_matches_rules(spark):
    urls = table(spark, SCHEMA, [(i or None, case[0]) for i, case in enumerate(CASES)])
    urls = with_clashing_columns(
        urls, "host rule verdict row depth domain found blocked"
    )
    classifier = train_classifier(
        apply_rules(urls, queries.URL_RULES), BoostingParams(trees=1)
    )
    results = classify_urls(urls, queries.URL_RULES, classifier)
    assert_same_rows(results.select("url", "host", "path", "rule"), CASES)
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in results.select(
        "rule", "verdict", "block_probability", "depth"
    ).collect():
        predicted = "block" if row.block_probability > 0.5 else "allow"
        assert (row.verdict, row.depth) == (verdicts.get(row.rule, predicted), "clash")


def test_equal_length_rules_resolve_to_first_listed(spark):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/ab")]
    urls = table(spark, SCHEMA, [(1, "http://a.org/ab")])
    assert [
        apply_rules(urls, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == [
        "block",
        "allow",
    ]


def test_entropy_counts_code_points(spark):
    texts = table(spark, SCHEMA, enumerate(["", "aaaa", "ab😀é", "aab."]))
    entropies = texts.select("page_id", character_entropy(col("url")))
    assert_same_rows(entropies, enumerate([0.0, 0.0, 2.0, 1.5]))


def test_decision_stump_takes_newton_step_at_best_split(spark):
    df = table(
        spark, "noise int, x int, y boolean", [(i % 3, i, i >= 8) for i in range(16)]
    )
    ensemble = train_ensemble(
        df, ["noise", "x"], "y", BoostingParams(1, depth=1, learning_rate=1)
    )
    # Each leaf has 8 rows at p = 0.5, so |gradient| / (Hessian + regularization) = 4 / (2 + 1).
    assert ensemble.terms == ("0.000000D", "if(x <= 7, -1.333333D, 1.333333D)")


def test_classifier_detects_held_out_spam_urls_from_lexical_features(spark):
    rng = random.Random(1)

    def generate_url(kind: int) -> str:
        noise = "".join(rng.choices(string.ascii_lowercase + string.digits * 2, k=14))
        host = noise if kind == 0 else generate_text(rng, 2).replace(" ", "")
        tld = "invalid" if kind == 1 else rng.choice(["example", "test"])
        query_string = "&".join(
            f"p{i}=1" for i in range(rng.randint(0, 2) + 4 * (kind == 2))
        )
        path = generate_text(rng, rng.randint(1, 4)).replace(" ", "/") + (
            ".exe" if kind == 3 else ".htm"
        )
        return f"http://{host}.{tld}/{path}?{query_string}"

    rows = [
        (i, generate_url(i % 9), "block" if i % 9 < 4 else "allow") for i in range(1800)
    ]
    urls = table(spark, f"{SCHEMA}, truth string", rows)
    classifier = train_classifier(
        urls.filter("page_id < 1200"), BoostingParams(trees=6), verdict="truth"
    )
    predictions = classify_urls(urls.filter("page_id >= 1200"), [], classifier)
    assert sum(row.verdict == row.truth for row in predictions.collect()) >= 0.98 * 600
    assert "Python" not in predictions._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(1, "http://a.org/")]])
def test_allows_all_urls_without_training_labels(spark, rows):
    urls = table(spark, SCHEMA, rows)
    predictions = classify_urls(urls, [], train_classifier(apply_rules(urls, [])))
    assert [row.verdict for row in predictions.collect()] == ["allow"] * len(rows)


def test_query_applies_rules_and_classifier_beats_majority_baseline(
    spark, sample_folder
):
    def build_expected_row(page: dict) -> tuple:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            rule.name
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return page["page_id"], host, path, max(matching_rules, key=len, default=None)

    results = queries.url_verdicts(spark, sample_folder).collect()
    assert_same_rows(
        [row[:4] for row in results],
        map(build_expected_row, read_sample_rows(sample_folder, "pages")),
    )
    labelled = [row for row in results if row.rule]
    num_correct = sum(
        (row.block_probability > 0.5) == (row.verdict == "block") for row in labelled
    )
    assert num_correct > max(
        sum(row.verdict == v for row in labelled) for v in ("allow", "block")
    )
