"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Feature extraction, training and prediction use only built-in functions. The trees compile to one
SQL expression, and the suffix statistics are DataFrames that Spark broadcasts only if small enough.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    floor,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tarmac.llm.boosting import BoostingParams, Ensemble, train_ensemble
from tarmac.llm.rows import column, pack_columns, text_or_empty, unpack_columns
from tarmac.llm.urls import url_host, url_parameters, url_path
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Host and path components to target-encode, each mapped to its source column and regex.
SUFFIX_PATTERNS = {
    "top_domain": ("host", r"\.([^.:]{1,63})(:\d*)?$"),
    "domain": ("host", r"(?:^|\.)([^.]{1,63}\.[^.:]{1,63})(:\d*)?$"),
    "section": ("path", r"^/([^/]{1,63})/"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,8})$"),
}
# Suffixes with fewer URLs are treated as unknown to avoid target leakage.
MIN_SUFFIX_URLS = 10


class Rule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlClassifier(NamedTuple):
    suffix_records: DataFrame
    ensemble: Ensemble


def apply_rules(df: DataFrame, rules: Sequence[Rule], *, url: str = "url") -> DataFrame:
    """Add `host`, `path`, and the name (`rule`) and `verdict` of the longest matching rule.

    `rule` and `verdict` are null if no rule matches. Ties go to the first rule listed. A URL that
    is null or has no `://` gets an empty host and path.
    """
    matched_df = _match_rules(_parse_urls(df, df.columns, url), rules)
    return unpack_columns(matched_df, "host", "path", "rule", "verdict")


def train_classifier(
    labeled_df: DataFrame,
    params: BoostingParams = BoostingParams(),
    *,
    url: str = "url",
    verdict: str = "verdict",
) -> UrlClassifier:
    """Train a classifier on all rows whose `verdict` is allow or block, including duplicates."""
    valid_df = labeled_df.filter(column(verdict).isin(ALLOW, BLOCK))
    train_df = materialize(
        _parse_urls(valid_df, [verdict], url)
        .withColumn("blocked", col("row")[verdict] == BLOCK)
        .drop("row")
    )
    suffixes = create_map(
        *(
            expr
            for kind in SUFFIX_PATTERNS
            for expr in (lit(kind), _extract_suffix(kind))
        )
    )
    suffix_stats_df = materialize(
        train_df.select("blocked", explode(suffixes).alias("kind", "suffix"))
        .groupBy("kind", "suffix")
        .agg(count("*").alias("urls"), avg(col("blocked").cast("int")).alias("rate"))
        .filter(col("urls") >= MIN_SUFFIX_URLS)
    )
    features_df, feature_cols = _add_features(train_df, suffix_stats_df)
    return UrlClassifier(
        suffix_stats_df, train_ensemble(features_df, feature_cols, "blocked", params)
    )


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], classifier: UrlClassifier, *, url: str = "url"
) -> DataFrame:
    """Like `apply_rules`, but add `block_probability` and use it when no rule matches.

    URLs are blocked strictly above 0.5, so a classifier trained on no data allows them. Null URLs
    are treated as empty strings, and each row is classified independently.
    """
    matched_df = _match_rules(_parse_urls(df, df.columns, url), rules)
    features_df, _ = _add_features(matched_df, classifier.suffix_records)
    predicted_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    scored_df = features_df.withColumn(
        "block_probability", classifier.ensemble.probability()
    )
    scored_df = scored_df.withColumn("verdict", coalesce("verdict", predicted_verdict))
    return unpack_columns(
        scored_df, "host", "path", "rule", "verdict", "block_probability"
    )


def character_entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy of `text` in bits, or 0 if it is empty."""

    def char_probability(char: Column) -> Column:
        return 1 - length(replace(text, char)) / length(text)

    def add_entropy_term(acc: Column, probability: Column) -> Column:
        return acc - probability * log2(probability)

    distinct_chars = array_distinct(array_remove(split(text, ""), ""))
    return aggregate(
        transform(distinct_chars, char_probability), lit(0.0), add_entropy_term
    )


def _parse_urls(df: DataFrame, passthrough_cols: Sequence[str], url: str) -> DataFrame:
    url_text = text_or_empty(url)
    return pack_columns(
        df,
        passthrough_cols,
        url=url_text,
        host=url_host(url_text),
        path=url_path(url_text),
    )


def _match_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    dotted_host = concat(lit("."), "host")
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        matched_rule = matched_rule.when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    return df.withColumn("found", matched_rule).select(*df.columns, "found.*")


def _extract_suffix(kind: str) -> Column:
    source_col, pattern = SUFFIX_PATTERNS[kind]
    return lower(regexp_extract(source_col, pattern, 1))


def _add_features(
    df: DataFrame, suffix_stats_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return `df` with integer feature columns, and their names. Each has fewer than 300 bins."""

    def log_bin(value: Column) -> Column:
        return floor(8 * log2(value + 1))

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    url = col("url")
    features = {
        "depth": log_bin(count_matches(col("path"), "[^/]+")),
        "host_labels": log_bin(count_matches(col("host"), "[^.]+")),
        "host_hyphens": log_bin(count_matches(col("host"), "-")),
        "parameters": log_bin(size(url_parameters(url))),
        "parameter_length": log_bin(length(array_join(url_parameters(url), ""))),
        "symbols": log_bin(count_matches(url, "[^A-Za-z0-9./:]")),
    }
    for name in ("url", "host", "path"):
        text = col(name)
        digit_ratio = try_divide(count_matches(text, "[0-9]"), length(text))
        features[f"{name}_length"] = log_bin(length(text))
        features[f"{name}_digit_ratio"] = floor(32 * digit_ratio)
        features[f"{name}_entropy"] = floor(12 * character_entropy(text))
    for kind in SUFFIX_PATTERNS:
        kind_stats_df = suffix_stats_df.filter(col("kind") == kind).drop("kind")
        df = skew_safe_join(
            df.withColumn(kind, _extract_suffix(kind)),
            kind_stats_df.toDF(kind, f"{kind}_urls", f"{kind}_rate"),
            [kind],
        )
        features[f"{kind}_frequency"] = floor(log2(f"{kind}_urls"))
        features[f"{kind}_block_rate"] = floor(32 * col(f"{kind}_rate"))
    imputed_features = {
        name: coalesce(value, lit(-1)).cast("int") for name, value in features.items()
    }
    return df.withColumns(imputed_features), list(imputed_features)
