"""Unsupervised probabilistic record linkage of passengers with the Fellegi-Sunter model.

Each field of a record pair has an agreement level of `equal`, `close` or `different`; nulls carry
no weight. The u probability of a level is its probability among non-matches, estimated from random
pairs. For `equal`, u is instead the relative frequency of the value (term frequency adjustment), so
a common name or a ticket counter's email is weak evidence. The m probability of a level is its
probability among matches, estimated from the candidate pairs by expectation maximisation (EM).
A pair's match weight is the sum of log2(m / u) over its fields.

Every pair within a block is a candidate. Pairs are generated in tiles and never materialized: Spark
counts them by agreement pattern and term frequency weight (`rarity`, rounded to whole bits), and
the model is fitted on those counts alone. There are at most 4**5 agreement patterns and a few
hundred distinct weights, regardless of the number of passengers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from tarmac.identity.names import find_fuzzy_name_matches
from tarmac.identity.persons import normalize_identity_fields
from tarmac.operators.keys import skew_safe_join
from tarmac.operators.pairs import expand_member_pairs
from tarmac.session import run_in_parallel
from tarmac.sources.literals import create_literal_df
from tarmac.sources.scratch import materialize

AGREEMENT_LEVELS = ("different", "close", "equal")
DIFFERENT, CLOSE, EQUAL = range(len(AGREEMENT_LEVELS))

# Maximum edit distance at which two values are `close`, per compared field. Two edits cover a typo,
# a missing accent and most differences between English and French nationalities.
MAX_EDIT_DISTANCES = {
    "first_name": 2,
    "last_name": 2,
    "email": 2,
    "birth_date": 1,
    "nationality": 2,
}

# Records form a block if they agree on all fields of a rule. Records with the same birth date and a
# fuzzy name match are also candidates.
BLOCKING_RULES = [
    ("email",),
    ("first_name", "last_name"),
    ("first_name", "birth_date"),
    ("last_name", "birth_date"),
]

RANDOM_PAIRS_PER_RECORD = 4
_INITIAL_M_PROBABILITIES = np.array([0.1, 0.1, 0.8])
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class LinkageModel:
    """The `m` and `u` probabilities by field and level, and the `prior` probability of a match."""

    m: np.ndarray
    u: np.ndarray
    prior: float

    def score(self, compared: DataFrame) -> DataFrame:
        """Add `match_weight` and `match_probability` from each pair's levels and `rarity`."""
        weight = col("rarity") + sum(
            coalesce(get(lit(field_weights.tolist()), field), lit(0.0))
            for field, field_weights in zip(
                MAX_EDIT_DISTANCES, _compute_match_weights(self.m, self.u)
            )
        )
        odds_against = (1 - self.prior) / self.prior * F.pow(2.0, -col("match_weight"))
        weighted_pairs = compared.withColumn("match_weight", weight)
        return weighted_pairs.withColumn("match_probability", 1 / (1 + odds_against))

    def parameters(self, spark: SparkSession) -> DataFrame:
        rows = [
            (field, level, float(self.m[i, j]), float(self.u[i, j]), self.prior)
            for i, field in enumerate(MAX_EDIT_DISTANCES)
            for j, level in enumerate(AGREEMENT_LEVELS)
        ]
        return create_literal_df(spark, ["field", "level", "m", "u", "prior"], rows)


def link_passengers(
    dim_passenger: DataFrame, min_probability: float = 0.001
) -> tuple[DataFrame, LinkageModel]:
    """Fit the model and score all candidate pairs, with the agreement level of each field.

    Pairs scoring below `min_probability` are filtered out; pass 0 to keep them.
    """
    records = materialize(
        _add_term_frequency_weights(
            materialize(normalize_identity_fields(dim_passenger))
        )
    )
    nb_records = records.count()
    candidate_pairs = _compare_pairs(_generate_candidate_pairs(records))
    random_pairs = _compare_pairs(_sample_random_pairs(records, nb_records))
    pattern_counts = run_in_parallel(
        records.sparkSession, _count_agreement_patterns, [candidate_pairs, random_pairs]
    )
    model = fit(*pattern_counts, nb_records)
    scored_pairs = model.score(candidate_pairs).select(
        "passenger_a",
        "passenger_b",
        "cross_system",
        *(
            get(lit(list(AGREEMENT_LEVELS)), field).alias(f"{field}_agreement")
            for field in MAX_EDIT_DISTANCES
        ),
        "match_weight",
        "match_probability",
    )
    return scored_pairs.filter(col("match_probability") >= min_probability), model


def fit(
    candidate_patterns: Sequence[tuple],
    random_patterns: Sequence[tuple],
    nb_records: int,
) -> LinkageModel:
    """Fit the model by EM on rows of one agreement level per field, `rarity` and a pair count."""
    levels, _, counts = _one_hot_encode_levels(random_patterns)
    u = _normalize_counts(np.tensordot(counts, levels, 1) + 0.5)

    levels, tf_weights, counts = _one_hot_encode_levels(candidate_patterns)
    nb_pairs = nb_records * (nb_records - 1) / 2
    # Large blocks are mostly non-matches, so cap the initial estimate at one match per two records.
    m = np.tile(_INITIAL_M_PROBABILITIES, (len(MAX_EDIT_DISTANCES), 1))
    nb_matches = min(counts.sum(), nb_records) / 2
    for _ in range(_EM_ITERATIONS):
        prior = (nb_matches + 0.5) / (nb_pairs + 1)
        weights = tf_weights + np.tensordot(levels, _compute_match_weights(m, u))
        expected_matches = counts / (1 + (1 - prior) / prior * np.exp2(-weights))
        m = _normalize_counts(
            np.tensordot(expected_matches, levels, 1) + _INITIAL_M_PROBABILITIES
        )
        nb_matches = expected_matches.sum()
    return LinkageModel(m, u, float(prior))


def _compute_match_weights(m: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Compute log2(m / u), omitting u for `equal` because `rarity` already accounts for it."""
    return np.log2(m / np.where(np.arange(len(AGREEMENT_LEVELS)) == EQUAL, 1, u))


def _add_term_frequency_weights(records: DataFrame) -> DataFrame:
    """Add `<field>_rarity` columns: -log2 of each value's relative frequency, ignoring nulls."""
    non_null_counts = records.agg(*map(count, MAX_EDIT_DISTANCES)).first()
    weighted_records = records
    for field, nb_non_null in zip(MAX_EDIT_DISTANCES, non_null_counts):
        tf_weight = log2(nb_non_null / count("*")).alias(f"{field}_rarity")
        weighted_records = skew_safe_join(
            weighted_records, records.groupBy(field).agg(tf_weight), [field]
        )
    return weighted_records


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Generate candidate pairs (`a`, `b`), deduplicated by their first matching blocking rule."""
    record = struct(*records.columns)

    def build_blocking_key(rule_index: int, rule: tuple[str, ...]) -> Column:
        has_all_fields = expr(" AND ".join(f"{field} IS NOT NULL" for field in rule))
        key = struct(lit(rule_index).alias("rule"), xxhash64(*rule).alias("values"))
        return when(has_all_fields, key)

    def matches_rule(rule: tuple[str, ...]) -> Column:
        return expr(" AND ".join(f"a.{field} = b.{field}" for field in rule))

    rules = list(enumerate(BLOCKING_RULES))
    first_rule = coalesce(
        *(when(matches_rule(rule), rule_index) for rule_index, rule in rules)
    )
    blocking_keys = array_compact(
        array(*(build_blocking_key(rule_index, rule) for rule_index, rule in rules))
    )
    members = records.select(
        explode(blocking_keys).alias("group"), record.alias("member")
    )
    multi_record_blocks = members.groupBy("group").count().filter("count > 1")
    block_pairs = expand_member_pairs(
        members, multi_record_blocks.selectExpr("group AS group_a", "group AS group_b")
    )
    return (
        block_pairs.filter(first_rule == col("group_a.rule"))
        .select("a", "b")
        .union(
            find_fuzzy_name_matches(records, record)
            .filter(first_rule.isNull())
            .select("a", "b")
        )
    )


def _sample_random_pairs(records: DataFrame, nb_records: int) -> DataFrame:
    """Hash records into buckets of about 1,000 and pair each with its neighbours in hash order."""
    id_hash = xxhash64("a.passenger_id")
    bucket_window = Window.partitionBy(pmod(id_hash, nb_records // 1000 + 1)).orderBy(
        id_hash
    )
    neighbours = [
        lag("a", offset + 1).over(bucket_window)
        for offset in range(RANDOM_PAIRS_PER_RECORD)
    ]
    return (
        records.select(struct(*records.columns).alias("a"))
        .withColumn("neighbours", array(*neighbours))
        .select("a", explode("neighbours").alias("b"))
        .filter(col("b").isNotNull())
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each field's agreement level and the total `rarity` of the fields that are equal.

    A field's level is null if either value is null.
    """
    a, b = col("a"), col("b")

    def get_agreement_level(field: str, max_edits: int) -> Column:
        left = a[field].cast("string")
        right = b[field].cast("string")
        is_close = levenshtein(left, right, max_edits) >= 0
        if field == "birth_date":
            is_close |= date_format(a[field], "yyyy-dd-MM") == right
        return (
            when(left == right, EQUAL)
            .when(is_close, CLOSE)
            .when(left != right, DIFFERENT)
        )

    def get_tf_weight(field: str) -> Column:
        return when(a[field] == b[field], a[f"{field}_rarity"]).otherwise(0.0)

    return pairs.select(
        least(a["passenger_id"], b["passenger_id"]).alias("passenger_a"),
        greatest(a["passenger_id"], b["passenger_id"]).alias("passenger_b"),
        (a["source_system"] != b["source_system"]).alias("cross_system"),
        *(
            get_agreement_level(field, max_edits).alias(field)
            for field, max_edits in MAX_EDIT_DISTANCES.items()
        ),
        sum(map(get_tf_weight, MAX_EDIT_DISTANCES)).alias("rarity"),
    )


def _count_agreement_patterns(compared: DataFrame) -> list[tuple]:
    rounded = compared.withColumn("rarity", F.round("rarity"))
    return sorted(
        rounded.groupBy(*MAX_EDIT_DISTANCES, "rarity").count().fillna(-1).collect()
    )


def _one_hot_encode_levels(
    pattern_counts: Sequence[tuple],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one-hot levels of shape (pattern, field, level), term frequency weights and counts."""
    table = np.array(pattern_counts, dtype=float).reshape(
        -1, len(MAX_EDIT_DISTANCES) + 2
    )
    levels = table[:, :-2, None] == np.arange(len(AGREEMENT_LEVELS))
    return levels.astype(float), table[:, -2], table[:, -1]


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True)
