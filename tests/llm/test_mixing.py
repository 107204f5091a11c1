import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tarmac.llm import queries
from tarmac.llm.mixing import mix_sources, prose_ratio, replicate_rows, word_count
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_sample_rows, table, with_clashing_columns

SCHEMA = "doc_id long, source string, size long, quality double"


def run_mix_sources(spark, rows, weights: dict, partitions: int = 3, **kwargs):
    docs = table(spark, SCHEMA, rows).repartition(partitions)
    weights = table(spark, "source string, weight double", weights.items())
    return mix_sources(
        docs, weights, size=col("size"), quality=col("quality"), **kwargs
    )


def reference_targets(sizes: dict, weights: dict) -> dict:
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | shares
        targets |= newly_capped


def test_targets_are_capped_iteratively_and_met_by_full_epochs_plus_sampling(spark):
    counts = {"hot": 6000, "large": 900, "small": 330, "tiny": 3, None: 700}
    weights = {"hot": 1, "large": 2, "small": 1, "tiny": 3, None: 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, source, 1 + i % 19, 0.1 + i % 7) for i, source in enumerate(sources)]
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in counts
    }
    results = run_mix_sources(spark, rows, weights).collect()

    for source, target in reference_targets(sizes, weights).items():
        source_rows = [row for row in results if row.source == source]
        assert [(row.source_size, row.target) for row in source_rows[:1]] == [
            (sizes[source], pytest.approx(target))
        ]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 19 / 2
        epochs = target / sizes[source]
        assert {row.copies for row in source_rows} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
    assert_same_rows(
        run_mix_sources(spark, reversed(rows), weights, partitions=5), results
    )


def test_small_sample_selects_documents_in_proportion_to_quality(spark):
    qualities = [1.0, 4.0, None, 0.0, -1.0, math.nan]
    rows = [(i, "only", 1, qualities[i % 6]) for i in range(60_000)]
    sampled = (
        run_mix_sources(spark, rows, {"only": 1}, budget=1000)
        .filter("copies = 1")
        .collect()
    )
    quality_counts = Counter(row.quality for row in sampled)
    assert len(sampled) == 1000 and quality_counts.keys() == {1.0, 4.0}
    assert 3.2 < quality_counts[4.0] / quality_counts[1.0] < 4.8


def test_handles_edge_case_rows(spark):
    cases = [
        ((1, "empty", None), (0, 0.0, 0)),
        ((2, "empty", " \n"), (0, 0.0, 0)),
        ((3, "unweighted", "word " * 500_000), (500_000, 0.0, 0)),
        ((4, None, "one\u00a0word\ttwo"), (5, 15.0, 3)),
        ((4, None, "one\u00a0word\ttwo"), (5, 15.0, 3)),
        ((None, None, "!!!"), (5, 15.0, 3)),
    ]
    docs = table(
        spark, "doc_id long, source string, text string", [row for row, _ in cases]
    )
    docs = with_clashing_columns(
        docs, "id row size draw weight epochs times target copies"
    )
    weights = table(
        spark, "source string, weight int", [("empty", 1), (None, 2), ("absent", 5)]
    )
    text = col("text")
    result = mix_sources(
        docs, weights, size=word_count(text), quality=prose_ratio(text)
    )
    expected = [(row[0], *outcome) for row, outcome in cases]
    assert_same_rows(
        result.select("doc_id", "source_size", "target", "copies"), expected
    )
    assert_same_rows(
        replicate_rows(result).select("doc_id"), [(4,)] * 6 + [(None,)] * 3
    )


def test_duplicate_rows_are_sampled_together(spark):
    rows = [(i // 2, "only", 1, 1.0) for i in range(400)]
    sampled = (
        run_mix_sources(spark, rows, {"only": 1}, budget=100)
        .filter("copies = 1")
        .collect()
    )
    assert list(Counter(row.doc_id for row in sampled).values()) == [2] * 50


def test_empty_input_returns_no_rows(spark):
    assert run_mix_sources(spark, [], {"only": 1}).collect() == []


def test_query_allocates_total_word_count_by_cyclic_weights(spark, sample_folder):
    sizes = defaultdict(dict)
    for doc in read_sample_rows(sample_folder, "documents"):
        sizes[doc["source"]][doc["doc_id"]] = len(
            re.findall(r"[^\x20\x09-\x0D]+", doc["text"])
        )
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(
        {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()},
        weights,
    )
    results = queries.source_mix(spark, sample_folder).collect()
    for source, target in targets.items():
        source_rows = [row for row in results if row.source == source]
        assert {row.doc_id: row.size for row in source_rows} == sizes[source]
        assert source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(sizes[source].values()) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
