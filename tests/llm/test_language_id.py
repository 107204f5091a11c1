import math
import random
import re
import sys
import zlib
from collections import Counter

import pytest

from tarmac.llm import kneser_ney, queries
from tarmac.llm.kneser_ney import (
    compute_code_lengths,
    count_ngrams,
    fit_language_models,
)
from tarmac.llm.language_id import identify_languages, train_identifier
from tests.llm.corpus import (
    generate_text,
    read_sample_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"


def reference_ngrams(text: str, order: int) -> list[str]:
    padded = " " * (order - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney_bits(train_texts: list[str], text: str, order: int) -> float:
    """Return the code length of `text` in bits, using textbook interpolated Kneser-Ney."""
    counts = {
        order: Counter(
            ngram for doc in train_texts for ngram in reference_ngrams(doc, order)
        )
    }
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        ngram_counts = counts[len(ngram)]
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        lower_order_term = discount * len(context_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + lower_order_term) / sum(
            context_counts
        )

    return -sum(
        math.log2(probability(ngram)) for ngram in reference_ngrams(text, order)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, rng.randint(3, 150), lang), lang)
        for lang in ["aa", "bb"] * 300
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("123", "digits"),
        (generate_text(rng, 50, "cc"), None),
        rows[0],
    ]
    docs = table(spark, SCHEMA, [(None, *row) for row in rows])
    return train_identifier(
        with_clashing_columns(docs, "gram frequency set_aside score row")
    )


@pytest.mark.parametrize("order", [2, 4])
def test_code_lengths_match_reference_implementation(spark, order):
    rng = random.Random(2)
    train_texts = [generate_text(rng, 30).title() + ", 12 é!" for _ in range(5)]
    docs = table(spark, SCHEMA, [(0, text, "aa") for text in train_texts])
    models = fit_language_models(count_ngrams(docs, ["lang"], order), order)
    (model,) = models.load(*models.shards)
    texts = [generate_text(rng, 20), "  Zürich -- kata 7 да", "k"]
    bits, lengths = compute_code_lengths([model], order, texts)
    assert bits[:, 0] == pytest.approx(
        [reference_kneser_ney_bits(train_texts, text, order) for text in texts]
    )
    assert lengths.tolist() == [len(reference_ngrams(text, order)) for text in texts]


def test_identifies_known_languages_and_rejects_unknown_ones(spark, identifier):
    rng = random.Random(3)
    rows = [
        (0, generate_text(rng, rng.randint(3, 300), lang), lang)
        for lang in ["aa", "bb", "cc"] * 200
    ]
    rows += [
        (0, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)), "noise")
    ] * 2
    results = identify_languages(table(spark, SCHEMA, rows), identifier).collect()
    known = [row for row in results if row.lang in ("aa", "bb")]
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in known)
    assert sum(row.rejected for row in known) <= 4
    unknown = [row for row in results if row.lang in ("cc", "noise")]
    assert all(row.rejected and row.lang_pred in ("aa", "bb") for row in unknown)


def test_handles_edge_case_rows(spark, identifier):
    rng = random.Random(4)
    long_text = (
        f"{generate_text(rng, 200_000, 'aa')} {generate_text(rng, 400_000, 'bb')}"
    )
    texts = [None, "", "12 ?! \u2764\ufe0f", "katano", "katano", long_text]
    docs = table(spark, SCHEMA, [(i, text, None) for i, text in enumerate(texts)])
    docs = with_clashing_columns(docs, "lang_pred score rejected")
    results = sorted(identify_languages(docs, identifier).collect())
    assert [row.lang_pred for row in results] == ["und", "und", "und", "aa", "aa", "bb"]
    for row in results[:3]:
        assert (row.score, row.cross_entropy, row.rejected) == (0, None, True)
    assert results[-1].scored_chars == pytest.approx(len(long_text), abs=10)


def test_ties_resolve_to_first_language_alphabetically(spark):
    rng = random.Random(5)
    shared_text = generate_text(rng, 500, "aa")
    other_text = generate_text(rng, 500, "bb")
    docs = table(
        spark,
        SCHEMA,
        [(1, shared_text, "y"), (2, shared_text, "x"), (3, other_text, "z")],
    )
    for train_docs, score in ((docs, 0.5), (docs.filter("doc_id > 1"), 1)):
        results = sorted(
            identify_languages(docs, train_identifier(train_docs)).collect()
        )
        assert [(row.lang_pred, row.score) for row in results] == [("x", score)] * 2 + [
            ("z", 1)
        ]


def test_low_resource_language_model_is_not_pruned_on_skewed_data(spark):
    rng = random.Random(6)
    # Synthetic text of random ideographs: over a million n-grams, each seen at least twice.
    large_text = "".join(map(chr, rng.choices(range(0x4E00, 0x6000), k=360_000)))
    small_text = generate_text(rng, 30)
    unseen_text = generate_text(rng, 20)
    train_docs = table(
        spark,
        SCHEMA,
        [(1, large_text, "large"), (2, large_text, "large"), (3, small_text, "small")],
    )
    test_docs = table(
        spark, SCHEMA, [(1, large_text[:99], None), (2, unseen_text, None)]
    )
    results = sorted(
        identify_languages(test_docs, train_identifier(train_docs)).collect()
    )
    assert [row.lang_pred for row in results] == ["large", "small"]
    bits = results[1].cross_entropy * results[1].scored_chars
    assert bits == pytest.approx(
        reference_kneser_ney_bits([small_text], unseen_text, 4)
    )


def test_results_are_independent_of_shard_size(spark, monkeypatch):
    rng = random.Random(7)
    shared_texts = [
        generate_text(rng, 30) + " \U00020001\U00020302é" for _ in range(80)
    ]
    rows = [(text, lang) for text in shared_texts for lang in "xy"] + [
        (generate_text(rng, 20, "bb"), "z")
    ]
    rows += [(text, None) for text in (None, "", "12", generate_text(rng, 50, "cc"))]
    docs = table(spark, SCHEMA, [(i, *row) for i, row in enumerate(rows)] * 2)
    docs = with_clashing_columns(docs, "digest bits length shard score")
    unsharded = train_identifier(docs)
    monkeypatch.setattr(
        kneser_ney, "SHARD_NGRAMS", unsharded.models.entries.count() * 2 // 5
    )
    sharded = train_identifier(docs)
    assert (
        len(unsharded.models.shards)
        == 1
        < sum("y" in shard for shard in sharded.models.shards)
    )
    expected = sorted(identify_languages(docs, unsharded).collect())
    assert sorted(identify_languages(docs, sharded).collect()) == expected


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = table(spark, SCHEMA, [])
    identifier = train_identifier(empty_df)
    assert identify_languages(empty_df, identifier).collect() == []
    row = identify_languages(
        table(spark, SCHEMA, [(1, "kata", None)]), identifier
    ).first()
    assert (row.lang_pred, row.rejected) == ("und", False)


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(sample_folder, "documents")
    }
    results = queries.languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in results) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    held_out = [row for row in results if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)
