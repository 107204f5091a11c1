import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import alignment, queries
from tarmac.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tarmac.llm.order_minhash import OrderMinHash, labelled
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    read_sample_rows,
    connected_components,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string"
METHOD = OrderMinHash()


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=40), st.text("abc", max_size=40), st.integers(1, 9))
def test_banded_edit_distance_matches_full_matrix(left, right, strip_size):
    distance = edit_distance(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "STRIP", strip_size)
        patch.setattr(alignment, "FIRST_REACH", 1)
        assert alignment.is_within_edit_distance(left, right, distance)
        assert not alignment.is_within_edit_distance(left, right, distance - 1)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 25), max_size=30)] * 2, st.integers(1, 4))
def test_anchored_edit_distance_matches_full_matrix(left, right, spacing):
    distance = edit_distance(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "CHEAP_LIMIT", -1)
        patch.setattr(alignment, "ANCHOR_SPACING", spacing)
        assert alignment.is_within_edit_distance(left, right, distance)
        assert not alignment.is_within_edit_distance(left, right, distance - 1)


def test_large_block_deletion_or_move_avoids_wide_band(monkeypatch):
    cell_counts = []
    banded_distance = alignment.banded_distance

    def banded_distance_spy(longer, shorter, reach):
        cell_counts.append(len(shorter) * (len(longer) - len(shorter) + 2 * reach))
        return banded_distance(longer, shorter, reach)

    monkeypatch.setattr(alignment, "banded_distance", banded_distance_spy)
    tokens = list(range(100_000))
    suffix = list(range(-8000, 0))
    assert alignment.is_within_edit_distance(
        tokens, tokens[:30_000] + tokens[40_000:] + suffix, 20_000
    )
    assert not alignment.is_within_edit_distance(
        tokens, tokens[30_000:] + tokens[:30_000], 20_000
    )
    assert sum(cell_counts) < 300 * len(tokens)


def test_repeated_shingles_get_unique_labels():
    twice, thrice = (
        labelled(METHOD.shingles("a b c d e " * repeats)) for repeats in (2, 3)
    )
    assert len(set(thrice)) == len(thrice) and set(twice) < set(thrice)


def test_reordered_paragraphs_have_low_collision_rate_and_do_not_align():
    rng = random.Random(1)
    paragraphs = [generate_text(rng, 200) for _ in range(6)]
    text = " ".join(paragraphs)
    reordered = " ".join(reversed(paragraphs))
    minhash = OrderMinHash(hashes=400)

    def collision_rate(other: str) -> float:
        return np.mean(minhash.signature(text) == minhash.signature(other))

    assert (
        collision_rate(reordered) < 0.05
        and collision_rate(apply_random_edits(rng, text, 5)) > 0.75
    )
    assert not minhash.aligns(minhash.shingles(text), minhash.shingles(reordered))


def test_pairs_at_similarity_threshold_share_a_bucket():
    rng = random.Random(2)
    num_collisions = 0
    for _ in range(300):
        words = generate_text(rng, 204).split()
        edited_words = [
            "changed" if i % 25 == 12 else word for i, word in enumerate(words)
        ]
        original = " ".join(words)
        edited = " ".join(edited_words)
        assert METHOD.aligns(METHOD.shingles(original), METHOD.shingles(edited))
        assert not METHOD.aligns(
            METHOD.shingles(original), METHOD.shingles(edited + "x")
        )
        num_collisions += (METHOD.signature(original) == METHOD.signature(edited)).any()
    assert num_collisions >= 297


@pytest.mark.parametrize("tile_bytes", [8_000, 4 << 20])
def test_groups_match_connected_components_of_aligned_candidate_pairs(
    spark, tile_bytes
):
    rng = random.Random(3)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 80)
    texts = [apply_random_edits(rng, original, rng.randint(2, 9)) for _ in range(90)]
    texts += [f"{shared_prefix} {generate_text(rng, 50)}" for _ in range(30)]
    texts.append(generate_text(rng, 200))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    rng.shuffle(texts)

    shingles = list(map(METHOD.shingles, texts))
    signatures = list(map(METHOD.signature, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (signatures[a] == signatures[b]).any()
        and METHOD.aligns(shingles[a], shingles[b])
    ]
    expected = connected_components(range(len(texts)), edges)
    assert 35 < len(set(expected.values())) < 110
    result = find_near_duplicates(
        table(spark, SCHEMA, enumerate(texts)), tile_bytes=tile_bytes
    )
    assert_same_rows(result.select("doc_id", "keep_id"), expected.items())


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    text = generate_text(rng, 100)
    long_text = generate_text(rng, 150_000)
    cases = [
        ((1, None), (1, 3, True)),
        ((2, ""), (1, 3, False)),
        ((3, " \n"), (1, 3, False)),
        ((4, "two words"), (4, 2, True)),
        ((5, "Two\tWORDS"), (4, 2, False)),
        ((6, "words two"), (6, 1, True)),
        ((7, text), (7, 3, True)),
        ((7, text), (7, 3, False)),
        ((None, text + " more"), (7, 3, False)),
        ((7, generate_text(rng, 100)), (7, 1, True)),
        ((8, long_text), (8, 2, True)),
        ((9, apply_random_edits(rng, long_text, 1500)), (8, 2, False)),
        (
            (10, long_text[: len(long_text) // 2] + generate_text(rng, 75_000)),
            (10, 1, True),
        ),
        ((11, "again " * 50_000), (11, 2, True)),
        ((12, "again " * 49_000), (11, 2, False)),
    ]
    docs = table(spark, SCHEMA, [row for row, _ in cases])
    docs = with_clashing_columns(docs, "id row digest node group signature count kept")
    assert_same_rows(
        find_near_duplicates(docs), [(row[0], *expected) for row, expected in cases]
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [row for row, (*_, kept) in cases if kept],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, SCHEMA, [])).count() == 0


def test_query_matches_brute_force_pairwise_alignment(spark, sample_folder):
    docs = read_sample_rows(sample_folder, "documents")
    shingles = {doc["doc_id"]: METHOD.shingles(doc["text"]) for doc in docs}
    shingle_sets = {
        doc_id: set(sequence.tolist()) for doc_id, sequence in shingles.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0.8 <= len(shingles[a]) / len(shingles[b]) <= 1.25
        and not shingle_sets[a].isdisjoint(shingle_sets[b])
        and METHOD.aligns(shingles[a], shingles[b])
    ]
    result = queries.near_copies(spark, sample_folder).select("doc_id", "class_id")
    assert_same_rows(result, connected_components(shingles, edges).items())
