import math

import numpy as np
import pytest

from tarmac.llm import queries
from tarmac.llm.embedding_dedup import find_near_duplicate_vectors
from tarmac.llm.projections import CollisionCountingLSH
from tarmac.llm.statements import NEAR_DUPLICATE_VECTORS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    connected_components,
    run_reference_sql,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("recall, cuts", [(0.9, 3), (0.999, 0), (0.999, 12)])
def test_lsh_meets_target_recall_with_few_false_positives(recall, cuts):
    rng = np.random.default_rng(1)
    lsh = CollisionCountingLSH(recall=recall)
    left = l2_normalize(rng.standard_normal((2000, 64)))
    right = make_vectors_at_cosine(rng, left, lsh.min_cosine)
    shares_cell = (lsh.cells(left, cuts) == lsh.cells(right, cuts)).any(axis=1)
    candidates = dict(lsh.candidates(left, right))
    true_positives = sum(
        shares_cell[query] and query in targets for query, targets in candidates.items()
    )
    assert true_positives / 2000 >= recall - 3 * math.sqrt((1 - recall) / 2000)
    assert sum(map(len, candidates.values())) < 2200


@pytest.mark.parametrize("tile_size", [32, 2048])
def test_links_and_components_match_brute_force_cosine_similarity(spark, tile_size):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((150, 32)))
    cluster = make_vectors_at_cosine(rng, np.tile(base[0], (120, 1)), 0.965)
    chain = [base[1]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    above = make_vectors_at_cosine(rng, base[2:40], 0.93001)
    below = make_vectors_at_cosine(rng, base[40:80], 0.92999)
    vectors = np.vstack(
        [base, cluster, cluster[:10], 7 * cluster[:5], chain, above, below]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)

    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in components.items()
    ]
    df = table(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    lsh = CollisionCountingLSH(recall=1 - 1e-7)
    assert_same_rows(
        find_near_duplicate_vectors(df, lsh, tile_size=tile_size), expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    cases = [
        ((i, vector, 1), (0, i, True))
        for i, vector in enumerate(2 * invalid_vectors, 100)
    ] + [
        ((1, [1.0, 0.0], None), (0, 1, True)),
        ((2, [1.0, 0.0], None), (0, 2, True)),
        ((3, [1.0, 0.0], 2), (0, 3, True)),
        ((4, [1.0, 0.0, 0.0], 1), (0, 4, True)),
        ((5, [1.0, 0.0], 1), (4, 5, True)),
        ((5, [1.0, 0.0], 1), (4, 5, True)),
        ((6, [1e300, 1e299], 1), (4, 5, False)),
        ((7, [1e-300, -0.0], 1), (4, 5, False)),
        ((None, [2.0, 0.1], 1), (4, 5, False)),
        ((None, [-1.0, 0.0], 1), (0, None, True)),
        ((8, [1.0] * 20_000, 1), (1, 8, True)),
        ((9, [0.0] + [1.0] * 19_999, 1), (1, 8, False)),
    ]
    df = table(spark, SCHEMA, [row for row, _ in cases])
    df = with_clashing_columns(df, "id vector node copies cell n_links component kept")
    assert_same_rows(
        find_near_duplicate_vectors(df),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, SCHEMA, []), label=None).count() == 0
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_reference_sql(
        sample_folder, "embeddings", NEAR_DUPLICATE_VECTORS_SQL
    )
    assert_same_rows(queries.near_vectors(spark, sample_folder), expected)
