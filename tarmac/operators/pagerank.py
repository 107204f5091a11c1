"""Weighted PageRank implemented with joins and aggregations.

Ranks solve `rank = 1 + damping * inflow` and are normalised to sum to 1 at the end. This is
equivalent to redistributing dangling nodes' scores evenly, but needs no global sum per iteration.

Plain power iteration takes about 200 shuffles to converge. Reduced rank extrapolation speeds it up:
run a few iterations, then restart from the linear combination of their results with the smallest
residual. Finding that combination requires only the dot products of the per-iteration deltas.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import IterationCheckpointer, materialize

STEPS_PER_EXTRAPOLATION = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute a `score` per `node` from `edges`, with one (`source`, `target`, `weight`) row per edge.

    Iteration stops once the L1 residual, relative to the total score, is within `tolerance`.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    # A self-loop with a null share preserves each node and its previous ranks across iterations.
    self_loops = nodes.selectExpr("source", "source AS target", "double(NULL) AS share")
    links = skew_safe_join(edges, out_weights, ["source"]).select(
        "source", "target", share
    )
    links = materialize(links.union(self_loops))

    deltas = [
        f"(rank{step + 1} - rank{step})" for step in range(STEPS_PER_EXTRAPOLATION)
    ]
    ranks = nodes.withColumn("rank0", lit(1 / (1 - damping)))
    checkpointer = IterationCheckpointer()
    while True:
        for _ in deltas:
            ranks = _add_power_iteration(ranks, links)
        ranks = checkpointer.advance(ranks)
        weights = _solve_extrapolation_weights(ranks, deltas)
        # Fall back to the last iteration when extrapolation is no better, to guarantee convergence.
        candidates = {
            _weighted_mean_sql(ranks.columns[2:], weights): _weighted_mean_sql(
                deltas, weights
            ),
            ranks.columns[-1]: deltas[-1],
        }
        sum_exprs = [
            f"(sum(abs({delta})), sum({rank}))" for rank, delta in candidates.items()
        ]
        (residual, total), rank = min(
            zip(ranks.selectExpr(*sum_exprs).first(), candidates)
        )
        if not residual or residual <= tolerance * total:
            return ranks.select("source", expr(rank) / total).toDF("node", "score")
        ranks = ranks.selectExpr("source", f"{rank} AS rank0")


def _add_power_iteration(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Run one power iteration from the last column of `ranks` and append the result as a column."""
    rank_cols = ranks.columns[1:]
    previous_ranks = [
        expr(f"max(if(share IS NULL, {name}, NULL)) AS {name}") for name in rank_cols
    ]
    next_rank = expr(
        f"1 + coalesce(sum(share * {rank_cols[-1]}), 0) AS rank{len(rank_cols)}"
    )
    contributions = skew_safe_join(links, ranks, ["source"], "inner")
    return contributions.groupBy(col("target").alias("source")).agg(
        *previous_ranks, next_rank
    )


def _solve_extrapolation_weights(ranks: DataFrame, deltas: list[str]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the L2 norm of the weighted sum of `deltas`."""
    pairs = combinations_with_replacement(deltas, 2)
    dot_products = ranks.selectExpr(
        *(f"coalesce(sum({left} * {right}), 0)" for left, right in pairs)
    )
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    gram_matrix[np.triu_indices(len(deltas))] = dot_products.first()
    gram_matrix += np.triu(gram_matrix, 1).T
    # The deltas shrink by orders of magnitude, so normalise them to unit length first.
    scale = 1 / np.sqrt(gram_matrix.diagonal() + 1e-100)
    scaled_gram = gram_matrix * np.outer(scale, scale) + 1e-14 * np.eye(len(deltas))
    weights = scale * np.linalg.solve(scaled_gram, scale)
    return weights / weights.sum()


def _weighted_mean_sql(columns: list[str], weights: np.ndarray) -> str:
    """Build SQL for the weighted mean of `columns`, using offsets from the last to keep precision."""
    *other_cols, last_col = columns
    terms = (
        f"{weight:.17e} * ({name} - {last_col})"
        for name, weight in zip(other_cols, weights)
    )
    return f"{' + '.join(terms)} + {last_col}"
