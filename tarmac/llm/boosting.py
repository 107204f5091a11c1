"""Gradient-boosted trees for binary classification, trained by aggregation and scored in SQL.

Features are small integers. Each tree level needs at most one aggregation, which sums the gradients
of the logistic loss by node, feature and value; only these histograms are collected. Splits and
leaf weights follow the second-order method of Chen and Guestrin (KDD 2016).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from tarmac.sources.scratch import materialize

# Gradients are summed as fixed-point integers so that row order cannot affect the chosen split.
_FIXED_POINT_SCALE = 1 << 20

# Sums of the negative gradient and the Hessian of the loss, by feature and value.
_Histograms = dict[str, dict[int, np.ndarray]]


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.4
    regularisation: float = 1.0
    min_gain: float = 1.0


class Ensemble(NamedTuple):
    """SQL expressions that sum to the log-odds of the label: an intercept, then one per tree."""

    terms: tuple[str, ...]

    def probability(self) -> Column:
        return expr(f"1 / (1 + exp(-({' + '.join(self.terms)})))")


class _Split(NamedTuple):
    gain: float
    condition: str
    values: tuple[float, float]


def train_ensemble(
    training_data: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Ensemble:
    """Train on all rows, stopping early once no split reaches `min_gain`.

    A model trained on empty input predicts a probability of 0.5.
    """
    label_counts = materialize(
        training_data.groupBy(*features).agg(
            count(label).alias("seen"), count_if(label).alias("hits")
        )
    )
    nb_samples, nb_positives = (
        total or 0 for total in label_counts.agg(F.sum("seen"), F.sum("hits")).first()
    )
    ensemble = Ensemble(
        (
            _format_double_literal(
                math.log((nb_positives + 1) / (nb_samples - nb_positives + 1))
            ),
        )
    )
    splits: dict[int, _Split] = {}
    for _ in range(params.trees):
        predictions = label_counts.withColumn("predicted", ensemble.probability())
        splits = _grow_tree(predictions, features, params, previous=splits)
        if not splits:
            break
        conditions = {node: split.condition for node, split in splits.items()}
        tree_sql = _tree_to_sql(
            conditions,
            lambda leaf: _format_double_literal(splits[leaf // 2].values[leaf % 2]),
        )
        ensemble = Ensemble((*ensemble.terms, tree_sql))
    return ensemble


def _grow_tree(
    predictions: DataFrame,
    features: Sequence[str],
    params: BoostingParams,
    previous: dict[int, _Split],
) -> dict[int, _Split]:
    """Grow a tree and return its splits by node. The root is 1; node n has children 2n and 2n + 1.

    Histograms are aggregated at the deepest nodes of the `previous` tree, so a level that splits
    the same way reuses them without another aggregation.
    """
    splits: dict[int, _Split] = {}
    cached_conditions, nodes = None, [1]
    while nodes and nodes[0] < 2**params.depth:
        conditions = {
            node: split.condition
            for node, split in (previous | splits).items()
            if node < 2 ** (params.depth - 1)
        }
        if conditions != cached_conditions:
            cached_conditions, histograms = conditions, _compute_gradient_histograms(
                predictions, features, conditions
            )
        level_splits = {
            node: split
            for node in nodes
            if (split := _find_best_split(histograms[node], params))
        }
        splits |= level_splits
        nodes = [child for node in level_splits for child in (2 * node, 2 * node + 1)]
    return splits


def _compute_gradient_histograms(
    predictions: DataFrame, features: Sequence[str], conditions: dict[int, str]
) -> dict[int, _Histograms]:
    """Compute the gradient histograms for every node of the tree defined by `conditions`."""
    gradient_sums = (
        predictions.selectExpr(
            f"{_tree_to_sql(conditions, str)} AS node",
            f"array({', '.join(features)}) AS features",
            f"bigint((hits - seen * predicted) * {_FIXED_POINT_SCALE}) AS slope",
            f"bigint(seen * predicted * (1 - predicted) * {_FIXED_POINT_SCALE}) AS curvature",
        )
        .selectExpr(
            "node", "slope", "curvature", "posexplode(features) AS (feature, value)"
        )
        .groupBy("node", "feature", "value")
        .sum("slope", "curvature")
    )
    histograms = defaultdict(lambda: {name: defaultdict(int) for name in features})
    for leaf, feature_index, value, *gradients in gradient_sums.collect():
        for height in range(leaf.bit_length()):
            histograms[leaf >> height][features[feature_index]][value] += np.array(
                gradients
            )
    return histograms


def _find_best_split(histograms: _Histograms, params: BoostingParams) -> _Split | None:
    def compute_weight(sums: np.ndarray) -> float:
        negative_gradient, hessian = sums
        return negative_gradient / (hessian + params.regularisation)

    splits = []
    for feature, histogram in histograms.items():
        values = sorted(histogram)
        cumulative_sums = (
            np.cumsum([histogram[value] for value in values], axis=0)
            / _FIXED_POINT_SCALE
        )
        for threshold, left in zip(values[:-1], cumulative_sums):
            parent = cumulative_sums[-1]
            right = cumulative_sums[-1] - left
            gain = (
                left[0] * compute_weight(left)
                + right[0] * compute_weight(right)
                - parent[0] * compute_weight(parent)
            )
            leaf_values = (
                params.learning_rate * compute_weight(left),
                params.learning_rate * compute_weight(right),
            )
            if gain >= params.min_gain:
                splits.append(_Split(gain, f"{feature} <= {threshold}", leaf_values))
    return max(splits, default=None)


def _tree_to_sql(
    conditions: dict[int, str], leaf_to_sql: Callable[[int], str], node: int = 1
) -> str:
    if node not in conditions:
        return leaf_to_sql(node)
    left, right = (
        _tree_to_sql(conditions, leaf_to_sql, child)
        for child in (2 * node, 2 * node + 1)
    )
    return f"if({conditions[node]}, {left}, {right})"


def _format_double_literal(value: float) -> str:
    return f"{value:.6f}D"
