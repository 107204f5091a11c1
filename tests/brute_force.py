"""Reference implementations of the graph and text algorithms, for small inputs."""

import heapq
from collections.abc import Callable, Iterable

import numpy as np


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def pagerank(edges: list[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def dijkstra(
    start: str, start_cost: object, get_neighbors: Callable[[str, object], Iterable]
) -> dict:
    """Return the minimum cost from `start` to every other reachable node.

    `get_neighbors` returns the (total cost, node) pairs one hop from a given node.
    """
    min_costs, queue = {}, [(start_cost, start)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for neighbor in get_neighbors(node, cost):
                heapq.heappush(queue, neighbor)
    return {node: cost for node, cost in min_costs.items() if node != start}
