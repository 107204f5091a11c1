"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the minimum of itself and its neighbours as its representative,
and edges are rewritten between representatives. With a new random ordering per iteration, the graph
shrinks by a constant factor each time, so even a long chain converges in O(log n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import IterationCheckpointer, materialize

# The first iterations order nodes by id, so a component's smallest id absorbs all its neighbours
# each time. This collapses a star graph in two iterations; a random order would only shrink it.
MIN_ID_ITERATIONS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`a`, `b`) edges with its `component`, identified by a member's id."""
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.filter("a != b").select("a", "b"))
    contractions = []
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, step=len(contractions))
        )
        contractions.append(representatives)
        edges = checkpointer.advance(_contract_edges(edges, representatives))

    # Propagate labels from the smallest graph back to the largest, so each node is joined only once.
    components = edges.toDF("node", "component").limit(0)
    for representatives in reversed(contractions):
        labels = components.withColumnRenamed("node", "representative")
        components = skew_safe_join(representatives, labels, ["representative"]).select(
            "node", coalesce("component", "representative").alias("component")
        )
    return components


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = lit(0) if step < MIN_ID_ITERATIONS else xxhash64(lit(step), node_col)
        return struct(priority.alias("priority"), col(node_col).alias("id"))

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(build_sort_key("a"), build_sort_key("b")).alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["id"].alias("representative"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges, representatives.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges.filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
