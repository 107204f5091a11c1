"""Find near-duplicate vectors with collision-counting LSH, verified by exact cosine similarity.

A window along one projection holds a fixed fraction of all vectors, so counting collisions over a
whole label would be quadratic. Instead, random hyperplanes partition each label into cells that fit
in one task, and collisions are counted within cells. This is repeated for as many independent
layouts as the target recall requires. Cells that stay oversized because their vectors are similar
are split into tiles and compared one tile pair at a time.

Identical vectors are collapsed into one node. Tasks emit a neighbour count and one connecting edge
per node, never the full list of pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tarmac.llm.projections import CollisionCountingLSH
from tarmac.llm.rows import column
from tarmac.operators.components import connected_components
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

TILE_SIZE = 2048


def find_near_duplicate_vectors(
    vectors: DataFrame,
    lsh: CollisionCountingLSH = CollisionCountingLSH(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near-duplicates and return `key`, `n_links`, `component_id` and `kept` for each row.

    Rows can only match if they have the same label and dimension; with `label=None` all rows share
    one label. `n_links` counts the other rows matched directly, `component_id` is the smallest key
    in the connected component, and `kept` is true if that is the row's own key.

    A row has no matches if its label is null or its vector is null, empty, zero or contains a null
    or non-finite value. Duplicate rows match each other and get the same result. Null keys sort
    last, so a row with a null key is kept only if its component has no non-null key.
    """
    rows = vectors.select(
        column(key).alias("id"),
        (column(label) if label else lit(0)).alias("label"),
        column(vector).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("label") & is_finite & exists("vector", lambda value: value != 0)
    )
    nodes = materialize(
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumns(
            {"dimensions": size("vector"), "node": monotonically_increasing_id()}
        )
    )
    matches = materialize(_search_tile_pairs(_assign_tiles(nodes, lsh, tile_size), lsh))
    neighbour_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(matches.selectExpr("node AS a", "root AS b"))
    linked_nodes = materialize(
        nodes.join(neighbour_counts, "node", "left")
        .withColumn("n_links", coalesce("partners", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_id = coalesce("component_id", "id")
    return skew_safe_join(
        rows,
        skew_safe_join(linked_nodes, component_ids, ["component"]),
        ["label", "vector"],
    ).select(
        col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _assign_tiles(
    nodes: DataFrame, lsh: CollisionCountingLSH, tile_size: int
) -> DataFrame:
    """Assign each node a `cell` and `tile` per `layout`, replicated once per tile in that cell."""

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array, num_planes: pa.Array) -> pa.Array:
        group_keys = np.column_stack([pc.list_value_length(vectors), num_planes])
        result = np.empty(len(vectors), object)
        for group_key in np.unique(group_keys, axis=0):
            indices = np.flatnonzero((group_keys == group_key).all(axis=1))
            result[indices] = np.fromiter(
                lsh.cells(_l2_normalize(vectors.take(indices)), group_key[1]), object
            )
        return pa.array(result, pa.list_(pa.int64()))

    blocking_keys = ["label", "dimensions"]
    cell_keys = [*blocking_keys, "layout", "cell"]
    num_planes = greatest(ceil(log2(count("*") / (tile_size / 2))), lit(0))
    cell_assignments = materialize(
        skew_safe_join(
            nodes,
            nodes.groupBy(*blocking_keys).agg(num_planes.alias("cuts")),
            blocking_keys,
        ).withColumn("cells", assign_cells("vector", "cuts"))
    ).select("*", posexplode("cells").alias("layout", "cell"))
    tile_counts = cell_assignments.groupBy(*cell_keys).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    num_tiles = coalesce("tiles", lit(1))
    return (
        skew_safe_join(
            cell_assignments, materialize(tile_counts.filter("tiles > 1")), cell_keys
        )
        .withColumn("tile", pmod(xxhash64("node"), num_tiles))
        .withColumn("other_tile", explode(sequence(lit(0), num_tiles - 1)))
        .select(*cell_keys, "tile", "other_tile", "node", "vector", "copies", "cells")
    )


def _search_tile_pairs(tiles: DataFrame, lsh: CollisionCountingLSH) -> DataFrame:
    """Return each matched `node`'s neighbour count (`partners`) and local `root` per tile pair."""

    def summarize_matches(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        neighbour_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for row, neighbours in _find_similar_rows(table, lsh):
            neighbour_counts[row] += copies[neighbours].sum()
            neighbour_counts[neighbours] += copies[row]
            roots[np.isin(roots, roots[neighbours])] = roots[row]
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        summary = pa.table(
            {"node": nodes, "partners": neighbour_counts, "root": min_node_ids[roots]}
        )
        return summary.filter(neighbour_counts > 0)

    pair_cols = {
        "low": least("tile", "other_tile"),
        "high": greatest("tile", "other_tile"),
    }
    return (
        tiles.withColumns(pair_cols)
        .groupBy("label", "dimensions", "layout", "cell", *pair_cols)
        .applyInArrow(summarize_matches, "node long, partners long, root long")
    )


def _find_similar_rows(
    table: pa.Table, lsh: CollisionCountingLSH
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows and their matches. Pairs count only in the first layout with a shared cell."""
    layout, low, high = (table[name][0].as_py() for name in ("layout", "low", "high"))
    left, right = (
        np.flatnonzero(table["tile"].to_numpy() == tile) for tile in (low, high)
    )
    unit_vectors = _l2_normalize(table["vector"].combine_chunks())
    earlier_cells = _to_matrix(table["cells"].combine_chunks())[:, :layout]
    for query, targets in lsh.candidates(unit_vectors[left], unit_vectors[right]):
        row = left[query]
        candidates = right[targets[targets > query] if low == high else targets]
        if len(candidates):
            candidates = candidates[
                (earlier_cells[candidates] != earlier_cells[row]).all(axis=1)
            ]
            candidates = candidates[
                unit_vectors[candidates] @ unit_vectors[row] >= lsh.min_cosine
            ]
        if len(candidates):
            yield row, candidates


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Normalize vectors to unit length in float64. Pre-scaling avoids overflow and underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
