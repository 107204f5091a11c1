"""Near-duplicate text detection with Order MinHash candidates verified by banded alignment.

Duplicate groups are exactly the connected components of all pairs that share a bucket and align.
They are computed without enumerating those pairs:

1. Collapse identical texts into one node, identified by a 64-bit hash. Expect about three hash
   collisions among ten billion texts.
2. Align each node with its hub, the most connected node that it shares a bucket with. This costs
   one alignment per node and resolves most of a duplicate group, regardless of its size.
3. Compare nodes that share a bucket but were not connected through a hub, in tiles of bounded size.
   Each task aligns only unconnected pairs and returns only the edges that merge components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tarmac.llm.copies import DuplicateGroups
from tarmac.llm.order_minhash import OrderMinHash, labelled
from tarmac.llm.rows import (
    column,
    map_texts,
    pack_columns,
    release_memory,
    text_or_empty,
)
from tarmac.operators.components import connected_components
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

TILE_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_LARGE_PAIR_BYTES = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return `key`, `keep_id` (the group identifier), `group_size` and `kept` for each row.

    A group contains all texts that are transitively connected as near-duplicates. The row with the
    smallest key is kept, with nulls last. Null, empty and blank texts form one group. Duplicate
    rows are each counted and returned, but at most one of them is kept. `tile_bytes` limits how
    much text a task compares at once and does not affect the result.
    """
    return _group_duplicates(docs, method, key, text, [key], tile_bytes).verdicts()


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns unchanged."""
    return _group_duplicates(
        docs, method, key, text, docs.columns, tile_bytes
    ).survivors()


def _group_duplicates(
    docs: DataFrame,
    method: OrderMinHash,
    key: str,
    text: str,
    carry: Sequence[str],
    tile_bytes: int,
) -> DuplicateGroups:
    content = text_or_empty(text)
    rows = pack_columns(
        docs,
        carry,
        id=column(key),
        node=xxhash64(content),
        text=make_valid_utf8(content),
    )
    nodes = materialize(_compute_node_signatures(rows, method))
    members = materialize(_find_shared_buckets(nodes))
    exact_duplicates = nodes.filter("count > 1").select("node")
    bloom_filter = KeyBloomFilter(
        members.select("node").union(exact_duplicates), "node"
    )

    texts = bloom_filter.matches(rows.select("node", "text")).dropDuplicates(["node"])
    candidates = materialize(
        _assign_hubs(members)
        .join(texts, "node")
        .join(bloom_filter.matches(nodes.drop("count")), "node")
    )
    labelled_nodes = materialize(_align_with_hubs(candidates, method))
    edges = _find_tile_edges(
        _plan_tile_comparisons(members, labelled_nodes, tile_bytes), candidates, method
    )
    components = connected_components(edges).withColumnRenamed("node", "label")
    groups = skew_safe_join(labelled_nodes, components, ["label"]).select(
        "node", "label", "component"
    )
    grouped = skew_safe_join(bloom_filter.matches(rows), groups, ["node"])
    group_id = coalesce("component", "label", "node")
    return DuplicateGroups(
        bloom_filter.misses(rows), grouped.withColumn("group", group_id)
    )


def _compute_node_signatures(rows: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each `node` with its signature and row `count`."""
    signature = map_texts(
        col("text"),
        lambda texts: [method.signature(text) for text in texts],
        "array<long>",
    )
    return (
        rows.select("node", signature.alias("signature"))
        .groupBy("node", "signature")
        .count()
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every `bucket` with multiple nodes, and the bucket's node `count`."""
    members = nodes.select("node", explode("signature").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return skew_safe_join(members, shared_buckets, ["bucket"], "inner")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Assign each `node` a `hub`: the node in its buckets with the most collisions.

    The original of many near-duplicates collides most often, so it becomes their hub.
    """
    collisions = members.groupBy("node").agg(F.sum("count").alias("collisions"))
    bucket_hubs = (
        skew_safe_join(members, collisions, ["node"], "inner")
        .groupBy("bucket")
        .agg(F.max(struct("collisions", "node")).alias("best"))
    )
    return (
        skew_safe_join(members, bucket_hubs, ["bucket"], "inner")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("hub"))
    )


def _align_with_hubs(candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    """Align each `node` with its hub and return its size in `bytes`, `label` and `family`.

    The label is the hub if the two align, otherwise the node itself. Nodes that align with a given
    hub form one family, and those that fail to align with it form another.
    """

    @arrow_udf("boolean")
    def aligns_with_hub(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), hub_text.as_py()) for text, hub_text in zip(texts, hub_texts)
        )
        is_aligned = [
            hub_text is None
            or method.aligns(method.shingles(text), method.shingles(hub_text))
            for text, hub_text in pairs
        ]
        return pa.array(is_aligned, pa.bool_())

    hub_texts = candidates.selectExpr("node AS hub", "text AS hub_text")
    return (
        skew_safe_join(candidates, hub_texts, ["hub"], where=col("node") != col("hub"))
        .withColumn("attached", aligns_with_hub("text", "hub_text"))
        .select(
            "node",
            (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes"),
            xxhash64("hub", "attached").alias("family"),
            when(col("attached"), col("hub")).otherwise(col("node")).alias("label"),
        )
    )


def _plan_tile_comparisons(
    members: DataFrame, nodes: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return each `node` with its `label`, `tile` and the families to compare it with (`visit`).

    Tiles are partitions of a family, so texts that share many buckets are shuffled together, once.
    """
    tile_counts = nodes.groupBy("family").agg(
        ceil(F.sum("bytes") / tile_bytes).alias("tiles")
    )
    bucket_nodes = materialize(
        skew_safe_join(
            members, skew_safe_join(nodes, tile_counts, ["family"]), ["node"]
        )
    )
    label_ranges = bucket_nodes.groupBy(
        "bucket", struct("family", "tiles").alias("other")
    ).agg(F.min("label").alias("lowest"), F.max("label").alias("highest"))
    has_other_label = (col("label") != col("lowest")) | (col("label") != col("highest"))
    tile = xxhash64("family", pmod("node", "tiles"))
    return (
        skew_safe_join(
            bucket_nodes, label_ranges, ["bucket"], "inner", where=has_other_label
        )
        .groupBy("node")
        .agg(
            F.min("label").alias("label"),
            F.min(tile).alias("tile"),
            collect_set("other").alias("visit"),
        )
    )


def _find_tile_edges(
    comparisons: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges between labels `a` and `b`, at most one per label and tile pair."""

    def compare_tiles(tiles: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tile_rows = [
            np.flatnonzero(table["tile"].to_numpy() == tile.as_py()) for tile in tiles
        ]
        merged = _merge_labels(table, *sorted(tile_rows, key=len), method)
        if table.nbytes > _LARGE_PAIR_BYTES:
            release_memory()
        labels, first_rows = np.unique(table["label"].to_numpy(), return_index=True)
        return pa.table({"a": labels, "b": merged[first_rows]}).filter(
            labels != merged[first_rows]
        )

    other_tile = xxhash64("family", "part")
    tile_pair = {"low": least("tile", other_tile), "high": greatest("tile", other_tile)}
    return (
        comparisons.join(candidates, "node")
        .select("label", "tile", "signature", "text", inline("visit"))
        .withColumn("part", explode(F.sequence(lit(0), col("tiles") - 1)))
        .withColumns(tile_pair)
        .groupBy(*tile_pair)
        .applyInArrow(compare_tiles, "a long, b long")
    )


def _merge_labels(
    table: pa.Table, left: np.ndarray, right: np.ndarray, method: OrderMinHash
) -> np.ndarray:
    """Return each row's smallest label reachable via near-duplicates between `left` and `right`."""
    signatures = (
        table["signature"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    labels = table["label"].to_numpy().copy()
    shingles = [method.shingles(text.as_py()) for text in table["text"]]
    lengths = np.array([len(sequence) for sequence in shingles])
    encoded = pa.array(
        np.concatenate(list(map(labelled, shingles)))
    ).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy().astype(np.intp), lengths.cumsum()[:-1])
    in_current_text = np.zeros(len(encoded.dictionary), bool)

    for row in left:
        right = right[right != row]
        others = right[labels[right] != labels[row]]
        others = others[(signatures[others] == signatures[row]).any(axis=1)]
        if not len(others):
            continue

        # Each shingle found only in the longer text costs an edit. This bound prunes most pairs.
        in_current_text[codes[row]] = True
        hits = in_current_text[np.concatenate([codes[other] for other in others])]
        in_current_text[codes[row]] = False
        overlap = np.add.reduceat(
            hits, lengths[others].cumsum() - lengths[others], dtype=np.int32
        )
        max_lengths = np.maximum(lengths[others], lengths[row])

        for other in others[max_lengths - overlap <= method.allowed_edits(max_lengths)]:
            if labels[other] != labels[row] and method.aligns(
                shingles[row], shingles[other]
            ):
                min_label, max_label = sorted(labels[[row, other]])
                labels[labels == max_label] = min_label
    return labels
