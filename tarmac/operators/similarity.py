"""Edit-distance similarity self-join that avoids comparing every pair of strings.

If a string is split into k + 1 segments, any k edits leave one segment intact, and that segment
occurs in the other string at one of a few positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB
2011). Only strings that share such a segment are hashed to the same bucket and compared.

A frequent segment, such as a common first name, produces an oversized bucket. Matching strings are
still within k edits once that segment is removed, so the remainders are split recursively.
Near-duplicates share a bucket however they are split, so each split that fails to halve a bucket
raises the size threshold for the next one. Buckets that remain oversized are deduplicated by
membership and compared in tiles. No candidate is dropped, so the result is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from tarmac.operators.keys import skew_safe_join, union_all
from tarmac.operators.pairs import TILE_SIZE
from tarmac.sources.scratch import materialize


def find_similar_pairs(
    texts: DataFrame,
    block_cols: Sequence[str],
    max_edits: int = 2,
    size_threshold: int = 32,
) -> DataFrame:
    """Return the unique pairs of different strings within `max_edits` of each other in a block.

    `texts` must have distinct rows of `block_cols` and `text`. The result has `block_cols`,
    `text_a`, `text_b` and their edit `distance` in code points. A bucket is oversized if it
    contains more than `size_threshold` strings of the same length.
    """
    # Each string probes for matches that are `gap` characters shorter. Its entries with no gap or
    # shift are anchors: the index side that longer or shifted entries of other strings join to.
    entries = (
        texts.select(
            *block_cols, "text", explode(sequence(lit(0), lit(max_edits))).alias("gap")
        )
        .filter(length("text") >= col("gap"))
        .withColumns(
            {
                "bucket": xxhash64(*block_cols, length("text") - col("gap")),
                "rest": col("text"),
                "is_anchor": col("gap") == 0,
                "size": lit(None).cast("long"),
                "limit": lit(size_threshold).cast("long"),
            }
        )
    )
    finalized_dfs = []
    while True:
        entries = _cut(entries, max_edits)
        oversized_buckets = materialize(
            _find_oversized_buckets(entries, block_cols, max_edits, size_threshold)
        )
        entries = skew_safe_join(
            entries.drop("size", "limit"), oversized_buckets, ["bucket"]
        )
        finalized_dfs.append(entries.filter("cut_again IS NOT true"))
        if oversized_buckets.filter("cut_again").isEmpty():
            return _verify_candidate_pairs(
                union_all(finalized_dfs), block_cols, max_edits
            )
        entries = materialize(
            entries.filter("cut_again").drop("cut_again", "members").distinct()
        )


def _find_oversized_buckets(
    entries: DataFrame, block_cols: Sequence[str], max_edits: int, size_threshold: int
) -> DataFrame:
    """Return the `size` and `members` hash of each bucket with over `size_threshold` anchors."""
    failed_to_halve = 2 * col("size") > col("size_before")
    return (
        entries.filter("is_anchor")
        .groupBy("bucket")
        .agg(
            count("*").alias("size"),
            bit_xor(xxhash64(*block_cols, "text")).alias("members"),
            F.max("size").alias("size_before"),
            F.max("limit").alias("limit"),
            F.max(length("rest")).alias("length"),
        )
        .filter(col("size") > size_threshold)
        .withColumn("limit", col("limit") * when(failed_to_halve, 4).otherwise(1))
        .withColumn(
            "cut_again", (col("size") > col("limit")) & (col("length") > max_edits)
        )
        .drop("size_before", "length")
    )


def _cut(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split `rest` into segments, emitting one entry per segment and candidate match position."""
    segment_index = col("piece")
    gap = col("gap")
    remainder = col("rest")
    target_length = length(remainder) - gap
    start = floor(target_length * segment_index / (max_edits + 1))
    end = floor(target_length * (segment_index + 1) / (max_edits + 1))
    # At least one intact segment has at most `segment_index` edits before it and the rest after it.
    remaining_edits = max_edits - segment_index
    shifts = sequence(
        greatest(-segment_index, gap - remaining_edits),
        least(segment_index, gap + remaining_edits),
    )
    position, width = col("at"), col("width")
    return (
        entries.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("shift", explode(shifts))
        .withColumns(
            {
                "at": (start + col("shift") + 1).cast("int"),
                "width": (end - start).cast("int"),
            }
        )
        .filter((position >= 1) & (position + width - 1 <= length(remainder)))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", segment_index, substr(remainder, position, width)
                ),
                "rest": overlay(remainder, lit(""), position, width),
                "is_anchor": col("is_anchor") & (col("shift") == 0),
            }
        )
        .select(*entries.columns)
    )


def _verify_candidate_pairs(
    entries: DataFrame, block_cols: Sequence[str], max_edits: int
) -> DataFrame:
    columns = [*block_cols, "text", "gap", "is_anchor"]
    entries = materialize(entries.select(*columns, "bucket", "members", "size"))
    regular_df = entries.filter("size IS NULL").select(
        *columns, "bucket", lit(1).alias("tiles")
    )
    oversized_df = entries.filter("size IS NOT NULL").select(
        *columns, "members", ceil(col("size") / TILE_SIZE)
    )
    entries = regular_df.union(oversized_df.distinct())

    join_keys = ["bucket", "tile", *block_cols]
    anchors = entries.filter("is_anchor").withColumn(
        "tile", pmod(xxhash64("text"), "tiles")
    )
    probes = entries.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    is_canonical_order = (col("gap") > 0) | (col("text_a") < col("text_b"))
    distance = levenshtein("text_a", "text_b", max_edits)
    return (
        skew_safe_join(
            probes.select(*join_keys, "gap", col("text").alias("text_b")),
            anchors.select(*join_keys, col("text").alias("text_a")),
            join_keys,
            "inner",
            where=is_canonical_order & (distance > 0),
        )
        .select(*block_cols, "text_a", "text_b")
        .distinct()
        .withColumn("distance", distance)
    )
