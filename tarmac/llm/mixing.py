"""Mix sources to target weights using whole epochs followed by Efraimidis-Spirakis sampling.

Each document's sampling key is an exponential draw divided by its quality. Taking a source's
documents in key order gives a quality-weighted sample without replacement. Sampling stops when the
cumulative size reaches the part of the source's target that remains after whole epochs.

The cumulative size is computed over narrow key buckets first, and over documents only within the
bucket where the budget is exhausted. This gives one cutoff key per source, so no source is sorted
in a single task, and documents only need to be compared with their source's cutoff.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    log2,
    nanvl,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tarmac.llm.rows import column, pack_columns, unpack_columns
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

# At this resolution, the largest key bucket holds about 0.1% of a source.
KEY_BUCKETS_PER_DOUBLING = 256
_QUALITY_LIMITS = (1e-100, 1e100)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def prose_ratio(text: Column) -> Column:
    """Return the fraction of letters and whitespace as a simple quality weight; null if empty."""
    return try_divide(
        length(regexp_replace(text, r"[^\p{L}\p{M}\s]+", "")), length(text)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each source's `source_size` and `target`, and each document's `copies`, to `docs`.

    `weights` has `source` and `weight` columns. `budget` defaults to the total size of all
    documents and is allocated by weight. Each target is capped at `max_epochs` times its source's
    size, and the excess is redistributed to the other sources. A source deviates from its target by
    at most half a document.

    Null is treated as a regular source. Sources without a positive weight or size get no copies.
    Null or negative sizes count as 0. Documents with null, NaN or non-positive quality are sampled
    last. The sampling key depends only on the seed, key, size and quality, so reruns are
    deterministic; rows that share all of these, such as duplicates, are sampled as one document.
    """
    size = greatest(size.cast("long"), lit(0))
    rows = pack_columns(
        docs,
        docs.columns,
        id=column(key),
        source=column(source),
        size=size,
        quality=lit(1.0) if quality is None else quality.cast("double"),
    ).withColumn("draw", _exponential_key(seed))
    draws = materialize(rows.select("source", "size", "draw"))
    targets = materialize(_compute_source_targets(draws, weights, budget, max_epochs))
    sampling_plan = materialize(
        skew_safe_join(targets, _compute_sampling_cutoffs(draws, targets), ["source"])
    )
    is_sampled = (_key_bucket() < col("last_range")) | (col("draw") <= col("last_draw"))
    copies = col("epochs") + when(is_sampled, 1).otherwise(0)
    mixed = skew_safe_join(rows, sampling_plan, ["source"]).withColumn("copies", copies)
    return unpack_columns(mixed, "source_size", "target", "copies")


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row the number of times given by its `copies` column."""
    rows = pack_columns(
        df, df.columns, times=array_repeat(lit(0), col("copies").cast("int"))
    )
    return unpack_columns(rows.select("row", explode("times")))


def _exponential_key(seed: int) -> Column:
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "id", "size", "quality"), 12)
    min_quality, max_quality = map(lit, _QUALITY_LIMITS)
    quality = least(greatest(nanvl("quality", min_quality), min_quality), max_quality)
    return -log((hash_bits + 0.5) / 2.0**52) / quality


def _key_bucket() -> Column:
    return floor(log2("draw") * KEY_BUCKETS_PER_DOUBLING)


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Compute each source's `target`, split into whole `epochs` and a `remainder`.

    The unpartitioned windows process only one row per source.
    """
    source_sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    cap = when(isnotnull("weight"), col("source_size") * float(max_epochs)).otherwise(
        0.0
    )

    # Water-filling: sources reach their caps in order of cap / weight. Assuming all earlier sources
    # are capped never overestimates the allocation per unit weight, and is exact for one source.
    fill_window = Window.orderBy(try_divide(cap, col("weight")), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_budget = (
        F.sum("source_size").over(global_window)
        if budget is None
        else lit(float(budget))
    )
    preceding_caps = F.sum(cap).over(fill_window) - cap
    preceding_weight = F.sum("weight").over(fill_window) - col("weight")
    remaining_weight = greatest(
        F.sum("weight").over(global_window) - preceding_weight, "weight"
    )
    allocation = coalesce(
        F.max("per_weight").over(global_window) * col("weight"), lit(0.0)
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        skew_safe_join(source_sizes, weights, ["source"])
        .withColumn("per_weight", (total_budget - preceding_caps) / remaining_weight)
        .select("source", "source_size", least(cap, allocation).alias("target"))
        .withColumn("epochs", epochs)
        .withColumn("remainder", col("target") - col("epochs") * col("source_size"))
    )


def _compute_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the bucket that exhausts each source's remainder, and the last key sampled from it."""
    draws = draws.withColumn("last_range", _key_bucket())
    cumulative_bucket_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("last_range")
    )
    buckets = (
        draws.groupBy("source", "last_range")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", cumulative_bucket_size - col("size"))
    )
    cutoff_buckets = materialize(
        skew_safe_join(buckets, targets, ["source"])
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr("source", "last_range", "remainder - before AS room")
    )
    cumulative_doc_size = F.sum("size").over(
        Window.partitionBy("source", "last_range").orderBy("draw")
    )
    return (
        skew_safe_join(draws, cutoff_buckets, ["source", "last_range"], "inner")
        .groupBy("source", "last_range", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", cumulative_doc_size - col("size") / 2 <= col("room"))
        .groupBy("source", "last_range")
        .agg(F.max(when(col("fits"), col("draw"))).alias("last_draw"))
    )
