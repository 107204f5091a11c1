"""Joins and deduplication that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    Join keys use null-safe equality, so nulls match each other. This also preserves skew handling:
    adaptive query execution splits a hot key across tasks only if both sides are shuffled for this
    join and nothing reuses its partitioning. A plain equi-join loses that directly before or after
    a `groupBy` on the same key; a null-safe join hashes different expressions and is unaffected.

    `where` is an additional join condition. There is no broadcast hint: Spark broadcasts
    `lookup_df` only if it finds it small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        condition.append(where)
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`.

    Spark also applies the rank limit before the shuffle, so each input partition emits one row per
    key regardless of duplicates. The leading hash makes the sort's eight-byte prefix comparison
    effective even for ids that share a common prefix.
    """
    key_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order)
    return (
        rows.withColumn("_rank", row_number().over(key_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in `existing_df`, reading only its key columns."""
    return skew_safe_join(rows, existing_df.select(*keys), keys, "left_anti")


def insert_if_absent(
    existing_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `existing_df` plus the rows with new keys. Existing rows are never updated."""
    return existing_df.unionByName(filter_new_keys(rows, existing_df, keys))
