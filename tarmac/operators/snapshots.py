"""Merges full snapshots into a table of current rows with soft deletes.

Each snapshot applies the following transitions per key, where "now" is its calendar's run time:

    stored row   in snapshot   attributes   is_active   deleted_date    inserted    updated
    none         yes           new          true        null            now         now
    any          yes           new          true        null            unchanged   now
    active       no            unchanged    false       snapshot date   unchanged   now
    inactive     no            unchanged    false       unchanged       unchanged   unchanged

A key's final state depends only on the first and last snapshots that contain it. A month of
snapshots therefore takes one aggregation and one join, the same as a single day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, unix_date, when

from tarmac.operators.calendar import Calendar
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.sources.scratch import materialize


def prune_snapshots(
    snapshots: DataFrame, key_dates: DataFrame, key: str, calendar: Calendar
) -> DataFrame:
    """Prune `snapshots` to about two rows per key, preserving the `build_current_rows` result.

    Keeps each key's rows from its last-seen date, plus a null-filled row for its first-seen date.
    The dates come from `key_dates`, which needs only the key and `snapshot_date` of each row, so no
    attributes are shuffled. Bloom filter false positives are older and get superseded downstream.
    """
    if len(calendar) < 2:
        return snapshots
    snapshot_date = col("snapshot_date")
    is_historical = calendar.before(calendar.last).holds()
    date_bounds = F.min(snapshot_date).alias("first_seen"), F.max(snapshot_date).alias(
        "snapshot_date"
    )
    date_ranges = materialize(key_dates.groupBy(key).agg(*date_bounds))
    deleted_filter = KeyBloomFilter(
        date_ranges.filter(is_historical), key, "snapshot_date"
    )
    last_seen_df = snapshots.filter(~is_historical).unionByName(
        deleted_filter.matches(snapshots.filter(is_historical))
    )
    first_seen = col("first_seen")
    first_seen_df = date_ranges.filter(first_seen < snapshot_date).select(
        key, first_seen.alias("snapshot_date")
    )
    return last_seen_df.unionByName(first_seen_df, allowMissingColumns=True)


def build_current_rows(
    snapshots: DataFrame, key: str, calendar: Calendar, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Build the current-state table from scratch, given `snapshots` for the dates in `calendar`.

    Duplicates of a key and `snapshot_date` resolve to the smallest row by `tie_break`; rows that
    still tie must be identical. Every other column is aggregated separately, so that Spark can
    prune unused columns.
    """
    value_cols = [
        name
        for name in snapshots.columns
        if name not in (key, "snapshot_date", *tie_break)
    ]
    date_desc = -unix_date("snapshot_date")
    sort_key = struct(date_desc.alias("age"), *tie_break) if tie_break else date_desc
    latest_df = snapshots.groupBy(key).agg(
        F.min(sort_key).alias("latest"),
        *(min_by(name, sort_key).alias(name) for name in value_cols),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )
    deleted_date = calendar.following(col("last_seen"))
    return latest_df.select(
        key,
        *(f"latest.{name}" for name in tie_break),
        *value_cols,
        deleted_date.isNull().alias("is_active"),
        deleted_date.alias("deleted_date"),
        calendar.run_time(col("first_seen")).alias("insert_timestamp"),
        calendar.run_time(coalesce(deleted_date, "last_seen")).alias(
            "update_timestamp"
        ),
    )


def merge_current(
    target_df: DataFrame, updates_df: DataFrame, key: str, calendar: Calendar
) -> DataFrame:
    """Merge `updates_df` into `target_df`.

    `updates_df` is the output of `build_current_rows` for the later snapshots in `calendar`.
    """
    return compute_transitions(target_df, updates_df, key, calendar).select(
        key, "after.*"
    )


def compute_transitions(
    target_df: DataFrame, updates_df: DataFrame, key: str, calendar: Calendar
) -> DataFrame:
    """Return each key's row `before` and `after` the merge. `before` is null for new keys.

    Keys in `updates_df` are upserted with all their values, including nulls, but keep their
    original `insert_timestamp`. Active keys absent from it are soft-deleted as of the first
    snapshot.
    """
    value_cols = [name for name in target_df.columns if name != key]
    old = {name: col(f"old.{name}") for name in value_cols}
    new = {name: col(f"new.{name}") for name in value_cols}
    new["insert_timestamp"] = coalesce(old["insert_timestamp"], new["insert_timestamp"])
    soft_delete_values = {
        "is_active": lit(False),
        "deleted_date": calendar.day_at(0),
        "update_timestamp": calendar.run_time(calendar.day_at(0)),
    }
    has_update = new["is_active"].isNotNull()

    def merge_column(name: str) -> Column:
        value = when(has_update, new[name])
        if calendar and name in soft_delete_values:
            value = value.when(old["is_active"], soft_delete_values[name])
        return value.otherwise(old[name]).alias(name)

    joined_df = target_df.alias("old").join(updates_df.alias("new"), key, "full")
    return joined_df.select(
        key,
        when(old["is_active"].isNotNull(), struct(*old.values())).alias("before"),
        struct(*map(merge_column, value_cols)).alias("after"),
    )
