"""Collapse daily snapshots into validity periods during which a key's row is unchanged.

A period runs from `valid_from`, a snapshot date, to `valid_to` (exclusive), the date of the first
snapshot in which the row is changed or missing. `valid_to` is null for open periods.

Most rows are unchanged from day to day, so each distinct row is reduced to a bitmask of the
snapshots containing it, which Spark partially aggregates before the shuffle. Downstream steps
process roughly one row per change instead of one per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lag,
    length,
    lit,
    max_by,
    sequence,
    struct,
)

from tarmac.operators.calendar import Calendar

# Snapshots per bitmask. Two bits of the long are left unused so the arithmetic cannot overflow.
MASK_BITS = 62


def build_partial_periods(
    snapshots: DataFrame, key: str, attributes: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Build periods that cover each occurrence of a key once, without merging adjacent periods.

    If rows conflict for a key and `snapshot_date`, the first when sorted by `attributes` is kept.
    """
    masks = (
        snapshots.withColumn("position", calendar.position(col("snapshot_date")))
        .groupBy(
            key, *attributes, expr(f"position - position % {MASK_BITS}").alias("offset")
        )
        .agg(bit_or(expr(f"shiftleft(1L, position % {MASK_BITS})")).alias("mask"))
    )
    if attributes:
        preceding_rows = (
            Window.partitionBy(key, "offset")
            .orderBy(*attributes)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        covered_mask = coalesce(bit_or("mask").over(preceding_rows), lit(0))
        # Partition by key alone so this window and those in `merge_adjacent_periods` share a shuffle.
        masks = masks.repartition(key).withColumn(
            "mask", col("mask").bitwiseAND(bitwise_not(covered_mask))
        )
    start_position = col("offset") + col("run_start")
    return _explode_bit_runs(masks).select(
        key,
        *attributes,
        calendar.day_at(start_position).alias("valid_from"),
        calendar.day_at(start_position + col("run_length")).alias("valid_to"),
    )


def append_periods(
    existing_periods: DataFrame, new_periods: DataFrame, calendar: Calendar
) -> DataFrame:
    """Append `new_periods`, built from the snapshots in `calendar`, to `existing_periods`.

    Existing open periods are closed on the first date of `calendar`. `merge_adjacent_periods`
    extends them again if the row is unchanged.
    """
    closed_periods = existing_periods.withColumn(
        "valid_to", coalesce("valid_to", calendar.day_at(0))
    )
    return closed_periods.select(*new_periods.columns).unionByName(new_periods)


def merge_adjacent_periods(
    periods: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge each key's adjacent periods with equal `attributes` and assign `version` numbers."""
    key_window = Window.partitionBy(key).orderBy("valid_from")
    previous = lag(struct(col("valid_to").alias("border"), *attributes)).over(
        key_window
    )
    is_continuation = previous.eqNullSafe(
        struct(col("valid_from").alias("border"), *attributes)
    )
    return (
        periods.withColumn("opens_version", ~is_continuation)
        .withColumn("version", count_if("opens_version").over(key_window).cast("int"))
        .groupBy(key, *attributes, "version")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )


def build_presence_periods(
    snapshots: DataFrame, key: str, calendar: Calendar
) -> DataFrame:
    """Build the maximal periods in which each key appears in consecutive snapshots."""
    periods = build_partial_periods(snapshots, key, [], calendar)
    if len(calendar) > MASK_BITS:
        periods = merge_adjacent_periods(periods, key, []).drop("version")
    return periods


def compute_key_churn(snapshots: DataFrame, key: str, calendar: Calendar) -> DataFrame:
    """Count added and removed keys for each `snapshot_date` in `calendar`.

    `nb_came` counts keys added since the previous snapshot, of which `nb_first` were never seen
    before. `nb_went` counts keys removed since the previous snapshot. `nb_held` counts keys in the
    current snapshot, and `nb_seen` is the cumulative distinct count.
    """
    boundaries = array(
        struct(col("valid_from").alias("snapshot_date"), lit(True).alias("comes")),
        struct(col("valid_to").alias("snapshot_date"), lit(False).alias("comes")),
    )
    is_first = col("valid_from") == F.min("valid_from").over(Window.partitionBy(key))
    change_events = (
        build_presence_periods(snapshots, key, calendar)
        .withColumn("is_first", is_first)
        .select("is_first", inline(boundaries))
        .filter(col("snapshot_date").isNotNull())
    )
    date_spine = snapshots.sparkSession.range(1).select(
        calendar.explode().alias("snapshot_date")
    )
    is_added = col("comes")
    # An unpartitioned window is safe here: there is only one row per calendar date.
    running_window = Window.orderBy("snapshot_date")
    return (
        change_events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            count_if(is_added).alias("nb_came"),
            count_if(is_added & col("is_first")).alias("nb_first"),
            count_if(~is_added).alias("nb_went"),
        )
        .withColumn(
            "nb_held", F.sum(col("nb_came") - col("nb_went")).over(running_window)
        )
        .withColumn("nb_seen", F.sum("nb_first").over(running_window))
    )


def valid_on(day: Column) -> Column:
    """Return a predicate for periods that are valid on `day`."""
    return (col("valid_from") <= day) & (
        col("valid_to").isNull() | (col("valid_to") > day)
    )


def _explode_bit_runs(masks: DataFrame) -> DataFrame:
    """Return one row per run of set bits in `mask`, with `run_start` (lowest bit) and `run_length`."""
    lowest_start = expr("bit_count((starts & -starts) - 1)")
    highest_start = length(F.bin("starts")) - 1
    return (
        masks.filter("mask != 0")
        .withColumn("starts", expr("mask & ~shiftleft(mask, 1)"))
        .withColumn("run_start", explode(sequence(lowest_start, highest_start)))
        .filter(bit_get("starts", "run_start") == 1)
        .withColumn("tail", expr("shiftright(mask, run_start)"))
        .withColumn("run_length", expr("bit_count(tail ^ (tail + 1)) - 1"))
    )
