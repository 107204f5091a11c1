"""Running sum, min and max aggregates that avoid sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, log2, signum

from tarmac.operators.keys import skew_safe_join


class RunningAggregate(NamedTuple):
    """An aggregate over one column, with a function to merge two partial results."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def total(column: str) -> RunningAggregate:
    return RunningAggregate(
        column, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.min, least)


def running_max(column: str) -> RunningAggregate:
    return RunningAggregate(column, F.max, greatest)


def log_scale_bucket(value: Column, per_doubling: int) -> Column:
    """Map values of unknown range to a small number of log-scale buckets, narrowest near zero."""
    return signum(value) * floor(log2(F.abs(value) + 1) * per_doubling)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    overall: Mapping[str, str] | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add a running column for each of `aggregates`, partitioned by `keys` and sorted by `order`.

    `block` splits each group into blocks and must be non-decreasing in `order`. Blocks are
    aggregated in parallel, and only their partial results, one row per block, are combined across
    the group. If `keys` is empty, the whole table is one group. `overall` maps additional output
    columns to the aggregate whose final value for the group they hold. If `inclusive` is False,
    running aggregates exclude the current row and are null for the first row of each group.
    """
    overall = overall or {}
    blocked_df = df.withColumn("_block", block)
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_aggs = blocked_df.groupBy(*keys, "_block").agg(
        *(agg.aggregate(agg.column).alias(name) for name, agg in aggregates.items())
    )
    prefix_aggs = block_aggs.select(
        *keys,
        "_block",
        *(
            agg.aggregate(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
        *(
            aggregates[agg_name].aggregate(agg_name).over(all_blocks).alias(name)
            for name, agg_name in overall.items()
        ),
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(*order)
    if not inclusive:
        within_block = within_block.rowsBetween(Window.unboundedPreceding, -1)
    partial_aggs = blocked_df.withColumns(
        {
            name: agg.aggregate(agg.column).over(within_block)
            for name, agg in aggregates.items()
        }
    )
    return skew_safe_join(partial_aggs, prefix_aggs, [*keys, "_block"]).select(
        *(name for name in df.columns if name not in aggregates),
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
        *overall,
    )
