"""Aggregate functions not built into Spark. Both support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if there are no values to sum."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def deterministic_max_by(value: Column, weight: Column) -> Column:
    """Return the non-null `value` with the highest `weight`.

    Unlike `max_by`, this breaks ties by choosing the smallest value.
    """
    sort_key = struct((-weight).alias("lightness"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
