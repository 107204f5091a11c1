"""Rollup aggregation with subtotals and a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, grouping_id, lit


def rollup(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Roll up by `keys`, returning the grouping id as `total_level`, `nb_rows` and `aggregates`.

    Unlike Spark's built-in rollup, this returns a grand total even for empty input. It does so by
    adding an all-null placeholder row that is not counted, so `aggregates` must ignore nulls.
    """
    placeholder_df = df.sparkSession.range(1).select(
        lit(None).cast("int").alias("_counts")
    )
    return (
        df.withColumn("_counts", lit(1))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            count("_counts").alias("nb_rows"),
            *aggregates,
        )
        .filter(f"nb_rows > 0 OR total_level = {2 ** len(keys) - 1}")
    )
