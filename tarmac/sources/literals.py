"""Builds small DataFrames from Python literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from one or more rows, embedded as literals in the query plan.

    Unlike `createDataFrame`, this starts no Python workers and gives the planner size statistics.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
