"""Shortest paths by iterative relaxation: extend known paths until no cost improves."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tarmac.sources.scratch import IterationCheckpointer

# Each iteration reads the state twice, so the query plan doubles per iteration between checkpoints.
STEPS_PER_CHECKPOINT = 2


def find_min_costs(
    seeds: DataFrame, keys: Sequence[str], extend: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the minimum `cost` per `keys` reachable from `seeds` in any number of hops.

    `extend` maps rows of `keys` and `cost` to the rows one hop further. It receives only the rows
    that improved in the previous iteration. State is periodically checkpointed to shared storage.
    """

    def relax(state: DataFrame) -> DataFrame:
        current_costs = state.select(*keys, "cost", col("cost").alias("known"))
        candidates = extend(state.filter("improved")).select(*keys, "cost")
        is_improved = ~F.min("cost").eqNullSafe(F.min("known"))
        return (
            current_costs.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(F.min("cost").alias("cost"), is_improved.alias("improved"))
        )

    state = seeds.groupBy(*keys).agg(
        F.min("cost").alias("cost"), lit(True).alias("improved")
    )
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            state = relax(state)
        state = checkpointer.advance(state)
        if state.filter("improved").isEmpty():
            return state.drop("improved")
