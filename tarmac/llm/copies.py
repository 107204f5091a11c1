"""Selection of the canonical row to keep from each group of duplicates."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tarmac.llm.rows import unpack_columns
from tarmac.operators.keys import first_per_key, skew_safe_join
from tarmac.sources.scratch import materialize


class DuplicateGroups(NamedTuple):
    """Packed rows with an `id`: known unique rows in `alone`, and rows with a `group` in `grouped`.

    Each group keeps the row with the smallest id, nulls last. If several rows share that id,
    exactly one is kept. Rows in `alone` are never shuffled.
    """

    alone: DataFrame
    grouped: DataFrame

    def verdicts(self) -> DataFrame:
        """Return every row with its group's canonical id `keep_id`, `group_size` and `kept`."""
        precedence = struct(
            isnull("id").alias("nameless"),
            "id",
            monotonically_increasing_id().alias("serial"),
        )
        members = materialize(
            self.grouped.select("row", "group", precedence.alias("precedence"))
        )
        groups = members.groupBy("group").agg(
            F.min("precedence").alias("first"), count("*").alias("group_size")
        )
        flagged_rows = skew_safe_join(members, groups, ["group"], "inner").select(
            "row",
            col("first.id").alias("keep_id"),
            "group_size",
            (col("precedence.serial") == col("first.serial")).alias("kept"),
        )
        unique_rows = self.alone.select("row", "id", lit(1).cast("long"), lit(True))
        return unpack_columns(
            flagged_rows.union(unique_rows), "keep_id", "group_size", "kept"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows. Each task shuffles only its first row per group."""
        sort_order = [asc_nulls_last("id"), xxhash64(col("row").cast("string"))]
        canonical_rows = first_per_key(self.grouped, ["group"], sort_order)
        return unpack_columns(
            self.alone.select("row").union(canonical_rows.select("row"))
        )
