"""Generate pairs of group members in tiles, so large groups are spread across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    pmod,
    xxhash64,
)

from tarmac.operators.keys import skew_safe_join
from tarmac.session import get_shuffle_partitions
from tarmac.sources.scratch import materialize

TILE_SIZE = 256


def expand_member_pairs(members: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Expand each row of `group_pairs` to all member pairs: `a` from `group_a`, `b` from `group_b`.

    `members` must have distinct (`group`, `member`) rows. A group paired with itself yields each
    unordered pair once. Pairs are generated after the last shuffle and are never materialized.
    """
    group_pairs = materialize(group_pairs)
    paired_groups = group_pairs.select(
        explode(array("group_a", "group_b")).alias("group")
    ).distinct()
    members = materialize(
        skew_safe_join(members, paired_groups, ["group"], "left_semi")
    )
    group_sizes = members.groupBy("group").count()
    tile_id = pmod(xxhash64("member"), ceil(col("count") / TILE_SIZE))
    tiles = (
        skew_safe_join(members, group_sizes, ["group"])
        .groupBy("group", tile_id)
        .agg(collect_list("member"))
    )
    for side in ("a", "b"):
        side_tiles = tiles.toDF(f"group_{side}", f"tile_{side}", side)
        group_pairs = skew_safe_join(
            group_pairs, side_tiles, [f"group_{side}"], "inner"
        )

    # Set the partition count explicitly, or Spark would coalesce these partitions, which are small
    # until they are exploded.
    nb_partitions = get_shuffle_partitions(members.sparkSession)
    return (
        group_pairs.repartition(nb_partitions, "group_a", "group_b", "tile_a", "tile_b")
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter("group_a != group_b OR a < b")
        .drop("tile_a", "tile_b")
    )
