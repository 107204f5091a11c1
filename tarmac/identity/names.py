"""Fuzzy name matching of passengers with the same birth date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, greatest, least, lit, lower, struct, trim

from tarmac.operators.pairs import expand_member_pairs
from tarmac.operators.similarity import find_similar_pairs
from tarmac.sources.scratch import materialize


def normalized_full_name() -> Column:
    """Concatenate the trimmed, lowercased first and last names; null if either is null."""
    return lower(concat(trim("first_name"), lit(" "), trim("last_name")))


def find_fuzzy_name_matches(
    passengers: DataFrame, member: Column, max_edits: int = 2
) -> DataFrame:
    """Return `member` pairs (`a`, `b`) for passengers with the same birth date and similar names.

    `distance` is the edit distance between the names. Only distinct names are compared. Matches are
    expanded to passenger pairs in the last step, so no generated passenger pair is discarded.
    """

    def build_group_key(name_column: str) -> Column:
        return struct("birth_date", col(name_column).alias("text"))

    passenger_names = passengers.select(
        "birth_date", normalized_full_name().alias("text"), member.alias("member")
    )
    passenger_names = passenger_names.dropna(subset=["birth_date", "text"])
    name_counts = materialize(passenger_names.groupBy("birth_date", "text").count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "birth_date", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    name_matches = (
        find_similar_pairs(name_counts, ["birth_date"], max_edits)
        .unionByName(exact_matches)
        .select(
            build_group_key("text_a").alias("group_a"),
            build_group_key("text_b").alias("group_b"),
            "distance",
        )
    )
    members = passenger_names.select(build_group_key("text").alias("group"), "member")
    return expand_member_pairs(members, name_matches).select("a", "b", "distance")


def similar_passengers(dim_passenger: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return passenger pairs with the same birth date and names at most `max_edits` edits apart."""
    pairs = find_fuzzy_name_matches(
        dim_passenger, struct("passenger_id", "source_system"), max_edits
    )
    return pairs.select(
        least("a.passenger_id", "b.passenger_id").alias("passenger_a"),
        greatest("a.passenger_id", "b.passenger_id").alias("passenger_b"),
        "distance",
        (col("a.source_system") != col("b.source_system")).alias("cross_system"),
    )
