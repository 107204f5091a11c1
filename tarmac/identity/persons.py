"""Transitive clustering of passenger records that share an email, or a name and birth date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tarmac.functions.text import normalize_for_matching
from tarmac.operators.components import connected_components
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

# Emails shared by more passengers than this are treated as placeholders, e.g. a ticket counter's.
MAX_PASSENGERS_PER_EMAIL = 20


def normalize_identity_fields(dim_passenger: DataFrame) -> DataFrame:
    """Select each passenger's identifying fields, with text normalized for matching."""
    text_columns = ("first_name", "last_name", "email", "nationality")
    return dim_passenger.select(
        "passenger_id",
        "source_system",
        "birth_date",
        *(normalize_for_matching(name).alias(name) for name in text_columns),
    )


def build_exact_match_edges(
    passengers: DataFrame, *fields: str, max_holders: int | None = None
) -> DataFrame:
    """Group passengers by `fields` and link each group's smallest id `a` to every other id `b`.

    This star topology gives the same connectivity as all pairs, with one edge per other member.
    """
    match_keys = passengers.select("passenger_id", *fields).dropna()
    groups = match_keys.groupBy(*fields).agg(
        F.min("passenger_id").alias("a"), count("*").alias("n")
    )
    is_linkable = col("n").between(2, max_holders) if max_holders else col("n") >= 2
    return (
        skew_safe_join(match_keys, groups.filter(is_linkable), fields, "inner")
        .select("a", col("passenger_id").alias("b"))
        .filter("a != b")
    )


def persons(passengers: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each passenger a `person_id`: the smallest id in its connected component."""
    components = connected_components(edges).withColumnRenamed("node", "passenger_id")
    members = materialize(
        passengers.select("passenger_id", "source_system").join(
            components, "passenger_id", "left"
        )
    )
    clusters = (
        members.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("passenger_id").alias("person_id"),
            count("*").alias("nb_records"),
            (F.min("source_system") < F.max("source_system")).alias("in_both_systems"),
        )
    )
    return skew_safe_join(members, clusters, ["component"]).select(
        "passenger_id",
        coalesce("person_id", "passenger_id").alias("person_id"),
        coalesce("nb_records", lit(1)).alias("nb_records"),
        coalesce("in_both_systems", lit(False)).alias("in_both_systems"),
    )


def identity_clusters(dim_passenger: DataFrame) -> DataFrame:
    """Cluster passengers into `persons` by exact match on email, or on full name and birth date."""
    passengers = normalize_identity_fields(dim_passenger)
    email_edges = build_exact_match_edges(
        passengers, "email", max_holders=MAX_PASSENGERS_PER_EMAIL
    )
    name_edges = build_exact_match_edges(
        passengers, "first_name", "last_name", "birth_date"
    )
    return persons(passengers, email_edges.unionByName(name_edges))
