"""End-to-end entity resolution jobs that run on a folder of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.identity import linkage, names, persons
from tarmac.model import PASSENGERS
from tarmac.plans.star import StarSchema
from tarmac.sources.scratch import create_scratch_folder
from tarmac.sources.tables import publish


def similar_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of passenger records with the same birth date and similar names."""
    return names.similar_passengers(*StarSchema(spark, folder).stored(PASSENGERS))


def passenger_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the mapping from each passenger record to its resolved person."""
    clusters = persons.identity_clusters(*StarSchema(spark, folder).stored(PASSENGERS))
    return publish(clusters, create_scratch_folder(spark, "persons"))


def probabilistic_passenger_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate passenger pairs with match probabilities, and publish the fitted model."""
    scored_pairs, model = linkage.link_passengers(
        StarSchema(spark, folder).dim_passenger
    )
    publish(model.parameters(spark), create_scratch_folder(spark, "linkage-model"))
    return scored_pairs
