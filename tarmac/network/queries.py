"""Entry points that run each network analysis end to end on a folder of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.model import FLIGHTS
from tarmac.network import journeys, timetable, traffic
from tarmac.plans.star import StarSchema


def flight_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return onward connection counts and the earliest connection for each active flight."""
    return timetable.flight_connections(*StarSchema(spark, folder).stored(FLIGHTS))


def overlapping_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings that put a passenger on the same flight twice or on overlapping flights."""
    star = StarSchema(spark, folder)
    return timetable.overlapping_bookings(star.silver_bookings, star.dim_flight)


def fewest_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fewest legs, then minimum flying time, between airports over active routes."""
    return journeys.fewest_legs(StarSchema(spark, folder).dim_flight)


def earliest_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest arrival time for each connected airport pair."""
    return journeys.earliest_arrival(StarSchema(spark, folder).dim_flight)


def airport_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's PageRank in the network of booked routes."""
    star = StarSchema(spark, folder)
    return traffic.airport_rank(star.silver_bookings, star.dim_flight)
