"""Entry points that train and apply each model on a folder of feed tables.

Each run saves its model and holdout metrics to its own scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tarmac.model import FLIGHTS, ROUTE
from tarmac.models.demand import forecast_demand
from tarmac.models.fares import price_bookings
from tarmac.models.propensity import premium_propensity
from tarmac.models.recommendations import recommend_destinations
from tarmac.models.segments import segment_passengers
from tarmac.models.withdrawals import withdrawal_risk
from tarmac.plans.star import StarSchema
from tarmac.sources.feed_tables import FeedTables
from tarmac.sources.scratch import create_scratch_folder


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted EUR amount of each booking in the holdout week."""
    star = StarSchema(spark, folder)
    flights_df = star.lookup_table(
        FLIGHTS, "airline", "flight_date", "flight_duration_min"
    )
    return price_bookings(
        star.fact_booking, flights_df, create_scratch_folder(spark, "fare-model")
    )


def premium_cabin_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each passenger's probability of booking a premium cabin in the holdout week."""
    bookings_df = StarSchema(spark, folder).silver_bookings
    return premium_propensity(
        bookings_df, create_scratch_folder(spark, "propensity-model")
    )


def flight_withdrawal_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the withdrawal risk of each flight on sale at mid-month."""
    return withdrawal_risk(
        FeedTables(spark, folder), create_scratch_folder(spark, "withdrawal-model")
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily bookings per airline for the holdout week."""
    star = StarSchema(spark, folder)
    flights_df = star.lookup_table(FLIGHTS, "airline")
    return forecast_demand(
        star.silver_bookings, flights_df, create_scratch_folder(spark, "forecast")
    )


def passenger_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's booking features and assignment to one of five segments."""
    return segment_passengers(
        StarSchema(spark, folder).fact_booking, create_scratch_folder(spark, "segments")
    )


def destination_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five destinations that each passenger has not booked before."""
    star = StarSchema(spark, folder)
    flights_df = star.lookup_table(FLIGHTS, *ROUTE)
    output_folder = create_scratch_folder(spark, "recommendations")
    return recommend_destinations(star.silver_bookings, flights_df, output_folder)
