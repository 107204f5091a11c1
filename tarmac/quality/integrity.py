"""Referential integrity and consistency checks for the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tarmac.operators.keys import skew_safe_join, union_all
from tarmac.plans.gold import join_flights


def orphans(
    fact_booking: DataFrame,
    dim_flight: DataFrame,
    dim_passenger: DataFrame,
    dim_airport: DataFrame,
    dim_currency: DataFrame,
) -> DataFrame:
    """Count the rows for each foreign key value, including null, missing from its dimension."""
    relationships = {
        "booking_flight": (fact_booking, "flight_id", dim_flight, "flight_id"),
        "booking_passenger": (
            fact_booking,
            "passenger_id",
            dim_passenger,
            "passenger_id",
        ),
        "booking_airport": (fact_booking, "airport_id", dim_airport, "airport_id"),
        "booking_currency": (fact_booking, "currency", dim_currency, "currency"),
        "flight_origin": (dim_flight, "origin_airport_id", dim_airport, "airport_id"),
        "flight_destination": (
            dim_flight,
            "destination_airport_id",
            dim_airport,
            "airport_id",
        ),
    }
    return union_all(
        df.groupBy(col(foreign_key).alias("missing_value"))
        .agg(count("*").alias("nb_rows"))
        .join(
            dimension.select(col(primary_key).alias("missing_value")),
            "missing_value",
            "left_anti",
        )
        .select(lit(name).alias("link"), "missing_value", "nb_rows")
        for name, (df, foreign_key, dimension, primary_key) in relationships.items()
    )


def rate_coverage(fact_booking: DataFrame, dim_currency: DataFrame) -> DataFrame:
    """Return each booked currency's booking count and exchange rate (null if unavailable)."""
    booking_counts = fact_booking.groupBy("currency").agg(
        count("*").alias("nb_bookings")
    )
    return booking_counts.join(dim_currency, "currency", "left")


def find_origin_mismatches(
    bookings: DataFrame, flights: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find bookings whose airport differs from their flight's latest origin.

    `was_origin` is true if the flight had that origin in any of the flight `snapshots`, which
    distinguishes rerouted flights from incorrect bookings.
    """
    mismatches = (
        join_flights(bookings, flights, "origin_airport_id", how="inner")
        .filter(col("airport_id") != col("origin_airport_id"))
        .select("booking_id", "flight_id", "airport_id", "origin_airport_id")
    )
    past_origins = snapshots.select(
        "flight_id",
        col("origin_airport_id").alias("airport_id"),
        lit(True).alias("was_origin"),
    ).distinct()
    return skew_safe_join(mismatches, past_origins, ["flight_id", "airport_id"]).fillna(
        False, "was_origin"
    )
