"""Passenger extracts and data profiles of the two passenger source systems."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit

from tarmac.functions import dates
from tarmac.model import AUDIT_COLUMNS, FLIGHTS, PASSENGERS
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join
from tarmac.operators.snapshots import merge_current
from tarmac.plans import conform, silver
from tarmac.plans.gold import join_flights
from tarmac.plans.star import StarSchema
from tarmac.sources.feed_tables import FeedTables

AGE_OF_MAJORITY = 18


def contact_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return contact details for active passengers who have an email address."""
    contacts = StarSchema(spark, folder).dim_passenger.filter(
        "is_active AND email IS NOT NULL"
    )
    return contacts.select(
        "passenger_id", "first_name", "last_name", "email", "source_system"
    )


def passenger_audit_trail(
    spark: SparkSession, folder: str, run_ts: datetime | None = None
) -> DataFrame:
    """Return when each passenger was first seen and last updated by a load.

    The latest snapshot is loaded at `run_ts`. This defaults to midnight on the snapshot date, the
    same load time used for earlier snapshots.
    """
    feeds = FeedTables(spark, folder)
    snapshot_dates = feeds.calendar(PASSENGERS).days
    previous_calendar = Calendar(snapshot_dates[:-1])
    latest_calendar = Calendar.at(snapshot_dates[-1:], run_ts)
    existing_df, incoming_df = (
        silver.current_dimension(feeds, PASSENGERS, calendar, repeats_are_copies=True)
        for calendar in (previous_calendar, latest_calendar)
    )
    merged_df = merge_current(existing_df, incoming_df, PASSENGERS.key, latest_calendar)
    return merged_df.select("passenger_id", "is_active", *AUDIT_COLUMNS)


def age_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Count active passengers by age bracket and gender."""
    active_passengers = StarSchema(spark, folder).dim_passenger.filter("is_active")
    return active_passengers.groupBy("age_bracket", "gender").agg(
        count("*").alias("nb_passengers")
    )


def minors_on_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings for passengers who are minors on the flight date."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "flight_date")
    birth_dates = star.lookup_table(PASSENGERS, "birth_date")
    bookings = join_flights(star.silver_bookings, flights, "flight_date", how="inner")
    return (
        skew_safe_join(
            bookings,
            birth_dates,
            ["passenger_id"],
            "inner",
            where=expr("birth_date <= flight_date"),
        )
        .withColumn("age", dates.completed_years("birth_date", "flight_date"))
        .filter(col("age") < AGE_OF_MAJORITY)
        .select("booking_id", "flight_id", "passenger_id", "age")
    )


def combined_passenger_export(spark: SparkSession, folder: str) -> DataFrame:
    """Union both systems' raw rows as strings with English column names, keeping duplicates."""
    raw_df = conform.read_raw_rows(FeedTables(spark, folder), PASSENGERS)
    source_system = get(
        lit([feed.source_system for feed in PASSENGERS.feeds]), "feed_rank"
    )
    return raw_df.select(
        *PASSENGERS.exported, source_system.alias("source_system"), "snapshot_date"
    )


def passenger_rows_by_system(spark: SparkSession, folder: str) -> DataFrame:
    """Count exported rows by source system and snapshot date."""
    typed_df = conform.cast_to_schema(
        conform.read_raw_rows(FeedTables(spark, folder), PASSENGERS), PASSENGERS
    )
    return typed_df.groupBy("source_system", "snapshot_date").agg(
        count("*").alias("nb_rows")
    )


def passenger_fields_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-null values per column and snapshot date in both feeds, using English names."""
    raw_df = conform.read_raw_rows(FeedTables(spark, folder), PASSENGERS)
    non_null_counts = [count(name).alias(name) for name in PASSENGERS.exported]
    return raw_df.groupBy("snapshot_date").agg(*non_null_counts)


def gender_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by source system, raw gender label and normalized label."""
    return _count_raw_values(FeedTables(spark, folder), "gender")


def birth_date_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows by source system, raw birth date string and parsed date."""
    return _count_raw_values(FeedTables(spark, folder), "birth_date")


def _count_raw_values(feeds: FeedTables, column: str) -> DataFrame:
    raw_df = conform.read_raw_rows(feeds, PASSENGERS).withColumn(
        "exported_as", col(column)
    )
    return (
        conform.cast_to_schema(raw_df, PASSENGERS)
        .groupBy("source_system", "exported_as", column)
        .agg(count("*").alias("nb_rows"))
    )
