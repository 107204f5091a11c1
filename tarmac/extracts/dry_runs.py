"""Dry runs that preview how the batches after a given day would change silver, without writing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac.model import (
    BOOKINGS,
    DIMENSIONS,
    FLIGHTS,
    LIFECYCLE_COLUMNS,
    MID_MONTH,
    Entity,
)
from tarmac.operators.keys import union_all, filter_new_keys
from tarmac.operators.snapshots import compute_transitions
from tarmac.plans import conform, silver
from tarmac.session import run_in_parallel
from tarmac.sources.feed_tables import FeedTables


def pending_flight_upserts(
    spark: SparkSession, folder: str, day: date = MID_MONTH
) -> DataFrame:
    """Return flights that would be inserted or updated with changed values."""
    old_values, new_values = (
        col(side).dropFields(*LIFECYCLE_COLUMNS) for side in ("before", "after")
    )
    transitions = _get_pending_transitions(FeedTables(spark, folder), FLIGHTS, day)
    return transitions.filter(~old_values.eqNullSafe(new_values)).select(
        "flight_id", "after.*"
    )


def pending_deactivations(
    spark: SparkSession, folder: str, day: date = MID_MONTH
) -> DataFrame:
    """Return active airports, flights and passengers that would be soft-deleted."""
    return _find_matching_keys(
        FeedTables(spark, folder), day, "before.is_active AND NOT after.is_active"
    )


def pending_reactivations(
    spark: SparkSession, folder: str, day: date = MID_MONTH
) -> DataFrame:
    """Return soft-deleted airports, flights and passengers that would be reactivated."""
    return _find_matching_keys(
        FeedTables(spark, folder), day, "after.is_active AND NOT before.is_active"
    )


def pending_bookings(
    spark: SparkSession, folder: str, day: date = MID_MONTH
) -> DataFrame:
    """Return bookings that would be appended because their id is not in an earlier batch."""
    feeds = FeedTables(spark, folder)
    calendar = feeds.calendar(BOOKINGS)
    existing_df = conform.read_keyed_rows(feeds, BOOKINGS, calendar.between(last=day))
    incoming_df = silver.first_sightings(feeds, BOOKINGS, calendar.after(day))
    return filter_new_keys(
        incoming_df, existing_df.select("booking_id").distinct(), ["booking_id"]
    )


def _get_pending_transitions(feeds: FeedTables, entity: Entity, day: date) -> DataFrame:
    calendar = feeds.calendar(entity)
    loaded_calendar = calendar.between(last=day)
    pending_calendar = calendar.after(day)
    existing_df = silver.current_dimension(
        feeds, entity, loaded_calendar, repeats_are_copies=True
    )
    incoming_df = silver.current_dimension(
        feeds, entity, pending_calendar, repeats_are_copies=True
    )
    return compute_transitions(existing_df, incoming_df, entity.key, pending_calendar)


def _find_matching_keys(feeds: FeedTables, day: date, condition: str) -> DataFrame:
    def find_entity_keys(entity: Entity) -> DataFrame:
        transitions = _get_pending_transitions(feeds, entity, day).filter(condition)
        return transitions.select(
            lit(entity.name).alias("entity"),
            col(entity.key).alias("entity_id"),
            *(f"after.{name}" for name in LIFECYCLE_COLUMNS),
        )

    return union_all(run_in_parallel(feeds.spark, find_entity_keys, DIMENSIONS))
