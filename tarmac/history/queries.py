"""End-to-end history jobs that run on a folder of feed tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarmac.history import changes, restatements, versions
from tarmac.model import BOOKINGS, DIMENSIONS, FLIGHTS, MID_MONTH, PASSENGERS, Entity
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import union_all
from tarmac.plans.star import StarSchema
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.feed_tables import FeedTables, LoggedFeedTables
from tarmac.sources.scratch import create_scratch_folder
from tarmac.sources.tables import publish


def flight_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the SCD Type 2 history of flights."""
    feeds = FeedTables(spark, folder)
    table = versions.get_history_table(Warehouse.temporary(spark), FLIGHTS)
    versions.merge_history(table, feeds, FLIGHTS, feeds.calendar(FLIGHTS))
    return table.read()


def flights_as_of(
    spark: SparkSession, folder: str, as_of_date: date = MID_MONTH
) -> DataFrame:
    """Return each flight's schedule and aircraft on `as_of_date`, from the stored history."""
    return versions.as_of(flight_history(spark, folder), as_of_date)


def passenger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the passenger history, then merge the last snapshot incrementally."""
    feeds = FeedTables(spark, folder)
    calendar = feeds.calendar(PASSENGERS)
    table = versions.get_history_table(Warehouse.temporary(spark), PASSENGERS)
    versions.merge_history(table, feeds, PASSENGERS, calendar.before(calendar.last))
    versions.merge_history(table, feeds, PASSENGERS, calendar)
    return table.read()


def aircraft_at_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking with its flight's aircraft and schedule as of the booking date."""
    star = StarSchema(spark, folder)
    calendar = star.feeds.calendar(FLIGHTS)
    history = versions.build_scd2_history(star.feeds, FLIGHTS, calendar)
    return versions.aircraft_at_booking(star.silver_bookings, history, calendar)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the added, changed and removed dimension keys, partitioned by entity and date."""

    def build_entity_changes(
        source: FeedSource, entity: Entity, calendar: Calendar
    ) -> DataFrame:
        return changes.build_change_feed(
            versions.build_scd2_history(source, entity, calendar), entity, calendar
        )

    partition_columns = ["entity", "snapshot_date"]
    change_feed = _union_dimension_reports(
        FeedTables(spark, folder), build_entity_changes
    ).hint("rebalance", *partition_columns)
    return publish(
        change_feed, create_scratch_folder(spark, "changes"), partition_columns
    )


def absence_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return every airport, flight and passenger soft delete, with its reactivation date if any."""
    return _union_dimension_reports(FeedTables(spark, folder), changes.absence_spells)


def daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily inserts, updates, reactivations and soft deletes per dimension, including empty days."""
    return _union_dimension_reports(
        LoggedFeedTables(spark, folder), changes.load_counts
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily airline revenue restated because of late-arriving bookings or flight changes."""
    star = StarSchema(spark, folder)
    return restatements.revenue_restatements(
        star.fact_booking,
        restatements.build_airline_periods(star.feeds),
        star.feeds.calendar(BOOKINGS),
    )


def _union_dimension_reports(
    feeds: FeedTables, build_report: Callable[[FeedSource, Entity, Calendar], DataFrame]
) -> DataFrame:
    def build_entity_report(entity: Entity) -> DataFrame:
        report = build_report(feeds, entity, feeds.calendar(entity))
        return report.select(lit(entity.name).alias("entity"), "*")

    return union_all(run_in_parallel(feeds.spark, build_entity_report, DIMENSIONS))
