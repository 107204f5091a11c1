"""Entry points that run each data quality check end to end on a folder of feed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarmac.model import (
    AIRPORTS,
    BOOKINGS,
    DIMENSIONS,
    ENTITIES,
    FEEDS,
    FLIGHTS,
    INITIAL_DATE,
    MONTH_END,
    ROUTE,
    Feed,
)
from tarmac.operators.keys import union_all
from tarmac.plans import conform
from tarmac.plans.star import StarSchema
from tarmac.plans.warehouse import Warehouse
from tarmac.quality import bookings, feeds, integrity, outliers
from tarmac.session import run_in_parallel
from tarmac.sources.feed_tables import FeedTables


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, cardinality, length and skew in each column of the five raw feeds."""
    return feeds.profile(FeedTables(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate keys in each batch, and passenger ids exported by both systems."""
    tables = FeedTables(spark, folder)
    return union_all(feeds.key_violations(tables, entity) for entity in ENTITIES)


def defect_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily defect rates per feed to help detect a failing source."""
    return feeds.defect_rates(FeedTables(spark, folder))


def feed_day_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the key overlap between consecutive batches of each feed."""
    return union_all(
        run_in_parallel(
            spark, partial(feeds.day_overlap, FeedTables(spark, folder)), FEEDS
        )
    )


def snapshot_select(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feeds to bronze by day and return each batch's file path, row count and status."""
    tables = FeedTables(spark, folder)
    bronze = Warehouse.temporary(spark).bronze

    def write_to_bronze(feed: Feed) -> DataFrame:
        return bronze.store_rows(feed, tables.table(feed.name))

    records_by_feed = dict(zip(FEEDS, run_in_parallel(spark, write_to_bronze, FEEDS)))
    return feeds.get_batch_status(
        records_by_feed, tables.table("deliveries"), INITIAL_DATE, MONTH_END
    )


def ignored_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Report bookings sent more than once and what the first-write-wins load ignored."""
    return bookings.ignored_resends(
        conform.read_keyed_rows(FeedTables(spark, folder), BOOKINGS)
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw booking rows from bronze to gold, with control totals per batch."""
    star = StarSchema(spark, folder)
    return bookings.reconcile_bookings(
        conform.read_raw_rows(star.feeds, BOOKINGS), star.fact_booking
    )


def late_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Measure booking arrival delays in days, to show when a day's revenue is complete."""
    return bookings.arrival_delays(StarSchema(spark, folder).fact_booking)


def early_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Report bookings loaded before their flight, passenger or airport, per batch."""
    star = StarSchema(spark, folder)
    dimensions = dict(
        zip(DIMENSIONS, run_in_parallel(spark, star.dimension, DIMENSIONS))
    )
    return bookings.early_bookings(star.silver_bookings, dimensions)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in bookings and flights that have no matching dimension row."""
    star = StarSchema(spark, folder)
    facts, flights, airports = star.stored(BOOKINGS, FLIGHTS, AIRPORTS)
    return integrity.orphans(
        facts, flights, star.dim_passenger, airports, star.dim_currency
    )


def rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check which booked currencies have an exchange rate once the defaults are seeded."""
    star = StarSchema(spark, folder)
    return integrity.rate_coverage(star.silver_bookings, star.dim_currency)


def origin_airport_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings whose departure airport differs from their flight's origin."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "origin_airport_id")
    snapshots = conform.read_keyed_rows(star.feeds, FLIGHTS)
    return integrity.find_origin_mismatches(star.silver_bookings, flights, snapshots)


def fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find bookings whose euro amount is an outlier for their route and seat class."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, *ROUTE)
    return outliers.fare_outliers(star.fact_booking, flights)
