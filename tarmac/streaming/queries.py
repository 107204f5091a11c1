"""Streaming job entry points. Each runs on a folder of feed tables exported as CSV files.

The files are exported in two increments. A job runs after each, so its second run restarts from
the checkpoint and the stored tables.
"""

from collections.abc import Iterator, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarmac.model import (
    BOOKING_FEED,
    BOOKINGS,
    ENGLISH_PASSENGER_FEED,
    FLIGHT_FEED,
    FLIGHTS,
    FRENCH_PASSENGER_FEED,
    MID_MONTH,
    PASSENGERS,
    Feed,
)
from tarmac.plans.star import StarSchema
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_tables import FeedTables
from tarmac.sources.scratch import create_scratch_folder
from tarmac.streaming.bookings import BookingView, ingest_bookings
from tarmac.streaming.departures import DepartureAlerts
from tarmac.streaming.passengers import merge_passengers
from tarmac.streaming.views import AirlineRevenue, AirportDemand, BookingSessions
from tarmac.streaming.withdrawals import WithdrawalAlerts


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver bookings, ingested exactly once from files that arrive between runs."""
    warehouse = Warehouse.temporary(spark)
    for exports in _export_incrementally(
        FeedTables(spark, folder), {BOOKING_FEED: MID_MONTH}
    ):
        ingest_bookings(exports, warehouse)
    return warehouse.silver(BOOKINGS).read()


def stream_daily_airline_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate revenue per booking date and airline as booking files arrive."""
    star = StarSchema(spark, folder)
    view = AirlineRevenue(star.warehouse, *star.stored(FLIGHTS), star.dim_currency)
    return _ingest_and_read_view(star, view)


def stream_airport_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count bookings per departure airport over seven-day sliding windows."""
    star = StarSchema(spark, folder)
    return _ingest_and_read_view(star, AirportDemand(star.warehouse))


def stream_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each passenger's bookings, merging sessions that a late booking bridges."""
    star = StarSchema(spark, folder)
    return _ingest_and_read_view(
        star, BookingSessions(star.warehouse, star.dim_currency)
    )


def stream_passenger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver passengers, merged from two streams with the French feed lagging."""
    warehouse = Warehouse.temporary(spark)
    cutoff_dates = {
        ENGLISH_PASSENGER_FEED: MID_MONTH,
        FRENCH_PASSENGER_FEED: MID_MONTH - timedelta(days=3),
    }
    for exports in _export_incrementally(FeedTables(spark, folder), cutoff_dates):
        merge_passengers(exports, warehouse)
    return warehouse.silver(PASSENGERS).read()


def stream_flight_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each change in a flight's departure time between snapshots."""
    warehouse = Warehouse.temporary(spark)
    for exports in _export_incrementally(
        FeedTables(spark, folder), {FLIGHT_FEED: MID_MONTH}
    ):
        DepartureAlerts(warehouse).run(exports)
    return DepartureAlerts(warehouse).read()


def stream_withdrawal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per affected booking for each flight withdrawal."""
    warehouse = Warehouse.temporary(spark)
    cutoff_dates = dict.fromkeys((FLIGHT_FEED, BOOKING_FEED), MID_MONTH)
    for exports in _export_incrementally(FeedTables(spark, folder), cutoff_dates):
        WithdrawalAlerts(warehouse).run(exports)
    WithdrawalAlerts(warehouse).close()
    return WithdrawalAlerts(warehouse).read()


def _ingest_and_read_view(star: StarSchema, view: BookingView) -> DataFrame:
    for exports in _export_incrementally(star.feeds, {BOOKING_FEED: MID_MONTH}):
        ingest_bookings(exports, star.warehouse, [view])
    return view.read()


def _export_incrementally(
    tables: FeedTables, cutoff_dates: Mapping[Feed, date]
) -> Iterator[ExportFolder]:
    """Yield an export folder twice: with each feed's batches through its cutoff, then with all."""
    exports = ExportFolder(tables.spark, create_scratch_folder(tables.spark, "exports"))
    snapshot_date = col("snapshot_date")

    def export_initial(feed: Feed) -> None:
        exports.write(
            feed, tables.records(feed).filter(snapshot_date <= cutoff_dates[feed])
        )

    def export_remaining(feed: Feed) -> None:
        exports.write(
            feed, tables.records(feed).filter(snapshot_date > cutoff_dates[feed])
        )

    for export_feed in (export_initial, export_remaining):
        run_in_parallel(tables.spark, export_feed, cutoff_dates)
        yield exports
