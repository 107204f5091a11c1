"""Joins the flight and booking feeds to emit an alert for each booking on a withdrawn flight."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, to_date

from tarmac.history.changes import find_deletion_periods
from tarmac.model import BOOKING_FEED, BOOKINGS, FLIGHTS
from tarmac.operators import periods
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.operators.keys import skew_safe_join
from tarmac.plans import conform
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import Table
from tarmac.streaming.bookings import ingest_bookings
from tarmac.streaming.runs import SnapshotBuffer

_LISTING_COLUMNS = {"flight_id": "string", "valid_from": "date", "valid_to": "date"}
_ALERT_COLUMNS = {
    "booking_id": "string",
    "flight_id": "string",
    "deleted_date": "date",
    "alert_date": "date",
}


class WithdrawalAlerts:
    """Emits one alert per booking for each withdrawal of its flight.

    Withdrawals that had already ended when the booking arrived are ignored. An alert takes the
    date of the later of the two events and depends on no data after that date. Alerts are
    therefore final up to the watermark (the date through which both feeds are complete),
    regardless of how the feeds interleave.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = f"{warehouse.folder}/streams/withdrawals"
        self._listings = Table(
            warehouse.spark, f"{self._folder}/listings", _LISTING_COLUMNS
        )
        self._alerts = Table(warehouse.spark, f"{self._folder}/alerts", _ALERT_COLUMNS)

    def run(self, exports: ExportFolder) -> None:
        ingest_jobs = (self._follow_flights, self._follow_bookings)
        self._settle(
            min(
                run_in_parallel(
                    exports.spark, lambda ingest: ingest(exports), ingest_jobs
                )
            )
        )

    def close(self) -> None:
        """Flush alerts waiting on the slower feed. Call only once both feeds have ended for good."""
        feed_watermarks = self._listings.marked_day(), self._warehouse.loaded_through(
            BOOKINGS
        )
        self._settle(max(filter(None, feed_watermarks), default=date.min))

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _follow_bookings(self, exports: ExportFolder) -> date:
        complete_through = exports.complete_through(BOOKING_FEED)
        ingest_bookings(exports, self._warehouse)
        return complete_through

    def _follow_flights(self, exports: ExportFolder) -> date:
        """Extend each flight's validity periods with the newly completed snapshots."""
        buffer = SnapshotBuffer(exports, self._folder)
        complete_through = buffer.take_in(FLIGHTS.feeds)
        calendar = buffer.calendar(FLIGHTS).between(last=complete_through)
        if calendar := calendar.after(self._listings.marked_day()):
            snapshots = conform.read_keyed_rows(buffer, FLIGHTS, calendar)
            new_periods = periods.build_partial_periods(
                snapshots, "flight_id", [], calendar
            )
            all_periods = periods.append_periods(
                self._listings.read(), new_periods, calendar
            )
            self._listings.replace(
                periods.merge_adjacent_periods(all_periods, "flight_id", []),
                calendar.last,
            )
        return complete_through

    def _settle(self, watermark: date) -> None:
        """Append the alerts through `watermark`. Each involves a new booking or a new withdrawal."""
        previous_watermark = self._alerts.marked_day() or date.min
        if watermark <= previous_watermark:
            return
        batch_date = to_date("insert_timestamp")
        deleted_date = col("deleted_date")
        finalized_through = lit(str(previous_watermark))
        bookings = self._warehouse.silver(BOOKINGS)

        def ends_after(day: Column) -> Column:
            return isnull("returned_date") | (col("returned_date") > day)

        def join_withdrawals(
            bookings_df: DataFrame, withdrawals_df: DataFrame
        ) -> DataFrame:
            return skew_safe_join(
                bookings_df,
                withdrawals_df,
                ["flight_id"],
                "inner",
                where=ends_after(batch_date),
            )

        withdrawals = find_deletion_periods(self._listings.read(), "flight_id")
        pending_withdrawals = materialize(
            withdrawals.filter(ends_after(finalized_through))
        )
        recent_writes = [
            write for write in bookings.writes() if write.mark > str(previous_watermark)
        ]
        alerts = join_withdrawals(
            bookings.read(recent_writes).filter(batch_date > finalized_through),
            pending_withdrawals,
        )

        new_withdrawals = pending_withdrawals.filter(deleted_date > finalized_through)
        if self._alerts.writes() and not new_withdrawals.isEmpty():
            candidate_bookings = KeyBloomFilter(new_withdrawals, "flight_id").matches(
                bookings.read()
            )
            earlier_bookings = candidate_bookings.filter(
                batch_date <= finalized_through
            )
            alerts = alerts.union(join_withdrawals(earlier_bookings, new_withdrawals))
        dated_alerts = alerts.withColumn(
            "alert_date", greatest(deleted_date, batch_date)
        )
        self._alerts.append(
            dated_alerts.filter(col("alert_date") <= str(watermark)), watermark
        )
