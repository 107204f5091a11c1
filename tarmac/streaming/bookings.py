"""Incrementally ingests booking files and maintains aggregate views over the bookings."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarmac.model import BOOKING_FEED, BOOKINGS
from tarmac.operators.calendar import Calendar
from tarmac.plans import silver
from tarmac.plans.warehouse import Warehouse
from tarmac.session import run_in_parallel
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_source import DataFrameFeedSource
from tarmac.sources.files import Folder
from tarmac.sources.tables import Table
from tarmac.streaming.runs import MICRO_BATCH_BYTES, process_available


class BookingView(ABC):
    """A materialized view of the silver bookings, maintained incrementally from their appends.

    The view's high-water mark is the number of the last silver write it includes. Rows and mark
    are committed atomically, so each booking is counted exactly once even if a run is interrupted.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str]

    def __init__(self, warehouse: Warehouse):
        self._bookings = warehouse.silver(BOOKINGS)
        path = f"{warehouse.folder}/streams/{self.name}"
        self.table = Table(warehouse.spark, path, self.columns, upsert_key=self.key)

    @abstractmethod
    def updated(self, existing: DataFrame, bookings: DataFrame) -> DataFrame:
        """Return the full set of rows for each `key` affected by the new `bookings`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view in its output schema."""

    def catch_up(self) -> None:
        writes = self._bookings.writes_missing_from(self.table)
        if not writes:
            return
        bookings = self._bookings.read(writes)
        high_water_mark = writes[-1].number
        if any(write.mode == "replace" for write in writes):
            self.table.replace(
                self.updated(self.table.read([]), bookings), high_water_mark
            )
        else:
            self.table.upsert(
                self.updated(self.table.read(), bookings), high_water_mark
            )


def ingest_bookings(
    exports: ExportFolder,
    warehouse: Warehouse,
    views: Sequence[BookingView] = (),
    max_bytes: int = MICRO_BATCH_BYTES,
) -> None:
    """Append unseen bookings from newly arrived files to silver, then refresh `views`.

    A micro-batch reads at most `max_bytes` of files, so it may cover only part of a date. Records
    are therefore staged until the stream has caught up, and then loaded together.
    The load is idempotent because booking ids are deduplicated against the silver table.
    """
    spark = warehouse.spark
    folder = f"{warehouse.folder}/streams/bookings"
    stream = exports.stream(BOOKING_FEED, max_bytes)
    staging = Table(spark, f"{folder}/arrived", dict(stream.dtypes))
    load_markers = Folder(spark, f"{folder}/loaded")

    def stage_batch(records: DataFrame, batch_id: int) -> None:
        if staging.mark() != str(batch_id):
            staging.append(records, batch_id)

    process_available(stream, f"{folder}/checkpoint", stage_batch)
    last_loaded = max(map(int, load_markers.glob("[0-9]*")), default=0)
    if pending_writes := [
        write for write in staging.writes() if write.number > last_loaded
    ]:
        records = staging.read(pending_writes)
        silver.apply_batches(
            warehouse,
            DataFrameFeedSource({BOOKING_FEED: records}),
            BOOKINGS,
            Calendar.of(records),
        )
        load_markers.touch(str(pending_writes[-1].number))
    # Refresh even without new files: other jobs may have appended to silver since the last run.
    run_in_parallel(spark, BookingView.catch_up, views)
