"""Test streaming jobs with restarts, late files and out-of-sync feeds. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tarmac.model import BOOKING_FEED, BOOKINGS, PASSENGERS
from tarmac.plans import gold
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.feed_tables import FeedTables
from tarmac.sources.tables import Table
from tarmac.streaming.bookings import ingest_bookings
from tarmac.streaming.departures import DepartureAlerts
from tarmac.streaming.passengers import merge_passengers
from tarmac.streaming.views import AirportDemand, BookingSessions
from tarmac.streaming.withdrawals import WithdrawalAlerts
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows
from tests.feeds import FEEDS_BY_NAME, day, row, write_export


@pytest.fixture
def exports(spark, tmp_path) -> ExportFolder:
    (tmp_path / "exports").mkdir()
    return ExportFolder(spark, str(tmp_path / "exports"))


@pytest.fixture
def deliver(exports, tmp_path):
    def write(
        feed: str,
        day_offset: int,
        *keys: str,
        chunk: str = "",
        done: bool = False,
        **overrides
    ):
        rows = [row(feed, key, day_offset, **overrides) for key in keys]
        path = write_export(tmp_path / "exports", feed, day_offset, rows, chunk)
        if done:
            exports.declare_complete(FEEDS_BY_NAME[feed], day(day_offset))
        return path

    return write


def crash_after_writing(monkeypatch, table_name: str) -> None:
    original_write = Table._write

    def write_then_fail(table: Table, *args):
        result = original_write(table, *args)
        if table.path.endswith(table_name):
            raise OSError("the machine is gone")
        return result

    monkeypatch.setattr(Table, "_write", write_then_fail)


def test_ingestion_without_new_files_is_noop(exports, deliver, warehouse):
    ingest_bookings(exports, warehouse)
    path = deliver("bookings", 1, "B1", "")
    path.write_text(path.read_text() + "too,short\n")
    ingest_bookings(exports, warehouse)
    deliver("bookings", 1, "rewritten")
    ingest_bookings(exports, warehouse)

    table = warehouse.silver(BOOKINGS)
    assert (
        len(table.writes()),
        collect_sorted_rows(table.read().select("booking_id")),
    ) == (1, [("B1",)])
    reasons_df = warehouse.quarantine(BOOKINGS).read().select("reason")
    assert collect_sorted_rows(reasons_df) == [("missing_key",), ("ragged_record",)]


@pytest.mark.parametrize(
    "crashed_table", ["arrived", "silver_bookings", "airport_demand"]
)
def test_micro_batch_is_applied_exactly_once_after_crash(
    exports, deliver, warehouse, monkeypatch, crashed_table
):
    demand = AirportDemand(warehouse)
    deliver("bookings", 1, "B1", "B2")
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="the machine is gone"
    ):
        crash_after_writing(patcher, crashed_table)
        ingest_bookings(exports, warehouse, [demand])
    deliver("bookings", 2, "B2", "B3")
    ingest_bookings(exports, warehouse, [demand])
    assert collect_sorted_rows(demand.read()) == [
        ("A1", day(n), day(n + 7), 3) for n in range(-5, 2)
    ]


def test_micro_batch_ingestion_matches_batch_load(
    spark, exports, warehouse, messy_folder
):
    records_df = FeedTables(spark, messy_folder).records(BOOKING_FEED)
    exports.write(BOOKING_FEED, records_df.repartition(2))
    ingest_bookings(exports, warehouse, max_bytes=8000)
    assert (
        len(list(Path(warehouse.folder, "streams/bookings/arrived").glob("write=*")))
        > 4
    )
    assert_matches_reference_sql(
        warehouse.silver(BOOKINGS).read(), messy_folder, "silver_bookings"
    )


def test_view_is_recomputed_when_silver_is_rebuilt(exports, deliver, warehouse):
    demand = AirportDemand(warehouse)
    deliver("bookings", 1, "B1", "B2")
    ingest_bookings(exports, warehouse, [demand])
    bookings = warehouse.silver(BOOKINGS)
    bookings.replace(bookings.read().filter("booking_id = 'B1'"), day(1))
    demand.catch_up()
    assert {window.nb_bookings for window in demand.read().collect()} == {1}


def test_late_booking_merges_two_sessions(exports, deliver, warehouse):
    sessions = BookingSessions(
        warehouse, gold.dim_currency(warehouse.gold("dim_currency").read())
    )
    deliver("bookings", 1, "B1", booking_date=str(day(1)))
    deliver("bookings", 5, "B2", booking_date=str(day(5)))
    ingest_bookings(exports, warehouse, [sessions])
    assert sessions.read().count() == 2

    deliver("bookings", 28, "B3", booking_date=str(day(3)), amount=None)
    ingest_bookings(exports, warehouse, [sessions])
    assert collect_sorted_rows(sessions.read()) == [("P1", day(1), day(5), 3, 200.0)]


def test_passenger_snapshot_is_merged_only_when_both_feeds_are_complete(
    exports, deliver, warehouse
):
    def merge_and_get_active_flags() -> dict:
        merge_passengers(exports, warehouse)
        passengers_df = warehouse.silver(PASSENGERS).read()
        return dict(passengers_df.select("passenger_id", "is_active").collect())

    for day_offset, keys in enumerate([["E1", "E2"], ["skipped"], ["E1"]]):
        deliver("passengers_en", day_offset, *keys)
    assert merge_and_get_active_flags() == {}

    deliver("passengers_fr", 0, "F1", "F2")
    deliver("passengers_fr", 2, "F1", chunk=".1")
    assert merge_and_get_active_flags() == dict.fromkeys(["E1", "E2", "F1", "F2"], True)

    deliver("passengers_fr", 2, "F2", chunk=".2")
    deliver("passengers_fr", 3, "F1", chunk=".1")
    deliver("passengers_en", 3, "E1")
    assert merge_and_get_active_flags() == {
        "E1": True,
        "E2": False,
        "F1": True,
        "F2": True,
    }

    deliver("passengers_fr", 3, chunk=".2", done=True)
    assert merge_and_get_active_flags() == {
        "E1": True,
        "E2": False,
        "F1": True,
        "F2": False,
    }


def test_departure_alerts_handle_gaps_and_recover_from_crash(
    exports, deliver, warehouse, monkeypatch
):
    for day_offset, departure_time in enumerate(["08:00", "08:00:30", "7h30", "09:00"]):
        deliver("flights", day_offset, "F1", departure_time=departure_time)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        crash_after_writing(patcher, "log")
        DepartureAlerts(warehouse).run(exports)
    deliver("flights", 9, "F1", "F2", departure_time="08:00")
    DepartureAlerts(warehouse).run(exports)

    alerts_df = DepartureAlerts(warehouse).read().drop("old_departure", "new_departure")
    assert collect_sorted_rows(alerts_df) == [
        ("F1", day(3), 60, 1),
        ("F1", day(9), -60, 2),
    ]


@pytest.mark.parametrize("order", [("flights", "bookings"), ("bookings", "flights")])
def test_withdrawal_alerts_are_independent_of_feed_arrival_order(
    exports, deliver, warehouse, order
):
    batches = {
        "flights": {0: ["F1", "F2"], 1: ["F2"], 3: ["F1", "F2"], 4: ["F2"]},
        "bookings": {0: ["before"], 2: ["during"], 3: ["after"], 4: ["before"]},
    }
    for feed in order:
        for day_offset, keys in batches[feed].items():
            deliver(feed, day_offset, *keys)
        WithdrawalAlerts(warehouse).run(exports)
    assert collect_sorted_rows(
        WithdrawalAlerts(warehouse).read().drop("flight_id")
    ) == [
        ("after", day(4), day(4)),
        ("before", day(1), day(1)),
        ("before", day(4), day(4)),
        ("during", day(1), day(2)),
        ("during", day(4), day(4)),
    ]
