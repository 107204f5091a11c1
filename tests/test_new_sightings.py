"""Test that incremental booking loads shuffle only rows with duplicate IDs."""

from unittest.mock import patch

from tarmac.model import BOOKINGS
from tarmac.plans import loads, silver
from tarmac.sources.feed_tables import FeedTables
from tests.comparing import assert_same_rows
from tests.feeds import day, row, write_tables


def test_only_duplicate_bookings_are_ranked(warehouse, tmp_path):
    records = [
        ("stored", 1, "5"),
        ("stored", 2, "1"),
        ("twice", 2, "7"),
        ("twice", 3, "2"),
    ]
    records += [(f"B{n}", 2, "3") for n in range(50)]
    bookings = [
        row("bookings", key, day_offset, amount=amount)
        for key, day_offset, amount in records
    ]
    source = FeedTables(
        warehouse.spark, write_tables(tmp_path / "tables", bookings=bookings)
    )
    loads.load_silver(warehouse, source, last=day(1), entities=[BOOKINGS])

    with patch.object(silver, "first_per_key", wraps=silver.first_per_key) as dedup_spy:
        loads.load_silver(warehouse, source, entities=[BOOKINGS])
    assert {
        booking.booking_id for booking in dedup_spy.call_args.args[0].collect()
    } == {"stored", "twice"}
    expected = [("stored", 5.0), ("twice", 7.0), *((f"B{n}", 3.0) for n in range(50))]
    assert_same_rows(
        warehouse.silver(BOOKINGS).read().select("booking_id", "amount"), expected
    )
