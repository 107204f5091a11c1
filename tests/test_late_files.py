"""Tests for late-arriving files, run timestamps and gold refreshes. All rows are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq

from tarmac.extracts.passengers import passenger_audit_trail
from tarmac.model import AUDIT_COLUMNS, BOOKINGS, FLIGHTS
from tarmac.plans import gold, ledger, loads, queries
from tarmac.sources.literals import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    FEEDS_BY_NAME,
    as_csv,
    at_midnight,
    day,
    inbox,
    row,
    write_export,
    write_tables,
)

NOON = datetime(2025, 10, 7, 12)


def test_replay_ingests_late_bookings_and_chunks_and_rejects_stale_snapshots(
    spark, tmp_path
):
    def deliver_export(feed: str, day_offset: int, *keys: str, chunk: str = "") -> None:
        rows = [row(feed, key, day_offset) for key in keys]
        write_export(tmp_path / "exports", feed, day_offset, rows, chunk)

    def replay(run_ts: datetime | None = None):
        folders = str(tmp_path / "exports"), str(tmp_path / "warehouse")
        return loads.replay(
            spark, *folders, entities=[FLIGHTS, BOOKINGS], run_ts=run_ts
        )

    deliver_export("flights", 1, "F1", "F2")
    deliver_export("flights", 3, "F1", chunk=".1")
    deliver_export("bookings", 1, "B1")
    deliver_export("bookings", 3, "B3", "", chunk=".1")
    assert replay().silver(FLIGHTS).read().filter("is_active").count() == 1

    deliver_export("flights", 2, "too old")
    deliver_export("flights", 3, "F2", chunk=".2")
    deliver_export("bookings", 2, "B2", "B3")
    deliver_export("bookings", 3, "B4", chunk=".2")
    replay(NOON)
    warehouse = replay()

    facts_df = (
        warehouse.gold("fact_booking").read().select("booking_id", "insert_timestamp")
    )
    assert dict(facts_df.collect()) == dict(
        B1=at_midnight(1), B2=NOON, B3=at_midnight(3), B4=NOON
    )
    flights_df = (
        warehouse.silver(FLIGHTS)
        .read()
        .select("flight_id", "is_active", *AUDIT_COLUMNS)
    )
    assert collect_sorted_rows(flights_df) == [
        (key, True, at_midnight(1), NOON) for key in ("F1", "F2")
    ]
    assert collect_sorted_rows(warehouse.refusals.read()) == [
        ("flights", day(2), "stale")
    ]
    status_counts_df = (
        ledger.file_statuses(warehouse).groupBy("status", "reason").count()
    )
    assert collect_sorted_rows(status_counts_df) == [
        ("applied", None, 7),
        ("refused", "stale", 1),
    ]
    assert warehouse.quarantine(BOOKINGS).read().count() == 1
    assert [
        len(warehouse.silver(entity).writes()) for entity in (FLIGHTS, BOOKINGS)
    ] == [2, 2]


def test_late_chunks_repair_partially_loaded_day(spark, tmp_path):
    def make_file(
        feed: str, suffix: str, *keys: str, **overrides: str
    ) -> tuple[str, str]:
        rows = [row(feed, key, 0, **overrides) for key in keys]
        return f"2025-10/{feed}_2025-10-{suffix}.csv", as_csv(
            list(FEEDS_BY_NAME[feed].columns), rows
        )

    early_files = [
        make_file("airports", "01.1", "steady", "renamed"),
        make_file("flights", "02", "F1"),
        make_file("passengers_en", "01", "stays"),
        make_file("bookings", "02", "B1"),
    ]
    late_files = [
        make_file(
            "airports",
            "01.2",
            "missed",
            "new",
            "renamed",
            city="Earlier in the alphabet",
        ),
        make_file("flights", "01", "too old"),
        make_file("passengers_fr", "01"),
        make_file("bookings", "01", "B1", "B2", amount="1"),
    ]
    files = inbox(*early_files, *late_files)
    for delivery in files[: len(early_files)]:
        delivery["delivered_at"] = datetime(2025, 10, 2, 3, 59, 59)
    files[-1]["delivered_at"] = queries.FIRST_INBOX_RUN
    folder = write_tables(
        tmp_path,
        airports=[
            row("airports", key, 30)
            for key in ("steady", "renamed", "missed", "closed")
        ],
        passengers_en=[row("passengers_en", "stays", 30)],
        passengers_fr=[row("passengers_fr", "leaves", 30)],
        inbox_files=files,
    )
    old_ts, new_ts = at_midnight(30), at_midnight(31)
    assert collect_sorted_rows(queries.late_chunk_repair(spark, folder)) == [
        ("airports", "missed", "reactivated", None, old_ts, new_ts),
        ("airports", "new", "inserted", None, new_ts, new_ts),
        ("airports", "renamed", "updated", None, old_ts, new_ts),
        ("bookings", "B2", "inserted", None, new_ts, new_ts),
        ("passengers", "leaves", "deactivated", day(31), old_ts, new_ts),
        ("passengers", "stays", "updated", None, old_ts, new_ts),
    ]


def test_gold_rerun_applies_new_rates_without_duplicates_for_external_readers(
    spark, warehouse, tmp_path
):
    bookings = [row("bookings", key, 1, currency="USD") for key in ("B1", "B2")]
    write_export(tmp_path / "exports", "bookings", 1, bookings)
    loads.land(warehouse, str(tmp_path / "exports"))
    start_ts = loads.utc_now()
    loads.run_silver_stage(warehouse, entities=[BOOKINGS])
    loads.run_gold_stage(warehouse, [BOOKINGS])
    gold.set_rates(
        warehouse, create_literal_df(spark, ["currency", "rate_to_eur"], [("USD", 0.5)])
    )
    loads.run_gold_stage(warehouse, [BOOKINGS], NOON)

    facts = pq.read_table(f"{warehouse.folder}/gold/fact_booking").to_pylist()
    assert [fact["amount_eur"] for fact in facts] == [50, 50]
    assert all(
        start_ts <= fact["insert_timestamp"] <= loads.utc_now() for fact in facts
    )
    revenue_df = spark.read.parquet(
        f"{warehouse.folder}/gold/agg_revenue_daily_airline"
    )
    assert collect_sorted_rows(revenue_df.select("revenue_eur", *AUDIT_COLUMNS)) == [
        (100, NOON, NOON)
    ]


def test_run_timestamp_applies_only_to_inserts_updates_and_deactivations(
    spark, tmp_path
):
    snapshot_days = {"gone before": [0], "gone now": [0, 1], "new": [2]}
    en_rows = [
        row("passengers_en", key, n)
        for key, days in snapshot_days.items()
        for n in days
    ]
    fr_rows = [row("passengers_fr", "steady", day_offset) for day_offset in range(3)]
    folder = write_tables(tmp_path, passengers_en=en_rows, passengers_fr=fr_rows)
    assert collect_sorted_rows(passenger_audit_trail(spark, folder, NOON)) == [
        ("gone before", False, at_midnight(0), at_midnight(1)),
        ("gone now", False, at_midnight(0), NOON),
        ("new", True, NOON, NOON),
        ("steady", True, at_midnight(0), NOON),
    ]
