"""Tests for warehouse loads from CSV: idempotency, recovery, rejected batches and quarantine."""

import json

import pytest

from tarmac.history import versions
from tarmac.model import (
    AIRPORTS,
    AUDIT_COLUMNS,
    BOOKINGS,
    ENTITIES,
    FLIGHTS,
    PASSENGERS,
)
from tarmac.operators.calendar import Calendar
from tarmac.plans import gold, load_reports, loads, silver
from tarmac.plans.warehouse import Warehouse
from tarmac.sources.feed_tables import SCHEMAS, FeedTables, LoggedFeedTables
from tarmac.sources.tables import Table
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.feeds import (
    FEEDS_BY_NAME,
    as_csv,
    at_midnight,
    day,
    inbox,
    row,
    write_export,
)

# Three days of synthetic exports. Day 2 is missing, and day 3 contains an unparseable amount.
BATCHES = [
    *(row("airports", "A1", day_offset) for day_offset in (0, 1, 3)),
    row("flights", "stable", 0),
    row("flights", "stable", 1),
    row("flights", "stable", 3, airline=None),
    row("flights", "back", 0),
    row("flights", "back", 3, airline="New Air"),
    row("flights", "gone", 1),
    *(row("passengers_en", "P1", day_offset) for day_offset in (0, 1, 3)),
    row("passengers_fr", "mover", 0),
    row("passengers_fr", "mover", 1),
    row("passengers_en", "mover", 3),
    row("bookings", "B1", 0, flight_id="back"),
    row("bookings", "B2", 1, flight_id="gone", currency="USD"),
    row("bookings", "B1", 3, amount="999"),
    row("bookings", "B3", 3, flight_id="gone", amount="12,50"),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("exports")
    for name, feed in FEEDS_BY_NAME.items():
        for day_offset in (0, 1, 3):
            batch_key = [*feed.columns, "snapshot_date"], day(day_offset)
            rows = [
                record
                for record in BATCHES
                if (list(record), record["snapshot_date"]) == batch_key
            ]
            write_export(folder, name, day_offset, rows)
    return str(folder)


@pytest.fixture(scope="module")
def replayed(spark, exports, tmp_path_factory) -> Warehouse:
    return loads.replay(spark, exports, str(tmp_path_factory.mktemp("replayed")))


def collect_warehouse_rows(warehouse: Warehouse) -> list[list[tuple]]:
    tables = [
        warehouse.gold("agg_revenue_daily_airline"),
        warehouse.quarantine(BOOKINGS),
    ]
    return [
        collect_sorted_rows(table.read())
        for table in [*map(warehouse.silver, ENTITIES), *tables]
    ]


def inject_write_failure(monkeypatch, table_name: str) -> None:
    original_write = Table._write

    def failing_write(table: Table, *args):
        if table.path.endswith(table_name):
            raise OSError("storage is gone")
        return original_write(table, *args)

    monkeypatch.setattr(Table, "_write", failing_write)


def test_flights_are_overwritten_deactivated_and_reactivated(replayed):
    flights_df = replayed.silver(FLIGHTS).read()
    assert collect_sorted_rows(
        flights_df.select("flight_id", "airline", "deleted_date", *AUDIT_COLUMNS)
    ) == [
        ("back", "New Air", None, at_midnight(0), at_midnight(3)),
        ("gone", "Zed Air", day(3), at_midnight(1), at_midnight(3)),
        ("stable", None, None, at_midnight(0), at_midnight(3)),
    ]


def test_passenger_stays_active_after_changing_source_system(replayed):
    passenger = (
        replayed.gold("dim_passenger").read().filter("passenger_id = 'mover'").first()
    )
    assert (passenger.source_system, passenger.is_active, passenger.age_bracket) == (
        "EN",
        True,
        "35-44",
    )


def test_revenue_uses_latest_airline_and_first_booking_version(replayed):
    revenue_df = (
        replayed.gold("agg_revenue_daily_airline")
        .read()
        .drop("booking_date", *AUDIT_COLUMNS)
    )
    assert collect_sorted_rows(revenue_df) == [
        ("New Air", 1, 100.0, 100.0),
        ("Zed Air", 2, 92.0, 92.0),
    ]


def test_unparseable_value_is_quarantined_with_raw_row(replayed):
    (defect,) = replayed.quarantine(BOOKINGS).read().collect()
    assert defect[2:7] == (
        "2025-09/bookings_2025-09-03.csv",
        "B3",
        "unreadable_value",
        "amount",
        "12,50",
    )
    assert json.loads(defect.raw_row)["flight_id"] == "gone"


def test_daily_loads_match_replay_and_are_idempotent(
    spark, exports, replayed, warehouse
):
    loads.load_initial(spark, exports, warehouse.folder)
    for day_offset in (1, 3, 3):
        loads.load_day(spark, exports, warehouse.folder, day(day_offset))
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(replayed)

    actions_df = load_reports.get_day_actions(warehouse, day(3)).select(
        "entity_id", "action"
    )
    assert dict(actions_df.collect()) == {
        **dict.fromkeys(["A1", "stable", "P1", "mover"], "updated"),
        "back": "reactivated",
        "gone": "deactivated",
        "B1": "ignored",
        "B3": "inserted",
    }


def test_stale_day_is_rejected(spark, exports, replayed):
    with pytest.raises(loads.StaleDayError):
        loads.load_day(spark, exports, replayed.folder, day(1))
    with pytest.raises(ValueError, match="would overwrite"):
        silver.apply_batches(replayed, replayed.bronze, FLIGHTS, Calendar([day(1)]))


def test_replay_resumes_after_write_failure(
    spark, exports, replayed, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, "silver_bookings")
        loads.replay(spark, exports, warehouse.folder)
    assert [warehouse.loaded_through(entity) for entity in (FLIGHTS, BOOKINGS)] == [
        day(3),
        None,
    ]

    loads.replay(spark, exports, warehouse.folder)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(replayed)
    assert len(warehouse.silver(FLIGHTS).writes()) == 1


def test_rebuilds_silver_and_gold_from_bronze(exports, replayed, warehouse):
    loads.land(warehouse, exports)
    loads.load_silver(warehouse, warehouse.bronze, first=day(3), entities=[BOOKINGS])
    loads.rebuild(warehouse)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(replayed)


def test_rebuild_raises_if_bronze_is_missing_latest_batch(replayed, warehouse):
    loads.load_silver(warehouse, replayed.bronze, entities=[AIRPORTS])
    with pytest.raises(ValueError, match="would lose"):
        loads.rebuild(warehouse, [AIRPORTS])


def test_strict_replay_stops_before_first_bad_batch(spark, exports, warehouse):
    with pytest.raises(loads.BadBatchError) as exc_info:
        loads.replay(spark, exports, warehouse.folder, strict=True)
    assert exc_info.value.point == (day(3), BOOKINGS)
    assert [warehouse.loaded_through(entity) for entity in ENTITIES] == [day(3)] * 3 + [
        day(1)
    ]
    assert collect_sorted_rows(
        warehouse.quarantine(BOOKINGS).read().select("row_key")
    ) == [("B3",)]


def test_rejected_inbox_batches_are_recorded_once_and_not_applied(
    spark, exports, warehouse
):
    loads.replay(spark, exports, warehouse.folder, entities=[AIRPORTS])

    def make_csv(feed: str) -> str:
        return as_csv(list(FEEDS_BY_NAME[feed].columns), [row(feed, "new", 0)])

    files = inbox(
        ("2025-09/airports_2025-09-02.csv", make_csv("airports")),
        ("2025-09/flights_2025-09-04.1.csv", make_csv("flights")),
        ("2025-09/flights_2025-09-04.2.csv", "flight_id\nF1\n"),
        ("2025-09/passengers_en_2025-09-04.csv", make_csv("passengers_en")),
        ("2025-09/bookings_2025-09-04.csv", make_csv("bookings") + "too,short\n"),
    )
    for _ in range(2):
        loads.load_inbox(
            warehouse, spark.createDataFrame(files, SCHEMAS["inbox_files"])
        )
    assert collect_sorted_rows(warehouse.refusals.read()) == [
        ("airports", day(2), "stale"),
        ("flights", day(4), "missing_columns"),
        ("passengers", day(4), "missing_feed"),
    ]
    assert [warehouse.silver(entity).read().count() for entity in ENTITIES] == [
        1,
        0,
        0,
        1,
    ]
    booking_defects_df = (
        warehouse.quarantine(BOOKINGS).read().select("reason", "raw_row")
    )
    assert collect_sorted_rows(booking_defects_df) == [("ragged_record", "too,short")]
    flight_defect_counts_df = (
        warehouse.quarantine(FLIGHTS).read().groupBy("file_path", "reason").count()
    )
    assert collect_sorted_rows(flight_defect_counts_df) == [
        ("2025-09/flights_2025-09-04.2.csv", "missing_column", 8)
    ]


def test_split_backfill_matches_full_backfill(spark, warehouse, messy_folder):
    source = LoggedFeedTables(spark, messy_folder)
    loads.backfill(warehouse, source, last=day(5))
    loads.backfill(warehouse, source, first=day(6))
    lifecycles_df = load_reports.get_key_lifecycles(warehouse)
    assert_matches_reference_sql(lifecycles_df, messy_folder, "backfill_snapshots")
    assert_same_rows(
        warehouse.gold("dim_airport").read(), warehouse.silver(AIRPORTS).read()
    )


def test_history_merge_is_incremental_and_idempotent(spark, warehouse, messy_folder):
    source = FeedTables(spark, messy_folder)
    calendar = source.calendar(PASSENGERS)
    table = versions.get_history_table(warehouse, PASSENGERS)
    for end_offset in (0, 15, 15, 30):
        versions.merge_history(
            table, source, PASSENGERS, calendar.between(last=day(end_offset))
        )
    assert_matches_reference_sql(table.read(), messy_folder, "passenger_history")
    assert len(table.writes()) == 3
