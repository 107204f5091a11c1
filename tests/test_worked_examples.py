"""Test reports and checks on small edge-case datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pytest

from tarmac.catalog import get_all_queries
from tests.comparing import assert_same_rows
from tests.feeds import at_midnight, day, row, write_tables

airport, flight, english, french, booking = (
    partial(row, feed)
    for feed in ("airports", "flights", "passengers_en", "passengers_fr", "bookings")
)


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def make_bookings(*overrides: dict) -> list[dict]:
    """Build one booking in the first daily batch for each set of column overrides."""
    return [booking(f"B{index}", 1, **values) for index, values in enumerate(overrides)]


def with_booking_date(offset: int, **values: str | None) -> dict:
    return {"booking_date": str(day(offset)), **values}


def delivery(delivery_id: int, path: str, arrival_day: int) -> dict:
    return {
        "delivery_id": delivery_id,
        "file_path": path,
        "delivered_at": at_midnight(arrival_day),
    }


def rate(rate_day: int, rate_to_eur: float | None, published_day: int) -> dict:
    time_fields = {
        "rate_date": day(rate_day),
        "published_at": at_midnight(published_day),
    }
    return {"currency": "USD", "rate_to_eur": rate_to_eur, **time_fields}


# F1 changes airline on day 3, F2 is removed twice, and F3 first appears after it was booked.
FLIGHT_UPDATES = {"airline": "New Air", "origin_airport_id": "A9"}
CHANGES = {
    "flights": [
        flight("F1", 0),
        *[flight("F1", 1, departure_time="08:00:00")] * 2,
        *(
            flight("F1", offset, aircraft_type="Prop", **FLIGHT_UPDATES)
            for offset in (3, 15)
        ),
        flight("F1", 16, aircraft_type="", **FLIGHT_UPDATES),
        *(flight("F2", offset) for offset in (0, 15)),
        *(flight("F3", offset) for offset in (3, 15, 16)),
    ],
    "bookings": [
        booking("B1", 0, **with_booking_date(-5)),
        booking("B2", 1, flight_id="F2"),
        booking("B3", 1, flight_id="F3", airport_id="A2"),
        booking("B4", 3, **with_booking_date(3, airport_id="A9")),
        booking("B5", 3, airport_id=None, amount="50"),
        booking(
            "B6", 3, flight_id="F2", booking_date=None, passenger_id=None, amount=None
        ),
        booking("B7", 0, **with_booking_date(0, flight_id="F2")),
        booking("B8", 16, **with_booking_date(16, flight_id="F2")),
        booking("B2", 16, flight_id="F1"),
    ],
}
RESENDS = {
    "bookings": [
        booking("B1", 1, amount="12.50"),
        booking("B1", 1, amount="12.5"),
        booking("B1", 2, amount="12.5", currency="USD"),
        booking("B2", 1, amount=""),
        booking("B2", 1, amount=None),
        booking("", 2),
        booking("B3", 2, amount="1,5", booking_date="1/9/2025"),
    ],
    "passengers_en": [english("P1", 1), english("P1", 2)],
    "passengers_fr": [french("P1", 1)],
}
DELIVERED = {
    "flights": [flight("F1", 0), flight("F1", 0), flight("F2", 1), flight("F3", 2)],
    "deliveries": [
        delivery(9, "init/flights.csv", 1),
        delivery(2, "2025-09/flights_2025-09-01.csv", 3),
        delivery(1, "2025-09/flights_2025-09-02.csv", 3),
        delivery(3, "2025-09/flights_2025-09-02.csv", 4),
        delivery(4, "2025-09/flights_2025-09-03.csv", 5),
        delivery(5, "2025-09/flights_2025-09-04.csv.tmp", 6),
    ],
}
PEOPLE = {
    "passengers_en": [
        english("P1", 0, birth_date="2000-02-29"),
        english("P2", 0, birth_date=None),
        english("P3", 0),
    ],
    "passengers_fr": [french("P4", 0, date_naissance="2/9/2007", date_inscription="")],
    "bookings": make_bookings(
        {"booking_date": "2025-02-28", "amount": "60"},
        {"booking_date": "2025-03-01", "amount": "40"},
        {"passenger_id": "P2", "booking_date": "2025-03-31", "amount": "-5"},
        with_booking_date(1, passenger_id="P4"),
        with_booking_date(2, passenger_id="P4", amount=None),
        {"passenger_id": "unknown"},
    ),
}

EXAMPLES = {
    "absence_spells": Example(
        CHANGES,
        [("flights", "F2", day(1), day(15), 2), ("flights", "F2", day(16), None, 1)],
    ),
    "snapshot_diff": Example(
        CHANGES,
        [
            ("flights", day(1), "F2", "removed", None),
            (
                "flights",
                day(3),
                "F1",
                "changed",
                "aircraft_type,airline,origin_airport_id",
            ),
            ("flights", day(3), "F3", "added", None),
            ("flights", day(15), "F2", "added", None),
            ("flights", day(16), "F1", "changed", "aircraft_type"),
            ("flights", day(16), "F2", "removed", None),
        ],
    ),
    "flights_as_of": Example(
        CHANGES,
        [
            ("F1", "Prop", 2, day(3)),
            ("F2", "Jet", 2, day(15)),
            ("F3", "Jet", 1, day(3)),
        ],
        "flight_id aircraft_type version valid_from",
    ),
    "aircraft_at_booking": Example(
        CHANGES,
        [
            *((key, 1, "Jet", True) for key in ("B1", "B5")),
            *((key, None, None, None) for key in ("B2", "B3", "B6", "B8")),
            ("B4", 2, "Prop", True),
            ("B7", 1, "Jet", False),
        ],
        "booking_id version aircraft_type aircraft_changed",
    ),
    "bookings_on_inactive_flights": Example(
        CHANGES, [("F2", "Zed Air", day(16), 4, 1, 300.0, 1)]
    ),
    "early_bookings": Example(
        CHANGES,
        [
            ("flights", day(1), 2, 1, 0, 2),
            ("flights", day(0), 2, 0, 0, None),
            *(("airports", day(offset), 2, 0, 2, None) for offset in (0, 1)),
        ],
        where="entity != 'passengers' AND snapshot_date < '2025-09-02'",
    ),
    "origin_airport_mismatches": Example(
        CHANGES, [("B1", "F1", "A1", "A9", True), ("B3", "F3", "A2", "A1", False)]
    ),
    "revenue_restatements": Example(
        CHANGES,
        [
            (day(1), "New Air", 0, 0.0, 1, 50.0, 1),
            (day(1), "Zed Air", 1, 100.0, 2, 200.0, 0),
            (day(1), None, 1, 100.0, 0, 0.0, 0),
        ],
    ),
    "late_bookings": Example(CHANGES, [(0, 4, 400.0, 0.8), (2, 1, 50.0, 1.0)]),
    "booking_curve": Example(
        CHANGES,
        [
            ("New Air", 40, 1, 100.0, 1 / 3),
            ("New Air", 34, 1, 50.0, 2 / 3),
            ("New Air", 32, 1, 100.0, 1.0),
            ("Zed Air", 35, 1, 100.0, 0.25),
            ("Zed Air", 34, 2, 100.0, 0.75),
            ("Zed Air", 19, 1, 100.0, 1.0),
        ],
    ),
    "ignored_resends": Example(
        RESENDS,
        [
            ("B1", day(1), day(2), 2, 2, "amount,currency"),
            ("B2", day(1), day(1), 1, 0, None),
        ],
    ),
    "key_violations": Example(
        RESENDS,
        [
            ("bookings", day(1), "B1", "conflict", 2),
            ("bookings", day(1), "B2", "repeat", 2),
            ("bookings", day(2), None, "null_key", 1),
            ("passengers", day(1), "P1", "both_feeds", 2),
        ],
    ),
    "layer_reconciliation": Example(
        RESENDS, [(day(1), 4, 0, 0, 2, 2, 1, 12.5), (day(2), 3, 1, 1, 0, 1, 1, None)]
    ),
    "defect_rates": Example(
        RESENDS,
        [(day(2), "missing_key", 1, 3), (day(2), "unreadable_value", 2, 3)],
        "snapshot_date reason nb_defects nb_records",
    ),
    "feed_profile": Example(
        RESENDS,
        [
            ("bookings", "amount", 7, 2, 4, 5, "12.5", 2),
            ("passengers_en", "email", 2, 2, 0, None, None, 0),
            ("passengers_fr", "email", 1, 1, 0, None, None, 0),
            ("airports", "city", 0, 0, 0, None, None, 0),
        ],
        where="column_name IN ('amount', 'email', 'city')",
    ),
    "snapshot_select": Example(
        DELIVERED,
        [
            (day(0), 2, at_midnight(1), "ready"),
            (day(1), 1, at_midnight(3), "ready"),
            (day(2), 1, at_midnight(3), "ready"),
            (day(3), 0, at_midnight(5), "empty"),
            (day(4), 0, None, "missing"),
        ],
        "snapshot_date nb_rows first_delivered_at status",
        "feed = 'flights' AND snapshot_date < '2025-09-05'",
    ),
    "stale_snapshot_guard": Example(
        DELIVERED,
        [
            (9, day(0), "applied", 1, 1),
            (1, day(2), "applied", 2, 1),
            (2, day(1), "refused", 2, 1),
            (3, day(2), "repeated", 2, 1),
            (4, day(3), "applied", 2, 0),
        ],
    ),
    "age_at_booking_revenue": Example(
        PEOPLE,
        [
            ("18-24", "25-34", 1, 60.0),
            ("25-34", "25-34", 1, 40.0),
            ("unknown", "65+", 1, -5.0),
            ("<18", "18-24", 1, 100.0),
            ("18-24", "18-24", 1, None),
        ],
    ),
    "passenger_value": Example(
        PEOPLE,
        [
            ("P1", 2, 100, 1, 1),
            ("P4", 2, 100, 1, 1),
            ("P3", 0, 0, 3, 6),
            ("P2", 1, -5, 4, 8),
        ],
        "passenger_id nb_bookings revenue_eur revenue_rank decile",
    ),
    "signup_cohort_activity": Example(
        PEOPLE,
        [
            ("EN", "2020-01", "2025-02", 3, 1, 1 / 3, 60.0),
            ("EN", "2020-01", "2025-03", 3, 2, 2 / 3, 35.0),
        ],
    ),
    "booking_star_export": Example(
        PEOPLE
        | {
            "airports": [airport("A1", 0), airport("A2", 0, iata_code="DST")],
            "flights": [flight("F1", 0, origin_airport_id="A2"), flight("F2", 1)],
            "bookings": make_bookings(
                {"passenger_id": "P4"},
                dict.fromkeys(
                    ["passenger_id", "flight_id", "airport_id", "booking_date"]
                ),
            ),
        },
        [("2025-09", False, "XYZ", "DST", "Male", "18-24"), (None,) * 6],
        "booking_month flight_is_active departure_iata destination_iata gender age_bracket",
    ),
    "dated_rate_conversion": Example(
        {
            "daily_rates": [
                rate(2, 0.99, 2),
                rate(2, 0.8, 9),
                rate(2, 0.85, 9),
                rate(4, None, 4),
            ],
            "bookings": make_bookings(
                *(with_booking_date(offset, currency="USD") for offset in (1, 2, 5)),
                with_booking_date(5),
            ),
        },
        [
            *((key, day(2), 0.85, 85.0, -7.0) for key in ("B1", "B2")),
            *((key, None, None, None, None) for key in ("B0", "B3")),
        ],
    ),
    "fare_outliers": Example(
        {
            "flights": [flight("F1", 0)],
            "bookings": make_bookings(
                *({"amount": amount} for amount in ["69.99", "140.01", "70", "140"]),
                *({"amount": amount} for amount in ["100", "110"] * 8),
                *(
                    {"amount": amount, "seat_class": "First"}
                    for amount in ["9999", *["100"] * 18]
                ),
            ),
        },
        [("B0", 69.99, 100.0, 110.0, "low"), ("B1", 140.01, 100.0, 110.0, "high")],
    ),
    "orphan_references": Example(
        {
            "airports": [airport("A1", 0), airport("A3", 1)],
            "flights": [flight("F1", 0)],
            "stored_rates": [{"currency": "CHF", "rate_to_eur": None}],
            "bookings": make_bookings(
                {"currency": "CHF", "flight_id": ""}, {"currency": "eur"}
            ),
        },
        [
            ("booking_flight", None, 1),
            ("booking_passenger", "P1", 2),
            ("booking_currency", "eur", 1),
            ("flight_destination", "A2", 1),
        ],
    ),
    "overlapping_bookings": Example(
        {
            "flights": [
                flight("F1", 0),
                flight("touching", 0, departure_time="10:00:59", arrival_time="11:00"),
                flight("night", 0, flight_date="2025-10-04", arrival_time="08:01")
                | {"departure_time": "23:00"},
            ],
            "bookings": make_bookings(
                {},
                {},
                {"flight_id": "night"},
                {"flight_id": "touching"},
                {"passenger_id": "P2"},
            ),
        },
        [
            ("B0", "P1", "F1", 2, 1),
            ("B1", "P1", "F1", 2, 1),
            ("B2", "P1", "night", 2, 0),
        ],
    ),
    "rolling_airline_revenue": Example(
        {
            "bookings": make_bookings(
                with_booking_date(0),
                with_booking_date(1, amount=None),
                with_booking_date(6),
                with_booking_date(7, amount="150"),
                with_booking_date(8),
            )
        },
        [
            (None, day(0), 100.0, 100.0, 100.0, None),
            (None, day(1), 0.0, 100.0, 0.0, None),
            (None, day(6), 100.0, 200.0, 100.0, None),
            (None, day(7), 150.0, 250.0, 250.0, 0.5),
            (None, day(8), 100.0, 350.0, 350.0, None),
        ],
    ),
    "top_departure_airports": Example(
        {
            "airports": [
                *(
                    airport(f"A{n}", 0, iata_code=code)
                    for n, code in enumerate("ZZABCDEFGHIa")
                ),
                airport("A12", 0, iata_code=None),
            ],
            "bookings": make_bookings(
                *({"airport_id": f"A{n}"} for n in [*range(13), 99, 99, 99])
            ),
        },
        [("Z", 2), *((code, 1) for code in "ABCDEFGHI")],
        "iata_code nb_bookings",
    ),
    "top_routes_per_airline": Example(
        {
            "flights": [
                *(flight(f"F{n}", 0, destination_airport_id=f"D{n}") for n in range(4)),
                flight("free", 0, airline="Free Air"),
            ],
            "bookings": make_bookings(
                *({"flight_id": f"F{n}"} for n in (0, 1, 2, 3, 3)),
                {"flight_id": "F2", "amount": None},
                {"flight_id": "free", "amount": "0"},
            ),
        },
        [
            ("Zed Air", 1, "A1", "D3", 2, 200.0, 0.4),
            ("Zed Air", 2, "A1", "D0", 1, 100.0, 0.2),
            ("Zed Air", 3, "A1", "D1", 1, 100.0, 0.2),
            ("Free Air", 1, "A1", "A2", 1, 0.0, None),
        ],
    ),
    "fleet_usage": Example({}, [(None, None, 3, 0)]),
    "converted_bookings": Example(
        {
            "bookings": make_bookings(
                {}, {"currency": "GBP", "amount": "0.125"}, {"currency": None}
            )
        },
        [
            ("B0", 100.0, "EUR", 1.0, 100.0),
            ("B1", 0.125, "GBP", 1.16, 0.15),
            ("B2", 100.0, None, None, None),
        ],
    ),
    "combined_passenger_export": Example(
        {"passengers_en": [english("P1", 0)] * 2, "passengers_fr": [french("", 5)]},
        [("P1", "Ann", "EN", day(0))] * 2 + [(None, "Luc", "FR", day(5))],
        "passenger_id first_name source_system snapshot_date",
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all example queries concurrently and yield their futures, keyed by query name."""
    queries = get_all_queries()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list:
        tables, _, columns, predicate = EXAMPLES[name]
        result_df = queries[name](spark, write_tables(base_dir / name, **tables))
        return result_df.filter(predicate).select(*columns.split()).collect()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_example, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
