"""Test itineraries and airport rankings against reference algorithms on sample and dirty data."""

from collections import defaultdict
from datetime import timedelta

import pytest

from tarmac.network import queries
from tests.comparing import collect_sorted_rows
from tests.feeds import row, write_tables

MIN_CONNECTION_TIME = timedelta(minutes=45)


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_dir, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.01")


def group_by_origin(flights: list[tuple]) -> dict[str, list[tuple]]:
    departures = defaultdict(list)
    for origin, *rest in flights:
        departures[origin].append(rest)
    return dict(departures)


def test_connections_use_inclusive_layover_bounds_and_exclude_return_flights(
    spark, tmp_path
):
    def make_connection(flight_id: str, destination: str, departure_time: str) -> dict:
        route = {"origin_airport_id": "A2", "destination_airport_id": destination}
        return row(
            "flights",
            flight_id,
            0,
            **route,
            flight_date="2025-10-06",
            departure_time=departure_time
        )

    flights = [
        row("flights", "inbound", 0, departure_time="22:00", arrival_time="23:30"),
        make_connection("too soon", "A3", "00:14:59"),
        make_connection("back 1", "A1", "00:15"),
        make_connection("back 2", "A1", "00:15"),
        make_connection("first", "A3", "00:15"),
        make_connection("last", "A4", "05:30:59"),
        make_connection("too late", "A5", "05:31"),
    ]
    connections_df = queries.flight_connections(
        spark, write_tables(tmp_path, flights=flights)
    )
    assert collect_sorted_rows(connections_df.filter("flight_id = 'inbound'")) == [
        ("inbound", 2, 2, "first", 45)
    ]
