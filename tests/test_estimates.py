"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from tarmac.reports import estimates, queries
from tests.comparing import connect, run_reference_sql


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, data_dir, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def airline_of(folder) -> dict:
    return dict(
        run_reference_sql(folder, "dim_flight", "SELECT flight_id, airline FROM result")
    )


def assert_counts(actual_rows: list, passengers_by_group: dict[tuple, list]) -> None:
    """Assert each group's row count is exact and its distinct passenger count is within 5% or 2."""
    assert sorted(map(repr, (row[:2] for row in actual_rows))) == sorted(
        map(repr, passengers_by_group)
    )
    for row in actual_rows:
        group = passengers_by_group[row[:2]]
        assert row[2:] == (
            len(group),
            pytest.approx(len(set(group) - {None}), rel=0.05, abs=2),
        )


def test_approx_rolling_reach_is_within_error_bounds(spark, folder):
    query = "SELECT airport_id, booking_date, passenger_id FROM result"
    daily_passengers = defaultdict(list)
    for airport, booking_date, passenger in filter(
        all, run_reference_sql(folder, "silver_bookings", query)
    ):
        daily_passengers[airport, booking_date].append(passenger)
    rolling_passengers = {
        (airport, booking_date): [
            passenger
            for days_ago in range(7)
            for passenger in daily_passengers.get(
                (airport, booking_date - timedelta(days_ago)), []
            )
        ]
        for airport, booking_date in daily_passengers
    }
    assert_counts(
        queries.approx_rolling_reach(spark, folder).collect(), rolling_passengers
    )


def test_heavy_hitter_counts_are_within_error_bounds(spark, folder):
    columns = ["passenger_id", "flight_id", "airport_id"]
    with connect(folder) as connection:
        bookings = connection.table("bookings").select(*columns).fetchall()
    counts = Counter(
        key for booking in bookings for key in zip(columns, booking) if key[1]
    )

    actual = {
        row[:2]: row.approx_rows
        for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * len(bookings)
    }
    for key, estimate in actual.items():
        assert counts[key] >= 0.004 * len(bookings)
        assert abs(estimate - counts[key]) <= math.ceil(0.001 * len(bookings))


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(400_000).select(key.alias("key"))
    (actual,) = estimates.find_heavy_hitters(df, ["key"]).collect()
    assert tuple(actual) == ("key", "heavy", pytest.approx(2000, abs=400))
