"""Test row ordering, ties and empty inputs, which the reference SQL comparisons do not cover."""

import pytest
from pyspark.sql.functions import (
    count_distinct,
    date_format,
    grouping_id,
    input_file_name,
)

from tarmac.extracts.flights import departure_board, flights_by_withdrawal_date
from tarmac.model import BOOKINGS, FLIGHTS, PASSENGERS
from tarmac.plans.star import StarSchema
from tarmac.reports import airlines, export, sales
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def gold_tables(spark, messy_folder):
    return StarSchema(spark, messy_folder).stored(BOOKINGS, FLIGHTS, PASSENGERS)


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_labels_sort_ascending_with_nulls_last(gold_tables):
    bookings_df, _, passengers_df = gold_tables
    months = column(sales.revenue_by_month_currency(bookings_df), "month")
    assert months == sorted(filter(None, months)) + [None] * months.count(None)
    weekdays = column(sales.bookings_by_weekday(bookings_df), "weekday")
    assert (weekdays[0], weekdays[-2:]) == ("Monday", ["Sunday", None])
    dates = column(sales.daily_booking_trend(bookings_df), "booking_date")
    assert dates == sorted(dates)
    brackets = column(
        sales.revenue_by_age_bracket(bookings_df, passengers_df), "age_bracket"
    )
    assert brackets[-2:] == ["65+", "<18"]


def test_active_flights_sort_after_withdrawn_flights(spark, messy_folder):
    *deleted_dates, last_value = column(
        flights_by_withdrawal_date(spark, messy_folder), "deleted_date"
    )
    assert (deleted_dates, last_value) == (sorted(deleted_dates), None)


def test_departure_board_sorts_by_airport_date_and_time(spark, messy_folder):
    sort_columns = ["origin_airport_id", "flight_date", "departure_time", "flight_id"]
    departures = departure_board(spark, messy_folder).collect()
    sort_keys = [tuple(flight[name] for name in sort_columns) for flight in departures]
    assert sort_keys == collect_sorted_rows(sort_keys)


def test_measures_sort_descending(gold_tables):
    bookings_df, flights_df, _ = gold_tables
    for report_df, measure in [
        (sales.seat_class_share(bookings_df), "nb_bookings"),
        (sales.top_airlines_by_revenue(bookings_df, flights_df), "revenue_eur"),
        (sales.avg_duration_by_airline(flights_df), "avg_duration_min"),
    ]:
        values = column(report_df, measure)
        assert values == sorted(values, reverse=True)


def test_top_airlines_breaks_ties_by_name(gold_tables):
    bookings_df, flights_df, _ = gold_tables
    zero_revenue_df = bookings_df.withColumn("amount_eur", bookings_df.amount_eur * 0)
    top_df = sales.top_airlines_by_revenue(zero_revenue_df, flights_df, top=3)
    assert column(top_df, "airline") == ["Air, Ltd", "Aéro Ü", "Zed Air"]


def test_grand_total_sorts_after_null_currency(gold_tables):
    *groups, total = sales.revenue_currency_rollup(gold_tables[0]).collect()
    assert (groups[-1].currency, total.currency) == (None, None)
    assert total.revenue_eur == pytest.approx(
        sum(group.revenue_eur or 0 for group in groups)
    )


def test_cube_distinct_count_is_exact_across_multiple_bitmasks(spark, gold_tables):
    bookings_df = spark.range(60_000).selectExpr(
        "nullif(string(id % 20011), '0') AS passenger_id",
        "'F' || id % 3 AS flight_id",
        "date_add(DATE '2025-08-25', int(id % 11)) AS booking_date",
        "if(id % 7 = 0, 'First', NULL) AS seat_class",
        "'Web' AS booking_channel",
        "1.5D AS amount_eur",
    )
    flights_df = gold_tables[1]
    expected_df = (
        bookings_df.join(flights_df, "flight_id", "left")
        .withColumn("month", date_format("booking_date", "yyyy-MM"))
        .cube("month", "airline", "seat_class", "booking_channel")
        .agg(grouping_id().alias("total_level"), count_distinct("passenger_id"))
    )
    actual_df = airlines.revenue_cube(bookings_df, flights_df).select(
        *expected_df.columns[:-1], "nb_passengers"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_reports_without_bookings(warehouse):
    bookings_df = warehouse.gold("fact_booking").read()
    flights_df = warehouse.gold("dim_flight").read()
    assert [
        tuple(row) for row in sales.revenue_currency_rollup(bookings_df).collect()
    ] == [(None,) * 3]
    assert sales.seat_class_share(bookings_df).isEmpty()
    assert airlines.revenue_cube(bookings_df, flights_df).isEmpty()


def test_export_limits_rows_per_file_for_large_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "ROWS_PER_TASK", 100)
    ids_df = spark.range(3000, numPartitions=1)
    bookings_df = ids_df.selectExpr(
        "string(id) AS booking_id", "'2025-09' AS booking_month"
    )
    exported_df = export.publish_export(bookings_df, str(tmp_path / "export"))
    assert sorted(exported_df.collect()) == sorted(bookings_df.collect())
    assert max(column(exported_df.groupBy(input_file_name()).count(), "count")) < 150
