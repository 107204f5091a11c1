from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct

from tarmac.functions import dates, money, parsing, text


def evaluate(spark, column_fn, schema: str, cases) -> list:
    """Apply `column_fn` to the columns of each test case and return the results in order."""
    df = spark.createDataFrame(
        [c if isinstance(c, tuple) else (c,) for c in cases], schema
    )
    return [value for (value,) in df.select(column_fn(*map(col, df.columns))).collect()]


# The malformed values are synthetic.
@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29), "1990-4-3": date(1990, 4, 3)},
            [
                "2025-02-29",
                "2025-09",
                " 2025-09-01",
                "2025-09-01\n",
                "0000-01-01",
                "２０２５-01-01",
            ],
        ),
        (
            parsing.parse_day_first_date,
            {"03/04/1990": date(1990, 4, 3), "1/2/2020": date(2020, 2, 1)},
            ["31/02/1990", "1990-04-03", "03/04/90", ""],
        ),
        (
            parsing.parse_clock,
            {"08:15": "08:15:00", "23:59:59": "23:59:59"},
            ["24:00", "7:30", "7h30", "08:60", "08:15:00.5"],
        ),
        (
            parsing.parse_amount,
            {"120": 120.0, "-85.5": -85.5, "099.90": 99.9},
            ["NaN", "1e3", "+1", ".5", "5.", "129,90", "1 ", "1d"],
        ),
    ],
)
def test_parsers_accept_only_export_formats(
    spark, configure, ansi, parse, readable, unreadable
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = readable | dict.fromkeys([*unreadable, None])
    assert evaluate(spark, parse, "raw string", expected) == list(expected.values())


def test_duration_counts_minute_boundaries_and_rolls_over_midnight(spark):
    expected = {
        ("08:15:00", "10:45:00"): (150, False),
        ("23:30:00", "01:10:00"): (100, True),
        ("12:00:00", "12:00:00"): (0, False),
        ("01:00:59", "01:01:00"): (1, False),
        ("01:00:30", "01:00:10"): (1440, True),
        (None, "10:00:00"): (None, None),
    }

    def compute_timing(departure, arrival):
        minutes = dates.duration_minutes(departure, arrival)
        return struct(minutes, dates.is_overnight(departure, arrival))

    assert evaluate(spark, compute_timing, "a string, b string", expected) == list(
        expected.values()
    )


def test_completed_years_around_birthdays(spark):
    expected = {
        (date(2007, 10, 1), date(2025, 9, 30)): 17,
        (date(2007, 9, 30), date(2025, 9, 30)): 18,
        (date(2000, 2, 29), date(2025, 2, 28)): 24,
        (date(2000, 2, 29), date(2025, 3, 1)): 25,
        (date(2026, 9, 29), date(2025, 9, 30)): 0,
        (date(2026, 9, 30), date(2025, 9, 30)): -1,
        (None, date(2025, 9, 30)): None,
    }
    actual = evaluate(spark, dates.completed_years, "a date, b date", expected)
    assert actual == list(expected.values())


def test_age_bracket_boundaries(spark):
    expected = {
        -1: "<18",
        17: "<18",
        18: "18-24",
        25: "25-34",
        64: "55-64",
        65: "65+",
        None: "65+",
    }
    assert evaluate(spark, dates.age_bracket, "age int", expected) == list(
        expected.values()
    )


def test_epoch_minutes_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Paris"})
    time_in_dst_gap = (date(2025, 3, 30), "02:30:45")

    def round_trip(date_col, time_col):
        return dates.from_epoch_minute(dates.epoch_minute(date_col, time_col))

    actual = evaluate(spark, round_trip, "day date, clock string", [time_in_dst_gap])
    assert actual == [datetime(2025, 3, 30, 2, 30)]


def test_currency_conversion_matches_decimal_arithmetic(spark):
    cases = [
        (mills / 1000, rate)
        for mills in range(-2500, 2500, 5)
        for rate in (1.0, 0.92, 1.125)
    ]
    cases += [
        (1.0, 10_000.125),
        (2.5e-9, 2e6),
        (-4e10, 1.25e-13),
        (1.00499999999999, 1.0),
    ]
    cases += [(1.0, 0.004999999999999999), (123_456_789_012.345, 1.0)]
    expected = [
        float(
            (Decimal(str(amount)) * Decimal(str(rate))).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        for amount, rate in cases
    ]
    assert (
        evaluate(spark, money.convert, "amount double, rate double", cases) == expected
    )


def test_currency_conversion_handles_extreme_values(spark):
    expected = {(1e20, 2.0): 2e20, (1.0, float("inf")): None, (1.0, float("nan")): None}
    assert evaluate(spark, money.convert, "a double, b double", expected) == [
        *expected.values()
    ]


def test_totals_and_means_are_exact(spark):
    amounts = [(0.1,), (0.2,), (None,), (-4.31,), (-0.01,)]
    fares_df = spark.createDataFrame(amounts, "amount_eur double")
    metrics_df = fares_df.agg(*money.additive_totals()).select(*money.revenue_metrics())
    assert tuple(metrics_df.first()) == (5, -4.02, -1.01)


@pytest.mark.parametrize("large", [1e14, 1e17, 1e300])
def test_sum_preserves_cent_precision_with_large_amounts(spark, large):
    amounts_df = spark.createDataFrame(
        [(large,), (0.004,), (10.01,), (-large,)], "amount double"
    )
    assert amounts_df.agg(money.sum_amounts()).first()[0] == 10.01


def test_recoding_matches_exact_values_only(spark):
    def recode_gender(label):
        return text.recode(label, {"Homme": "Male", "Femme": "Female"})

    actual = evaluate(
        spark, recode_gender, "label string", ["Homme", "Femme", "homme", "Autre", None]
    )
    assert actual == ["Male", "Female", "homme", "Autre", None]
