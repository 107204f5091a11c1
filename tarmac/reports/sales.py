"""Standard sales reports.

Bookings are pre-aggregated by foreign key before joining to a dimension. This leaves one row per
join key and avoids skew from high-volume flights or passengers.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_last

from tarmac.functions import dates, money
from tarmac.model import MONTH_END, MONTH_START
from tarmac.operators.rollup import rollup


def revenue_by_month_currency(fact_booking: DataFrame) -> DataFrame:
    """Aggregate bookings and original-currency revenue by month and currency."""
    return (
        fact_booking.groupBy(
            dates.year_month("booking_date").alias("month"), "currency"
        )
        .agg(count("*").alias("nb_bookings"), money.sum_amounts().alias("revenue"))
        .orderBy(asc_nulls_last("month"), asc_nulls_last("currency"))
    )


def top_airlines_by_revenue(
    fact_booking: DataFrame, dim_flight: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top airlines by euro revenue, excluding bookings on unknown flights."""
    revenue = _aggregate_revenue_by(
        fact_booking, dim_flight, "flight_id", "airline"
    ).drop("avg_amount_eur")
    return get_top_groups(revenue, "revenue_eur", ["airline"], top)


def seat_class_share(fact_booking: DataFrame) -> DataFrame:
    """Return the count and percentage of bookings per seat class, largest first."""
    return compute_booking_shares(fact_booking, "seat_class")


def bookings_by_weekday(fact_booking: DataFrame) -> DataFrame:
    """Count bookings per day of the week, Monday first."""
    return (
        fact_booking.groupBy("booking_date")
        .count()
        .groupBy(
            dates.iso_weekday("booking_date").alias("weekday_num"),
            dates.weekday_name("booking_date").alias("weekday"),
        )
        .agg(F.sum("count").alias("nb_bookings"))
        .orderBy(asc_nulls_last("weekday_num"))
    )


def top_departure_airports(
    fact_booking: DataFrame, dim_airport: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top departure airports by booking count.

    Airports with the same IATA code, name and city are grouped together.
    """
    group_cols = ["iata_code", "airport_name", "city"]
    counts = (
        fact_booking.groupBy("airport_id")
        .count()
        .join(dim_airport, "airport_id")
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("nb_bookings"))
    )
    return get_top_groups(counts, "nb_bookings", group_cols, top)


def daily_booking_trend(
    fact_booking: DataFrame, first: date = MONTH_START, last: date = MONTH_END
) -> DataFrame:
    """Count bookings per day from `first` to `last` inclusive, omitting days without bookings."""
    return (
        fact_booking.filter(col("booking_date").between(first, last))
        .groupBy("booking_date")
        .agg(count("*").alias("nb_bookings"))
        .orderBy("booking_date")
    )


def revenue_currency_rollup(fact_booking: DataFrame) -> DataFrame:
    """Aggregate original-currency and euro revenue by currency, followed by a grand total."""
    original_revenue = money.sum_amounts().alias("revenue_original_currency")
    return (
        rollup(
            fact_booking,
            ["currency"],
            original_revenue,
            money.sum_euros().alias("revenue_eur"),
        )
        .orderBy("total_level", asc_nulls_last("currency"))
        .drop("nb_rows", "total_level")
    )


def avg_duration_by_airline(dim_flight: DataFrame) -> DataFrame:
    """Compute the average duration of each airline's active flights, longest first."""
    total_minutes = F.sum("flight_duration_min")
    nb_durations = count("flight_duration_min")
    return (
        dim_flight.filter("is_active")
        .groupBy("airline")
        .agg(
            count("*").alias("nb_flights"),
            money.rounded_ratio(total_minutes, nb_durations).alias("avg_duration_min"),
            money.rounded_ratio(total_minutes, 60 * nb_durations, places=1).alias(
                "avg_duration_hours"
            ),
        )
        .orderBy(desc_nulls_last("avg_duration_min"), "airline")
    )


def revenue_by_age_bracket(
    fact_booking: DataFrame, dim_passenger: DataFrame
) -> DataFrame:
    """Compute bookings, euro revenue and average fare per age bracket for known passengers."""
    revenue = _aggregate_revenue_by(
        fact_booking, dim_passenger, "passenger_id", "age_bracket"
    )
    return revenue.orderBy("age_bracket")


def compute_booking_shares(bookings: DataFrame, group_col: str) -> DataFrame:
    """Return the count and percentage of bookings per value of `group_col`, largest first."""
    counts = bookings.groupBy(group_col).agg(count("*").alias("nb_bookings"))
    total = counts.agg(F.sum("nb_bookings")).scalar()
    pct = money.rounded_ratio(100 * col("nb_bookings"), total, places=1)
    return counts.withColumn("pct", pct).orderBy(desc("nb_bookings"), group_col)


def get_top_groups(
    df: DataFrame, measure: str, group_cols: list[str], top: int
) -> DataFrame:
    """Return the `top` groups by `measure`, breaking ties deterministically on `group_cols`."""
    return df.orderBy(desc_nulls_last(measure), *map(asc_nulls_last, group_cols)).limit(
        top
    )


def _aggregate_revenue_by(
    facts: DataFrame, dimension: DataFrame, join_key: str, group_col: str
) -> DataFrame:
    return (
        facts.groupBy(join_key)
        .agg(*money.additive_totals())
        .join(dimension.select(join_key, group_col), join_key)
        .groupBy(group_col)
        .agg(*money.rollup_totals())
        .select(group_col, *money.revenue_metrics())
    )
