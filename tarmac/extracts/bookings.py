"""Booking and fare extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from tarmac.functions import money
from tarmac.model import FLIGHTS, MONTH_END, MONTH_START, ROUTE
from tarmac.operators.keys import skew_safe_join
from tarmac.plans.gold import join_flights
from tarmac.plans.star import StarSchema
from tarmac.reports import sales

LAST_MINUTE_DAYS = 3

_LEDGER_COLUMNS = ["booking_id", "booking_date", "amount", "currency", "amount_eur"]


def booking_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and amounts of each booking, excluding passenger identifiers."""
    return StarSchema(spark, folder).fact_booking.select(*_LEDGER_COLUMNS)


def month_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking ledger for the reporting month."""
    in_month = col("booking_date").between(MONTH_START, MONTH_END)
    return booking_ledger(spark, folder).filter(in_month)


def converted_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking amounts with exchange rate and euro value, both null if the rate is missing."""
    star = StarSchema(spark, folder)
    bookings_with_rates = skew_safe_join(
        star.fact_booking, star.dim_currency, ["currency"]
    )
    return bookings_with_rates.select(
        "booking_id", "amount", "currency", "rate_to_eur", "amount_eur"
    )


def bookings_with_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich bookings with airline and flight number, both null if no flight matches."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "airline", "flight_number")
    bookings = star.silver_bookings.select("booking_id", "flight_id")
    return join_flights(bookings, flights, "airline", "flight_number")


def bookings_to_rebook(spark: SparkSession, folder: str) -> DataFrame:
    """Return bookings on withdrawn flights, with the route and date needed for rebooking."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, *ROUTE, "flight_date", "is_active")
    bookings = star.silver_bookings.select("booking_id", "passenger_id", "flight_id")
    return join_flights(
        bookings, flights.filter("NOT is_active"), *ROUTE, "flight_date", how="inner"
    )


def booking_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days between booking and departure, and flag last-minute bookings."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "flight_date")
    bookings = star.silver_bookings.select("booking_id", "flight_id", "booking_date")
    return (
        join_flights(bookings, flights, "flight_date")
        .withColumn("lead_days", datediff("flight_date", "booking_date"))
        .withColumn("is_last_minute", col("lead_days") <= LAST_MINUTE_DAYS)
    )


def bookings_by_cabin_and_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings by cabin class and sales channel."""
    grouped = StarSchema(spark, folder).silver_bookings.groupBy(
        "seat_class", "booking_channel"
    )
    return grouped.agg(count("*").alias("nb_bookings"))


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sales channel's booking count and percentage of all bookings."""
    return sales.compute_booking_shares(
        StarSchema(spark, folder).silver_bookings, "booking_channel"
    )


def revenue_by_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Sum euro revenue by flight id."""
    by_flight = StarSchema(spark, folder).fact_booking.groupBy("flight_id")
    return by_flight.agg(money.sum_euros().alias("revenue_eur"))


def most_booked_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten flight ids by booking count."""
    bookings = StarSchema(spark, folder).silver_bookings.dropna(subset=["flight_id"])
    counts = bookings.groupBy("flight_id").agg(count("*").alias("nb_bookings"))
    return sales.get_top_groups(counts, "nb_bookings", ["flight_id"], top=10)


def average_fare_by_cabin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute booking count, euro revenue and average fare per cabin class."""
    by_cabin = StarSchema(spark, folder).fact_booking.groupBy("seat_class")
    return by_cabin.agg(*money.additive_totals()).select(
        "seat_class", *money.revenue_metrics()
    )


def fare_per_flight_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airline's revenue per passenger flight hour, rounded to cents."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "airline", "flight_duration_min")
    cents_per_hour = money.rounded_ratio(
        60 * money.sum_cents(), F.sum("flight_duration_min")
    )
    return (
        join_flights(star.fact_booking, flights, "airline", "flight_duration_min")
        .filter("amount_eur IS NOT NULL AND flight_duration_min > 0")
        .groupBy("airline")
        .agg(money.to_euros(cents_per_hour).alias("eur_per_hour"))
    )
