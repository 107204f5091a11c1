"""Report entry points. Each builds the gold tables it needs from a folder of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.model import AIRPORTS, BOOKINGS, FLIGHTS, PASSENGERS
from tarmac.plans.star import StarSchema
from tarmac.reports import airlines, estimates, export, passengers, rates, sales
from tarmac.sources.feed_tables import FeedTables
from tarmac.sources.scratch import create_scratch_folder
from tarmac.sources.tables import publish


def revenue_by_month_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bookings and original-currency revenue by month and currency."""
    return sales.revenue_by_month_currency(*StarSchema(spark, folder).stored(BOOKINGS))


def top_airlines_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten airlines by euro revenue."""
    return sales.top_airlines_by_revenue(
        *StarSchema(spark, folder).stored(BOOKINGS, FLIGHTS)
    )


def seat_class_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings per seat class, with each class's percentage of the total."""
    return sales.seat_class_share(*StarSchema(spark, folder).stored(BOOKINGS))


def bookings_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings per day of the week."""
    return sales.bookings_by_weekday(*StarSchema(spark, folder).stored(BOOKINGS))


def top_departure_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten departure airports by booking count."""
    return sales.top_departure_airports(
        *StarSchema(spark, folder).stored(BOOKINGS, AIRPORTS)
    )


def daily_booking_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings per day in September 2025."""
    return sales.daily_booking_trend(*StarSchema(spark, folder).stored(BOOKINGS))


def revenue_currency_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by currency, with a grand total."""
    return sales.revenue_currency_rollup(*StarSchema(spark, folder).stored(BOOKINGS))


def avg_duration_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average duration of each airline's active flights."""
    return sales.avg_duration_by_airline(*StarSchema(spark, folder).stored(FLIGHTS))


def revenue_by_age_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bookings, euro revenue and average fare per passenger age bracket."""
    tables = StarSchema(spark, folder).stored(BOOKINGS, PASSENGERS)
    return sales.revenue_by_age_bracket(*tables)


def top_routes_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each airline's top three routes by euro revenue."""
    star = StarSchema(spark, folder)
    return airlines.top_routes_per_airline(star.fact_booking, star.dim_flight)


def rolling_airline_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airline's daily revenue and running totals from the stored aggregate."""
    return airlines.rolling_airline_revenue(
        StarSchema(spark, folder).stored_aggregate()
    )


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bookings and average fare by airline and days to departure."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "airline", "flight_date")
    return airlines.booking_curve(star.fact_booking, flights)


def bookings_on_inactive_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate bookings, passengers and revenue for each inactive flight."""
    star = StarSchema(spark, folder)
    return airlines.bookings_on_inactive_flights(
        star.fact_booking, *star.stored(FLIGHTS)
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Cube bookings, distinct passengers and revenue by month, airline, seat class and channel."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "airline")
    return airlines.revenue_cube(star.fact_booking, flights)


def passenger_value(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all passengers by euro revenue, with frequency, recency and value decile."""
    star = StarSchema(spark, folder)
    return passengers.passenger_value(star.fact_booking, star.dim_passenger)


def age_at_booking_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue by age bracket on the booking date and by published age bracket."""
    star = StarSchema(spark, folder)
    return passengers.age_at_booking_revenue(star.fact_booking, star.dim_passenger)


def signup_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active passengers and revenue by signup cohort and booking month."""
    star = StarSchema(spark, folder)
    return passengers.signup_cohort_activity(star.fact_booking, star.dim_passenger)


def dated_rate_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each booking at its booking date's rate and compare with the fixed-rate amount."""
    star = StarSchema(spark, folder)
    return rates.dated_rate_conversion(
        star.fact_booking, star.feeds.table("daily_rates")
    )


def booking_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return bookings denormalized with flight, passenger and airport attributes."""
    facts, *dimensions = StarSchema(spark, folder).stored(
        BOOKINGS, FLIGHTS, PASSENGERS, AIRPORTS
    )
    bookings = export.wide_bookings(facts, *dimensions)
    return export.publish_export(
        bookings, create_scratch_folder(spark, "export"), facts.count()
    )


def approx_distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct passengers per airline and month."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "airline")
    return estimates.distinct_passengers(star.silver_bookings, flights)


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rolling seven-day distinct passengers per airport from stored daily sketches."""
    daily_sketches = estimates.build_daily_reach_sketches(
        StarSchema(spark, folder).silver_bookings
    )
    return estimates.estimate_weekly_reach(
        publish(daily_sketches, create_scratch_folder(spark, "reach"))
    )


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate fare quantiles per airline and seat class."""
    star = StarSchema(spark, folder)
    flights = star.lookup_table(FLIGHTS, "airline")
    return estimates.fare_quantiles(star.fact_booking, flights)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter passenger, flight and airport keys in the raw booking feed."""
    raw_bookings = FeedTables(spark, folder).table("bookings")
    return estimates.find_heavy_hitters(
        raw_bookings, ["passenger_id", "flight_id", "airport_id"]
    )
