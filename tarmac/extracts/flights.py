"""Flight schedule and fleet extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    collect_set,
    count,
    count_if,
    floor,
    sort_array,
)

from tarmac.functions import dates
from tarmac.model import FLIGHTS, ROUTE
from tarmac.operators.rollup import rollup
from tarmac.plans.star import StarSchema

_SCHEDULE_COLUMNS = [
    "flight_id",
    "flight_number",
    *ROUTE,
    "flight_date",
    "departure_time",
    "arrival_time",
]


def flight_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route and times of every flight in the published dimension."""
    (flights,) = StarSchema(spark, folder).stored(FLIGHTS)
    return flights.select(*_SCHEDULE_COLUMNS, "is_active")


def departure_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return active flights sorted by origin airport, date and departure time, with nulls last."""
    sort_columns = ["origin_airport_id", "flight_date", "departure_time", "flight_id"]
    return (
        _get_active_flights(spark, folder)
        .select(*_SCHEDULE_COLUMNS)
        .orderBy(*map(asc_nulls_last, sort_columns))
    )


def flights_by_withdrawal_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights by withdrawal date, with active flights (null date) last."""
    return (
        StarSchema(spark, folder)
        .dim_flight.groupBy("deleted_date")
        .agg(count("*").alias("nb_flights"))
        .orderBy(asc_nulls_last("deleted_date"))
    )


def unsold_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return flights with no bookings, including inactive flights."""
    star = StarSchema(spark, folder)
    booked_flight_ids = star.silver_bookings.select("flight_id").distinct()
    unsold_df = star.dim_flight.join(booked_flight_ids, "flight_id", "left_anti")
    return unsold_df.select("flight_id", "airline", "flight_date", "is_active")


def departures_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count active flights by airline and departure month."""
    month = dates.year_month("flight_date").alias("month")
    return (
        _get_active_flights(spark, folder)
        .groupBy("airline", month)
        .agg(count("*").alias("nb_flights"))
    )


def departures_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count active flights by origin airport and day of the week."""
    weekday = dates.weekday_name("flight_date").alias("weekday")
    by_day = _get_active_flights(spark, folder).groupBy("origin_airport_id", weekday)
    return by_day.agg(count("*").alias("nb_flights"))


def departures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count active flights by origin airport and departure hour."""
    hour = floor(dates.minute_of_day("departure_time") / 60).alias("hour")
    by_hour = _get_active_flights(spark, folder).groupBy("origin_airport_id", hour)
    return by_hour.agg(count("*").alias("nb_flights"))


def operating_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight number's operating days in timetable notation: `135` is Mon, Wed, Fri."""
    weekdays = sort_array(collect_set(dates.iso_weekday("flight_date").cast("string")))
    return (
        _get_active_flights(spark, folder)
        .dropna(subset=["flight_number", "flight_date"])
        .groupBy("flight_number")
        .agg(array_join(weekdays, "").alias("operating_days"))
    )


def route_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum duration of active flights per route, in minutes."""
    return (
        _get_active_flights(spark, folder)
        .groupBy(*ROUTE)
        .agg(
            F.min("flight_duration_min").alias("quickest_min"),
            F.max("flight_duration_min").alias("slowest_min"),
        )
    )


def overnight_flights_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Count each airline's active flights and how many of them arrive the next day."""
    return (
        _get_active_flights(spark, folder)
        .groupBy("airline")
        .agg(
            count("*").alias("nb_flights"),
            count_if("is_overnight").alias("nb_overnight"),
        )
    )


def fleet_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up active flight counts by airline and aircraft type.

    `total_level` is 1 for airline subtotals and 3 for the grand total.
    """
    totals = rollup(_get_active_flights(spark, folder), ["airline", "aircraft_type"])
    return totals.withColumnRenamed("nb_rows", "nb_flights")


def _get_active_flights(spark: SparkSession, folder: str) -> DataFrame:
    return StarSchema(spark, folder).dim_flight.filter("is_active")
