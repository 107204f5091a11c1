"""Denormalized booking export for tools that do not support joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarmac.functions.dates import year_month
from tarmac.operators.keys import skew_safe_join
from tarmac.session import estimate_task_count
from tarmac.sources.tables import publish

ROWS_PER_TASK = 500_000

EXPORT_COLUMNS = [
    "booking_id",
    "booking_date",
    "booking_month",
    "seat_class",
    "booking_channel",
    "amount_eur",
    "airline",
    "flight_date",
    "flight_duration_min",
    "flight_is_active",
    "departure_iata",
    "departure_country",
    "destination_iata",
    "destination_country",
    "gender",
    "age_bracket",
    "source_system",
]


def wide_bookings(
    fact_booking: DataFrame,
    dim_flight: DataFrame,
    dim_passenger: DataFrame,
    dim_airport: DataFrame,
) -> DataFrame:
    """Join each booking to its flight, passenger and both airports. Unmatched ids yield nulls."""

    def build_airport_lookup(role: str, join_key: str) -> DataFrame:
        return dim_airport.select(
            col("airport_id").alias(join_key),
            col("iata_code").alias(f"{role}_iata"),
            col("country").alias(f"{role}_country"),
        )

    destination_key = "destination_airport_id"
    flights = dim_flight.select(
        "flight_id",
        "airline",
        "flight_date",
        "flight_duration_min",
        col("is_active").alias("flight_is_active"),
        destination_key,
    )
    passengers = dim_passenger.select(
        "passenger_id", "gender", "age_bracket", "source_system"
    )
    df = skew_safe_join(fact_booking, passengers, ["passenger_id"])
    df = skew_safe_join(df, flights, ["flight_id"])
    df = skew_safe_join(
        df, build_airport_lookup("departure", "airport_id"), ["airport_id"]
    )
    df = skew_safe_join(
        df, build_airport_lookup("destination", destination_key), [destination_key]
    )
    return df.withColumn("booking_month", year_month("booking_date")).select(
        *EXPORT_COLUMNS
    )


def publish_export(
    bookings: DataFrame, path: str, nb_rows: int | None = None
) -> DataFrame:
    """Overwrite the export at `path`, partitioned by booking month, and read it back.

    Each write task sorts its rows by month, so the data is repartitioned to target `ROWS_PER_TASK`
    rows per task. Pass `nb_rows` to skip the count.
    """
    nb_rows = bookings.count() if nb_rows is None else nb_rows
    nb_tasks = estimate_task_count(bookings.sparkSession, nb_rows, ROWS_PER_TASK)
    repartitioned = bookings.repartition(nb_tasks, "booking_id")
    return publish(repartitioned, path, partition_by=["booking_month"])
