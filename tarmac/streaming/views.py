"""Materialized views that are updated incrementally as bookings arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
)

from tarmac.functions import money
from tarmac.plans import gold
from tarmac.plans.warehouse import Warehouse
from tarmac.streaming.bookings import BookingView


class AirlineRevenue(BookingView):
    """Revenue per booking date and airline. Late bookings update their original booking date."""

    name = "daily_airline_revenue"
    columns = {
        "booking_date": "date",
        "airline": "string",
        "nb_bookings": "bigint",
        "nb_priced": "bigint",
        "cents": "double",
    }
    key = ("booking_date", "airline")

    def __init__(
        self, warehouse: Warehouse, dim_flight: DataFrame, dim_currency: DataFrame
    ):
        super().__init__(warehouse)
        self._flights = dim_flight
        self._rates = dim_currency

    def updated(self, existing: DataFrame, bookings: DataFrame) -> DataFrame:
        increments = gold.aggregate_revenue_totals(
            gold.fact_booking(bookings, self._rates), self._flights
        )
        return _merge_totals(existing, increments, self.key)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.key, *money.revenue_metrics())


class AirportDemand(BookingView):
    """Booking counts per departure airport over seven-day sliding windows of booking dates."""

    name = "airport_demand"
    columns = {"airport_id": "string", "window_start": "date", "nb_bookings": "bigint"}
    key = ("airport_id", "window_start")
    nb_days = 7

    def updated(self, existing: DataFrame, bookings: DataFrame) -> DataFrame:
        window_starts = sequence(
            date_sub("booking_date", self.nb_days - 1), "booking_date"
        )
        increments = (
            bookings.dropna(subset=["airport_id", "booking_date"])
            .groupBy("airport_id", "booking_date")
            .agg(count("*").alias("nb_bookings"))
            .select(
                "airport_id",
                explode(window_starts).alias("window_start"),
                "nb_bookings",
            )
        )
        return _merge_totals(existing, increments, self.key)

    def read(self) -> DataFrame:
        window_end = date_add("window_start", self.nb_days).alias("window_end")
        return self.table.read().select(*self.key, window_end, "nb_bookings")


class BookingSessions(BookingView):
    """Booking sessions per passenger, in which consecutive bookings are at most two days apart.

    An upsert replaces all of a passenger's sessions, so no stale rows remain when a late booking
    merges sessions.
    """

    name = "booking_sessions"
    columns = {
        "passenger_id": "string",
        "first_date": "date",
        "last_date": "date",
        "nb_bookings": "bigint",
        "cents": "double",
    }
    key = ("passenger_id",)
    max_gap_days = 2

    def __init__(self, warehouse: Warehouse, dim_currency: DataFrame):
        super().__init__(warehouse)
        self._rates = dim_currency

    def updated(self, existing: DataFrame, bookings: DataFrame) -> DataFrame:
        # Pre-aggregate to limit skew: even the busiest passenger has only one row per day.
        daily_totals = (
            gold.fact_booking(bookings, self._rates)
            .dropna(subset=["passenger_id", "booking_date"])
            .groupBy("passenger_id", col("booking_date").alias("first_date"))
            .agg(count("*").alias("nb_bookings"), money.sum_cents().alias("cents"))
            .withColumn("last_date", col("first_date"))
        )
        affected_passengers = bookings.select("passenger_id").distinct()
        passenger_window = Window.partitionBy("passenger_id").orderBy("first_date")
        previous_end = F.max("last_date").over(
            passenger_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            existing.join(affected_passengers, "passenger_id", "left_semi")
            .unionByName(daily_totals)
            .withColumn(
                "after_gap", datediff("first_date", previous_end) > self.max_gap_days
            )
            .withColumn("session", count_if("after_gap").over(passenger_window))
            .groupBy("passenger_id", "session")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("nb_bookings").alias("nb_bookings"),
                F.sum("cents").alias("cents"),
            )
        )

    def read(self) -> DataFrame:
        sessions = self.table.read()
        return sessions.withColumn("revenue_eur", money.to_euros(col("cents"))).drop(
            "cents"
        )


def _merge_totals(
    existing: DataFrame, increments: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the updated totals for the keys present in `increments`."""
    totals = [
        F.sum(name).alias(name) for name in existing.columns if name not in key_columns
    ]
    return (
        existing.unionByName(
            increments.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(*totals, bool_or("is_new").alias("is_touched"))
        .filter("is_touched")
    )
