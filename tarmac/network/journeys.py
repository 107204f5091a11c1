"""Shortest paths between airports, by number of legs and by arrival time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
)

from tarmac.functions.dates import MINUTES_PER_DAY, from_epoch_minute
from tarmac.network.timetable import MIN_CONNECTION_MINUTES, build_timetable
from tarmac.operators.keys import skew_safe_join
from tarmac.operators.running import log_scale_bucket
from tarmac.operators.shortest_paths import find_min_costs
from tarmac.sources.scratch import materialize

FIRST_DEPARTURE = datetime(2025, 10, 1)

_AIRPORT_PAIR_KEY = ["from_airport_id", "to_airport_id"]


def fewest_legs(dim_flight: DataFrame) -> DataFrame:
    """Return the fewest legs per connected airport pair, and the minimum flying time for that count.

    Dates are ignored, so flights are first aggregated to the shortest duration per route.
    """
    routes = materialize(
        dim_flight.filter("is_active AND origin_airport_id != destination_airport_id")
        .dropna(subset=["flight_duration_min"])
        .groupBy(
            col("origin_airport_id").alias("origin"),
            col("destination_airport_id").alias("destination"),
        )
        .agg(F.min("flight_duration_min").alias("minutes"))
    )

    def build_cost(nb_legs: Column, flying_min: Column) -> Column:
        return struct(nb_legs.alias("nb_legs"), flying_min.alias("flying_min"))

    def extend_journeys(journeys: DataFrame) -> DataFrame:
        frontier = journeys.withColumnRenamed("to_airport_id", "origin")
        legs = skew_safe_join(frontier, routes, ["origin"], "inner")
        new_cost = build_cost(
            col("cost.nb_legs") + 1, col("cost.flying_min") + col("minutes")
        )
        return _build_journeys(legs, "from_airport_id", new_cost)

    direct_journeys = _build_journeys(
        routes, "origin", build_cost(lit(1), col("minutes"))
    )
    return find_min_costs(direct_journeys, _AIRPORT_PAIR_KEY, extend_journeys).select(
        *_AIRPORT_PAIR_KEY, "cost.*"
    )


def earliest_arrival(
    dim_flight: DataFrame,
    start: datetime = FIRST_DEPARTURE,
    min_wait: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Return the earliest arrival per connected airport pair, departing at or after `start`.

    Each non-dominated flight is optimal on its route for passengers who are ready to board within
    a certain interval. Intervals are bucketed into time slots, so the range join compares a journey
    only with the flights in its slot instead of every departure from the airport.
    """
    start_minute = (start - datetime(1970, 1, 1)) // timedelta(minutes=1)

    def to_slot(minute: Column) -> Column:
        days = (minute - start_minute) / MINUTES_PER_DAY
        return log_scale_bucket(days, per_doubling=8).cast("int")

    slots = sequence(to_slot(col("ready_from")), to_slot(col("departs")))
    candidates = materialize(
        _prune_dominated_flights(build_timetable(dim_flight), start_minute).withColumn(
            "slot", explode(slots)
        )
    )

    def extend_journeys(journeys: DataFrame) -> DataFrame:
        ready_at = col("cost") + min_wait
        frontier = journeys.withColumns(
            {"origin": col("to_airport_id"), "slot": to_slot(ready_at)}
        )
        is_optimal = ready_at.between(col("ready_from"), col("departs"))
        legs = skew_safe_join(
            frontier, candidates, ["origin", "slot"], "inner", where=is_optimal
        )
        return _build_journeys(legs, "from_airport_id", col("arrives"))

    direct_journeys = _build_journeys(
        candidates.filter("slot = 0"), "origin", col("arrives")
    )
    best_journeys = find_min_costs(direct_journeys, _AIRPORT_PAIR_KEY, extend_journeys)
    return best_journeys.select(
        *_AIRPORT_PAIR_KEY, from_epoch_minute("cost").alias("arrives_at")
    )


def _build_journeys(legs: DataFrame, start: str, cost: Column) -> DataFrame:
    """Build journeys from the `start` column to each leg's destination, excluding round trips."""
    journeys = legs.select(start, "destination", cost).toDF(*_AIRPORT_PAIR_KEY, "cost")
    return journeys.filter("from_airport_id != to_airport_id")


def _prune_dominated_flights(flights: DataFrame, start_minute: int) -> DataFrame:
    """Keep flights that arrive before every later flight on their route, one per route and minute.

    `ready_from` is the first minute after the previous retained flight departs.
    """
    route_window = Window.partitionBy("origin", "destination")
    later_departures = route_window.orderBy(desc("departs")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_departure = lead("departs").over(route_window.orderBy(desc("departs")))
    return (
        flights.filter(col("departs") >= start_minute)
        .filter("origin != destination")
        .groupBy("origin", "destination", "departs")
        .agg(F.min("arrives").alias("arrives"))
        .withColumn("rival", F.min("arrives").over(later_departures))
        .filter("rival IS NULL OR arrives < rival")
        .withColumn("ready_from", coalesce(previous_departure + 1, lit(start_minute)))
        .drop("rival")
    )
