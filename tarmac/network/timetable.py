"""Flight connections and overlapping bookings.

Both are logically range joins, which would be quadratic on hot keys such as a hub airport or a
group booking desk. A sweep line with running counts per minute avoids generating any pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from tarmac.functions.aggregates import sum_where
from tarmac.functions.dates import MINUTES_PER_DAY, epoch_minute
from tarmac.operators.keys import skew_safe_join
from tarmac.plans.gold import join_flights
from tarmac.sources.scratch import materialize

# Minimum time needed to change planes, and maximum layover that still counts as a connection.
MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 360

# Sort order of events within the same minute, which makes both layover bounds inclusive.
_COMES_ON_OFFER, _ARRIVAL, _GOES_OFF_OFFER = range(3)


def get_scheduled_flights(dim_flight: DataFrame) -> DataFrame:
    """Return active flights with known `departs` and `arrives` (epoch minutes, time zones ignored)."""
    departs = epoch_minute("flight_date", "departure_time")
    return (
        dim_flight.filter("is_active")
        .dropna(subset=["flight_date", "flight_duration_min"])
        .select(
            "flight_id",
            col("origin_airport_id").alias("origin"),
            col("destination_airport_id").alias("destination"),
            departs.alias("departs"),
            (departs + col("flight_duration_min")).alias("arrives"),
        )
    )


def build_timetable(dim_flight: DataFrame) -> DataFrame:
    """Return the rows of `get_scheduled_flights` with a non-null origin and destination."""
    return get_scheduled_flights(dim_flight).dropna(subset=["origin", "destination"])


def flight_connections(
    dim_flight: DataFrame,
    min_wait: int = MIN_CONNECTION_MINUTES,
    max_wait: int = MAX_CONNECTION_MINUTES,
) -> DataFrame:
    """Count each flight's onward connections and destinations, and find its earliest connection.

    Flights directly back to the origin do not count as connections.
    """
    flights = build_timetable(dim_flight)
    arrivals = _sweep_connections(
        _build_event_timeline(flights, min_wait, max_wait)
    ).select(
        col("other").alias("origin"),
        col("airport").alias("destination"),
        col("minute").alias("arrives"),
        "nb_connections",
        "nb_destinations",
        col("quickest.flight_id").alias("next_flight_id"),
        (col("quickest.minute") + min_wait - col("minute")).alias("wait_min"),
    )
    return skew_safe_join(
        flights, arrivals, ["origin", "destination", "arrives"]
    ).select(
        "flight_id", "nb_connections", "nb_destinations", "next_flight_id", "wait_min"
    )


def overlapping_bookings(fact_booking: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Find bookings that put a passenger on the same flight twice or on overlapping flights.

    A trip overlaps the trips that start before it ends, minus those that have ended by its start.
    A passenger's timeline has at most one row per minute, regardless of the number of bookings.
    """
    flights = materialize(get_scheduled_flights(dim_flight).filter("arrives > departs"))
    bookings = fact_booking.select("booking_id", "passenger_id", "flight_id").dropna()
    trips = materialize(
        join_flights(bookings, flights, "departs", "arrives", how="inner")
    )
    booking_counts = materialize(
        trips.groupBy("passenger_id", "flight_id", "departs", "arrives").count()
    )

    running_window = Window.partitionBy("passenger_id").orderBy("minute")
    is_start = col("end") == "departs"
    count = col("count")
    timeline = materialize(
        booking_counts.unpivot(
            ["passenger_id", "count"], ["departs", "arrives"], "end", "minute"
        )
        .groupBy("passenger_id", "minute")
        .agg(
            sum_where(is_start, count).alias("started"),
            sum_where(~is_start, count).alias("ended"),
        )
        .select(
            "passenger_id",
            "minute",
            (F.sum("started").over(running_window) - col("started")).alias(
                "started_before"
            ),
            F.sum("ended").over(running_window).alias("ended_by"),
        )
    )
    for time_col, total_col in (("arrives", "started_before"), ("departs", "ended_by")):
        totals = timeline.select(
            "passenger_id", col("minute").alias(time_col), total_col
        )
        booking_counts = skew_safe_join(
            booking_counts, totals, ["passenger_id", time_col], "inner"
        )
    overlaps = booking_counts.selectExpr(
        "passenger_id",
        "flight_id",
        "started_before - ended_by - 1 AS nb_clashes",
        "count - 1 AS nb_same_flight",
    ).filter("nb_clashes > 0")
    return skew_safe_join(
        trips.select(*bookings.columns),
        overlaps,
        ["passenger_id", "flight_id"],
        "inner",
    )


def _build_event_timeline(
    flights: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Build sweep events per `airport` and arrival `day`; `other` is the flight's other airport.

    A departure is available to arrivals from `max_wait` to `min_wait` minutes before it leaves.
    Flights are grouped by route and minute, which bounds the events per day regardless of traffic.
    """

    def to_epoch_day(minute: Column) -> Column:
        return floor(minute / MINUTES_PER_DAY)

    def build_event(kind: int, minute: Column, delta: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), minute.alias("minute"), delta.alias("change")
        )

    opens_at = col("departs") - max_wait
    closes_at = col("departs") - min_wait
    nb_flights = col("nb_flights")
    availability_events = array(
        build_event(_COMES_ON_OFFER, opens_at, nb_flights),
        build_event(_GOES_OFF_OFFER, closes_at, -nb_flights),
    )
    departures = (
        flights.withColumnsRenamed({"origin": "airport", "destination": "other"})
        .groupBy("airport", "other", "departs")
        .agg(F.count("*").alias("nb_flights"), F.min("flight_id").alias("flight_id"))
        .withColumn(
            "day", explode(sequence(to_epoch_day(opens_at), to_epoch_day(closes_at)))
        )
        .select("airport", "day", "other", "flight_id", inline(availability_events))
    )
    arrivals = flights.select(
        col("destination").alias("airport"),
        to_epoch_day(col("arrives")).alias("day"),
        col("origin").alias("other"),
        lit(_ARRIVAL).alias("kind"),
        col("arrives").alias("minute"),
        lit(0).alias("change"),
    ).distinct()
    return departures.unionByName(arrivals, allowMissingColumns=True)


def _sweep_connections(timeline: DataFrame) -> DataFrame:
    """Return each arrival in `timeline` with its available connections, excluding return flights."""
    sort_cols = ["minute", "kind", "flight_id"]
    running_window = Window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    airport_window = running_window.partitionBy("airport", "day")
    route_window = running_window.partitionBy("airport", "day", "other")
    lookahead_window = (
        Window.partitionBy("airport", "day")
        .orderBy(*map(desc, sort_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_next_departure(departure: Column) -> Column:
        return last(when(col("kind") == _GOES_OFF_OFFER, departure), True).over(
            lookahead_window
        )

    def to_indicator(count: Column) -> Column:
        return (count > 0).cast("int")

    nb_route_flights = col("route_offer")
    next_departure = col("following")
    open_routes_delta = to_indicator(nb_route_flights) - to_indicator(
        nb_route_flights - col("change")
    )
    # If the next departure returns to the origin, use the first later one to another destination.
    next_on_other_route = when(next_departure["other"] != col("other"), next_departure)
    return (
        timeline.repartition("airport", "day")
        .withColumn("route_offer", F.sum("change").over(route_window))
        .withColumns(
            {
                "nb_connections": F.sum("change").over(airport_window)
                - nb_route_flights,
                "nb_destinations": F.sum(open_routes_delta).over(airport_window)
                - to_indicator(nb_route_flights),
            }
        )
        .withColumn(
            "following", get_next_departure(struct("minute", "flight_id", "other"))
        )
        .withColumn(
            "quickest",
            coalesce(next_on_other_route, get_next_departure(next_on_other_route)),
        )
        .withColumn("quickest", when(col("nb_connections") > 0, col("quickest")))
        .filter(col("kind") == _ARRIVAL)
    )
