"""Revenue restatements: differences between end-of-day reported revenue and current figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from tarmac.functions import money
from tarmac.functions.aggregates import sum_where
from tarmac.model import FLIGHTS
from tarmac.operators import periods
from tarmac.operators.calendar import Calendar
from tarmac.operators.keys import skew_safe_join
from tarmac.plans import conform
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.scratch import materialize


def build_airline_periods(source: FeedSource) -> DataFrame:
    """Build the validity periods of each flight's airline, along with its final airline.

    A soft-deleted flight keeps its airline, so each period lasts until the next one begins.
    """
    calendar = source.calendar(FLIGHTS)
    snapshots = conform.read_keyed_rows(source, FLIGHTS, calendar)
    flight_window = Window.partitionBy("flight_id")
    return periods.build_partial_periods(
        snapshots, "flight_id", ["airline"], calendar
    ).withColumns(
        {
            "valid_to": lead("valid_from").over(flight_window.orderBy("valid_from")),
            "listed_on": F.min("valid_from").over(flight_window),
            "final_airline": max_by("airline", "valid_from").over(flight_window),
        }
    )


def revenue_restatements(
    fact_booking: DataFrame, airline_periods: DataFrame, report_calendar: Calendar
) -> DataFrame:
    """Return the rows of the revenue aggregate that changed after their booking date.

    Only day D's rows in the report published on day D matter, so daily reports are not recomputed.
    Each booking counts once for its final airline and, unless it arrived late, once for the airline
    as of its booking date.
    """
    bookings = fact_booking.filter(report_calendar.holds("booking_date"))
    booking_date = col("booking_date")
    # Bookings that predate their flight's first snapshot join its first period for `final_airline`.
    in_period = periods.valid_on(greatest(booking_date, "listed_on"))
    is_late = to_date("insert_timestamp") > booking_date
    reported_airline = when(col("listed_on") <= booking_date, col("airline"))
    attributions = array(
        struct(col("final_airline").alias("airline"), lit(True).alias("is_final")),
        struct(reported_airline.alias("airline"), lit(False).alias("is_final")),
    )
    attributed_bookings = skew_safe_join(
        bookings, materialize(airline_periods), ["flight_id"], where=in_period
    ).select(
        "booking_date", "amount_eur", is_late.alias("is_late"), inline(attributions)
    )

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        cents = sum_where(condition, money.to_cents("amount_eur"))
        return [
            count_if(condition).alias(f"{prefix}_bookings"),
            money.to_euros(cents).alias(f"{prefix}_revenue_eur"),
        ]

    final_flag = col("is_final")
    late_flag = col("is_late")
    return (
        attributed_bookings.groupBy("booking_date", "airline")
        .agg(
            *build_aggregates("reported", ~final_flag & ~late_flag),
            *build_aggregates("final", final_flag),
            count_if(final_flag & late_flag).alias("nb_late"),
        )
        .filter(
            "reported_bookings != final_bookings OR reported_revenue_eur != final_revenue_eur"
        )
    )
