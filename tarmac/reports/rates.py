"""Currency conversion using the exchange rate as of the booking date instead of the fixed rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    struct,
    when,
)

from tarmac.functions import money
from tarmac.operators.keys import skew_safe_join


def get_valid_rates(daily_rates: DataFrame) -> DataFrame:
    """Return the latest published positive, finite rate per currency and `rate_date`.

    Ties are broken by taking the highest rate.
    """
    rate = col("rate_to_eur")
    return (
        daily_rates.filter((rate > 0) & money.is_finite(rate))
        .groupBy("currency", "rate_date")
        .agg(F.max(struct("published_at", rate))["rate_to_eur"].alias("rate_to_eur"))
    )


def dated_rate_conversion(fact_booking: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Convert each booking at its as-of rate and compute the difference from the fixed-rate amount.

    The as-of rate is the latest one dated on or before the booking date. Rates are forward-filled
    by day, which turns the as-of join into an equi-join with at most one match per booking.
    Bookings after a currency's last rate date use the rate from that date.
    """
    rates = get_valid_rates(daily_rates)
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_intervals = rates.withColumn(
        "until", coalesce(date_sub(next_date, 1), "rate_date")
    )
    filled_rates = rate_intervals.withColumn(
        "day", explode(sequence("rate_date", "until"))
    )
    last_rate_dates = rates.groupBy("currency").agg(
        F.max("rate_date").alias("last_rate_date")
    )

    booking_date = col("booking_date")
    bookings = skew_safe_join(fact_booking, last_rate_dates, ["currency"]).withColumn(
        "day", when(booking_date.isNotNull(), least(booking_date, "last_rate_date"))
    )
    difference = money.to_euros(
        money.to_cents("dated_amount_eur") - money.to_cents("amount_eur")
    )
    return (
        skew_safe_join(bookings, filled_rates, ["currency", "day"])
        .withColumn(
            "dated_amount_eur", money.convert(col("amount"), col("rate_to_eur"))
        )
        .withColumn("difference_eur", difference)
        .select(
            "booking_id",
            "rate_date",
            "rate_to_eur",
            "dated_amount_eur",
            "difference_eur",
        )
    )
