"""Passenger value, demographic and cohort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, trunc

from tarmac.functions import dates, money
from tarmac.operators import running
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize


def passenger_value(fact_booking: DataFrame, dim_passenger: DataFrame) -> DataFrame:
    """Return each passenger's bookings, revenue, last booking date, and revenue rank and decile.

    Ranks come from a running count over distinct revenue values. This avoids sorting all passengers
    in one task and collapses the many zero-revenue passengers into a single row for ranking.
    """
    booking_totals = fact_booking.groupBy("passenger_id").agg(
        count("*").alias("nb_bookings"),
        money.sum_cents().alias("cents"),
        F.max("booking_date").alias("last_booking_date"),
    )
    passengers = materialize(
        dim_passenger.select("passenger_id")
        .join(booking_totals, "passenger_id", "left")
        .fillna(0, ["nb_bookings", "cents"])
    )
    cumulative_counts = running.add_running_aggregates(
        passengers.groupBy("cents").count(),
        [],
        running.log_scale_bucket(-col("cents"), per_doubling=64),
        [desc("cents")],
        {"nb_at_least": running.total("count")},
        overall={"nb_passengers": "nb_at_least"},
    ).withColumn("nb_higher", col("nb_at_least") - col("count"))
    return skew_safe_join(passengers, cumulative_counts, ["cents"]).select(
        "passenger_id",
        "nb_bookings",
        money.to_euros(col("cents")).alias("revenue_eur"),
        "last_booking_date",
        (col("nb_higher") + 1).alias("revenue_rank"),
        expr("CAST(1 + 10 * nb_higher DIV nb_passengers AS INT)").alias("decile"),
    )


def age_at_booking_revenue(
    fact_booking: DataFrame, dim_passenger: DataFrame
) -> DataFrame:
    """Aggregate revenue by age bracket on the booking date and by published age bracket."""
    passengers = dim_passenger.select("passenger_id", "birth_date", "age_bracket")
    booking_bracket = dates.age_bracket(col("booking_age"), unknown="unknown")
    return (
        fact_booking.groupBy("passenger_id", "booking_date")
        .agg(*money.additive_totals())
        .join(passengers, "passenger_id")
        .withColumn("booking_age", dates.completed_years("birth_date", "booking_date"))
        .groupBy(booking_bracket.alias("booking_bracket"), "age_bracket")
        .agg(
            F.sum("nb_bookings").alias("nb_bookings"),
            money.to_euros(F.sum("cents")).alias("revenue_eur"),
        )
    )


def signup_cohort_activity(
    fact_booking: DataFrame, dim_passenger: DataFrame
) -> DataFrame:
    """Aggregate active passengers and revenue by source system, signup month and booking month."""
    cohort_keys = ["source_system", "signup_month"]
    cohort_members = dim_passenger.filter(col("signup_date").isNotNull()).select(
        "passenger_id",
        "source_system",
        dates.year_month("signup_date").alias("signup_month"),
    )
    cohort_sizes = cohort_members.groupBy(*cohort_keys).agg(
        count("*").alias("cohort_size")
    )
    return (
        fact_booking.filter(col("booking_date").isNotNull())
        .groupBy("passenger_id", trunc("booking_date", "month").alias("month"))
        .agg(money.sum_cents().alias("cents"))
        .join(cohort_members, "passenger_id")
        .groupBy(*cohort_keys, "month")
        .agg(count("*").alias("nb_bookers"), F.sum("cents").alias("cents"))
        .join(cohort_sizes, cohort_keys)
        .select(
            *cohort_keys,
            dates.year_month("month").alias("booking_month"),
            "cohort_size",
            "nb_bookers",
            (col("nb_bookers") / col("cohort_size")).alias("active_share"),
            money.to_euros(col("cents")).alias("revenue_eur"),
        )
    )
