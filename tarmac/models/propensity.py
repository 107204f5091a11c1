"""Propensity model for a passenger booking a business or first-class seat in the next week."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, datediff, lit, log1p

from tarmac.functions.aggregates import sum_where
from tarmac.model import PREMIUM_CABINS
from tarmac.models import TRAINING_END
from tarmac.models.training import LinearModel, fit_and_predict
from tarmac.sources.scratch import materialize

RECENT_WEEKS = 4


def premium_propensity(
    fact_booking: DataFrame, folder: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Score each passenger with bookings up to `cutoff`, and include the next week's outcome.

    Training features and labels are shifted back one week, so they use no data after `cutoff`.
    """
    # Week 0 ends on the cutoff, and week 1 is the prediction window.
    week = ceil(datediff("booking_date", lit(cutoff)) / 7)
    weekly_df = materialize(
        fact_booking.dropna(subset=["passenger_id", "booking_date"])
        .groupBy("passenger_id", week.alias("week"))
        .agg(
            count("*").alias("bookings"),
            count_if(col("seat_class").isin(*PREMIUM_CABINS)).alias("premium"),
        )
    )
    count_cols = ("nb_history", "nb_premium", "nb_recent", "nb_recent_premium")
    premium_share = col("nb_premium") / (col("nb_history") + 1)
    features = {name: log1p(name) for name in count_cols} | {
        "premium_share": premium_share
    }
    scored_df = fit_and_predict(
        LinearModel(folder, features),
        _build_labeled_features(weekly_df, -1),
        _build_labeled_features(weekly_df, 0),
        folder,
    )
    return scored_df.selectExpr(
        "passenger_id", "nb_history", "label AS booked_premium", "prediction AS score"
    )


def _build_labeled_features(weekly_df: DataFrame, as_of_week: int) -> DataFrame:
    """Aggregate each passenger's bookings up to `as_of_week`, with a label from the next week."""
    weeks_ago = as_of_week - col("week")
    is_past = weeks_ago >= 0
    is_recent = weeks_ago.between(0, RECENT_WEEKS - 1)
    bookings = col("bookings")
    premium = col("premium")
    return (
        weekly_df.groupBy("passenger_id")
        .agg(
            sum_where(is_past, bookings).alias("nb_history"),
            sum_where(is_past, premium).alias("nb_premium"),
            sum_where(is_recent, bookings).alias("nb_recent"),
            sum_where(is_recent, premium).alias("nb_recent_premium"),
            (sum_where(weeks_ago == -1, premium) > 0).alias("label"),
        )
        .filter("nb_history > 0")
    )
