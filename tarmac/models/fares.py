"""Fare prediction from a booking's flight, cabin and lead time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    floor,
    log,
    log1p,
    percentile_approx,
)

from tarmac.functions.text import normalize_for_matching
from tarmac.models import TRAINING_END
from tarmac.models.training import LinearModel, report
from tarmac.plans.gold import join_flights
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import publish


def build_log_fare_model(folder: str) -> LinearModel:
    """Build a log-fare model, since cabin, airline and lead time have multiplicative effects.

    The log transform also limits the influence of rare 100x outliers. Duration and lead time are
    used as both numeric and categorical features, so the model can fit nonlinear effects.
    """
    binned_features = {
        "duration": floor(6 * log1p("flight_duration_min")),
        "lead_time": floor(3 * log1p(F.abs(datediff("flight_date", "booking_date")))),
    }
    string_features = {
        name: normalize_for_matching(name)
        for name in ("airline", "seat_class", "booking_channel")
    }
    return LinearModel(
        folder, numbers=binned_features, categories=binned_features | string_features
    )


def price_bookings(
    fact_booking: DataFrame,
    dim_flight: DataFrame,
    folder: str,
    cutoff: date = TRAINING_END,
) -> DataFrame:
    """Train on bookings up to `cutoff` and return `predicted_eur` for each later booking."""
    paid_df = fact_booking.filter("amount_eur > 0").select(
        "booking_id",
        "flight_id",
        "booking_date",
        "seat_class",
        "booking_channel",
        "amount_eur",
    )
    sales_df = materialize(
        join_flights(
            paid_df,
            dim_flight,
            "airline",
            "flight_date",
            "flight_duration_min",
            how="inner",
        )
    )
    train_df = sales_df.filter(col("booking_date") <= cutoff)
    model = build_log_fare_model(folder)
    model.fit(train_df.withColumn("label", log("amount_eur")), "gaussian", penalty=1e-3)

    predictions_df = model.predict(sales_df.filter(col("booking_date") > cutoff))
    scored_df = predictions_df.select(
        "booking_id", "amount_eur", exp("prediction").alias("predicted_eur")
    )
    scored_df = publish(scored_df, f"{folder}/scores")

    median_fare = train_df.agg(_approx_median(col("amount_eur"))).scalar()
    metrics_df = scored_df.withColumn("baseline_eur", median_fare).agg(
        count("*").alias("nb_bookings"),
        _approx_median(_relative_error("predicted_eur")).alias("median_error"),
        _approx_median(_relative_error("baseline_eur")).alias("baseline_median_error"),
    )
    report(metrics_df, folder)
    return scored_df


def _relative_error(prediction_col: str) -> Column:
    return F.abs(col(prediction_col) / col("amount_eur") - 1)


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, accuracy=1000)
