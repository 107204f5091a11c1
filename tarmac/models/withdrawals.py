"""Predict which active flights are likely to be withdrawn."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, floor, lit, log1p

from tarmac.functions.dates import minute_of_day
from tarmac.functions.text import normalize_for_matching
from tarmac.model import FLIGHTS, MID_MONTH
from tarmac.models.training import LinearModel, fit_and_predict
from tarmac.operators.calendar import Calendar
from tarmac.plans import conform, silver
from tarmac.sources.feed_source import FeedSource
from tarmac.sources.scratch import materialize


def withdrawal_risk(
    source: FeedSource, folder: str, cutoff: date = MID_MONTH
) -> DataFrame:
    """Score the withdrawal risk of each flight in the latest snapshot on or before `cutoff`.

    The model is trained on the flight table as of `cutoff`, with inactive flights as positive
    labels. `withdrawn` is the actual outcome: whether the flight is absent from the final snapshot.
    """
    calendar = source.calendar(FLIGHTS)
    flights = materialize(
        silver.build_silver_rows(source, FLIGHTS, calendar.between(last=cutoff))
    )
    train_df = flights.withColumn("label", ~col("is_active"))

    final_snapshot = conform.read_keyed_rows(
        source, FLIGHTS, Calendar(calendar.days[-1:])
    )
    still_listed = final_snapshot.select(
        "flight_id", lit(False).alias("label")
    ).distinct()
    test_df = (
        flights.filter("is_active")
        .join(still_listed, "flight_id", "left")
        .fillna(True, "label")
    )

    model = LinearModel(
        folder,
        # Control for exposure: a flight listed for longer has had more chances to be withdrawn.
        numbers={"days_listed": log1p(datediff(lit(cutoff), "insert_timestamp"))},
        categories={
            "airline": normalize_for_matching("airline"),
            "aircraft": col("aircraft_type"),
            "time_of_day": floor(minute_of_day("departure_time") / 120),
            "is_red_eye": ~col("departure_time").between("06:00:00", "21:59:59"),
        },
    )
    # All active flights share the same prediction horizon, so score them with the same listing age.
    test_df = test_df.withColumn("insert_timestamp", calendar.day_at(0))
    predictions = fit_and_predict(model, train_df, test_df, folder)
    return predictions.selectExpr(
        "flight_id", "label AS withdrawn", "prediction AS risk"
    )
