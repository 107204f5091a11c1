"""Week-ahead forecasts of daily bookings per airline, using trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from tarmac.functions.aggregates import sum_where
from tarmac.models import TRAINING_END
from tarmac.models.training import report
from tarmac.plans.gold import join_flights
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import publish

# Window length in weeks. The trend compares the latest window with the previous one.
TREND_WEEKS = 4
# Prior strength: an airline's trend and seasonality outweigh the market's above roughly this count.
PRIOR_BOOKINGS = 2000
# Cap on the weekly growth or decline factor, for airlines entering or leaving the market.
MAX_WEEKLY_CHANGE = 1.5


def forecast_demand(
    fact_booking: DataFrame,
    dim_flight: DataFrame,
    folder: str,
    cutoff: date = TRAINING_END,
) -> DataFrame:
    """Return `forecast` and actual `nb_bookings` per airline for the seven days after `cutoff`."""
    daily_df = materialize(
        join_flights(fact_booking, dim_flight, "airline", how="inner")
        .dropna(subset=["airline", "booking_date"])
        .groupBy("airline", datediff("booking_date", lit(cutoff)).alias("days_ahead"))
        .agg(count("*").alias("nb_bookings"))
    )
    forecasts_df = publish(
        _forecast_next_week(daily_df.filter("days_ahead <= 0"))
        .join(daily_df, ["airline", "days_ahead"], "left")
        .fillna(0, "nb_bookings")
        .withColumn("booking_date", date_add(lit(cutoff), "days_ahead")),
        f"{folder}/forecasts",
    )

    def sum_absolute_errors(prediction_col: str) -> Column:
        return F.sum(F.abs(col(prediction_col) - col("nb_bookings"))).alias(
            f"{prediction_col}_error"
        )

    report(
        forecasts_df.agg(
            sum_absolute_errors("forecast"), sum_absolute_errors("baseline")
        ),
        folder,
    )
    return forecasts_df.select("airline", "booking_date", "nb_bookings", "forecast")


def _forecast_next_week(history_df: DataFrame) -> DataFrame:
    """Compute `forecast` and a trailing-mean `baseline` per airline for `days_ahead` 1 to 7."""
    days_ago = -col("days_ahead")
    window_days = 7 * TREND_WEEKS

    def sum_bookings(condition: Column) -> Column:
        return sum_where(condition & (days_ago < 2 * window_days), col("nb_bookings"))

    # Index weekdays from the day after the cutoff, so their shares capture within-week growth.
    weekday = pmod(col("days_ahead") - 1, 7)
    totals = struct(
        sum_bookings(days_ago < window_days).alias("recent"),
        sum_bookings(days_ago >= window_days).alias("earlier"),
        array(*(sum_bookings(weekday == day_index) for day_index in range(7))).alias(
            "by_weekday"
        ),
    )
    airline, market = col("own"), col("market")

    def smooth_ratio(
        numerator: Column, denominator: Column, market_ratio: Column
    ) -> Column:
        return (numerator + PRIOR_BOOKINGS * market_ratio) / (
            denominator + PRIOR_BOOKINGS
        )

    market_growth = (market["recent"] + 1) / (market["earlier"] + 1)
    growth = F.pow(
        smooth_ratio(airline["recent"], airline["earlier"], market_growth),
        1 / TREND_WEEKS,
    )
    growth = least(greatest(growth, lit(1 / MAX_WEEKLY_CHANGE)), lit(MAX_WEEKLY_CHANGE))
    next_week_total = airline["recent"] / sum(
        F.pow("growth", -week - 1) for week in range(TREND_WEEKS)
    )

    day_index = col("days_ahead") - 1
    market_day_share = (market["by_weekday"][day_index] + 1) / (
        market["recent"] + market["earlier"] + 7
    )
    day_share = smooth_ratio(
        airline["by_weekday"][day_index],
        airline["recent"] + airline["earlier"],
        market_day_share,
    )
    return (
        history_df.groupBy("airline")
        .agg(totals.alias("own"))
        .withColumn("market", history_df.agg(totals).scalar())
        .withColumn("growth", growth)
        .withColumn("days_ahead", explode(sequence(lit(1), lit(7))))
        .select(
            "airline",
            "days_ahead",
            (next_week_total * day_share).alias("forecast"),
            (airline["recent"] / window_days).alias("baseline"),
        )
    )
