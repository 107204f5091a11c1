"""Approximate aggregations that use fixed-size sketches to avoid shuffling every booking.

Sketches are built on each input partition and merged, so the size of a group does not matter.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    unix_date,
)

from tarmac.functions.dates import year_month
from tarmac.functions.parsing import empty_to_null
from tarmac.plans.gold import join_flights

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_eur": 0.5, "p90_eur": 0.9, "p99_eur": 0.99}

# With this many counters, a frequency estimate is off by less than 0.03% of all rows.
FREQUENCY_COUNTERS = 10_000


def distinct_passengers(fact_booking: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Estimate the number of distinct passengers per airline and month."""
    approx_passengers = hll_sketch_estimate(hll_sketch_agg("passenger_id", HLL_BITS))
    return (
        join_flights(fact_booking, dim_flight, "airline")
        .groupBy("airline", trunc("booking_date", "month").alias("month"))
        .agg(
            count("*").alias("nb_bookings"),
            approx_passengers.alias("approx_passengers"),
        )
        .withColumn("month", year_month("month"))
    )


def build_daily_reach_sketches(fact_booking: DataFrame) -> DataFrame:
    """Compute the booking count and a passenger HLL sketch per airport and booking date."""
    return (
        fact_booking.dropna(subset=["airport_id", "passenger_id", "booking_date"])
        .groupBy("airport_id", "booking_date")
        .agg(
            count("*").alias("nb_bookings"),
            hll_sketch_agg("passenger_id", HLL_BITS).alias("passengers"),
        )
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Compute rolling seven-day bookings and approximate distinct passengers per airport."""
    window_7d = (
        Window.partitionBy("airport_id")
        .orderBy(unix_date("booking_date"))
        .rangeBetween(-6, 0)
    )
    approx_passengers = hll_sketch_estimate(hll_union_agg("passengers").over(window_7d))
    return daily_sketches.select(
        "airport_id",
        "booking_date",
        F.sum("nb_bookings").over(window_7d).alias("nb_bookings_7d"),
        approx_passengers.alias("approx_passengers_7d"),
    )


def fare_quantiles(fact_booking: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of euro fares per airline and seat class."""
    quantiles = percentile_approx(
        "amount_eur", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_flights(
            fact_booking.filter(col("amount_eur").isNotNull()), dim_flight, "airline"
        )
        .groupBy("airline", "seat_class")
        .agg(
            count("*").alias("nb_bookings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values of `columns` that occur in at least `min_share` of all rows, in one scan.

    The threshold is 10% below `min_share` so that estimation error does not cause false negatives.
    """
    threshold = 0.9 * min_share
    nb_candidates = lit(ceil(1 / threshold))
    nb_counters = lit(FREQUENCY_COUNTERS)
    top_k = df.agg(
        count("*").alias("nb_rows"),
        *(
            call_function(
                "approx_top_k", empty_to_null(col(name)), nb_candidates, nb_counters
            ).alias(name)
            for name in columns
        ),
    )
    return (
        top_k.unpivot("nb_rows", list(columns), "column_name", "candidates")
        .select(
            "column_name",
            "nb_rows",
            inline("candidates").alias("key_value", "approx_rows"),
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= threshold * col("nb_rows"))
        )
        .drop("nb_rows")
    )
