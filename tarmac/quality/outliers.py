"""Fare outlier detection by route and seat class, using the interquartile range (IQR)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tarmac.functions import money
from tarmac.model import ROUTE
from tarmac.operators import running
from tarmac.operators.keys import skew_safe_join
from tarmac.plans.gold import join_flights
from tarmac.sources.scratch import materialize

_PEER_GROUP_KEYS = [*ROUTE, "seat_class"]


def fare_outliers(
    fact_booking: DataFrame,
    dim_flight: DataFrame,
    min_peers: int = 20,
    fence: float = 3,
) -> DataFrame:
    """Find bookings priced more than `fence` IQRs below Q1 or above Q3 of their peer group.

    Peers share a route and seat class. Groups with fewer than `min_peers` bookings are too small
    for reliable quartiles and are skipped.
    """
    fares = materialize(
        join_flights(fact_booking, dim_flight, *ROUTE, how="inner")
        .dropna(subset=[*_PEER_GROUP_KEYS, "amount_eur"])
        .select(
            "booking_id", *_PEER_GROUP_KEYS, money.to_cents("amount_eur").alias("cents")
        )
    )
    cents = col("cents")
    q1 = col("q1")
    q3 = col("q3")
    margin = fence * (q3 - q1)
    outlier_side = when(cents < q1 - margin, "low").when(cents > q3 + margin, "high")
    return (
        skew_safe_join(
            fares,
            materialize(_compute_quartiles(fares, min_peers)),
            _PEER_GROUP_KEYS,
            "inner",
        )
        .filter(outlier_side.isNotNull())
        .select(
            "booking_id",
            money.to_euros(cents).alias("amount_eur"),
            money.to_euros(q1).alias("q1_eur"),
            money.to_euros(q3).alias("q3_eur"),
            outlier_side.alias("side"),
        )
    )


def _compute_quartiles(fares: DataFrame, min_peers: int) -> DataFrame:
    """Compute exact quartiles from each group's histogram.

    Avoids Spark's exact percentile functions, which hold an entire group in memory.
    """
    histogram = fares.groupBy(*_PEER_GROUP_KEYS, "cents").count()
    cumulative_counts = running.add_running_aggregates(
        histogram,
        _PEER_GROUP_KEYS,
        running.log_scale_bucket(col("cents"), per_doubling=4),
        ["cents"],
        {"position": running.total("count")},
        overall={"nb_peers": "position"},
    )

    def fare_quantile(fraction: float) -> Column:
        return F.min(when(col("position") >= col("nb_peers") * fraction, col("cents")))

    return (
        cumulative_counts.filter(col("nb_peers") >= min_peers)
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(fare_quantile(0.25).alias("q1"), fare_quantile(0.75).alias("q3"))
    )
