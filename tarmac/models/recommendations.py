"""Destination recommendations based on the bookings of similar passengers.

Passengers are grouped by home airport, the one their flights use most. Destinations are ranked once
per home airport, which avoids both a passenger self-join and a passenger-destination cross join.
Each passenger joins to just enough top-ranked candidates to allow for excluding visited airports.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from tarmac.functions.aggregates import deterministic_max_by
from tarmac.model import ROUTE
from tarmac.models import TRAINING_END
from tarmac.models.training import report
from tarmac.operators.keys import skew_safe_join
from tarmac.plans.gold import join_flights
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import publish

# Sentinel `home` value for the global ranking. Airport IDs are never empty, so it cannot collide.
_GLOBAL_RANKING_KEY = ""
# Prior strength: a home airport's visits outweigh global popularity above roughly this count.
PRIOR_VISITS = 50

_VISIT_KEY = ["passenger_id", "airport"]


def recommend_destinations(
    fact_booking: DataFrame,
    dim_flight: DataFrame,
    folder: str,
    cutoff: date = TRAINING_END,
    nb_picks: int = 5,
) -> DataFrame:
    """Return each passenger's top destinations not booked by `cutoff` and save them to `folder`."""
    usage_df = materialize(_aggregate_airport_usage(fact_booking, dim_flight, cutoff))
    visited_df = usage_df.filter("was_visited").select(*_VISIT_KEY)
    passengers_df = materialize(
        usage_df.filter("nb_uses > 0")
        .groupBy("passenger_id")
        .agg(
            deterministic_max_by(col("airport"), col("nb_uses")).alias("home"),
            count_if("was_visited").alias("nb_visited"),
        )
    )
    rankings_df = materialize(
        _rank_destinations(visited_df.join(passengers_df, "passenger_id"))
    )

    recs_df = _recommend_unvisited_airports(
        passengers_df,
        array("home", lit(_GLOBAL_RANKING_KEY)),
        rankings_df,
        visited_df,
        nb_picks,
    )
    recs_df = publish(recs_df, f"{folder}/recommendations")

    first_visits_df = usage_df.filter("is_booked_later AND NOT was_visited")
    ground_truth_df = skew_safe_join(
        first_visits_df, rankings_df.select("airport"), ["airport"], "semi"
    )
    test_passengers_df = passengers_df.join(ground_truth_df, "passenger_id", "semi")
    baseline_df = _recommend_unvisited_airports(
        test_passengers_df,
        array(lit(_GLOBAL_RANKING_KEY)),
        rankings_df,
        visited_df,
        nb_picks,
    )
    report(_evaluate_recommendations(ground_truth_df, recs_df, baseline_df), folder)
    return recs_df.selectExpr(
        "passenger_id", "pick_rank", "airport AS destination_airport_id"
    )


def _aggregate_airport_usage(
    bookings_df: DataFrame, flights_df: DataFrame, cutoff: date
) -> DataFrame:
    """Count uses up to `cutoff` per passenger and airport, and flag past and later destinations."""
    is_history = col("booking_date") <= cutoff
    is_destination = col("end") == "destination_airport_id"
    return (
        join_flights(bookings_df, flights_df, *ROUTE, how="inner")
        .dropna(subset=["passenger_id", "booking_date", "destination_airport_id"])
        .unpivot(["passenger_id", "booking_date"], list(ROUTE), "end", "airport")
        .filter(col("airport").isNotNull())
        .groupBy(*_VISIT_KEY)
        .agg(
            count_if(is_history).alias("nb_uses"),
            bool_or(is_destination & is_history).alias("was_visited"),
            bool_or(is_destination & ~is_history).alias("is_booked_later"),
        )
    )


def _rank_destinations(visits_df: DataFrame) -> DataFrame:
    """Rank destinations (`place`) per home airport, and globally under `_GLOBAL_RANKING_KEY`.

    `score` is the number of visitors from the home airport plus a prior proportional to global
    popularity. The global ranking uses the prior alone, which is also a destination's score for a
    home airport that sent it no visitors.
    """
    home_counts_df = visits_df.groupBy("home", "airport").agg(
        count("*").alias("nb_peers")
    )
    total_visits = home_counts_df.agg(F.sum("nb_peers")).scalar()
    priors_df = (
        home_counts_df.groupBy("airport")
        .agg(F.sum("nb_peers").alias("nb_visitors"))
        .select(
            "airport", (PRIOR_VISITS * col("nb_visitors") / total_visits).alias("prior")
        )
    )
    global_df = priors_df.withColumns(
        {"home": lit(_GLOBAL_RANKING_KEY), "nb_peers": lit(0)}
    )
    rank_window = Window.partitionBy("home").orderBy(desc("score"), "airport")
    return (
        home_counts_df.join(priors_df, "airport")
        .unionByName(global_df)
        .select("home", "airport", (col("nb_peers") + col("prior")).alias("score"))
        .withColumn("place", row_number().over(rank_window))
    )


def _recommend_unvisited_airports(
    passengers_df: DataFrame,
    ranking_keys: Column,
    rankings_df: DataFrame,
    visited_df: DataFrame,
    nb_picks: int,
) -> DataFrame:
    """Return each passenger's top unvisited airports from the rankings for `ranking_keys`."""
    candidate_ranks = sequence(lit(1), (col("nb_visited") + nb_picks).cast("int"))
    lookup_keys_df = passengers_df.select(
        "passenger_id", "nb_visited", explode(ranking_keys).alias("home")
    ).withColumn("place", explode(candidate_ranks))
    candidates_df = skew_safe_join(
        lookup_keys_df, rankings_df, ["home", "place"], "inner"
    ).select(*_VISIT_KEY, "score")
    rank_window = Window.partitionBy("passenger_id").orderBy(desc("score"), "airport")
    return (
        candidates_df.join(visited_df, _VISIT_KEY, "left_anti")
        .groupBy(*_VISIT_KEY)
        .agg(F.max("score").alias("score"))
        .withColumn("pick_rank", row_number().over(rank_window))
        .filter(col("pick_rank") <= nb_picks)
    )


def _evaluate_recommendations(
    ground_truth_df: DataFrame, recs_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Count passengers who later booked a new destination, and the model and baseline hits."""
    for flag_col, predictions_df in (("is_pick", recs_df), ("is_popular", baseline_df)):
        flags_df = predictions_df.select(*_VISIT_KEY, lit(True).alias(flag_col))
        ground_truth_df = ground_truth_df.join(flags_df, _VISIT_KEY, "left")
    return (
        ground_truth_df.groupBy("passenger_id")
        .agg(
            bool_or("is_pick").alias("hit"), bool_or("is_popular").alias("baseline_hit")
        )
        .agg(
            count("*").alias("nb_passengers"),
            count_if("hit").alias("nb_hits"),
            count_if("baseline_hit").alias("nb_baseline_hits"),
        )
    )
