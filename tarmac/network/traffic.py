"""Airport ranking based on booked traffic between airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarmac.operators.pagerank import pagerank
from tarmac.sources.scratch import materialize


def airport_rank(fact_booking: DataFrame, dim_flight: DataFrame) -> DataFrame:
    """Return each airport's departing and arriving booking counts and booking-weighted PageRank."""
    flights = dim_flight.select(
        "flight_id",
        col("origin_airport_id").alias("source"),
        col("destination_airport_id").alias("target"),
    )
    routes = materialize(
        fact_booking.groupBy("flight_id")
        .count()
        .join(flights.filter("source != target"), "flight_id")
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    volumes = (
        routes.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .pivot("end", ["source", "target"])
        .sum("weight")
        .fillna(0)
    )
    return volumes.join(pagerank(routes), "node").select(
        col("node").alias("airport_id"),
        col("source").alias("nb_departing"),
        col("target").alias("nb_arriving"),
        "score",
    )
