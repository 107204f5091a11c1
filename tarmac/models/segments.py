"""K-means passenger segmentation by booking frequency, fare, cabin and channel."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, stddev_pop

from tarmac.model import ONLINE_CHANNELS, PREMIUM_CABINS
from tarmac.session import run_in_parallel
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import publish

FEATURES = ("log_bookings", "mean_log_fare", "premium_share", "online_share")

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
# Features with a smaller standard deviation are constant up to rounding error and are ignored.
_MIN_SCALE = 1e-12


def build_booking_features(fact_booking: DataFrame) -> DataFrame:
    """Compute the four `FEATURES` per passenger from bookings with a positive EUR amount."""

    def fraction_matching(col_name: str, values: tuple[str, ...]) -> Column:
        return count_if(col(col_name).isin(*values)) / count("*")

    return (
        fact_booking.filter("passenger_id IS NOT NULL AND amount_eur > 0")
        .groupBy("passenger_id")
        .agg(
            log(count("*")).alias("log_bookings"),
            avg(log("amount_eur")).alias("mean_log_fare"),
            fraction_matching("seat_class", PREMIUM_CABINS).alias("premium_share"),
            fraction_matching("booking_channel", ONLINE_CHANNELS).alias("online_share"),
        )
    )


def segment_passengers(
    fact_booking: DataFrame, folder: str, nb_segments: int = 5
) -> DataFrame:
    """Return each passenger's features and `segment`.

    Segment means and feature scales are saved to `folder`.
    """
    features_df = materialize(build_booking_features(fact_booking))
    scales = (
        features_df.agg(*(stddev_pop(name).alias(name) for name in FEATURES))
        .first()
        .asDict()
    )
    scaled_features = [
        col(name) / scale for name, scale in scales.items() if (scale or 0) > _MIN_SCALE
    ]
    if scaled_features:
        vectors_df = features_df.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        segments_df = (
            _fit_best_kmeans(vectors_df, nb_segments)
            .transform(vectors_df)
            .drop("features")
        )
    else:
        segments_df = features_df.withColumn("segment", lit(0))

    profiles_df = segments_df.groupBy("segment").agg(
        count("*").alias("nb_passengers"),
        *(avg(name).alias(name) for name in FEATURES),
        *(
            lit(scale).cast("double").alias(f"{name}_scale")
            for name, scale in scales.items()
        ),
    )
    publish(profiles_df, f"{folder}/segments")
    return segments_df


def _fit_best_kmeans(vectors_df: DataFrame, nb_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=nb_segments, seed=seed, maxIter=40, tol=5e-3, predictionCol="segment"
        )
        return estimator.fit(vectors_df)

    models = run_in_parallel(vectors_df.sparkSession, fit, SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost)
