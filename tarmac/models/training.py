"""Shared feature encoding, training, persistence and evaluation for the supervised models."""

import logging
from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, floor, lit, try_divide

from tarmac.operators import running
from tarmac.sources.literals import create_literal_df
from tarmac.sources.scratch import materialize
from tarmac.sources.tables import publish

logger = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 512


class LinearModel:
    """A generalized linear model over named feature expressions, saved in `folder`.

    Categorical features are hashed, so no vocabulary is collected or stored and unseen values need
    no special handling. Null numeric features are imputed with 0.
    """

    def __init__(
        self,
        folder: str,
        numbers: Mapping[str, Column],
        categories: Mapping[str, Column] | None = None,
    ):
        self._path = f"{folder}/model"
        self._numbers = {
            f"number_{name}": coalesce(value.cast("double"), lit(0.0))
            for name, value in numbers.items()
        }
        self._categories = {
            f"category_{name}": coalesce(value.cast("string"), lit(""))
            for name, value in (categories or {}).items()
        }
        self._features = self._numbers | self._categories

    def fit(self, train_df: DataFrame, family: str, penalty: float) -> None:
        """Fit the model to the `label` column of `train_df` and save it.

        Rows with identical features are pre-aggregated into a weight and a mean label. This gives
        the same fit while the solver iterates over a small table. A dummy row with negligible
        weight keeps the fit defined when the input is empty or all labels are equal.
        """
        dummy_df = create_literal_df(
            train_df.sparkSession, ["label", "weight"], [(0.5, 1e-3)]
        )
        aggregated_df = materialize(
            train_df.withColumns(
                {"label": col("label").cast("double"), "weight": lit(1.0)}
            )
            .unionByName(dummy_df, allowMissingColumns=True)
            .withColumns(self._features)
            .groupBy(*self._features)
            .agg(avg("label").alias("label"), F.sum("weight").alias("weight"))
        )
        estimator = GeneralizedLinearRegression(
            family=family, regParam=penalty, weightCol="weight", tol=1e-3, maxIter=10
        )
        estimator.fit(self._vectors(aggregated_df)).save(self._path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add its `prediction` column to `df`."""
        model = GeneralizedLinearRegressionModel.load(self._path)
        predictions_df = model.transform(self._vectors(df.withColumns(self._features)))
        return predictions_df.select(*df.columns, "prediction")

    def _vectors(self, df: DataFrame) -> DataFrame:
        input_cols = list(self._numbers)
        if self._categories:
            input_cols.append("hashed")
            df = FeatureHasher(
                numFeatures=NUM_HASHED_FEATURES,
                inputCols=list(self._categories),
                outputCol="hashed",
            ).transform(df)
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)


def fit_and_predict(
    model: LinearModel, train_df: DataFrame, test_df: DataFrame, folder: str
) -> DataFrame:
    """Fit a logistic `model` on `train_df`, then save and return probabilities for `test_df`.

    The `label` column of `test_df` is used only to report the AUC.
    """
    model.fit(train_df, "binomial", penalty=0.01)
    scored_df = publish(model.predict(test_df), f"{folder}/scores")
    report(compute_auc(scored_df), folder)
    return scored_df


def compute_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (`auc`) of `prediction` against the boolean `label`.

    This is the probability that a positive scores higher than a negative, counting ties as half.
    """
    label = col("label")
    score_counts_df = scored_df.groupBy(col("prediction").alias("score")).agg(
        count_if(label).alias("nb_true"), count_if(~label).alias("nb_false")
    )
    score_bucket = floor(col("score") * 4096)
    cumulative_df = running.add_running_aggregates(
        score_counts_df,
        [],
        score_bucket,
        ["score"],
        {"up_to": running.total("nb_false")},
    )
    u_statistic = F.sum(col("nb_true") * (col("up_to") - col("nb_false") / 2))
    nb_positives = F.sum("nb_true")
    nb_negatives = F.sum("nb_false")
    return cumulative_df.agg(
        nb_positives.alias("nb_true"),
        nb_negatives.alias("nb_false"),
        try_divide(u_statistic, nb_positives.cast("double") * nb_negatives).alias(
            "auc"
        ),
    )


def report(metrics_df: DataFrame, folder: str) -> None:
    """Save a single row of holdout metrics alongside the model, and log it."""
    saved_df = publish(metrics_df, f"{folder}/metrics")
    logger.info("held-out metrics in %s: %s", folder, saved_df.first().asDict())
