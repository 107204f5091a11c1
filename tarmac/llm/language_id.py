"""Language identification: predict the language whose character model has the lowest cross-entropy.

One model always scores best, even for gibberish or an unknown language. A text is therefore
rejected if its bits per character exceed those of real texts in that language. The threshold is
calibrated on held-out labelled texts, with a wider tolerance for short texts.
"""

import math
from statistics import NormalDist
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    percentile,
    pmod,
    sha2,
    sort_array,
    sqrt,
    stddev,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tarmac.llm.kneser_ney import (
    StoredModels,
    compute_code_lengths,
    count_ngrams,
    fit_language_models,
)
from tarmac.llm.rows import column, map_texts, text_or_empty, expand_struct
from tarmac.operators.keys import skew_safe_join, union_all
from tarmac.session import run_in_parallel
from tarmac.sources.scratch import materialize

UNDETERMINED = "und"
CALIBRATION_FOLDS = 5
MIN_CALIBRATION_TEXTS = 10
# Above roughly this length, cross-entropy varies more with topic than with sampling noise.
CALIBRATION_REFERENCE_CHARS = 200
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, scored_chars long, rejected boolean"


class Calibration(NamedTuple):
    """A language's mean bits per character, and how far a long text may exceed that mean."""

    usual: float
    tolerance: float


class LanguageIdentifier(NamedTuple):
    models: StoredModels
    calibrations: dict[str, Calibration]


def train_identifier(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train on all rows that have a non-null `lang` and at least one letter in `text`.

    N-grams are not pruned, so each model is independent of the other languages. Models are stored
    until the application ends. Each language's rejection threshold targets `false_rejection_rate`.
    It is calibrated on a held-out fifth of the distinct texts, using models fitted on the rest; a
    language with fewer than `MIN_CALIBRATION_TEXTS` calibration texts rejects nothing. Duplicate
    rows count once per occurrence in training, but only once in calibration.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    labelled = (
        docs.select(
            make_valid_utf8(text_or_empty(text)).alias("text"),
            column(lang).cast("string").alias("lang"),
        )
        .where("lang IS NOT NULL")
        .withColumn("text_hash", xxhash64("text"))
        .withColumn("set_aside", pmod("text_hash", lit(CALIBRATION_FOLDS)) == 0)
    )
    counts = materialize(count_ngrams(labelled, ["lang", "set_aside"], order))
    models, calibration_models = run_in_parallel(
        docs.sparkSession,
        lambda df: fit_language_models(df, order),
        [counts, counts.where("NOT set_aside")],
    )
    calibration_identifier = LanguageIdentifier(calibration_models, {})
    holdout_predictions = identify_languages(
        labelled.where("set_aside"), calibration_identifier
    )
    return LanguageIdentifier(
        models, _calibrate(holdout_predictions, false_rejection_rate)
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy`, `scored_chars` and `rejected` to `docs`.

    `score` is the probability of `lang_pred` among the trained languages, and `cross_entropy` is
    its bits per character. Rejected texts still report their best language, and ties are broken by
    code point order. Texts that are null or have no letters get `und` with score 0 and are
    rejected. If no language was trained, all other texts also get `und` but are not rejected.
    Predictions depend only on the text.

    With multiple shards, `docs` is scanned once per shard and the predictions are joined back.
    """
    models, calibrations = identifier
    if len(models.shards) > 1:
        return _identify_by_shards(docs, identifier, text)
    (shard,) = models.shards
    shard_models = models.load(shard)
    order = models.order

    def predict_batch(texts: list[str]) -> list[tuple]:
        return _predict_languages(
            list(shard), calibrations, *compute_code_lengths(shard_models, order, texts)
        )

    return expand_struct(
        docs, map_texts(column(text), predict_batch, _PREDICTION_SCHEMA)
    )


def _identify_by_shards(
    docs: DataFrame, identifier: LanguageIdentifier, text: str
) -> DataFrame:
    models, calibrations = identifier
    shard_languages = [lang for shard in models.shards for lang in shard]
    languages = list(dict.fromkeys(shard_languages))
    offsets = [shard_languages.index(lang) for lang in languages]
    prediction_type = to_arrow_type(DataType.fromDDL(_PREDICTION_SCHEMA))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(shard_bits: pa.Array, lengths: pa.Array) -> pa.Array:
        bits = np.add.reduceat(
            shard_bits.flatten().to_numpy().reshape(-1, len(shard_languages)),
            offsets,
            axis=1,
        )
        return pa.array(
            _predict_languages(languages, calibrations, bits, lengths.to_numpy()),
            prediction_type,
        )

    join_key = f"digest_{uuid4().hex}"
    prediction_col = f"verdict_{uuid4().hex}"
    ordered_bits = flatten(sort_array(collect_list(struct("shard", "bits")))["bits"])
    predictions = (
        union_all(
            _score_shard(docs, text, models, shard_index)
            for shard_index in range(len(models.shards))
        )
        .groupBy("digest", "length")
        .agg(ordered_bits.alias("bits"))
        .select(
            col("digest").alias(join_key),
            predict_batch("bits", "length").alias(prediction_col),
        )
    )
    joined = skew_safe_join(
        docs.withColumn(join_key, _hash_text(text)), predictions, [join_key]
    )
    return expand_struct(joined, col(prediction_col)).drop(join_key, prediction_col)


def _score_shard(
    docs: DataFrame, text: str, models: StoredModels, shard_index: int
) -> DataFrame:
    """Compute the `digest`, `length` and `bits` of each distinct text for one `shard`.

    The result is materialized so that no task has to load two shards at once.
    """
    shard_models = models.load(models.shards[shard_index])
    order = models.order

    def score_batch(texts: list[str]) -> list[tuple]:
        bits, lengths = compute_code_lengths(shard_models, order, texts)
        return list(zip(bits.tolist(), lengths.tolist()))

    scores = map_texts(column(text), score_batch, "bits array<double>, length long")
    scored = docs.select(_hash_text(text).alias("digest"), scores.alias("measures"))
    deduplicated = scored.select("digest", "measures.*").dropDuplicates(["digest"])
    return materialize(deduplicated).withColumn("shard", lit(shard_index))


def _hash_text(text: str) -> Column:
    return unhex(sha2(text_or_empty(text), 256))


def _predict_languages(
    languages: list[str],
    calibrations: dict[str, Calibration],
    all_bits: np.ndarray,
    lengths: np.ndarray,
) -> list[tuple]:
    predictions = []
    for bits, length in zip(all_bits, lengths.tolist()):
        if not length or not languages:
            predictions.append((UNDETERMINED, 0.0, None, length, not length))
            continue
        best_index = bits.argmin()
        entropy = float(bits[best_index] / length)
        mean_entropy, tolerance = calibrations.get(languages[best_index], (0, math.inf))
        rejected = entropy > mean_entropy + tolerance * math.sqrt(
            1 + CALIBRATION_REFERENCE_CHARS / length
        )
        score = 1 / np.exp2(bits[best_index] - bits).sum()
        predictions.append((languages[best_index], score, entropy, length, rejected))
    return predictions


def _calibrate(
    holdout_predictions: DataFrame, false_rejection_rate: float
) -> dict[str, Calibration]:
    """Set each tolerance to the larger of the empirical and normal quantiles of excess entropy.

    The normal estimate guards against an empirical quantile that is too low on small samples.
    """
    score_cols = ["lang", "lang_pred", "cross_entropy", "scored_chars"]
    scored = materialize(
        holdout_predictions.select("text_hash", *score_cols).distinct()
    ).where("lang = lang_pred AND cross_entropy IS NOT NULL")
    mean_entropies = scored.groupBy("lang").agg(avg("cross_entropy").alias("usual"))
    length_factor = sqrt(1 + CALIBRATION_REFERENCE_CHARS / col("scored_chars"))
    excess = (col("cross_entropy") - col("usual")) / length_factor
    # Round up to hundredths of a bit to limit the distinct values the exact percentile must hold.
    empirical_quantile = percentile(ceil(excess * 100), 1 - false_rejection_rate) / 100
    normal_quantile = avg(excess) + NormalDist().inv_cdf(
        1 - false_rejection_rate
    ) * stddev(excess)
    thresholds = (
        skew_safe_join(scored, mean_entropies, ["lang"])
        .groupBy("lang", "usual")
        .agg(
            greatest(empirical_quantile, normal_quantile).alias("tolerance"),
            count("*").alias("texts"),
        )
        .where(col("texts") >= MIN_CALIBRATION_TEXTS)
    )
    return {
        row.lang: Calibration(row.usual, row.tolerance) for row in thresholds.collect()
    }
