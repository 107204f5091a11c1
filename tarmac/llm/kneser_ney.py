"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), one per language.

Spark counts the n-grams of all texts and derives the continuation counts and discounts. A fitted
model consists of two sorted hash arrays: the discounted probability of each n-gram, and the backoff
weight of each context.

All n-grams are stored without pruning, in a table that is loaded one shard at a time. A character's
probability depends only on the unigrams and the n-grams with the same penultimate character. A
model can therefore be sharded by that character, and a text's per-shard code lengths sum to its
code length under the full model.

Text is normalized to lowercase letters and marks; each run of other characters becomes one space.
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    isnull,
    left,
    length,
    lit,
    substring,
    when,
)

from tarmac.llm.rows import release_memory
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

# Characters processed at a time. Longer texts are split into chunks that are scored separately.
CHUNK_CHARS = 1 << 20
# Number of n-grams held in memory at a time, at up to 24 bytes each. Does not affect results.
SHARD_NGRAMS = 1_000_000
# N-grams are bucketed by their penultimate code point modulo this. A bucket never spans shards.
_NUM_BUCKETS = 1024
# Costs are rounded to multiples of this, so sums are exact in any order and ties are preserved.
_BIT_QUANTIZATION_STEP = 2.0**-24
_SPACE_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashArray(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, keys).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """The part of a language's model that scores the n-grams in `buckets`."""

    discounted: HashArray
    backoff: HashArray
    buckets: range


class StoredModels(NamedTuple):
    """The n-gram table for all languages. Each shard maps its languages, in order, to buckets."""

    order: int
    entries: DataFrame
    shards: list[dict[str, range]]

    def load(self, shard: dict[str, range]) -> list[CharacterModel]:
        """Load a model for each language in `shard`, which must be one of `shards`."""
        shard_df = self.entries.filter(col("lang").isin(list(shard)))
        for lang, buckets in shard.items():
            if len(buckets) < _NUM_BUCKETS:
                in_shard = isnull("bucket") | col("bucket").between(
                    buckets[0], buckets[-1]
                )
                shard_df = shard_df.filter((col("lang") != lang) | in_shard)
        entries = shard_df.drop("bucket").toArrow()
        return [
            _build_character_model(
                entries.filter(pc.field("lang") == lang), self.order, buckets
            )
            for lang, buckets in shard.items()
        ]


def count_ngrams(texts: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Count the `frequency` of each `gram` of `order` characters in `text`, grouped by `keys`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            for group in (
                indexed.group_by(keys).aggregate([("row", "list")]).to_pylist()
            ):
                group_texts = (
                    batch["text"][row].as_py() for row in group.pop("row_list")
                )
                for _, chunks in _iter_chunk_batches(group_texts):
                    ngrams, ngram_indices, _ = _extract_ngrams(chunks, order)
                    yield pa.record_batch(
                        {
                            key: pa.repeat(value, len(ngrams))
                            for key, value in group.items()
                        }
                        | {"gram": ngrams.view(f"U{order}").ravel()}
                        | {"frequency": np.bincount(ngram_indices)}
                    )
        release_memory()

    schema_df = texts.select(
        *keys, lit("").alias("gram"), lit(0).cast("long").alias("frequency")
    )
    return (
        texts.select(*keys, "text")
        .mapInArrow(count_partition, schema_df.schema)
        .groupBy(*keys, "gram")
        .agg(F.sum("frequency").alias("frequency"))
    )


def fit_language_models(counts: DataFrame, order: int) -> StoredModels:
    """Fit one model per `lang` in `counts`, without pruning any n-grams."""
    highest_order = counts.groupBy("lang", "gram").agg(
        F.sum("frequency").alias("frequency")
    )
    suffixes = array(*(substring("gram", start, order) for start in range(1, order)))
    # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    lower_order = (
        counts.select("lang", explode(suffixes).alias("suffix"), "frequency")
        .groupBy("lang", substring("suffix", 2, order).alias("gram"))
        .agg(
            F.sum("frequency").alias("frequency"),
            count_distinct("suffix").alias("count"),
        )
    )
    context_window = Window.partitionBy("lang", left("gram", length("gram") - 1))
    ngrams = materialize(
        highest_order.withColumn("count", col("frequency"))
        .unionByName(lower_order)
        .withColumns(
            {
                "length": length("gram"),
                "context_count": F.sum("count").over(context_window),
            }
        )
    )
    n1, n2 = (count_if(col("count") == count) + 1 for count in (1, 2))
    discounts = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    bucket = when(col("length") > 1, F.ascii(substring("gram", -2, 1)) % _NUM_BUCKETS)
    entries = materialize(
        skew_safe_join(ngrams, discounts, ["lang", "length"])
        .withColumn("bucket", bucket)
        .selectExpr(
            "lang",
            "bucket",
            "gram",
            "(count - discount) / context_count AS probability",
        )
        .sortWithinPartitions("lang", "bucket")
    )
    return StoredModels(order, entries, _assign_shards(entries))


def compute_code_lengths(
    models: Sequence[CharacterModel], order: int, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under each model, and its scored character count."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for text_indices, chunks in _iter_chunk_batches(texts):
        ngrams, ngram_indices, sizes = _extract_ngrams(chunks, order)
        suffixes = [ngrams[:, start:] for start in reversed(range(order))]
        # Sorting and deduplicating the hashes makes lookups much faster.
        hashes_by_order = [
            [
                np.unique(_hash_rows(part), return_inverse=True)
                for part in (suffix, suffix[:, :-1])
            ]
            for suffix in suffixes
        ]
        buckets = ngrams[:, -2] % _NUM_BUCKETS
        np.add.at(lengths, text_indices, sizes)
        for model, model_bits in zip(models, bits.T):
            probability = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
            for (hashes, hash_indices), (contexts, context_indices) in hashes_by_order:
                probability *= model.backoff.get(contexts, 1)[context_indices]
                probability += model.discounted.get(hashes, 0)[hash_indices]
            in_shard = (buckets >= model.buckets.start) & (buckets < model.buckets.stop)
            costs = (
                np.rint(-np.log2(probability) / _BIT_QUANTIZATION_STEP)
                * _BIT_QUANTIZATION_STEP
                * in_shard
            )[ngram_indices]
            np.add.at(
                model_bits, text_indices, np.add.reduceat(costs, sizes.cumsum() - sizes)
            )
    return bits, lengths


def _assign_shards(entries: DataFrame) -> list[dict[str, range]]:
    """Pack each language's buckets, in order, into shards of `SHARD_NGRAMS` excluding unigrams."""
    bucket_sizes = (
        entries.filter("bucket IS NOT NULL").groupBy("lang", "bucket").count()
    )
    shards, shard_size = [{}], 0
    for lang, bucket, size in sorted(bucket_sizes.collect()):
        start_bucket = 0
        if shard_size and shard_size + size > SHARD_NGRAMS:
            if lang in shards[-1]:
                start_bucket = bucket
                shards[-1][lang] = range(shards[-1][lang].start, start_bucket)
            shards.append({})
            shard_size = 0
        shards[-1].setdefault(lang, range(start_bucket, _NUM_BUCKETS))
        shard_size += size
    return shards


def _build_character_model(
    entries: pa.Table, order: int, buckets: range
) -> CharacterModel:
    padded = "".join(ngram.rjust(order, "\0") for ngram in entries["gram"].to_pylist())
    ngrams = _to_code_points(padded).reshape(-1, order)
    probabilities = entries["probability"].to_numpy()
    hashes, first_indices = np.unique(_hash_rows(ngrams), return_index=True)
    contexts, context_indices = np.unique(
        _hash_rows(ngrams[:, :-1]), return_inverse=True
    )
    backoff_weights = (1 - np.bincount(context_indices, probabilities)).clip(
        min=np.finfo(float).eps
    )
    return CharacterModel(
        HashArray(hashes, probabilities[first_indices].astype(np.float32)),
        HashArray(contexts, backoff_weights.astype(np.float32)),
        buckets,
    )


def _iter_chunk_batches(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield batches of (source text indices, chunks), skipping chunks that contain no letters."""
    text_indices, chunks, batch_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), CHUNK_CHARS):
            chunk = text[start : start + CHUNK_CHARS]
            if any(map(str.isalpha, chunk)):
                text_indices.append(text_index)
                chunks.append(chunk)
                batch_chars += len(chunk)
            if batch_chars >= CHUNK_CHARS:
                yield text_indices, chunks
                text_indices, chunks, batch_chars = [], [], 0
    if chunks:
        yield text_indices, chunks


def _extract_ngrams(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text lengths."""
    padding = " " * (order - 1)
    code_points = _to_code_points("".join(f"{padding}{text} " for text in texts))
    offsets = np.cumsum([0, *(len(text) + order for text in texts[:-1])])
    symbol_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(symbol_map):
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        symbol_map[code_point] = (
            ord(chr(code_point).lower()[0]) if is_letter else _SPACE_CODE_POINT
        )
    symbols = symbol_map[code_points]

    is_scored = symbols != _SPACE_CODE_POINT
    is_scored[1:] |= symbols[:-1] != _SPACE_CODE_POINT
    keep_mask = is_scored.copy()
    keep_mask[offsets[:, None] + np.arange(order - 1)] = True
    windows = np.lib.stride_tricks.sliding_window_view(symbols[keep_mask], order)
    positions = np.flatnonzero(is_scored[keep_mask][order - 1 :])

    encoded = pa.array(_hash_rows(windows)[positions]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_positions = np.empty(len(encoded.dictionary), np.intp)
    distinct_positions[ngram_indices] = positions
    return (
        windows[distinct_positions],
        ngram_indices,
        np.add.reduceat(is_scored, offsets, dtype=np.int64),
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each row of code points. Leading zeros do not affect it."""
    hashes = np.zeros(len(rows), np.uint64)
    for code_points in rows.T:
        hashes += code_points
        hashes *= _HASH_MULTIPLIER
    return hashes
