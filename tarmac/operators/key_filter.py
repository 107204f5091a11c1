"""A DataFrame-based Bloom filter for prefiltering wide rows without shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tarmac.sources.scratch import materialize

FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4


class KeyBloomFilter:
    """A Bloom filter over the `key_cols` of `keys_df`, stored in at most `words` 64-bit words.

    The bounded size makes it safe to broadcast. There are no false negatives. The false positive
    rate is about 1% at 12 million keys and grows beyond that, so the filter is only an
    optimisation: callers must treat matches as candidates.
    """

    def __init__(self, keys_df: DataFrame, *key_cols: str, words: int = FILTER_WORDS):
        key_hash = xxhash64(*key_cols)
        self._word = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % words
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
        )
        one = lit(1).cast("long")
        self._bits = reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", one, position.cast("int"))
                for position in bit_positions
            ),
        )
        by_word = keys_df.groupBy(self._word.alias("filter_word"))
        self._words = materialize(by_word.agg(bit_or(self._bits).alias("filter_bits")))

    def matches(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter."""
        return self._join(df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = col("filter_bits").bitwiseAND(self._bits) == self._bits
        condition = (self._word == col("filter_word")) & all_bits_set
        return df.join(broadcast(self._words), condition, how)
