"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

The first scan reduces each text to its length and a prefix hash. A text with a unique length, or a
unique prefix among texts of that length, has no duplicates. The second scan computes SHA-256 for
the remaining candidates. They are selected with a Bloom filter on their ids, since a join would
shuffle every text; false positives are simply hashed and found to be unique.

Only built-in functions are used, and group counts are partially aggregated before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tarmac.llm.copies import DuplicateGroups
from tarmac.llm.rows import column, pack_columns, text_or_empty
from tarmac.operators.key_filter import KeyBloomFilter
from tarmac.operators.keys import skew_safe_join
from tarmac.sources.scratch import materialize

PREFIX_CHARS = 128


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to a single space, without trimming."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    carry: Sequence[str] = ()
) -> DataFrame:
    """Return `key`, the `carry` columns, `keep_id`, `group_size` and `kept` for each row.

    Texts are compared after `normalize_whitespace`, and null is treated as empty. In each duplicate
    group the row with the smallest key is kept, with null keys sorted last. Identical rows are each
    counted and each get a result, but at most one of them is kept.
    """
    return _group_duplicates(docs, key, text, [key, *carry]).verdicts()


def drop_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return _group_duplicates(docs, key, text, docs.columns).survivors()


def _group_duplicates(
    docs: DataFrame, key: str, text: str, carry: Sequence[str]
) -> DuplicateGroups:
    rows = pack_columns(docs, carry, id=column(key), text=text_or_empty(text))
    normalized_text = normalize_whitespace(col("text"))
    fingerprints = materialize(
        rows.select("id", normalized_text.alias("content")).select(
            "id",
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, PREFIX_CHARS)).alias("prefix"),
        )
    )
    same_length = _find_rows_with_duplicate_keys(fingerprints, ["length"])
    same_prefix = _find_rows_with_duplicate_keys(same_length, ["length", "prefix"])
    bloom_filter = KeyBloomFilter(same_prefix, "id")
    hashed = bloom_filter.matches(rows).withColumn(
        "group", unhex(sha2(normalized_text, 256))
    )
    return DuplicateGroups(bloom_filter.misses(rows), hashed)


def _find_rows_with_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose values for `keys` occur more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return skew_safe_join(df, duplicate_keys, keys, "left_semi")
