import pytest

from tarmac.operators.key_filter import KeyBloomFilter


@pytest.mark.parametrize("words, most_matches", [(1, 5000), (1 << 12, 510)])
def test_bloom_filter_splits_rows_without_false_negatives(spark, words, most_matches):
    df = spark.range(5000)
    bloom_filter = KeyBloomFilter(df.filter("id % 10 = 0"), "id", words=words)
    matches = {row.id for row in bloom_filter.matches(df).collect()}
    misses = {row.id for row in bloom_filter.misses(df).collect()}
    assert set(range(0, 5000, 10)) <= matches and len(matches) <= most_matches
    assert misses == set(range(5000)) - matches
