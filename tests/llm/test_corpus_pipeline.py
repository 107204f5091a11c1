import hashlib
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import corpus_pipeline
from tarmac.sources.scratch import materialize
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_transforms_previous_stage_output(spark, tiktoken_encoding):
    rng = random.Random(1)
    clean = [
        (i, generate_text(rng, 120, lang), lang, "large" if i >= 20 else "small")
        for i, lang in enumerate(["aa", "bb"] * 100)
    ]
    edge_cases = [
        (None, generate_text(rng, 120), None, None),
        (200, generate_text(rng, 30_000), "aa", "large"),
    ]
    rejected = [(300, generate_text(rng, 99, "cc"), None, "large")]
    rejected += [(301, None, "aa", None), (302, "", None, "")]
    duplicates = [clean[0], (400, clean[1][1].replace(" ", "\n"), "bb", "large")]
    near_duplicates = [
        (500, apply_random_edits(rng, clean[2][1], 1) + " kata", "aa", "large")
    ]
    docs = table(
        spark, SCHEMA, clean + edge_cases + rejected + duplicates + near_duplicates
    )
    docs = with_clashing_columns(
        docs, "row score rejected kept copies target size token_ids"
    )

    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, ""))
        assert docs.columns == columns or name == "byte_bpe"
        results[name] = docs.collect()

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(results["language_id"]) == count_ids(
        clean + edge_cases + duplicates + near_duplicates
    )
    assert count_ids(results["exact_dedup"]) == count_ids(
        clean + edge_cases + near_duplicates
    )
    assert count_ids(results["near_dedup"]) == count_ids(clean + edge_cases)
    sampled_counts = count_ids(results["source_mixing"])
    assert {sampled_counts[doc_id] for doc_id in [None, *range(20)]} == {3}
    assert {sampled_counts[doc_id] for doc_id in range(20, 200)} == {0, 1}
    assert {row.copies for row in results["source_mixing"]} == {"clash"}

    texts = {row[0]: row[1] for row in clean + edge_cases}
    assert count_ids(results["byte_bpe"]) == sampled_counts
    for row in results["byte_bpe"]:
        assert row.token_ids == tiktoken_encoding.encode_ordinary(texts[row.doc_id])
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )


def test_empty_input_passes_through_all_stages(spark, tmp_path, vocabulary):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_tokenize_limits_arrow_batch_bytes_for_long_documents(spark, vocabulary):
    @arrow_udf("long")
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    docs = session.range(300, numPartitions=1).selectExpr(
        "id doc_id", "repeat(id, 50000) text"
    )
    corpus_pipeline.tokenize(session, docs, "")
    assert docs.select(F.max(batch_size("text"))).first()[0] < 10 << 20
