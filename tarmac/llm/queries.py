"""Queries that run each operator on a full table with its production settings.

The data directory contains `documents.parquet` (doc_id, text, lang, source), `pages.parquet`
(page_id, url, html) and `embeddings.parquet` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    row_number,
    sha2,
    size,
    transform,
)

from tarmac.llm import bpe
from tarmac.llm.embedding_dedup import find_near_duplicate_vectors
from tarmac.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from tarmac.llm.language_id import identify_languages, train_identifier
from tarmac.llm.mixing import mix_sources, prose_ratio, word_count
from tarmac.llm.near_dedup import find_near_duplicates
from tarmac.llm.rows import text_or_empty
from tarmac.llm.secret_scan import SECRET_PATTERNS, HIGH_ENTROPY_KIND, scan_secrets
from tarmac.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_classifier,
)
from tarmac.llm.vocabulary import read_vocabulary
from tarmac.llm.wrappers import extract_main_text
from tarmac.sources.scratch import materialize

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's component and number of same-label neighbours at cosine >= 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalised text."""
    digest = sha2(normalize_whitespace(text_or_empty("text")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end` and a digest of the regex-matched spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    ).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(HIGH_ENTROPY_KIND),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its smallest document id."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnsRenamed({"keep_id": "class_id", "group_size": "class_size"})


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    identifier = train_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix using `assign_source_weights`."""
    doc_stats = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            prose_ratio(col("text")).alias("quality"),
        )
    )
    mixed = mix_sources(
        doc_stats,
        assign_source_weights(doc_stats),
        size=col("size"),
        quality=col("quality"),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by `URL_RULES`, falling back to a tree model trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classifier = train_classifier(apply_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, classifier).drop("url")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources in code point order, with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's token count, verification digests and `token_ids`."""
    return bpe.encode_and_decode(docs, read_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
