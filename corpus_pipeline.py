"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages
except the last preserve the input columns. Null and duplicate ids get no special handling, and
empty input produces empty output. Stages that run Python workers limit the session's Arrow batch
size, which does not affect results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarmac.llm.exact_dedup import drop_exact_duplicates
from tarmac.llm.language_id import identify_languages, train_identifier
from tarmac.llm.mixing import mix_sources, prose_ratio, replicate_rows, word_count
from tarmac.llm.near_dedup import drop_near_duplicates
from tarmac.llm.queries import read_table, assign_source_weights, tokenize_documents
from tarmac.llm.rows import limit_arrow_batch_size, pack_columns, unpack_columns
from tarmac.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the document labels and drop texts that match no language.

    Null texts and texts without letters are also dropped. Unlabelled documents are classified the
    same way as labelled ones.
    """
    limit_arrow_batch_size(spark)
    packed_df = pack_columns(docs, docs.columns, text=col("text"))
    return unpack_columns(
        identify_languages(packed_df, train_identifier(docs)).filter("NOT rejected")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null text counts as empty."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to give each source its target share of the word count.

    Each document appears 0 to 3 times and keeps its id. A null source is treated as a separate
    source, and null text counts as zero words.
    """
    text = col("text")
    packed_df = pack_columns(
        docs, docs.columns, doc_id=col("doc_id"), source=col("source"), text=text
    )
    mixed_df = mix_sources(
        packed_df,
        assign_source_weights(docs),
        size=word_count(text),
        quality=prose_ratio(text),
    )
    return unpack_columns(replicate_rows(mixed_df.select("row", "copies")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates. Null or empty text yields no tokens."""
    limit_arrow_batch_size(spark)
    return tokenize_documents(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
