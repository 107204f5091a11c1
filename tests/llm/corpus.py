"""Helpers for building small test tables and synthetic text."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo ra ri ro sa".split(),
    "bb": "str ung sch ich ber lich keit ver gen ach auf ein".split(),
    "cc": "да ли но ра ту ше ко ми ва ст".split(),
}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = DataType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_clashing_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in [*column_names.split(), "a.b`c"]}
    )


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_reference_sql(folder: str, table_name: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(statement).fetchall()


def generate_text(rng: random.Random, word_count: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Apply up to `edit_count` random word substitutions, insertions or deletions to `text`."""
    words = text.split()
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.random()}"] * (
            rng.random() < 0.8
        )
    return " ".join(words)


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    labels = {node: node for node in nodes}
    for source, target in edges:
        low, high = sorted((labels[source], labels[target]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
