"""Helpers for isolating input columns from working columns and passing texts to Arrow UDFs."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 2 << 20
TRANSFER_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def pack_columns(
    df: DataFrame, carry: Iterable[str], **working_cols: Column
) -> DataFrame:
    """Select `working_cols` and pack the `carry` columns in a `row` struct to avoid name clashes."""
    packed = F.struct(*map(column, dict.fromkeys(carry))).alias("row")
    return df.select(
        packed, *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the `row` struct and append `result_cols`, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *result_cols)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    name = f"fields_{uuid4().hex}"
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `TRANSFER_BYTES`, unless the session already sets a limit.

    By default, thousands of documents are transferred at once and held in several off-heap buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, TRANSFER_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Spark otherwise keeps idle workers at their peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    text: Column,
    func: Callable[[list[str]], pa.Array | list],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to batches of texts to produce a `return_type` column, treating null as empty.

    Each batch holds at most `batch_bytes` plus one text, regardless of the session's batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).to_numpy().astype(np.int64)
            _, starts = np.unique(
                (sizes.cumsum() - sizes) // batch_bytes, return_index=True
            )
            for start, stop in pairwise([*starts, len(batch)]):
                result = func(batch[start:stop].to_pylist())
                yield (
                    result
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
        release_memory()

    return map_batches(make_valid_utf8(coalesce(text.cast("string"), lit(""))))
