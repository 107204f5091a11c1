"""Parses CSV files stored in a column, mapping fields to columns by each file's own header.

Spark's CSV source applies one schema to all files in a scan, but exports reorder, add and drop
columns between files. Here the header is a value in the row, so any mix of schemas is parsed in a
single pass, inside the JVM and without a shuffle.

Records end with LF or CRLF, and blank lines are skipped. A double-quoted field may contain commas,
line breaks and escaped (doubled) quotes. Nothing is trimmed, and backslashes are literal.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    explode,
    flatten,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

# All repetition is possessive, to avoid backtracking and stack growth on long fields. A quote opens
# a quoted field only at the start of a field. `_FIELD` group 1 is the text without outer quotes.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:(?<![^,\n])"{_INSIDE_QUOTES}"|[^"\r\n]++|"|\r(?!\n))++'
_FIELD = rf'"?((?<="){_INSIDE_QUOTES}(?=",)|[^,]*+)"?,'
_UNCLOSED_QUOTE = rf'\A(?:[^"]++|(?<=[^,])"|"{_INSIDE_QUOTES}")*+"'


def parse_header(content: Column) -> Column:
    """Return the column names in a file's first record, or an empty array if it has no records."""
    records = array_remove(
        array(regexp_extract(_decode_content(content), _RECORD, 0)), ""
    )
    names = flatten(transform(records, _split_fields))
    return transform(names, lambda name: replace(name, lit('""'), lit('"')))


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field."""
    return (concat(lit('"'), line) if starts_in_quotes else line).rlike(_UNCLOSED_QUOTE)


def closes_quotes(line: Column) -> Column:
    """Return whether a line has a quote that would close a field opened on an earlier line."""
    return line.rlike(rf'\A{_INSIDE_QUOTES}"')


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per data record, with the raw `record`, `fields` and `is_ragged`.

    A ragged record has more or fewer fields than the header. `files` must have a binary `content`,
    its `segment` number and the file's `header`; all other columns are passed through.
    """
    text = col("text")
    records = when(
        text.contains('"') | text.contains("\r"),
        regexp_extract_all(text, lit(_RECORD), 0),
    ).otherwise(array_remove(split(text, "\n"), ""))
    return (
        files.withColumns(
            {"text": _decode_content(col("content")), "width": size("header")}
        )
        .select("*", posexplode(records).alias("position", "record"))
        .filter("position > 0 OR segment > 0")
        # Spark evaluates a generator once, but inlines a plain expression in every filter using it.
        .withColumn("fields", explode(array(_split_fields(col("record")))))
        .withColumn("is_ragged", size("fields") != col("width"))
        .drop("content", "segment", "header", "text", "width", "position")
    )


def bind_columns(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `files` into one row per record, selecting `columns` by header name.

    A file missing any of `columns` yields no rows. A ragged record has null in all of them and
    its raw text in `ragged_record`.
    """
    passthrough = [
        name for name in files.columns if name not in ("content", "segment", "header")
    ]
    has_all_columns = " AND ".join(
        f"array_contains(header, '{name}')" for name in columns
    )
    position_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {name}_at" for name in columns
    ]
    value_exprs = [
        f"""if(is_ragged, NULL, replace(get(fields, {name}_at), '""', '"')) AS {name}"""
        for name in columns
    ]
    records = split_records(
        files.filter(has_all_columns).selectExpr("*", *position_exprs)
    )
    return records.selectExpr(
        *passthrough, *value_exprs, "if(is_ragged, record, NULL) AS ragged_record"
    )


def _decode_content(content: Column) -> Column:
    bom_length = len(BOM_UTF8)
    has_bom = substring(content, 1, bom_length) == lit(BOM_UTF8)
    return (
        when(has_bom, substr(content, lit(bom_length + 1)))
        .otherwise(content)
        .cast("string")
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields, stripping outer quotes but leaving inner quotes escaped."""
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))
