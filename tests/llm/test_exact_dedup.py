from tarmac.llm import queries
from tarmac.llm.exact_dedup import (
    PREFIX_CHARS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tarmac.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_reference_sql, table, with_clashing_columns

SCHEMA = "doc_id long, text string"
PREFIX = "p" * PREFIX_CHARS
LONG = "word " * 400_000

# Each case pairs an input row with its expected (keep_id, group_size, kept).
CASES = [
    ((2, "a b"), (1, 2, False)),
    ((1, "a \t\r\n\x0b\x0c b"), (1, 2, True)),
    ((3, " a b"), (3, 1, True)),
    ((4, "a\u00a0b"), (4, 1, True)),
    ((5, "A b"), (5, 1, True)),
    ((6, None), (6, 2, True)),
    ((7, ""), (6, 2, False)),
    ((8, PREFIX + "same length, one end"), (8, 1, True)),
    ((9, PREFIX + "same length, another"), (9, 1, True)),
    ((10, LONG + "x"), (10, 2, True)),
    ((11, LONG + "y"), (11, 1, True)),
    ((12, LONG + " x"), (10, 2, False)),
    ((13, "repeated"), (13, 3, True)),
    ((13, "repeated"), (13, 3, False)),
    ((None, "repeated"), (13, 3, False)),
    ((13, "same id, other text"), (13, 1, True)),
    ((None, "no id"), (None, 1, True)),
]


def test_handles_edge_case_rows(spark):
    docs = table(spark, SCHEMA, [row for row, _ in CASES])
    docs = with_clashing_columns(docs, "id row group length prefix content KEPT count")
    assert_same_rows(
        find_exact_duplicates(docs), [(row[0], *expected) for row, expected in CASES]
    )

    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [row for row, (*_, kept) in CASES if kept],
    )


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    docs = with_clashing_columns(table(spark, SCHEMA, [(1, "a")]), "KEPT group")
    result = find_exact_duplicates(docs, carry=["KEPT", "group"])
    assert result.columns == ["doc_id", "group", "keep_id", "group_size", "kept"]
    assert_same_rows(result, [(1, "clash", 1, 1, True)])


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, SCHEMA, [])
    assert (
        find_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_folder):
    result = queries.exact_copies(spark, sample_folder)
    assert_same_rows(
        result, run_reference_sql(sample_folder, "documents", EXACT_DUPLICATES_SQL)
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
